"""Helpers for running NumPy code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadmark.session import scratch_folder
from loadmark.sources.storage import Storage

SLICE_BYTES = 1 << 19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark, package_dir.name)}.zip"
    Storage(spark, path).write(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``; an oversized row gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = max(
                int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
                start + 1,
            )
            yield batch[start:stop]
            start = stop
            consumed_bytes = end_offsets[stop - 1]


def map_texts(
    df: DataFrame,
    transform_fn: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to the columns defined by ``ddl``, without a shuffle.

    Texts are never split, so task memory scales with the larger of ``slice_bytes`` and the
    longest text.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(list(transform_fn(batch)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
