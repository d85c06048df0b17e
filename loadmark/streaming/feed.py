"""Run a stream in micro-batches, and read a growing table as a stream."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, unix_seconds
from pyspark.sql.types import StructType

from loadmark.session import shuffle_partitions
from loadmark.sources.storage import Storage, literal_path
from loadmark.sources.table import BatchId
from loadmark.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], None]

# Default number of bytes that a file feed reads per shuffle partition in each trigger.
BYTES_PER_TASK = 128 << 20
# Batch numbers depend on this value, so it must not change for streams that have already started.
SLICES = 3


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and its trigger and batching settings.

    Attributes:
        every: A trigger interval such as ``1 minute`` at which to run indefinitely. If unset, a
            run processes the available data and returns, and the next run resumes from there.
        arrived: A timestamp column. If set, each trigger's data is split into equal time slices
            that are processed as separate batches, earliest first, so that a backlog within one
            file is committed incrementally.
    """

    rows: DataFrame
    every: str | None = None
    arrived: str | None = None

    def run(self, warehouse: Warehouse, name: str, handler: BatchHandler) -> None:
        """Call ``handler`` with each non-empty batch and its ID.

        Progress is checkpointed in the warehouse under ``name``. After a restart, the unfinished
        batch is replayed with the same rows and ID, so tables can tell if they have committed it.
        """
        checkpoint_dir = f"{warehouse.root}/_checkpoints/{name}"

        def on_trigger(df: DataFrame, epoch_id: int) -> None:
            metadata = Storage(warehouse.spark, checkpoint_dir).read_text(
                f"{checkpoint_dir}/metadata"
            )
            query_id = json.loads(metadata)["id"]
            df.persist()
            try:
                for slice_index, batch_df in self._slices(df):
                    handler(
                        batch_df,
                        BatchId(epoch_id * SLICES + slice_index, name, query_id),
                    )
            finally:
                df.unpersist()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = self.rows.writeStream.foreachBatch(on_trigger).trigger(**trigger)
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _slices(self, df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
        """Yield the index and rows of each non-empty time slice. Null timestamps go in slice 0."""
        arrival_ts = unix_seconds(self.arrived) if self.arrived else lit(0)
        min_ts, max_ts, count = df.agg(
            F.min(arrival_ts), F.max(arrival_ts), F.count("*")
        ).first()
        if min_ts != max_ts:
            slice_expr = coalesce(
                floor((arrival_ts - min_ts) * SLICES / (max_ts - min_ts + 1)), lit(0)
            )
            for (slice_index,) in sorted(df.select(slice_expr).distinct().collect()):
                yield slice_index, df.filter(slice_expr == slice_index)
        elif count:
            yield 0, df


def file_feed(
    spark: SparkSession,
    location: str,
    declared_schema: str | StructType,
    files_per_batch: int | None = None,
    every: str | None = None,
    arrived: str | None = None,
) -> Feed:
    """Create a feed that reads each existing and future Parquet file at ``location`` once.

    The location is a folder, partitioned or not, or a single file. Files must not be modified
    after they arrive.
    """
    schema = (
        StructType.fromDDL(declared_schema)
        if isinstance(declared_schema, str)
        else declared_schema
    )
    path = literal_path(location)
    if Storage(spark, location).is_file(location):
        # Spark streams only folders and globs, so turn the file name into a single-match glob.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", shuffle_partitions(spark) * BYTES_PER_TASK
        )
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    stream_df = reader.option("maxFileAge", "36500d").parquet(path)
    return Feed(stream_df.select(*schema.names), every, arrived)
