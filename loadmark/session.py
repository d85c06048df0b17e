"""Spark session configuration and helpers for storing intermediate results in shared storage."""

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadmark.errors import SettingsError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"

# These settings only affect performance and display; the library's results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, which many-column transforms can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Runs and batches repeat the same query plans, so a larger codegen cache pays off.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Even a few rows can span many table partitions, which a single task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Records = Sequence[Mapping[str, Any]]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("loadmark")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and survives executor loss.

    Only a local-mode session may fall back to a local temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadmark-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new Parquet directory, which must not be read until this returns.

    Uses Zstandard unless the session sets a codec, as Spark's default compresses hashes poorly.
    """
    codec = df.sparkSession.conf.get(COMPRESSION_SETTING, "zstd")
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by, compression=codec)


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives the optimizer the actual size.

    Args:
        parent_dir: Where to create the directory. By default it is created in the shared
            directory and deleted when the application exits.
    """
    spark = df.sparkSession
    output_dir = f"{parent_dir or shared_folder(spark)}/step-{uuid.uuid4().hex}"
    write_parquet(df, output_dir)
    if parent_dir is None:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(output_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(output_dir)


def as_arrow(records: Records, schema: StructType) -> pa.Table:
    """Convert a few metadata records to an Arrow table; missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_small_df(spark: SparkSession, records: Records, ddl: str) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(as_arrow(records, schema), schema).coalesce(1)
