"""Ingest data from external systems into raw tables without transforming it.

Ingestion is incremental: data that has already landed is skipped, so it is safe to schedule.
"""

import time
from collections.abc import Iterator, Mapping
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from loadmark.operators.ordered import KeyOrder, position
from loadmark.sources.table import BatchId, TableSpec
from loadmark.sources.warehouse import Warehouse
from loadmark.streaming.feed import Feed

RAW_LINES_SCHEMA = "file string, line_no bigint, line string"
RAW_PAGES_SCHEMA = "url string, body string, error string"
RAW_MESSAGES_SCHEMA = """
    topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary
"""


def land_files(
    warehouse: Warehouse, table_name: str, location: str, pattern: str = "*"
) -> None:
    """Ingest new text files under ``location`` as lines, numbered within each file.

    The location may be an object store (``s3a://``, ``abfss://``, ``gs://``), a file server
    (``sftp://``, ``ftp://``) or any other Hadoop file system. Large files are read in splits.
    """
    table = warehouse.create(TableSpec(table_name, RAW_LINES_SCHEMA))
    reader = warehouse.spark.readStream.options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    lines_df = reader.text(location).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("part"),
        col("value").alias("line"),
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        indexed_df = batch_df.withColumn("read_order", monotonically_increasing_id())
        numbered_df = KeyOrder(indexed_df, ["file"], ["part", "read_order"]).extend(
            indexed_df, line_no=position()
        )
        table.append(numbered_df, batch=batch_id)

    Feed(lines_df).run(warehouse, table_name, write_batch)


def land_pages(
    warehouse: Warehouse,
    table_name: str,
    urls_df: DataFrame,
    *,
    headers: Mapping[str, str] | None = None,
    connections: int = 8,
    attempts: int = 3,
) -> None:
    """Ingest the response for each ``url`` not yet fetched successfully, such as REST API pages.

    A request that exhausts its attempts is stored with its ``error`` and retried on the next run.
    """
    table = warehouse.create(TableSpec(table_name, RAW_PAGES_SCHEMA))
    fetched_df = table.read().filter(col("error").isNull()).select("url")
    pending_df = urls_df.select("url").distinct().join(fetched_df, "url", "left_anti")
    # Repartition by a hash: Spark would optimize away a second shuffle on url itself and
    # coalesce this small dataset into a single task.
    repartitioned_df = pending_df.repartition(connections, xxhash64("url"))
    table.append(fetch(repartitioned_df, dict(headers or {}), attempts))


def fetch(
    urls_df: DataFrame,
    headers: dict[str, str],
    attempts: int,
    timeout_seconds: float = 60,
) -> DataFrame:
    """GET each ``url`` and return the response ``body``, or the last attempt's ``error``."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def fetch_url(url: str) -> dict[str, str]:
        last_error = "not attempted"
        for attempt in range(attempts):
            time.sleep(2**attempt - 1)
            try:
                with urlopen(
                    Request(url, headers=headers), timeout=timeout_seconds
                ) as response:
                    charset = response.headers.get_content_charset("utf-8")
                    return {
                        "url": url,
                        "body": response.read().decode(charset, "replace"),
                    }
            except OSError as error:
                last_error = str(error)
        return {"url": url, "error": last_error}

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string()) for name in ("url", "body", "error")])
        for batch in batches:
            for url in batch["url"].to_pylist():
                yield pa.RecordBatch.from_pylist([fetch_url(url)], schema)

    return urls_df.select("url").mapInArrow(fetch_batches, RAW_PAGES_SCHEMA)


def kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> Feed:
    """Create a feed that reads a Kafka topic from the earliest offsets.

    Spark's Kafka connector must be on the classpath.
    """
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    return Feed(
        reader.options(subscribe=topic, startingOffsets="earliest").load(**options)
    )


def land_messages(warehouse: Warehouse, table_name: str, feed: Feed) -> None:
    """Ingest each new broker message exactly once, with its topic, partition and offset."""
    table = warehouse.create(TableSpec(table_name, RAW_MESSAGES_SCHEMA))
    feed.run(
        warehouse,
        table_name,
        lambda batch_df, batch_id: table.append(batch_df, batch=batch_id),
    )
