"""Exactly-once delivery from feeds that may redeliver a message at any later time.

A watermark cannot bound such duplicates, and streaming state that tracks every ID would grow
without limit, so batches are deduplicated against the stored tables instead. Messages with the
same ID are identical, so a duplicate falls in the same partition as its original and each batch is
checked only against the partitions it touches.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from loadmark.sources.layout import Layout
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, Table, TableSpec
from loadmark.sources.warehouse import Warehouse


def filter_new_messages(messages_df: DataFrame, table: Table, id_col: str) -> DataFrame:
    """Return the distinct messages that are not yet in ``table``."""
    version = table.version()
    if not version.has_data:
        return messages_df.distinct()
    existing_df = table.read(version, version.layout.partitions_of(messages_df))
    return messages_df.distinct().join(existing_df.select(id_col), id_col, "left_anti")


def route(
    batch_df: DataFrame, outputs: Mapping[Table, Column], id_col: str, batch_id: BatchId
) -> None:
    """Append to each output table the new messages that match its condition."""
    for table, condition in outputs.items():
        if not table.has_batch(batch_id):
            table.append(
                filter_new_messages(batch_df.filter(condition), table, id_col),
                batch=batch_id,
            )


class SeenMessages:
    """The deduplication table ``<name>_seen``, for jobs whose output does not retain messages."""

    def __init__(
        self, warehouse: Warehouse, name: str, id_col: str, arrival_layout: Layout
    ):
        columns = f"{id_col} bigint, {arrival_layout.column} timestamp"
        self._table = warehouse.create(
            TableSpec(f"{name}_seen", columns, partition_by=arrival_layout)
        )
        self._id = id_col

    @contextmanager
    def new_in(self, batch_df: DataFrame, batch_id: BatchId) -> Iterator[DataFrame]:
        """Yield a batch's new messages, and mark them as seen if the block exits without error."""
        with WorkFolder(self._table.spark, "messages") as work_folder:
            new_df = work_folder.keep(
                filter_new_messages(batch_df, self._table, self._id)
            )
            yield new_df
            self._table.append(new_df, batch=batch_id)
