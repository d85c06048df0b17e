"""Batch handlers that keep tables up to date from feeds with out-of-order messages.

Each handler writes to several tables. Every table records its last committed batch, and the writes
are ordered so that a batch that fails between two of them can be replayed safely.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import as_utc, utc_date
from loadmark.ledger.store import Ledger
from loadmark.operators.checks import any_null
from loadmark.operators.combine import union_all
from loadmark.operators.merge import keep_newest, replace_groups
from loadmark.operators.scd import Dimension, versions_from_changes
from loadmark.operators.skew import lookup_join
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, Table
from loadmark.sources.window import LoadWindow
from loadmark.streaming.delivery import SeenMessages, route
from loadmark.streaming.feed import BatchHandler
from loadmark.streaming.windows import Timing


def upsert_latest_messages(
    table: Table, rejects_table: Table, ledger: Ledger, source: str, timing: Timing
) -> BatchHandler:
    """Build a handler that upserts the latest message per key, ignoring stale late arrivals."""
    is_rejected = any_null([*table.spec.key, timing.happened])

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        route(batch_df, {rejects_table: is_rejected}, timing.message_id, batch_id)
        order_by = [timing.happened, timing.message_id]
        keep_newest(table, batch_df.filter(~is_rejected), order_by, batch_id=batch_id)
        agg_exprs = F.min(timing.arrived), F.max(timing.arrived), count_if(~is_rejected)
        min_ts, max_ts, valid_count = batch_df.agg(*agg_exprs).first()
        window = LoadWindow(as_utc(min_ts), as_utc(max_ts))
        ledger.log_batch(table.spec.name, [source], batch_id, window, valid_count)

    return process_batch


def maintain_history(
    history_table: Table,
    change_log: Table,
    rejects_table: Table,
    dimension: Dimension,
    timing: Timing,
) -> BatchHandler:
    """Build a handler that maintains an SCD Type 2 history from out-of-order changes.

    A late change can turn a previous no-op into a version, so all valid changes are stored in
    ``change_log`` and the history of each key in a batch is rebuilt from it. If ``change_log`` and
    ``history_table`` are bucketed by that key, a batch reads and writes only the affected buckets.
    """
    key = dimension.key
    order_by = (timing.happened, [timing.message_id])
    is_rejected = any_null([key, timing.happened])

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        route(batch_df, {rejects_table: is_rejected}, timing.message_id, batch_id)
        valid_df = batch_df.filter(~is_rejected)
        # Duplicates in the change log do not affect the resulting history.
        change_log.append(valid_df, batch=batch_id)
        keys_df = valid_df.select(key).distinct()
        with WorkFolder(history_table.spark, "history") as work_folder:
            log_df = change_log.read(
                partitions=change_log.spec.layout.partitions_of(keys_df)
            )
            changes_df = work_folder.keep(
                lookup_join(log_df, keys_df, [key], "left_semi")
            )
            history_df = versions_from_changes(changes_df, dimension, *order_by)
            replace_groups(history_table, keys_df, history_df, batch_id=batch_id)

    return process_batch


def count_daily(
    metrics_table: Table,
    seen: SeenMessages,
    timing: Timing,
    conditions: Mapping[str, Column],
) -> BatchHandler:
    """Build a handler that counts deliveries, duplicates and condition matches per arrival date."""
    arrival_date = utc_date(timing.arrived).alias(*metrics_table.spec.key)
    count_exprs = [
        sum_or_zero(name).alias(name) for name in ("deliveries", "repeats", *conditions)
    ]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Count every delivery as a duplicate, then subtract one for each first delivery.
        deliveries_df = batch_df.select(
            arrival_date, lit(1).alias("deliveries"), lit(1).alias("repeats")
        )
        with seen.new_in(batch_df, batch_id) as new_df:
            first_deliveries_df = new_df.select(
                arrival_date,
                lit(-1).alias("repeats"),
                col(timing.happened).alias("newest_change"),
                *(
                    condition.cast("int").alias(name)
                    for name, condition in conditions.items()
                ),
            )
            updated_df = (
                union_all([metrics_table.read(), deliveries_df, first_deliveries_df])
                .groupBy(*metrics_table.spec.key)
                .agg(*count_exprs, F.max("newest_change").alias("newest_change"))
            )
            metrics_table.replace(updated_df, batch=batch_id)

    return process_batch
