"""Streaming load and aggregation jobs.

Each job accepts a ``feed``, such as a file source or a parsed Kafka topic. By default it streams
its input table in place, in arrival order. When restarted against the same warehouse, a job
resumes from its checkpoint and processes the files that have arrived since.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import date_key, utc_date
from loadmark.jobs.dimensions import ACCOUNTS, build_account_lookup, with_account_key
from loadmark.jobs.inputs import MESSAGE_COLUMNS, input_path, read_input
from loadmark.jobs.reports import with_sector
from loadmark.ledger.health import RUN_SLA
from loadmark.ledger.store import Ledger
from loadmark.operators.checks import any_null
from loadmark.operators.combine import union_all
from loadmark.sources.layout import Layout
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, Table, TableSpec
from loadmark.sources.warehouse import Warehouse
from loadmark.streaming import loads
from loadmark.streaming.delivery import SeenMessages, route, filter_new_messages
from loadmark.streaming.feed import BatchHandler, Feed, file_feed
from loadmark.streaming.windows import Timing, add_to_windows, extend_sessions

log = logging.getLogger(__name__)

SESSION_GAP = timedelta(minutes=30)
STATUSES = ("pending", "confirmed", "failed", "final", "reverted")

MESSAGE_TIMING = Timing("message_id", happened="changed_at", arrived="received_at")
TRADE_TIMING = Timing("trade_id", happened="traded_at", arrived="received_at")
CHANGE_TIMING = Timing("change_id", happened="changed_at", arrived="received_at")

# DDL schema of each feed.
FEED_COLUMNS = {
    "tx_feed": MESSAGE_COLUMNS,
    "share_trades": """
        trade_id bigint, account_id bigint, symbol string, quantity int, commission decimal(12,2),
        traded_at timestamp, received_at timestamp
    """,
    "account_changes": """
        change_id bigint, account_id bigint, changed_at timestamp, received_at timestamp,
        tier string, country string
    """,
}

ARRIVAL_PARTITIONING = Layout("received_at", days=7)
ACCOUNT_PARTITIONING = Layout("account_id", buckets=16)

_WINDOW_COLUMNS = "window_start timestamp, window_end timestamp"
TRANSACTION_STATES = TableSpec(
    "streams.transaction_states",
    """
    tx_hash string, message_id bigint, changed_at timestamp, sender_address string,
    amount decimal(38,18), status string
    """,
    key=("tx_hash",),
    partition_by=Layout("changed_at", days=7),
)
HOURLY_VOLUME = TableSpec(
    "streams.hourly_volume",
    f"{_WINDOW_COLUMNS}, status string, messages bigint, total_amount decimal(38,18), is_left_out boolean",
    key=("window_start", "status", "is_left_out"),
    partition_by=Layout("window_start", days=28),
)
SLIDING_REVENUE = TableSpec(
    "streams.sliding_revenue",
    f"{_WINDOW_COLUMNS}, sector string, trades bigint, revenue decimal(22,2)",
    key=("window_start", "sector"),
    partition_by=Layout("window_start", days=28),
)
SESSIONS = TableSpec(
    "streams.sender_sessions",
    """
    sender_address string, session_start timestamp, session_end timestamp, messages bigint,
    total_amount decimal(38,18)
    """,
    key=("sender_address", "session_start"),
    partition_by=Layout("session_end", days=7),
)
TRADE_FACT = TableSpec(
    "streams.trade_fact",
    """
    trade_id bigint, date_key int, account_key bigint, symbol string, quantity int,
    revenue decimal(12,2)
    """,
    key=("trade_id",),
    partition_by="date_key",
)
FEED_METRICS = TableSpec(
    "streams.feed_metrics",
    """
    received_date date, deliveries bigint, repeats bigint, null_keys bigint, undated bigint,
    early bigint, late bigint, bad_status bigint, newest_change timestamp
    """,
    key=("received_date",),
)
ACCOUNT_VERSIONS = TableSpec(
    "streams.account_versions",
    """
    account_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean,
    change_id bigint, tier string, country string
    """,
    key=("account_id", "valid_from"),
    partition_by=ACCOUNT_PARTITIONING,
)


def stream_upsert_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert change messages into the transaction state table, seeded from ``tx_target``."""
    warehouse = warehouse or Warehouse(spark)
    states = warehouse.create(TRANSACTION_STATES)
    if states.is_new():
        initial_states = read_input(spark, data_dir, "tx_target").select(
            col("tax_hash").alias("tx_hash"),
            col("source_updated_at").alias("changed_at"),
            col("ethereum_amount").alias("amount"),
            "sender_address",
        )
        states.insert(initial_states)
    rejects = _create_output_table(warehouse, f"{states.spec.name}_rejects", "tx_feed")
    handler = loads.upsert_latest_messages(
        states, rejects, Ledger(warehouse), "origin.tx_feed", MESSAGE_TIMING
    )
    (feed or _open_feed(warehouse, data_dir, "tx_feed")).run(
        warehouse, states.spec.name, handler
    )
    return states.read()


def stream_dedupe_and_route(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Deduplicate messages and route each to the on-time, late or invalid output table."""
    warehouse = warehouse or Warehouse(spark)
    route_name = (
        when(
            any_null(["tx_hash", "changed_at"]) | (MESSAGE_TIMING.delay < 0), "invalid"
        )
        .when(MESSAGE_TIMING.is_timely, "on_time")
        .otherwise("late")
    )
    outputs = {
        name: _create_output_table(warehouse, f"streams.messages_{name}", "tx_feed")
        for name in ("on_time", "late", "invalid")
    }
    conditions = {table: route_name == name for name, table in outputs.items()}

    def route_batch(batch: DataFrame, batch_id: BatchId) -> None:
        route(batch, conditions, "message_id", batch_id)

    (feed or _open_feed(warehouse, data_dir, "tx_feed")).run(
        warehouse, "streams.messages", route_batch
    )
    routed = [
        table.read().withColumn("route", lit(name)) for name, table in outputs.items()
    ]
    return union_all(routed).select(
        "message_id", "route", "received_at", "changed_at", "tx_hash", "amount"
    )


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Aggregate message volume by hour and status, with one day of allowed lateness.

    The stored table also counts excluded messages, by arrival hour.
    """
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.create(HOURLY_VOLUME)
    aggregations = {"messages": count("*"), "total_amount": sum_or_zero("amount")}

    def flag_excluded(batch: DataFrame) -> DataFrame:
        return MESSAGE_TIMING.with_event_time(batch).withColumn(
            "is_left_out", ~MESSAGE_TIMING.is_timely
        )

    def update_windows(messages: DataFrame, batch_id: BatchId) -> None:
        add_to_windows(table, messages, aggregations, batch_id, "1 hour")

    handler = _build_dedup_handler(
        warehouse, table, MESSAGE_TIMING, flag_excluded, update_windows
    )
    (feed or _open_feed(warehouse, data_dir, "tx_feed")).run(
        warehouse, table.spec.name, handler
    )
    windows = table.read()
    excluded_count = (
        windows.filter("is_left_out").agg(sum_or_zero("messages")).first()[0]
    )
    log.info("%d undated, early or late message(s) were left out", excluded_count)
    return windows.filter(~col("is_left_out")).drop("is_left_out")


def stream_sliding_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Aggregate revenue by sector over one-hour windows that slide every 15 minutes."""
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.create(SLIDING_REVENUE)
    instruments = read_input(spark, data_dir, "instruments")
    aggregations = {"trades": count("*"), "revenue": sum_or_zero("commission")}

    def filter_on_time(batch: DataFrame) -> DataFrame:
        return TRADE_TIMING.with_event_time(batch.filter(TRADE_TIMING.is_timely))

    def update_windows(trades: DataFrame, batch_id: BatchId) -> None:
        enriched = with_sector(trades, instruments)
        add_to_windows(
            table, enriched, aggregations, batch_id, "1 hour", slide="15 minutes"
        )

    handler = _build_dedup_handler(
        warehouse, table, TRADE_TIMING, filter_on_time, update_windows
    )
    (feed or _open_feed(warehouse, data_dir, "share_trades")).run(
        warehouse, table.spec.name, handler
    )
    return table.read()


def stream_sender_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Sessionize messages by sender, closing a session after more than 30 minutes of inactivity."""
    warehouse = warehouse or Warehouse(spark)
    table = warehouse.create(SESSIONS)
    is_eligible = MESSAGE_TIMING.is_timely & col("sender_address").isNotNull()

    def filter_eligible(batch: DataFrame) -> DataFrame:
        return MESSAGE_TIMING.with_event_time(
            batch.filter(is_eligible).drop("tx_hash", "status")
        )

    def update_sessions(messages: DataFrame, batch_id: BatchId) -> None:
        extend_sessions(
            table, messages, "sender_address", "amount", SESSION_GAP, batch_id
        )

    handler = _build_dedup_handler(
        warehouse, table, MESSAGE_TIMING, filter_eligible, update_sessions
    )
    (feed or _open_feed(warehouse, data_dir, "tx_feed")).run(
        warehouse, table.spec.name, handler
    )
    return table.read()


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append deduplicated trades with point-in-time account keys to a day-partitioned fact."""
    warehouse = warehouse or Warehouse(spark)
    fact = warehouse.create(TRADE_FACT)
    rejects = _create_output_table(
        warehouse, f"{fact.spec.name}_rejects", "share_trades"
    )
    accounts = build_account_lookup(read_input(spark, data_dir, "account_dim"))
    is_rejected = col("traded_at").isNull()

    def append_batch(batch: DataFrame, batch_id: BatchId) -> None:
        route(batch, {rejects: is_rejected}, "trade_id", batch_id)
        valid_trades = batch.filter(~is_rejected).withColumn(
            "date_key", date_key(utc_date("traded_at"))
        )
        with WorkFolder(spark, "trades") as staging:
            new_trades = staging.keep(
                filter_new_messages(valid_trades, fact, "trade_id")
            )
            fact_rows = with_account_key(
                accounts.attach(new_trades, "traded_at", "trade_id")
            )
            fact.append(
                fact_rows.withColumnRenamed("commission", "revenue"), batch=batch_id
            )

    (feed or _open_feed(warehouse, data_dir, "share_trades")).run(
        warehouse, fact.spec.name, append_batch
    )
    return fact.read()


def stream_quality_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Compute daily counts of received, duplicate, invalid, early and late messages."""
    warehouse = warehouse or Warehouse(spark)
    metrics = warehouse.create(FEED_METRICS)
    quality_checks = {
        "null_keys": col("tx_hash").isNull(),
        "undated": col("changed_at").isNull(),
        "early": MESSAGE_TIMING.delay < 0,
        "late": MESSAGE_TIMING.is_later_than(RUN_SLA),
        "bad_status": col("status").isNull() | ~col("status").isin(*STATUSES),
    }
    seen = SeenMessages(
        warehouse, metrics.spec.name, MESSAGE_TIMING.message_id, ARRIVAL_PARTITIONING
    )
    handler = loads.count_daily(metrics, seen, MESSAGE_TIMING, quality_checks)
    (feed or _open_feed(warehouse, data_dir, "tx_feed")).run(
        warehouse, metrics.spec.name, handler
    )
    return metrics.read()


def stream_scd2_dim(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history of account tier and country from out-of-order changes."""
    warehouse = warehouse or Warehouse(spark)
    versions = warehouse.create(ACCOUNT_VERSIONS)
    changes = _create_output_table(
        warehouse,
        f"{versions.spec.name}_changes",
        "account_changes",
        ACCOUNT_PARTITIONING,
    )
    rejects = _create_output_table(
        warehouse, f"{versions.spec.name}_rejects", "account_changes"
    )
    scd2_spec = replace(ACCOUNTS, overwritten=())
    handler = loads.maintain_history(
        versions, changes, rejects, scd2_spec, CHANGE_TIMING
    )
    feed = feed or _open_feed(warehouse, data_dir, "account_changes")
    feed.run(warehouse, versions.spec.name, handler)
    return versions.read()


def _open_feed(warehouse: Warehouse, data_dir: str, name: str) -> Feed:
    location = input_path(data_dir, name)
    return file_feed(
        warehouse.spark, location, FEED_COLUMNS[name], arrived="received_at"
    )


def _create_output_table(
    warehouse: Warehouse, name: str, feed: str, layout: Layout = ARRIVAL_PARTITIONING
) -> Table:
    return warehouse.create(TableSpec(name, FEED_COLUMNS[feed], partition_by=layout))


def _build_dedup_handler(
    warehouse: Warehouse,
    table: Table,
    timing: Timing,
    preprocess: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
) -> BatchHandler:
    """Wrap ``handler`` so it receives the output of ``preprocess``, deduplicated across batches."""
    seen = SeenMessages(
        warehouse, table.spec.name, timing.message_id, ARRIVAL_PARTITIONING
    )

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with seen.new_in(preprocess(batch), batch_id) as new_messages:
            handler(new_messages, batch_id)

    return process_batch
