"""Approximate metrics and learned baselines for low-cost monitoring."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, trunc

from loadmark.functions.dates import seconds_between, start_of_day, utc, utc_date
from loadmark.jobs.inputs import (
    AS_OF,
    read_distinct_messages,
    read_distinct_trades,
    read_input,
)
from loadmark.ledger.health import compute_daily_volumes
from loadmark.operators import baselines, sketches
from loadmark.operators.combine import union_all
from loadmark.operators.merge import replace_where
from loadmark.plans import lookback
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import TableSpec
from loadmark.sources.warehouse import Warehouse

PROFILED_COLUMNS = (
    "id",
    "tx_hash",
    "sender_address",
    "contract_addr_x",
    "blck_nbr_raw_val",
    "raw_id_str",
    "unique_key_test",
    "required_field",
    "eth_amt_001",
    "source_created_at",
)
DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# Sources that record arrival time, mapped to their ID and event time columns.
EVENT_SOURCES = {
    "share_trades": ("trade_id", "traded_at"),
    "tx_feed": ("message_id", "changed_at"),
    "account_changes": ("change_id", "changed_at"),
}

SENDER_SKETCHES = TableSpec(
    "quality.daily_sender_sketches",
    "day date, rows bigint, sketch binary",
    key=("day",),
)
VOLUME_MODELS = "quality.volume_models"
PRICE_LIMITS = "quality.price_limits"


def approx_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each profiled source column."""
    return sketches.distinct_estimates(
        read_input(spark, data_dir, "tx_source"), PROFILED_COLUMNS
    )


def approx_active_senders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate the number of active senders per day and over a trailing 30-day window.

    One sketch is persisted per day. If ``since`` is set, only rows on or after that date are
    read, and the stored sketches are reused for earlier days.
    """
    table = (warehouse or Warehouse(spark)).create(SENDER_SKETCHES)
    transactions = read_input(spark, data_dir, "tx_target")
    day = utc_date("source_created_at")
    if since:
        recent_transactions = transactions.filter(
            col("source_created_at") >= start_of_day(since)
        )
        new_sketches = sketches.daily_sketches(
            recent_transactions, day, "sender_address"
        )
        replace_where(table, col("day") >= since, new_sketches)
    else:
        table.replace(sketches.daily_sketches(transactions, day, "sender_address"))
    active_senders = sketches.trailing_distinct(table.read(), days=30)
    return active_senders.toDF(
        "activity_date", "transactions", "senders_1d", "senders_30d"
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the arrival delay of feed messages."""
    delay = seconds_between("changed_at", "received_at")
    weekly_stats = (
        read_distinct_messages(spark, data_dir, "changed_at", "received_at")
        .filter(col("changed_at") <= col("received_at"))
        .groupBy(trunc(utc_date("received_at"), "week").alias("week_start"))
        .agg(
            count("*").alias("messages"),
            F.max(delay).alias("max_delay_s"),
            sketches.quantiles(delay, list(DELAY_QUANTILES.values())).alias(
                "quantiles"
            ),
        )
    )
    percentile_columns = {
        name: get("quantiles", index) for index, name in enumerate(DELAY_QUANTILES)
    }
    return weekly_stats.withColumns(percentile_columns).drop("quantiles")


def learned_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    held_out_from: date = date(2025, 12, 18),
) -> DataFrame:
    """Train a daily volume model per target on earlier days and forecast the holdout period.

    The models are persisted. ``quality.volume_model_error`` compares their median relative error
    with that of a baseline that predicts each target's mean.
    """
    warehouse = warehouse or Warehouse(spark)
    volumes = compute_daily_volumes(read_input(spark, data_dir, "etl_runs"))
    is_holdout = col("run_date") >= held_out_from
    models = baselines.learn_volumes(
        volumes.filter(~is_holdout), "target_table", "run_date", "volume", least_days=14
    )
    warehouse.store(VOLUME_MODELS, models)
    predictions = warehouse.store(
        "quality.volume_forecast", score_volumes(warehouse, volumes.filter(is_holdout))
    )

    def median_relative_error(prediction_column: str) -> Column:
        error = F.abs(col(prediction_column) - col("actual")) / col("actual")
        return get(sketches.quantiles(error, [0.5]), 0)

    error_metrics = predictions.filter(col("actual") > 0).agg(
        count("*").alias("days"),
        median_relative_error("predicted").alias("model_error"),
        median_relative_error("mean_volume").alias("mean_error"),
    )
    warehouse.store("quality.volume_model_error", error_metrics)
    return predictions.drop("mean_volume")


def score_volumes(warehouse: Warehouse, volumes: DataFrame) -> DataFrame:
    """Return actual and predicted daily volumes using the stored models, without retraining."""
    return volumes.join(warehouse.read(VOLUME_MODELS), "target_table").select(
        "target_table",
        "run_date",
        "training_days",
        col("volume").alias("actual"),
        baselines.expected_volume("run_date").alias("predicted"),
        "mean_volume",
    )


def learned_value_ranges(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    checked_from: datetime = utc(2025, 12, 1),
) -> DataFrame:
    """Fit and store price limits per symbol from earlier trades, then count later outliers."""
    trades = read_distinct_trades(spark, data_dir, "symbol", "price", "received_at")
    is_holdout = col("received_at") >= checked_from
    training_trades = trades.filter(~is_holdout)
    limits = baselines.learn_value_ranges(
        training_trades, "symbol", "price", least_rows=8
    )
    casts = {
        name: col(name).cast("decimal(18,4)") for name in ("low_limit", "high_limit")
    }
    stored_limits = (warehouse or Warehouse(spark)).store(
        PRICE_LIMITS, limits.withColumns(casts)
    )
    outlier_counts = baselines.count_out_of_range(
        trades.filter(is_holdout), stored_limits, "symbol", "price"
    )
    return outlier_counts.withColumnsRenamed(
        {"training_rows": "training_trades", "checked_rows": "checked_trades"}
    )


def learned_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    goals_permille: Sequence[int] = (950, 990, 999, 1000),
    checked_from: date = date(2025, 12, 18),
    last_night: date = AS_OF.date(),
) -> DataFrame:
    """Learn lookback windows for nightly loads and evaluate missed rows and cost on later data.

    The result is stored as settings that ``plans.lookback.learned_rules`` provides to a load.
    """
    source_arrivals = []
    for name, (id_column, event_time_column) in EVENT_SOURCES.items():
        events = (
            read_input(spark, data_dir, name)
            .select(id_column, event_time_column, "received_at")
            .distinct()
        )
        daily_arrivals = lookback.arrivals_by_day(
            events, event_time_column, "received_at"
        )
        source_arrivals.append(daily_arrivals.withColumn("source", lit(name)))
    with WorkFolder(spark, "arrivals") as work_folder:
        arrival_counts = work_folder.keep(union_all(source_arrivals))
        lookbacks = lookback.learn_lookbacks(
            arrival_counts, goals_permille, checked_from, last_night
        )
        return (warehouse or Warehouse(spark)).store(lookback.LOOKBACKS, lookbacks)
