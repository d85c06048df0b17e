"""Aggregate reports for analysts: revenue, volumes, buckets, running totals and deltas."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from loadmark.functions.amounts import REVENUE_TYPE, WIDE_REVENUE_TYPE, sum_or_zero
from loadmark.functions.dates import (
    truncate_to_hour,
    truncate_to_month,
    start_of_day,
    utc,
    utc_date,
)
from loadmark.jobs.inputs import (
    FIRST_DAY,
    LAST_DAY,
    read_distinct_trades,
    read_latest_source_rows,
    read_input,
)
from loadmark.operators import aggregates
from loadmark.operators.combine import union_all
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.reconcile import group_changes
from loadmark.operators.skew import lookup_join
from loadmark.plans.summary import Summary
from loadmark.sources.layout import Layout
from loadmark.sources.partner_files import get_latest_files, parse_lines
from loadmark.sources.warehouse import Warehouse

UNKNOWN = "unknown"
REVENUE_VIEW = "monthly_revenue"

# Exclusive upper bounds. A positive amount is assigned to the first matching bucket.
SIZE_BUCKET_LIMITS = {
    "small": Decimal("0.1"),
    "medium": Decimal(1),
    "large": Decimal(10),
}

SENDER_SUMMARY = Summary(
    "reports.sender_summary",
    item="tx_hash",
    group="sender_address",
    amount="amount",
    newest_by=("changed_at", "message_id"),
    states_by=Layout("changed_at", days=28),
)


def with_sector(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Enrich each trade with its instrument's sector."""
    sectors = instruments.select("symbol", "sector")
    return lookup_join(trades, sectors, ["symbol"]).fillna({"sector": UNKNOWN})


def cumulative_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily revenue from share trades, blockchain fees and partners, with running totals."""
    trades = read_distinct_trades(spark, data_dir, "traded_at", "commission")
    transactions = read_latest_source_rows(
        spark, data_dir, "source_created_at", "metadata.fee_cents"
    )
    lines = read_input(spark, data_dir, "revenue_files")
    partner_entries = parse_lines(lines, get_latest_files(lines))
    fee = col("fee_cents").cast("decimal(19,0)") * Decimal("0.01")
    sources = {
        "shares": (trades, utc_date("traded_at"), col("commission")),
        "chain": (transactions, utc_date("source_created_at"), fee),
        "partner": (partner_entries, col("file_date"), col("amount")),
    }
    revenue_dfs = [
        df.select(
            lit(source).alias("source"),
            revenue_date.alias("revenue_date"),
            amount.cast(WIDE_REVENUE_TYPE).alias("revenue"),
        )
        for source, (df, revenue_date, amount) in sources.items()
    ]
    totals = aggregates.cumulative_by_day(
        union_all(revenue_dfs), "source", "revenue_date", "revenue"
    )
    return (warehouse or Warehouse(spark)).store("reports.cumulative_revenue", totals)


def revenue_view(
    spark: SparkSession, data_dir: str, name: str = REVENUE_VIEW
) -> DataFrame:
    """Register a temp view of revenue by month and sector, with monthly subtotals and a grand total."""
    trades = read_distinct_trades(
        spark, data_dir, "account_id", "symbol", "commission", "traded_at"
    )
    dated_df = trades.dropna(subset="traded_at")
    account_totals = (
        with_sector(dated_df, read_input(spark, data_dir, "instruments"))
        .groupBy(
            truncate_to_month("traded_at").alias("month_start"), "sector", "account_id"
        )
        .agg(count("*").alias("trades"), F.sum("commission").alias("revenue"))
    )
    agg_exprs = [
        sum_or_zero("trades").alias("trades"),
        count_distinct("account_id").alias("accounts"),
        sum_or_zero("revenue").cast(REVENUE_TYPE).alias("revenue"),
    ]
    level = when(grouping("month_start") == 1, "all").when(
        grouping("sector") == 1, "month"
    )
    group_keys = "month_start", "sector"
    rollup_df = account_totals.rollup(*group_keys).agg(
        level.otherwise("sector").alias("level"), *agg_exprs
    )
    # A rollup over empty input has no grand total row, so supply one for that case.
    zero_total_df = account_totals.limit(0).agg(lit("all").alias("level"), *agg_exprs)
    report = union_all([rollup_df, zero_total_df.filter(~dated_df.exists())])
    report.select(
        "level", *group_keys, "trades", "accounts", "revenue"
    ).createOrReplaceTempView(name)
    return spark.table(name)


def period_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and amounts of loaded transactions by hour, day, week and month."""
    dated_df = read_input(spark, data_dir, "tx_target").dropna(
        subset="source_created_at"
    )
    hourly_totals = dated_df.groupBy(
        truncate_to_hour("source_created_at").alias("hour")
    ).agg(
        count("*").alias("transactions"),
        count_if("is_valid").alias("valid_transactions"),
        F.sum("ethereum_amount").alias("total_amount"),
        F.max("ethereum_amount").alias("max_amount"),
    )
    # Every metric except the distinct sender count can be rolled up from the hourly grain.
    senders = dated_df.select(
        aggregates.explode_periods("source_created_at"), "sender_address"
    ).distinct()
    return (
        union_all(
            [hourly_totals.select(aggregates.explode_periods("hour"), "*"), senders]
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("valid_transactions").alias("valid_transactions"),
            count("sender_address").alias("senders"),
            sum_or_zero("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def moving_revenue(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return daily, trailing 7-day and month-to-date revenue for each listed symbol and date."""
    # A 31-day lookback covers both the 7-day and month-to-date windows of the first date.
    start = start_of_day(first - timedelta(days=31))
    end = start_of_day(last + timedelta(days=1))
    daily_revenue = (
        read_distinct_trades(spark, data_dir, "symbol", "traded_at", "commission")
        .filter(col("traded_at").between(start, end))
        .groupBy("symbol", utc_date("traded_at").alias("revenue_date"))
        .agg(F.sum("commission").alias("revenue"))
    )
    symbols = read_input(spark, data_dir, "instruments").select("symbol")
    totals = aggregates.moving_sums(
        daily_revenue, symbols, "revenue_date", "revenue", first, last, days=7
    )
    return totals.withColumnRenamed("trailing", "revenue_7d")


def amount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by amount bucket and the sender's current tier."""
    bucket = aggregates.size_bucket(
        col("ethereum_amount"), SIZE_BUCKET_LIMITS, top="huge"
    )
    # Pre-aggregate to one row per sender and bucket so high-volume senders do not skew the join.
    sender_totals = (
        read_input(spark, data_dir, "tx_target")
        .groupBy(col("sender_address").alias("wallet_address"), bucket.alias("bucket"))
        .agg(
            count("*").alias("transactions"),
            F.sum("ethereum_amount").alias("total_amount"),
        )
    )
    current_accounts = read_input(spark, data_dir, "account_dim").filter("is_current")
    tiers = last_per_key(
        current_accounts.select("wallet_address", "valid_from", "account_key", "tier"),
        ["wallet_address"],
        ["valid_from", "account_key"],
    )
    tier_total = F.sum("transactions").over(Window.partitionBy("tier"))
    return (
        sender_totals.join(tiers, "wallet_address", "left")
        .fillna({"tier": UNKNOWN})
        .groupBy("tier", "bucket")
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
        .withColumn("share_of_tier", col("transactions") / tier_total)
    )


def revenue_period_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month revenue change for each account."""
    trades = (
        read_distinct_trades(spark, data_dir, "account_id", "traded_at", "commission")
        .dropna(subset=["account_id", "traded_at"])
        .withColumnRenamed("commission", "revenue")
    )
    return aggregates.month_over_month(trades, "account_id", "traded_at", "revenue")


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize differences between the loaded transactions and the current source by contract address."""
    columns = "tax_hash", "contract_address", "ethereum_amount"
    target = read_input(spark, data_dir, "tx_target").select(*columns)
    source = read_latest_source_rows(
        spark, data_dir, "contract_addr_x", "eth_amt_001"
    ).toDF(*columns)
    return group_changes(target, source, *columns)


def sender_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its sender's running count and amount."""
    required_columns = ["tx_key", "sender_address", "source_created_at"]
    transactions = read_input(spark, data_dir, "tx_target").select(
        *required_columns, "ethereum_amount"
    )
    valid_df = transactions.dropna(subset=required_columns)
    order_columns = ["source_created_at", "tx_key"]
    totals = aggregates.running_totals(
        valid_df, "sender_address", order_columns, "ethereum_amount"
    )
    return totals.drop("ethereum_amount")


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_borders: Sequence[datetime] = (utc(2025, 10, 1), utc(2025, 12, 1)),
) -> DataFrame:
    """Refresh the sender summary incrementally and return the changes made by each batch."""
    warehouse = warehouse or Warehouse(spark)
    messages = read_input(spark, data_dir, "tx_feed").dropna(
        subset=["tx_hash", "changed_at"]
    )
    batch_ranges = zip([None, *batch_borders], [*batch_borders, None])
    for batch_no, (start, end) in enumerate(batch_ranges, start=1):
        batch = (
            messages if start is None else messages.filter(col("received_at") >= start)
        )
        batch = batch if end is None else batch.filter(col("received_at") < end)
        SENDER_SUMMARY.refresh(warehouse, batch, batch_no)
    return warehouse.read(SENDER_SUMMARY.changes_table)
