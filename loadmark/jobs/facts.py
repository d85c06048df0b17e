"""The revenue fact table (grain: date, account and symbol) and its refresh pipeline."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct

from loadmark.functions.amounts import REVENUE_TYPE, sum_or_zero
from loadmark.functions.dates import (
    EPOCH,
    date_key,
    date_key_to_month,
    start_of_day,
    utc,
    utc_date,
)
from loadmark.jobs.dimensions import (
    ACCOUNT_DIM,
    ACCOUNT_HISTORY,
    ACCOUNTS,
    get_or_create_account_dimension,
    build_account_lookup,
    build_account_stages,
    scd2_late_changes,
    with_account_key,
)
from loadmark.jobs.inputs import AS_OF, LAST_DAY, read_distinct_trades, read_input
from loadmark.ledger.store import Ledger
from loadmark.operators.checks import (
    SumEquals,
    ForeignKey,
    any_null,
    require_passed,
    run_checks,
)
from loadmark.operators.scd import UNKNOWN_MEMBER
from loadmark.operators.skew import lookup_join
from loadmark.plans.refresh import (
    Stage,
    read_non_empty,
    overwrite_validated,
    run_stages,
)
from loadmark.session import materialize, create_small_df
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import Table, TableSpec
from loadmark.sources.warehouse import Warehouse

REVENUE_STAGING = TableSpec(
    "staging.revenue",
    """
    trade_date date, account_id bigint, symbol string, trades bigint, shares bigint,
    revenue decimal(22,2), last_traded_at timestamp
    """,
    key=("trade_date", "account_id", "symbol"),
)
REVENUE_FACT = TableSpec(
    "warehouse.revenue_fact",
    """
    date_key int, account_id bigint, symbol string, account_key bigint, trades bigint,
    shares bigint, revenue decimal(22,2)
    """,
    key=("date_key", "account_id", "symbol"),
    partition_by="date_key",
)
RELOADED_FACT = TableSpec(
    "warehouse.daily_revenue_fact",
    """
    date_key int, account_id bigint, symbol string, trades bigint, revenue decimal(22,2),
    load_no int
    """,
    key=("date_key", "account_id", "symbol"),
    partition_by="date_key",
)
REKEYED_ROWS = "warehouse.revenue_fact_rekeyed"

# A trade with a null in any of these columns cannot be aggregated to the fact grain.
GRAIN_SOURCE_COLUMNS = ("traded_at", "account_id", "symbol")
ACCOUNT_FOREIGN_KEY = ForeignKey(
    "orphaned keys", "account_key", "accounts", "account_key"
)


def get_valid_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated trades with no nulls in the grain columns."""
    projected = trades.select(
        "trade_id", *GRAIN_SOURCE_COLUMNS, "quantity", "commission"
    )
    return projected.filter(~any_null(GRAIN_SOURCE_COLUMNS)).distinct()


def aggregate_daily_revenue(valid_trades: DataFrame) -> DataFrame:
    """Aggregate valid trades to the fact grain, producing the staging table's columns."""
    return valid_trades.groupBy(
        utc_date("traded_at").alias("trade_date"), "account_id", "symbol"
    ).agg(
        F.count("*").alias("trades"),
        sum_or_zero("quantity").alias("shares"),
        sum_or_zero("commission").alias("revenue"),
        F.max("traded_at").alias("last_traded_at"),
    )


def stage_revenue(warehouse: Warehouse, trades: DataFrame) -> int:
    """Overwrite the staging table if totals reconcile with the source, and return its row count.

    Rejected trades are written to ``staging.trade_rejects``.
    """
    warehouse.store(
        "staging.trade_rejects",
        trades.filter(any_null(GRAIN_SOURCE_COLUMNS)).distinct(),
    )
    with WorkFolder(warehouse.spark, "trades") as work_folder:
        valid_trades = work_folder.keep(get_valid_trades(trades))
        count, revenue = valid_trades.agg(
            F.count("*"), sum_or_zero("commission")
        ).first()
        checks = [
            SumEquals("trade count", "trades", count),
            SumEquals("revenue", "revenue", revenue),
        ]
        return overwrite_validated(
            warehouse.create(REVENUE_STAGING),
            aggregate_daily_revenue(valid_trades),
            checks,
        )


def load_revenue(staging: Table, dimension: Table, fact: Table) -> int:
    """Load the fact table from staging, using the account version as of each group's last trade."""
    staged = read_non_empty(staging)
    account_lookup = build_account_lookup(read_non_empty(dimension))
    ensure_unknown_member(dimension)
    enriched = with_account_key(
        account_lookup.attach(staged, "last_traded_at", "symbol")
    )
    fact_df = enriched.withColumn("date_key", date_key("trade_date"))
    return overwrite_validated(
        fact, fact_df, [ACCOUNT_FOREIGN_KEY], {"accounts": dimension.read()}
    )


def rekey_revenue(warehouse: Warehouse, dimension: Table) -> int:
    """Update the fact's account keys from a rebuilt dimension and return the changed row count.

    Changed rows are recorded in ``REKEYED_ROWS``, and only their date partitions are rewritten.
    """
    fact = warehouse.table(REVENUE_FACT)
    grain = list(REVENUE_FACT.key)
    base_version = fact.version()
    staged = warehouse.read(REVENUE_STAGING).withColumn(
        "date_key", date_key("trade_date")
    )
    account_lookup = build_account_lookup(dimension.read())
    expected = account_lookup.attach(
        staged.select(*grain, "last_traded_at"), "last_traded_at", "symbol"
    )
    existing = fact.read(base_version).select(
        *grain, col("account_key").alias("old_account_key")
    )
    changed = existing.join(with_account_key(expected), grain).filter(
        "old_account_key != account_key"
    )
    new_key = col("account_key").alias("new_account_key")
    rekeyed = warehouse.store(
        REKEYED_ROWS, changed.select(*grain, "old_account_key", new_key)
    )

    draft_version = base_version
    if affected_partitions := base_version.layout.partitions_of(rekeyed):
        fact_df = fact.read(base_version, affected_partitions).join(
            rekeyed, grain, "left"
        )
        fact_df = fact_df.withColumn(
            "account_key", coalesce("new_account_key", "account_key")
        )
        draft_version = fact.draft(
            fact_df, base=base_version, dropping=affected_partitions
        )
    results = run_checks(
        fact.read(draft_version), [ACCOUNT_FOREIGN_KEY], {"accounts": dimension.read()}
    )
    require_passed(results, REVENUE_FACT.name)
    if affected_partitions:
        fact.publish(draft_version)
    return rekeyed.count()


def ensure_unknown_member(dimension: Table) -> None:
    """Insert the unknown member (null attributes) for facts with no matching account, if absent."""
    if dimension.read().filter(col("account_key") == UNKNOWN_MEMBER).isEmpty():
        member = {
            "account_key": UNKNOWN_MEMBER,
            "valid_from": EPOCH,
            "is_current": True,
        }
        schema = "account_key bigint, valid_from timestamp, is_current boolean"
        dimension.insert(create_small_df(dimension.spark, [member], schema))


def build_revenue_stages(warehouse: Warehouse, data_dir: str) -> list[Stage]:
    """Build the stages that load trades into staging and then into the fact table."""
    trades = read_input(warehouse.spark, data_dir, "share_trades")
    staging = warehouse.table(REVENUE_STAGING)
    fact = warehouse.create(REVENUE_FACT)
    load_staging = partial(stage_revenue, warehouse, trades)
    load_fact = partial(
        load_revenue,
        staging,
        get_or_create_account_dimension(warehouse, data_dir),
        fact,
    )
    return [
        Stage(REVENUE_STAGING.name, ("origin.share_trades",), load_staging),
        Stage(REVENUE_FACT.name, (REVENUE_STAGING.name, ACCOUNT_DIM.name), load_fact),
    ]


def reload_date_range(
    fact: Table, trades: DataFrame, first: date, last: date, load_no: int
) -> None:
    """Atomically overwrite the fact's date partitions from ``first`` to ``last``, inclusive."""
    traded_at = col("traded_at")
    in_range = (traded_at >= start_of_day(first)) & (
        traded_at < start_of_day(last + timedelta(days=1))
    )
    partitions = {
        f"{first + timedelta(days=n):%Y%m%d}" for n in range((last - first).days + 1)
    }
    fact.replace_partitions(
        _build_fact_batch(trades.filter(in_range), load_no), partitions
    )


def stage_revenue_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the revenue staging table if the new data passes validation."""
    warehouse = warehouse or Warehouse(spark)
    stage_revenue(warehouse, read_input(spark, data_dir, "share_trades"))
    return warehouse.read(REVENUE_STAGING)


def load_revenue_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Stage trades and load the date-partitioned fact table, enforcing referential integrity."""
    warehouse = warehouse or Warehouse(spark)
    run_stages(
        Ledger(warehouse, clock=lambda: now),
        build_revenue_stages(warehouse, data_dir),
        now,
    )
    return warehouse.read(REVENUE_FACT)


def reload_fact_dates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_load_until: datetime = utc(2025, 12, 1),
    first: date = date(2025, 11, 10),
    last: date = LAST_DAY,
) -> DataFrame:
    """Reload a date range of the fact table to pick up late-arriving trades.

    A new fact table is first seeded with the trades received before ``first_load_until``.
    """
    fact = (warehouse or Warehouse(spark)).create(RELOADED_FACT)
    trades = read_input(spark, data_dir, "share_trades")
    if fact.is_new():
        fact.replace(
            _build_fact_batch(trades.filter(col("received_at") < first_load_until), 1)
        )
    reload_date_range(fact, trades, first, last, load_no=2)
    return fact.read()


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Refresh both staging tables, the dimension and the fact; report revenue by month and tier."""
    warehouse = warehouse or Warehouse(spark)
    stages = [
        *build_account_stages(warehouse, data_dir),
        *build_revenue_stages(warehouse, data_dir),
    ]
    run_stages(Ledger(warehouse, clock=lambda: now), stages, now)

    month = date_key_to_month(col("date_key")).alias("month_start")
    totals_by_version = (
        warehouse.read(REVENUE_FACT)
        .groupBy(month, "account_key", "account_id")
        .agg(F.sum("trades").alias("trades"), F.sum("revenue").alias("revenue"))
    )
    # Many accounts can map to the unknown member; having account_id in the join key avoids skew.
    versions = warehouse.read(ACCOUNT_DIM).select(
        "account_key", "account_id", "tier", "country"
    )
    is_unknown = (col("account_key") == UNKNOWN_MEMBER).alias("is_unknown")
    return (
        totals_by_version.join(versions, ["account_key", "account_id"], "left")
        .groupBy("month_start", "tier", "country", is_unknown)
        .agg(
            count_distinct("account_id").alias("accounts"),
            F.sum("trades").alias("trades"),
            F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def dates_to_restate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the dates with trades whose tier or country is affected by late-arriving changes.

    These fact partitions need to be reloaded after the account history is rebuilt.
    """
    warehouse = warehouse or Warehouse(spark)
    histories = {
        "booked": get_or_create_account_dimension(warehouse, data_dir).read(),
        "rebuilt": scd2_late_changes(spark, data_dir, warehouse),
    }
    attributes = struct(*(f"version.{name}" for name in ACCOUNTS.tracked))
    trades = read_distinct_trades(
        spark, data_dir, "account_id", "traded_at", "commission"
    )
    for name, versions in histories.items():
        account_lookup = build_account_lookup(versions, *ACCOUNTS.tracked)
        enriched = account_lookup.attach(materialize(trades), "traded_at", "trade_id")
        trades = enriched.select(*trades.columns, attributes.alias(name))
    return (
        trades.filter(col("booked") != col("rebuilt"))
        .groupBy(utc_date("traded_at").alias("trade_date"))
        .agg(
            F.count("*").alias("trades"),
            count_distinct("account_id").alias("accounts"),
            sum_or_zero("commission").alias("revenue"),
        )
    )


def rekey_revenue_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Correct stale account keys in the fact table after late-arriving account changes.

    In a new warehouse, the fact table is loaded first. Each row is returned with its previous
    account key and the dimension version it now references.
    """
    warehouse = warehouse or Warehouse(spark)
    if warehouse.create(REVENUE_FACT).is_new():
        load_revenue_fact(spark, data_dir, warehouse, now)
    history = warehouse.table(ACCOUNT_HISTORY)

    def rebuild_history() -> int:
        version_count = scd2_late_changes(spark, data_dir, warehouse).count()
        ensure_unknown_member(history)
        return version_count

    rekey_fact = partial(rekey_revenue, warehouse, history)
    stages = [
        Stage(
            ACCOUNT_HISTORY.name,
            (ACCOUNT_DIM.name, "origin.account_changes"),
            rebuild_history,
        ),
        Stage(
            REVENUE_FACT.name, (REVENUE_STAGING.name, ACCOUNT_HISTORY.name), rekey_fact
        ),
    ]
    run_stages(Ledger(warehouse, clock=lambda: now), stages, now)

    grain = list(REVENUE_FACT.key)
    version_columns = ("valid_from", *ACCOUNTS.tracked)
    versions = history.read().filter(col("account_key") != UNKNOWN_MEMBER)
    fact_df = warehouse.read(REVENUE_FACT)
    enriched = lookup_join(
        fact_df, versions.select("account_key", *version_columns), ["account_key"]
    )
    return enriched.join(warehouse.read(REKEYED_ROWS), grain, "left").select(
        *grain,
        coalesce("old_account_key", "account_key").alias("old_account_key"),
        "account_key",
        col("old_account_key").isNotNull().alias("is_rekeyed"),
        *version_columns,
        "trades",
        "shares",
        "revenue",
    )


def _build_fact_batch(trades: DataFrame, load_no: int) -> DataFrame:
    return aggregate_daily_revenue(get_valid_trades(trades)).withColumns(
        {"date_key": date_key("trade_date"), "load_no": lit(load_no)}
    )
