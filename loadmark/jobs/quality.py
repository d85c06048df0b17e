"""Data quality rules and checks for the input tables and the target."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadmark.errors import QualityError
from loadmark.functions import convert
from loadmark.functions.dates import start_of_day
from loadmark.jobs.inputs import (
    AS_OF,
    FIRST_DAY,
    LAST_DAY,
    read_distinct_trades,
    read_input,
)
from loadmark.ledger.health import RUN_SLA
from loadmark.operators import checks, dedupe, profiles
from loadmark.operators.checks import (
    ForeignKey,
    HasColumns,
    InRange,
    Matches,
    NoDuplicates,
    NotBefore,
    NotNull,
    OneOf,
    RowCount,
    UniqueConstraint,
)
from loadmark.operators.combine import union_all
from loadmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRADE_CHECKS = (
    HasColumns(
        "schema",
        "trade_id bigint, account_id bigint, symbol string, commission decimal(12,2), "
        "traded_at timestamp, received_at timestamp",
    ),
    NotNull("nulls", ["account_id", "symbol", "commission", "traded_at"]),
    NoDuplicates("duplicates", ["trade_id"]),
    ForeignKey("account_exists", "account_id", "account_dim", "account_id"),
    ForeignKey("symbol_exists", "symbol", "instruments", "symbol"),
    InRange("date_range", "traded_at", at_least=start_of_day(FIRST_DAY), below=AS_OF),
    RowCount("row_count", at_least=100, at_most=1_000_000_000),
)
TRANSACTION_RULES = (
    Matches("hash_pattern", "tx_hash", "0x[0-9a-f]{64}"),
    Matches("sender_pattern", "sender_address", "0x[0-9a-f]{40}"),
    InRange("amount_range", "eth_amt_001", at_least=0),
    InRange("gas_range", "gas_limit", at_least=21_000, at_most=30_000_000),
    OneOf("origin_list", "required_field", ["node", "relay", "archive", "manual"]),
    NotBefore("stamp_order", "source_updated_at", "source_created_at"),
)
TARGET_CONSTRAINTS = (
    UniqueConstraint("primary_key_id", ["id"], primary=True),
    UniqueConstraint("unique_test_key", ["unique_key_test"]),
    UniqueConstraint(
        "unique_block_position", ["raw_number_value", "transaction_index"]
    ),
    NotNull("not_null_required", ["required_field"]),
    InRange("check_amount", "ethereum_amount", at_least=0),
    NotBefore("check_confirmed", "confirmed_at", "source_created_at"),
    ForeignKey("foreign_key_run", "etl_runs_key", "etl_runs", "etl_runs_key"),
)
# (child table, foreign key) pairs.
FOREIGN_KEYS = (
    (
        "share_trades",
        ForeignKey("trade_account", "account_id", "account_dim", "account_id"),
    ),
    ("share_trades", ForeignKey("trade_symbol", "symbol", "instruments", "symbol")),
    (
        "tx_target",
        ForeignKey("tx_wallet", "sender_address", "account_dim", "wallet_address"),
    ),
    ("tx_target", ForeignKey("tx_run", "etl_runs_key", "etl_runs", "etl_runs_key")),
    (
        "etl_runs",
        ForeignKey("run_target", "target_table", "load_targets", "target_table"),
    ),
)
REQUIRED_COLUMNS = {
    "tx_source": (
        "tx_hash",
        "source_created_at",
        "source_updated_at",
        "required_field",
    ),
    "share_trades": ("trade_id", "account_id", "traded_at"),
}
CANDIDATE_KEYS = {
    "id": ("id",),
    "tx_hash": ("tx_hash",),
    "unique_key_test": ("unique_key_test",),
    "sender_nonce": ("sender_address", "metadata.nonce"),
    "block_position": ("blck_nbr_raw_val", "transaction_index"),
}
SOURCE_CONVERSIONS = {
    "blck_nbr_raw_val": convert.to_integer,
    "transaction_index": partial(convert.to_integer, integer_type="int"),
    "raw_id_str": convert.to_integer,
    "raw_value_float": convert.to_float,
    "event_date": convert.to_date,
}


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all checks on the trades and store the results.

    The trades must not be loaded if any check fails. The failure is logged, or raised if ``strict``.
    """
    parent_tables = {
        name: read_input(spark, data_dir, name)
        for name in ("account_dim", "instruments")
    }
    results = checks.run_checks(
        read_input(spark, data_dir, "share_trades"), TRADE_CHECKS, parent_tables
    )
    stored_results = (warehouse or Warehouse(spark)).store(
        "quality.trade_checks", results
    )
    try:
        checks.require_passed(stored_results, "share_trades")
    except QualityError as exc:
        if strict:
            raise
        log.warning("the load is blocked: %s", exc)
    return stored_results


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values with no matching parent row, across all declared foreign keys."""
    table_names = {name for child, fk in FOREIGN_KEYS for name in (child, fk.parent)}
    tables = {name: read_input(spark, data_dir, name) for name in table_names}
    return union_all(
        [checks.find_orphans(tables[child], fk, tables) for child, fk in FOREIGN_KEYS]
    )


def null_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Profile missing values per input column; if ``strict``, raise when a required column has any."""
    reports = []
    for table_name, required_columns in REQUIRED_COLUMNS.items():
        df = read_input(spark, data_dir, table_name)
        if strict:
            checks.require_filled(df, required_columns)
        profile = profiles.null_profile(df, required_columns)
        reports.append(profile.select(lit(table_name).alias("table_name"), "*"))
    return union_all(reports)


def duplicate_key_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the uniqueness of each candidate key in the source; if ``strict``, raise on duplicates."""
    source = read_input(spark, data_dir, "tx_source")
    if strict:
        for columns in CANDIDATE_KEYS.values():
            checks.require_unique(source, columns)
    return dedupe.key_uniqueness(source, CANDIDATE_KEYS)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows with a duplicate hash, classified as copies, conflicts or reimports."""
    compare_columns = ["eth_amt_001", "source_updated_at"]
    source = read_input(spark, data_dir, "tx_source").select(
        "id", "tx_hash", *compare_columns
    )
    return dedupe.find_duplicate_rows(source, ["tx_hash"], "id", compare_columns)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the source on ``unique_key_test``, keeping the row with the lowest id."""
    output_columns = "tx_hash", "eth_amt_001", "sender_address", "required_field"
    source = read_input(spark, data_dir, "tx_source").select(
        "unique_key_test",
        "id",
        *output_columns,
        "source_created_at",
        "source_updated_at",
    )
    deduped_df = dedupe.first_per_key(
        source, ["unique_key_test"], ["id"], count_as="dropped_rows"
    )
    return deduped_df.withColumn("dropped_rows", col("dropped_rows") - 1)


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, pattern and allowed-value rules violated by each raw source row."""
    source = read_input(spark, data_dir, "tx_source")
    violations = checks.find_rule_violations(
        source, TRANSACTION_RULES, ["id", "tx_hash"]
    )
    return violations.select("id", "rule_name", "tx_hash").distinct()


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable source values that would fail a strict load, and where each occurs."""
    source = read_input(spark, data_dir, "tx_source")
    return profiles.find_unparseable_values(source, SOURCE_CONVERSIONS, "id")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the target against the planned constraints, reporting the first violating row of each."""
    target = read_input(spark, data_dir, "tx_target")
    parent_tables = {"etl_runs": read_input(spark, data_dir, "etl_runs")}
    return checks.run_checks(
        target, TARGET_CONSTRAINTS, parent_tables, witness="tx_key"
    ).select(
        col("check_name").alias("constraint_name"),
        "violations",
        col("witness").alias("first_tx_key"),
        col("passed").alias("can_add"),
    )


def source_date_range_check(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Store daily source row counts, flagging missing, future and too-old dates; warn if stale."""
    source = read_input(spark, data_dir, "tx_source")
    coverage = profiles.day_coverage(
        source, "source_created_at", "source_updated_at", first, last
    )
    stored_coverage = (warehouse or Warehouse(spark)).store(
        "quality.source_days", coverage
    )
    if profiles.is_up_to_date(stored_coverage, last):
        log.info("the source is up to date: it has rows of %s", last)
    else:
        log.warning("the source is not up to date: it has no rows of %s", last)
    return stored_coverage


def missing_delivery_days(
    spark: SparkSession, data_dir: str, today: date = LAST_DAY
) -> DataFrame:
    """Return each partner's date ranges with no delivered file, up to and including yesterday."""
    lines = read_input(spark, data_dir, "revenue_files")
    return profiles.find_missing_date_ranges(
        lines, "partner", "file_date", today - timedelta(days=1)
    )


def arrival_delay_sla(
    spark: SparkSession, data_dir: str, allowed: timedelta = RUN_SLA
) -> DataFrame:
    """Return trade arrival latency and the number of SLA breaches per trading day."""
    trades = read_distinct_trades(spark, data_dir, "traded_at", "received_at")
    delays = profiles.arrival_delays(trades, "traded_at", "received_at", allowed)
    count_renames = {name: f"{name}_trades" for name in ("early", "late", "next_day")}
    return delays.withColumnsRenamed(
        {"day": "trade_date", "records": "trades", **count_renames}
    )
