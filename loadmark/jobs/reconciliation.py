"""Source-to-target reconciliation jobs for transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, when

from loadmark.functions.dates import utc_date
from loadmark.jobs.inputs import read_latest_source_rows, read_input
from loadmark.jobs.projects import (
    CHANGE_TIMESTAMP_COLUMNS,
    TRANSACTION_TRANSFORM,
    TRANSACTIONS,
)
from loadmark.ledger.health import recount_windows
from loadmark.ledger.store import get_target_watermark
from loadmark.operators import reconcile
from loadmark.sources.warehouse import Warehouse

# Source columns loaded without cleaning, so their source and target values must match.
PASSTHROUGH_COLUMNS = (
    "eth_amt_001",
    "f_is_vld_bool",
    "contract_addr_x",
    "gas_limit",
    "confirmed_at",
    "required_field",
    "source_created_at",
)


def record_discrepancies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile source and target row counts and amounts by creation date, and store the report."""
    created_date = utc_date("source_created_at")
    compare_columns = ("tax_hash", "ethereum_amount")
    source, target = (
        df.select(created_date.alias("created_date"), *compare_columns)
        for df in _read_source_and_target(spark, data_dir)
    )
    report = reconcile.count_differences(
        source, target, "created_date", *compare_columns
    )
    return (warehouse or Warehouse(spark)).store("quality.record_discrepancies", report)


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes found on only one side; source hashes at or before the watermark count as missed."""
    columns = col("tax_hash").alias("tx_hash"), least(*CHANGE_TIMESTAMP_COLUMNS).alias(
        "first_stamp"
    )
    source, target = (
        df.select(*columns) for df in _read_source_and_target(spark, data_dir)
    )
    watermark = get_target_watermark(
        read_input(spark, data_dir, "etl_runs"), TRANSACTIONS.name
    )
    finding = (
        when(~col("in_source"), "only_in_target")
        .when(col("first_stamp").isNull(), "undated")
        .when(col("first_stamp") <= watermark, "missed")
        .otherwise("not_due")
    )
    unmatched_keys = reconcile.find_unmatched_keys(
        source, target, "tx_hash", "first_stamp"
    )
    return unmatched_keys.select(
        "tx_hash", finding.alias("finding"), "row_count", "first_stamp"
    )


def row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence count differs between source and target."""
    compare_columns = (
        "id",
        "tax_hash",
        "ethereum_amount",
        "is_valid",
        "confirmed_at",
        "source_updated_at",
    )
    return reconcile.surplus_rows(
        *(
            df.select(*compare_columns)
            for df in _read_source_and_target(spark, data_dir)
        )
    )


def column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source-to-target mismatches per column, and those the change timestamp does not reflect."""
    source = read_latest_source_rows(
        spark, data_dir, "source_updated_at", *PASSTHROUGH_COLUMNS
    )
    report = reconcile.differing_columns(
        source.withColumnsRenamed(TRANSACTION_TRANSFORM.rename),
        read_input(spark, data_dir, "tx_target"),
        "tax_hash",
        "source_updated_at",
        [TRANSACTION_TRANSFORM.new_name(column) for column in PASSTHROUGH_COLUMNS],
    )
    return report.withColumnRenamed("example", "example_hash")


def recount_loaded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each past load window in the current source to detect late-arriving and missing rows."""
    runs, source = (
        read_input(spark, data_dir, name) for name in ("etl_runs", "tx_source")
    )
    return recount_windows(runs, TRANSACTIONS.name, source, CHANGE_TIMESTAMP_COLUMNS)


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw source and the target, both using the target's column names."""
    source = read_input(spark, data_dir, "tx_source")
    return (
        source.withColumnsRenamed(TRANSACTION_TRANSFORM.rename),
        read_input(spark, data_dir, "tx_target"),
    )
