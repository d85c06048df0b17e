"""Load planning and monitoring jobs based on the run ledger and the target settings."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadmark.jobs.inputs import AS_OF, FIRST_DAY, read_input
from loadmark.ledger import health, lineage, retention
from loadmark.operators.baselines import detect_rolling_outliers
from loadmark.operators.combine import union_all
from loadmark.plans import windows
from loadmark.sources.warehouse import Warehouse

PRUNED_LEDGERS = {
    retention.BY_COUNT: "audit.etl_runs_by_count",
    retention.BY_AGE: "audit.etl_runs_by_age",
}


def plan_load_windows(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each target's next load window and whether it can be loaded."""
    return windows.next_windows(
        _read_targets(spark, data_dir), _read_runs(spark, data_dir), now
    )


def plan_backfill_windows(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DAY,
    end: date = AS_OF.date(),
) -> DataFrame:
    """Return each target's backfill windows with the number of successful runs overlapping each."""
    return windows.backfill_coverage(
        _read_targets(spark, data_dir), _read_runs(spark, data_dir), start, end
    )


def ledger_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    number: int = 5,
    now: datetime = AS_OF,
) -> DataFrame:
    """Write the ledger pruned by count and by age, and return each mode's retained runs with reasons.

    The number of runs removed by each mode is written to ``audit.retention_report``.
    """
    warehouse = warehouse or Warehouse(spark)
    runs = _read_runs(spark, data_dir)
    retained_dfs, count_dfs = [], []
    for mode, table in PRUNED_LEDGERS.items():
        pruned_df = warehouse.store(
            table, retention.select_retained_runs(runs, mode, number, now)
        )
        retained_dfs.append(pruned_df.withColumn("mode", lit(mode)))
        count_dfs.append(
            pruned_df.agg(lit(mode).alias("mode"), count("*").alias("kept_runs"))
        )
    removed_count = runs.agg(count("*")).scalar() - col("kept_runs")
    warehouse.store(
        "audit.retention_report",
        union_all(count_dfs).withColumn("removed_runs", removed_count),
    )
    return union_all(retained_dfs).select(
        "mode", "etl_runs_key", "target_table", "status", "modified_at", "kept_for"
    )


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, volume, duration and current failures per target."""
    return health.summarize_run_health(_read_runs(spark, data_dir))


def stale_targets(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Classify each target as fresh, stale or never loaded, based on its schedule."""
    return health.check_freshness(
        _read_targets(spark, data_dir), _read_runs(spark, data_dir), now
    )


def run_sla_breaches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return runs that exceeded the SLA or the timeout, or were abandoned."""
    return health.find_sla_breaches(_read_runs(spark, data_dir), now)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that started while another run for the same target was in progress."""
    return health.find_overlapping_runs(_read_runs(spark, data_dir))


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records loaded, throughput and cumulative record count per database and week."""
    return health.compute_weekly_throughput(_read_runs(spark, data_dir))


def row_count_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs whose row count is outside the target's thresholds."""
    return health.find_row_count_violations(
        _read_runs(spark, data_dir), _read_targets(spark, data_dir)
    )


def load_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges skipped by each target's successful loads."""
    return health.find_coverage_gaps(_read_runs(spark, data_dir))


def stalled_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more successful runs that did not advance the target's watermark."""
    return health.find_stalled_watermarks(_read_runs(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily volumes that are three standard deviations from the target's prior 7-day baseline."""
    volumes = health.compute_daily_volumes(_read_runs(spark, data_dir))
    return detect_rolling_outliers(
        volumes, "target_table", "run_date", "volume", days=7, deviations=3
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive upstream tables of each target."""
    return lineage.build_lineage(_read_runs(spark, data_dir))


def upstream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's stalest upstream table and the resulting effective watermark."""
    return lineage.compute_effective_watermarks(_read_runs(spark, data_dir))


def plan_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's level in the dependency order and any unsuccessful upstream run blocking it."""
    return lineage.compute_run_order(_read_runs(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "etl_runs")


def _read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_targets")
