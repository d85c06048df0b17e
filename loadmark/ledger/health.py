"""Pipeline health reports, built from one row per run and one configuration row per target."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    least,
    lit,
    max_by,
    struct,
    trunc,
    try_element_at,
    when,
)

from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import (
    MICROS_PER_SECOND,
    clock_duration,
    micros_between,
    seconds_between,
    utc_date,
)
from loadmark.ledger.store import (
    ERROR,
    IN_PROGRESS,
    is_successful,
    get_last_successful_runs,
)
from loadmark.operators.intervals import rows_per_window, find_gaps
from loadmark.operators.ordered import (
    KeyOrder,
    next_value,
    max_before,
    forward_fill,
    min_before,
    previous_value,
)
from loadmark.operators.skew import lookup_join

RUN_SLA = timedelta(minutes=20)
TIMEOUT = timedelta(hours=1)

# Expected interval between runs for each schedule.
SCHEDULE_PERIODS = {
    "hourly": timedelta(hours=1),
    "daily": timedelta(days=1),
    "weekly": timedelta(days=7),
    "monthly": timedelta(days=30),
}

_TARGET, _KEY = "target_table", "etl_runs_key"
_START = "script_execution_start_time"
_END = "script_execution_end_time"


def summarize_run_health(runs: DataFrame) -> DataFrame:
    """Summarize each target's run statuses, volume, durations and errors since its last success."""
    is_error = col("status") == ERROR
    duration_micros = micros_between(_START, _END)
    valid_duration = when(is_successful() & (duration_micros >= 0), duration_micros)
    totals = runs.groupBy(_TARGET).agg(
        count("*").alias("runs"),
        count_if(is_successful()).alias("complete_runs"),
        count_if(is_error).alias("error_runs"),
        count_if(col("status") == IN_PROGRESS).alias("open_runs"),
        sum_or_zero(when(is_successful(), col("num_of_records"))).alias(
            "records_loaded"
        ),
        (avg(valid_duration) / MICROS_PER_SECOND).alias("mean_seconds"),
        clock_duration(F.max(valid_duration)).alias("longest"),
        max_by("status", _KEY).alias("last_status"),
    )
    last_successes = (
        runs.filter(is_successful())
        .groupBy(_TARGET)
        .agg(F.max(_KEY).alias("last_success"))
    )
    errors_since_success = (
        lookup_join(
            runs.filter(is_error).select(_TARGET, _KEY), last_successes, [_TARGET]
        )
        .filter(col("last_success").isNull() | (col(_KEY) > col("last_success")))
        .groupBy(_TARGET)
        .count()
    )
    return totals.join(errors_since_success, _TARGET, "left").select(
        *totals.columns[:-1],
        coalesce("count", lit(0)).alias("errors_since_success"),
        "last_status",
    )


def check_freshness(
    targets: DataFrame, runs: DataFrame, now: datetime, max_lag_periods: int = 2
) -> DataFrame:
    """Report whether each watermark is within ``max_lag_periods`` schedule periods of ``now``."""
    renames = {"data_max_date": "mark", _END: "last_success"}
    watermarks = get_last_successful_runs(runs, *renames).withColumnsRenamed(renames)
    max_lag_entries = [
        lit(item)
        for schedule, period in SCHEDULE_PERIODS.items()
        for item in (schedule, max_lag_periods * period.total_seconds())
    ]
    max_lag = try_element_at(create_map(*max_lag_entries), "script_frequency")
    lag = seconds_between("mark", lit(now))
    state = (
        when(col("mark").isNull(), "never_loaded")
        .when(max_lag.isNull(), "no_schedule")
        .when(lag > max_lag, "stale")
        .otherwise("fresh")
    )
    return targets.join(watermarks, _TARGET, "left").select(
        _TARGET, "mark", "last_success", lag.alias("lag_seconds"), state.alias("state")
    )


def find_sla_breaches(
    runs: DataFrame,
    now: datetime,
    sla: timedelta = RUN_SLA,
    timeout: timedelta = TIMEOUT,
) -> DataFrame:
    """Return finished and unfinished runs whose elapsed time exceeds the SLA.

    ``recovered_by`` is the key of the target's next successful run.
    """
    elapsed = col("elapsed_seconds")
    exceeds_sla = elapsed > sla.total_seconds()
    breach_type = (
        when(elapsed <= timeout.total_seconds(), "over_sla")
        .when(col(_END).isNull(), "abandoned")
        .otherwise("over_timeout")
    )
    candidates = (
        runs.withColumn(
            "elapsed_seconds", seconds_between(_START, coalesce(_END, lit(now)))
        )
        .filter(exceeds_sla | is_successful())
        .select(_KEY, _TARGET, "status", elapsed, breach_type.alias("finding"))
        .withColumn("newest_first", bitwise_not(_KEY))
    )
    desc_order = KeyOrder(candidates, [_TARGET], ["newest_first"])
    next_success = min_before(when(is_successful(), col(_KEY)))
    return (
        desc_order.extend(candidates, recovered_by=next_success)
        .filter(exceeds_sla)
        .drop("newest_first")
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that started before an earlier run of the same target had finished.

    ``running_key`` identifies the earlier run that finished last, ``early_seconds`` after this run
    started. Earlier runs with no end time are ignored.
    """
    intervals = runs.select(_KEY, _TARGET, _START, _END)
    max_prior_end = max_before(struct(col(_END).alias("end"), col(_KEY).alias("key")))
    return (
        KeyOrder(intervals, [_TARGET], [_START, _KEY])
        .extend(intervals, running=max_prior_end)
        .filter(col("running.end") > col(_START))
        .select(
            _KEY,
            _TARGET,
            col(_START).alias("started_at"),
            col("running.key").alias("running_key"),
            seconds_between(_START, "running.end").alias("early_seconds"),
        )
    )


def compute_weekly_throughput(runs: DataFrame) -> DataFrame:
    """Compute the volume and throughput of successful runs per database and UTC week.

    ``records_per_second`` only includes runs with a record count and a positive duration.
    """
    duration_micros = micros_between(_START, _END)
    record_count = col("num_of_records")
    has_metrics = (duration_micros > 0) & record_count.isNotNull()
    total_seconds = (
        F.sum(when(has_metrics, duration_micros).cast("decimal(20,0)")).cast("double")
        / MICROS_PER_SECOND
    )
    cumulative_window = Window.partitionBy("target_database").orderBy("week_start")
    return (
        runs.filter(is_successful())
        .groupBy("target_database", trunc(utc_date(_START), "week").alias("week_start"))
        .agg(
            count("*").alias("runs"),
            sum_or_zero(record_count).alias("records"),
            (F.sum(when(has_metrics, record_count)) / total_seconds).alias(
                "records_per_second"
            ),
        )
        .withColumn("records_to_date", F.sum("records").over(cumulative_window))
    )


def find_row_count_violations(runs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return successful runs whose row count is null or outside the target's configured limits."""
    record_count = col("num_of_records")
    limit = col("limit_rows")
    below_min = record_count < col("min_rows")
    above_max = record_count > col("max_rows")
    violation_type = (
        when(record_count.isNull(), "no_count")
        .when(below_min, "too_few")
        .when(above_max, "too_many")
    )
    violated_limit = when(below_min, col("min_rows")).when(above_max, col("max_rows"))
    successful_runs = runs.filter(is_successful()).select(_KEY, _TARGET, record_count)
    return (
        lookup_join(
            successful_runs,
            targets.select(_TARGET, "min_rows", "max_rows"),
            [_TARGET],
            "inner",
        )
        .select(
            _KEY,
            _TARGET,
            record_count,
            violation_type.alias("finding"),
            violated_limit.alias("limit_rows"),
        )
        .dropna(subset="finding")
        .withColumn("off_by", F.abs(record_count - limit))
    )


def find_coverage_gaps(runs: DataFrame) -> DataFrame:
    """Return the gaps between the load windows of each target's successful runs.

    Each window is capped at its run's start time, because later rows did not exist yet.
    """
    intervals = (
        runs.filter(is_successful())
        .withColumn("covered_until", least("end_load_date", _START))
        .filter(col("start_load_date") <= col("covered_until"))
    )
    return find_gaps(intervals, _TARGET, "start_load_date", "covered_until")


def find_stalled_watermarks(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Return streaks of successful runs that did not advance their target's watermark."""
    watermark = col("data_max_date")
    run_key = col(_KEY)
    has_watermark = is_successful() & watermark.isNotNull()
    watermarks = runs.filter(has_watermark).select(
        _TARGET, run_key, watermark, "num_of_records"
    )
    order = KeyOrder(watermarks, [_TARGET], [_KEY])
    with_lag_lead = order.extend(
        watermarks, mark_before=previous_value(watermark), next_key=next_value(run_key)
    )
    is_stalled = coalesce(watermark <= col("mark_before"), lit(False))
    # Gaps and islands: identify each streak by the last non-stalled run before it.
    streaks = order.extend(
        with_lag_lead, last_progress=forward_fill(when(~is_stalled, run_key))
    )
    return (
        streaks.filter(is_stalled)
        .groupBy(_TARGET, "last_progress")
        .agg(
            F.min(run_key).alias("first_run_key"),
            F.max(run_key).alias("last_run_key"),
            count("*").alias("idle_runs"),
            sum_or_zero("num_of_records").alias("records"),
            max_by(watermark, run_key).alias("stuck_at"),
            bool_or(col("next_key").isNull()).alias("is_ongoing"),
        )
        .filter(col("idle_runs") >= min_runs)
        .drop("last_progress")
    )


def compute_daily_volumes(runs: DataFrame) -> DataFrame:
    """Sum the records loaded by successful runs into ``volume``, per target and ``run_date``."""
    return (
        runs.filter(is_successful() & col("num_of_records").isNotNull())
        .groupBy(_TARGET, utc_date(_START).alias("run_date"))
        .agg(F.sum("num_of_records").alias("volume"))
    )


def recount_windows(
    runs: DataFrame, target: str, source: DataFrame, timestamp_cols: tuple[str, str]
) -> DataFrame:
    """Reconcile a target's successful runs with the current source counts in their load windows."""
    windows = runs.filter(is_successful() & (col(_TARGET) == target))
    start = col("start_load_date")
    end = col("end_load_date")
    source_counts = rows_per_window(
        source, timestamp_cols, windows, _KEY, "start_load_date", "end_load_date"
    )
    current_count = coalesce("rows", lit(0))

    def default_to_start_if_empty(clamped: Column) -> Column:
        return when(current_count > 0, clamped).otherwise(start)

    return windows.join(source_counts, _KEY, "left").select(
        _KEY,
        col("num_of_records").alias("rows_logged"),
        current_count.alias("rows_now"),
        (current_count - col("num_of_records")).alias("difference"),
        default_to_start_if_empty(greatest("first", start)).alias("min_now"),
        default_to_start_if_empty(least("last", end)).alias("max_now"),
    )
