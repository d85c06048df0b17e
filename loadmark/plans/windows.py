"""Compute the next load window, for a single run or for all targets at once."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from loadmark.errors import NoMarkError, SettingsError
from loadmark.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    midnight,
    add_days,
    start_of_day,
)
from loadmark.functions.integers import integer_divide
from loadmark.ledger.store import (
    FULL,
    INCREMENTAL,
    TargetState,
    is_successful,
    get_last_successful_runs,
)
from loadmark.operators.combine import union_all
from loadmark.operators.skew import lookup_join
from loadmark.plans.arguments import LoadRequest
from loadmark.sources.window import LoadWindow

MAX_DAYS_TO_LOAD = 36_500


@dataclass(frozen=True)
class WindowRules:
    """Rules for computing a job's load windows.

    Attributes:
        max_days_to_load: The window length in days.
        increment_sdt: Start incremental runs one day after the watermark, for daily snapshots.
        lookback_days: Days to reprocess before the watermark, to capture late-arriving rows.
        skip_quiet_windows: Advance the watermark to the end of a past window with no data newer
            than its start. Otherwise, a data gap longer than one window stalls the job.
        load_type: The default load type. A full run with no start date begins at the watermark,
            like an incremental run, but its window is not capped at the current time.
    """

    max_days_to_load: int = 30
    increment_sdt: bool = False
    lookback_days: int = 0
    skip_quiet_windows: bool = False
    load_type: str = INCREMENTAL

    def __post_init__(self) -> None:
        if self.load_type not in (INCREMENTAL, FULL):
            raise SettingsError(f"unknown load type {self.load_type!r}; known: I, F")

    def type_of(self, request: LoadRequest) -> str:
        """Return the requested load type (incremental or full), falling back to the default."""
        return request.load_type or self.load_type

    def next_window(
        self, request: LoadRequest, state: TargetState, now: datetime
    ) -> LoadWindow:
        """Compute a run's load window. Only incremental windows are capped at ``now``."""
        days = self.max_days_to_load if request.days is None else request.days
        if not 0 <= days <= MAX_DAYS_TO_LOAD:
            raise SettingsError(f"cannot load {days} days at once")
        is_full = self.type_of(request) == FULL
        start = start_of_day(request.start) if is_full and request.start else state.mark
        if start is None:
            raise NoMarkError(
                f"{state.target} has no mark yet: run it with sdt and config"
            )
        if not is_full and self.increment_sdt:
            start += timedelta(days=1)

        upper_bounds = [start + timedelta(days=days)]
        if request.end:
            upper_bounds.append(start_of_day(request.end))
        if is_full:
            return LoadWindow(start, min(upper_bounds))
        return LoadWindow(
            start - timedelta(days=self.lookback_days), min(now, *upper_bounds)
        )


def next_windows(targets_df: DataFrame, runs_df: DataFrame, now: datetime) -> DataFrame:
    """Compute the next window and ``state`` of each target in a settings table.

    This is the DataFrame counterpart of ``WindowRules.next_window``.
    """
    watermarks_df = get_last_successful_runs(runs_df, "data_max_date").toDF(
        "target_table", "key", "prev_max_date"
    )
    days = col("max_days_to_load")
    watermark = col("prev_max_date")
    is_full = col("load_type") == FULL
    is_valid = col("load_type").isin(FULL, INCREMENTAL) & days.between(
        0, MAX_DAYS_TO_LOAD
    )
    start = when(is_full, coalesce(midnight("forced_sdt"), watermark)).otherwise(
        add_days(watermark, col("increment_sdt").cast("int"))
    )
    sdt, edt = col("sdt"), col("edt")
    end = least(add_days(sdt, days), when(~is_full, lit(now)))
    state = (
        when(~is_valid, "bad_settings")
        .when(sdt.isNull(), "no_start")
        .when(edt < sdt, "not_due")
        .otherwise("ready")
    )
    return (
        targets_df.join(watermarks_df, "target_table", "left")
        .withColumn("sdt", when(is_valid, start))
        .withColumn("edt", when(sdt.isNotNull(), end))
        .select("target_table", "load_type", watermark, sdt, edt, state.alias("state"))
    )


def backfill_days(start: date, end: date, window_days: int) -> list[tuple[date, date]]:
    """Split a date range into windows of ``window_days``, truncating the last at ``end``."""
    if window_days < 1:
        raise SettingsError("a backfill needs windows of at least one day")
    total_days = (end - start).days
    bounds = [
        start + timedelta(days=day)
        for day in (*range(0, total_days, window_days), total_days)
    ]
    return list(zip(bounds, bounds[1:]))


def backfill_coverage(
    targets_df: DataFrame, runs_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute ``backfill_days`` for all targets and count the ``complete_runs`` overlapping each.

    A target's ``forced_sdt`` overrides ``start``. Each run contributes +1 at the first window it
    overlaps and -1 after the last. A running sum of these avoids a range join of runs to windows.
    """
    end_ts = lit(start_of_day(end))
    start_ts = col("begin")
    days = col("max_days_to_load")
    periods_df = targets_df.select(
        "target_table",
        days,
        midnight(coalesce("forced_sdt", lit(start))).alias("begin"),
    ).filter((days >= 1) & (start_ts < end_ts))
    # Cap the window length at the period length to avoid 64-bit overflow.
    total_days = integer_divide(micros_between(start_ts, end_ts), MICROS_PER_DAY)
    periods_df = periods_df.withColumn("max_days_to_load", least(days, total_days))

    def get_window_no(offset_micros: Column) -> Column:
        return (integer_divide(offset_micros, days * MICROS_PER_DAY) + 1).cast("int")

    window_no = col("window_no")
    num_windows = get_window_no(micros_between(start_ts, end_ts) - 1)
    windows_df = periods_df.withColumn(
        "window_no", explode(sequence(lit(1), num_windows))
    ).select(
        "target_table",
        window_no,
        add_days(start_ts, (window_no - 1) * days).alias("sdt"),
        least(add_days(start_ts, window_no * days), end_ts).alias("edt"),
    )

    start_offset = micros_between(start_ts, greatest("start_load_date", start_ts))
    end_offset = micros_between(start_ts, least("end_load_date", end_ts))
    boundary_deltas = array(
        struct(get_window_no(start_offset).alias("window_no"), lit(1).alias("step")),
        struct(
            (get_window_no(end_offset - 1) + 1).alias("window_no"),
            lit(-1).alias("step"),
        ),
    )
    completed_df = runs_df.filter(is_successful()).select(
        "target_table", "start_load_date", "end_load_date"
    )
    deltas_df = (
        lookup_join(completed_df, periods_df, ["target_table"], "inner")
        .filter(start_offset < end_offset)
        .select("target_table", inline(boundary_deltas))
    )
    # Partitions stay small because a target has at most one load window per calendar day.
    cumulative_window = Window.partitionBy("target_table").orderBy(window_no)
    return (
        union_all([windows_df, deltas_df])
        .groupBy("target_table", window_no)
        .agg(
            F.max("sdt").alias("sdt"),
            F.max("edt").alias("edt"),
            F.sum("step").alias("step"),
        )
        .withColumn(
            "complete_runs", coalesce(F.sum("step").over(cumulative_window), lit(0))
        )
        .dropna(subset="sdt")
        .drop("step")
    )
