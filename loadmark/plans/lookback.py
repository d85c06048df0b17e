"""Estimate from arrival history how far before its watermark a nightly load must start."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    when,
)

from loadmark.errors import SettingsError
from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import midnight, utc_date
from loadmark.plans.windows import WindowRules
from loadmark.sources.warehouse import Warehouse

LOOKBACKS = "settings.lookbacks"


def arrivals_by_day(df: DataFrame, ts_col: str, arrival_col: str) -> DataFrame:
    """Count rows by change date and arrival date. The date range bounds the output size."""
    date_cols = utc_date(ts_col).alias("stamped_on"), utc_date(arrival_col).alias(
        "arrived_on"
    )
    at_midnight = (col(ts_col) == midnight(utc_date(ts_col))).alias("at_midnight")
    return (
        df.dropna(subset=ts_col)
        .groupBy(*date_cols, at_midnight)
        .agg(count("*").alias("rows"))
    )


def learn_lookbacks(
    arrivals_df: DataFrame,
    goals_permille: Sequence[int],
    holdout_start: date,
    last_run_date: date,
) -> DataFrame:
    """Find the minimum lookback for each source and coverage goal, and backtest it.

    Args:
        arrivals_df: Output of ``arrivals_by_day`` plus a ``source`` column. It is read twice.
        holdout_start: Rows that arrived before this date determine the lookback. The rest are
            only used to evaluate it.
        last_run_date: ``rows_read`` is the cost of running a load at each midnight after
            ``holdout_start``, up to and including the start of this date.
    """
    row_count = col("rows")
    lag_days = greatest(datediff("arrived_on", "stamped_on"), lit(0))
    is_holdout = col("arrived_on") >= holdout_start
    source_window = Window.partitionBy("source")
    lookbacks_df = (
        arrivals_df.filter(~is_holdout)
        .groupBy("source", lag_days.alias("need"))
        .agg(F.sum(row_count).alias("rows"))
        .withColumn("caught", F.sum(row_count).over(source_window.orderBy("need")))
        .withColumn("training_rows", F.sum(row_count).over(source_window))
        .withColumn("goal_permille", explode(lit(list(goals_permille))))
        .filter(1000 * col("caught") >= col("goal_permille") * col("training_rows"))
        .groupBy("source", "goal_permille", "training_rows")
        .agg(F.min("need").alias("lookback_days"))
    )

    eligible_from = date_add("stamped_on", (~col("at_midnight")).cast("int"))
    available_from = date_add(greatest("arrived_on", lit(holdout_start)), 1)
    last_read = least(
        date_add("stamped_on", col("lookback_days") + 1), lit(last_run_date)
    )
    read_count = datediff(last_read, greatest(eligible_from, available_from)) + 1
    metrics = {
        "checked_rows": when(is_holdout, row_count),
        "missed_rows": when(is_holdout & (lag_days > col("lookback_days")), row_count),
        "missed_without": when(is_holdout & (lag_days > 0), row_count),
        "rows_read": when(read_count > 0, row_count * read_count),
    }
    grouped = arrivals_df.join(lookbacks_df, "source").groupBy(*lookbacks_df.columns)
    return grouped.agg(
        *(sum_or_zero(expr).alias(name) for name, expr in metrics.items())
    )


def learned_rules(warehouse: Warehouse, source: str, goal_permille: int) -> WindowRules:
    """Return window rules that use the stored lookback for a source and coverage goal."""
    condition = (col("source") == source) & (col("goal_permille") == goal_permille)
    lookback_row = warehouse.read(LOOKBACKS).filter(condition).first()
    if lookback_row is None:
        raise SettingsError(
            f"no lookback was learned for {source} at {goal_permille} permille"
        )
    return WindowRules(lookback_days=lookback_row.lookback_days)
