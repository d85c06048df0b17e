"""Aggregations by time and size: periods, buckets, running totals and period-over-period changes.

Window functions run only on data pre-aggregated to daily or monthly grain, so partition size is
bounded by the date range. The only row-level running total uses ``KeyOrder``.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from loadmark.functions.amounts import (
    REVENUE_TYPE,
    WIDE_REVENUE_TYPE,
    add_amounts,
    sum_or_zero,
)
from loadmark.functions.dates import (
    explode_date_range,
    truncate_to_hour,
    midnight,
    truncate_to_month,
    utc_date,
)
from loadmark.operators.ordered import KeyOrder, position, total


def explode_periods(timestamp: Column | str) -> Column:
    """Explode a timestamp into ``grain`` and ``period_start`` for its UTC hour, day, week and month."""
    day = utc_date(timestamp)
    period_starts = {
        "hour": truncate_to_hour(timestamp),
        "day": midnight(day),
        "week": midnight(trunc(day, "week")),
        "month": midnight(trunc(day, "month")),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return inline(array(*periods))


def size_bucket(
    amount: Column, upper_limits: Mapping[str, Decimal], top: str
) -> Column:
    """Assign a positive amount to the first bucket whose limit exceeds it, defaulting to ``top``.

    Other amounts are labeled ``missing``, ``negative`` or ``zero``.
    """
    bucket = (
        when(amount.isNull(), "missing")
        .when(amount < 0, "negative")
        .when(amount == 0, "zero")
    )
    for name, limit in upper_limits.items():
        bucket = bucket.when(amount < limit, name)
    return bucket.otherwise(top)


def running_totals(
    df: DataFrame, key_col: str, order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each row's ``sequence_no`` and cumulative ``running_amount`` within its key."""
    return KeyOrder(df, [key_col], order_by).extend(
        df, sequence_no=position(), running_amount=total(col(amount_col), add_amounts)
    )


def cumulative_by_day(
    df: DataFrame, source_col: str, date_col: str, amount_col: str
) -> DataFrame:
    """Sum amounts by source and day, with running totals per source and across all sources."""
    daily = (
        df.groupBy(source_col, date_col)
        .agg(F.sum(amount_col).cast(WIDE_REVENUE_TYPE).alias(amount_col))
        .dropna(subset=[date_col, amount_col])
    )
    daily = daily.withColumn(
        "source_to_date",
        F.sum(amount_col).over(Window.partitionBy(source_col).orderBy(date_col)),
    )
    # The unpartitioned window sees one row per source and day, regardless of input size. The
    # default frame includes the current row's peers, so all sources get the same total for a day.
    return daily.withColumn(
        "total_to_date", F.sum(amount_col).over(Window.orderBy(date_col))
    )


def moving_sums(
    daily: DataFrame,
    keys_df: DataFrame,
    date_col: str,
    amount_col: str,
    start_date: date,
    end_date: date,
    days: int,
) -> DataFrame:
    """Return the amount, ``trailing`` sum and ``month_to_date`` sum for each key and day in a range.

    Args:
        daily: At most one row per key and day. Missing days count as 0.
        keys_df: The keys to report on. Its columns are the join keys for ``daily``.
        days: Length of the trailing window, which may extend before ``start_date``.
    """
    key_cols = keys_df.columns
    lookback_start = min(
        start_date - timedelta(days=days - 1), start_date.replace(day=1)
    )
    date_spine = keys_df.withColumn(
        date_col, explode_date_range(lookback_start, end_date)
    )
    filled = date_spine.join(daily, [*key_cols, date_col], "left").withColumn(
        amount_col, coalesce(amount_col, lit(0)).cast(WIDE_REVENUE_TYPE)
    )
    trailing_window = (
        Window.partitionBy(*key_cols)
        .orderBy(date_col)
        .rowsBetween(1 - days, Window.currentRow)
    )
    month_window = Window.partitionBy(*key_cols, trunc(date_col, "month")).orderBy(
        date_col
    )
    return filled.withColumns(
        {
            "trailing": F.sum(amount_col).over(trailing_window),
            "month_to_date": F.sum(amount_col).over(month_window),
        }
    ).filter(col(date_col) >= start_date)


def month_over_month(
    df: DataFrame, key_col: str, timestamp_col: str, amount_col: str
) -> DataFrame:
    """Compare each key's monthly total with the previous calendar month's, if either has rows."""
    monthly = df.groupBy(key_col, truncate_to_month(timestamp_col).alias("month")).agg(
        sum_or_zero(amount_col).cast(REVENUE_TYPE).alias("sum")
    )
    is_current_month = col("months_later") == 0
    month_pairs = (
        monthly.withColumn("months_later", explode(array(lit(0), lit(1))))
        .groupBy(key_col, add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_current_month, col("sum"))).alias("now"),
            F.max(when(~is_current_month, col("sum"))).alias("before"),
        )
    )
    current = coalesce("now", lit(0))
    previous = coalesce("before", lit(0))
    movement = (
        when(col("before").isNull(), "started")
        .when(col("now").isNull(), "stopped")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("flat")
    )
    return month_pairs.select(
        key_col,
        "month_start",
        current.alias(amount_col),
        previous.alias(f"previous_{amount_col}"),
        (current - previous).cast(REVENUE_TYPE).alias("delta"),
        try_divide(
            (current - previous).cast("double"), F.abs(previous).cast("double")
        ).alias("growth"),
        movement.alias("movement"),
    )
