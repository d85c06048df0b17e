"""Baselines fitted to historical data for detecting anomalies in new data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    median,
    regr_sxx,
    regr_sxy,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from loadmark.functions.amounts import sum_or_zero
from loadmark.operators.ordered import KeyOrder, overall_total, total
from loadmark.operators.skew import lookup_join

# The limits lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 3
# Exclude days from training beyond this many median absolute deviations (MAD) from the median.
OUTLIER_DEVIATIONS = 5
# Log-scale floor on the MAD, so the filter does not drop normal days in a low-variance series.
MIN_DEVIATION = 0.05
# The trend changes a volume by at most a factor of exp(MAX_TREND) at any forecast horizon.
MAX_TREND = 3.0


def learn_value_ranges(
    df: DataFrame, key_col: str, value_col: str, least_rows: int
) -> DataFrame:
    """Compute ``low_limit`` and ``high_limit`` for each key with enough ``training_rows``.

    The quartiles are exact, derived from a cumulative count over each key's distinct values.
    """
    counts = df.dropna(subset=[key_col, value_col]).groupBy(key_col, value_col).count()
    ranked = KeyOrder(counts, [key_col], [value_col]).extend(
        counts, rank=total(col("count")), training_rows=overall_total(col("count"))
    )

    def quartile(n: int) -> Column:
        return F.min(when(col("rank") * 4 >= col("training_rows") * n, col(value_col)))

    margin = (quartile(3) - quartile(1)) * IQR_MULTIPLIER
    return (
        ranked.filter(col("training_rows") >= least_rows)
        .groupBy(key_col, "training_rows")
        .agg(
            (quartile(1) - margin).alias("low_limit"),
            (quartile(3) + margin).alias("high_limit"),
        )
    )


def count_out_of_range(
    df: DataFrame, limits: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Return ``limits`` with ``checked_rows``, ``too_low`` and ``too_high`` counts for each key."""
    counts = df.dropna(subset=[key_col, value_col]).groupBy(key_col, value_col).count()
    joined = lookup_join(counts, limits, [key_col], "inner", sampled_from=df)

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    violation_counts = joined.groupBy(key_col).agg(
        F.sum("count").alias("checked_rows"),
        count_where(col(value_col) < col("low_limit")).alias("too_low"),
        count_where(col(value_col) > col("high_limit")).alias("too_high"),
    )
    return limits.join(violation_counts, key_col, "left").fillna(
        0, ["checked_rows", "too_low", "too_high"]
    )


def detect_rolling_outliers(
    daily: DataFrame,
    key_col: str,
    date_col: str,
    volume_col: str,
    days: int,
    deviations: int,
) -> DataFrame:
    """Classify each day using the mean and standard deviation of its key's previous ``days`` rows.

    ``finding`` is ``spike``, ``drop`` or ``normal``. The comparison uses exact integer arithmetic,
    so a day exactly at the threshold is normal regardless of floating-point error.
    """
    baseline_window = (
        Window.partitionBy(key_col).orderBy(date_col).rowsBetween(-days, -1)
    )
    # Center on the current day's volume to keep the values small enough to square exactly.
    offsets = transform(
        "_baseline", lambda volume: (volume - col(volume_col)).cast("decimal(17,0)")
    )
    squares = transform(offsets, lambda offset: offset * offset)

    def sum_decimals(terms: Column, precision: int) -> Column:
        decimal_type = f"decimal({precision},0)"
        return aggregate(
            terms,
            lit(0).cast(decimal_type),
            lambda acc, x: (acc + x).cast(decimal_type),
        )

    sums = (
        daily.withColumn("_baseline", collect_list(volume_col).over(baseline_window))
        .filter(size("_baseline") == days)
        .withColumns(
            {"_sum": sum_decimals(offsets, 19), "_squares": sum_decimals(squares, 38)}
        )
    )
    offset_sum = col("_sum")
    scaled_variance = col("_squares") * days - offset_sum * offset_sum
    is_outlier = offset_sum * offset_sum * (days - 1) > scaled_variance * (
        days * deviations**2
    )
    finding = (
        when(~is_outlier, "normal").when(offset_sum < 0, "spike").otherwise("drop")
    )
    return sums.select(
        *daily.columns,
        (
            (offset_sum + col(volume_col).cast("decimal(19,0)") * days).cast("double")
            / days
        ).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (days * (days - 1))).alias(
            "baseline_stddev"
        ),
        finding.alias("finding"),
    )


def learn_volumes(
    daily: DataFrame, key_col: str, date_col: str, volume_col: str, least_days: int
) -> DataFrame:
    """Fit a level, trend and weekday seasonality for each key with enough ``training_days``.

    The model is log-linear in volume and is fitted by least squares after excluding days far from
    the key's median. Each key has one row per calendar day, so the fit needs only a single shuffle
    by key.
    """
    key_window = Window.partitionBy(key_col)
    log_volume = col("_size")
    epoch_day = col("_time")
    abs_deviation = F.abs(log_volume - col("_typical"))
    mad = greatest(median(abs_deviation).over(key_window), lit(MIN_DEVIATION))
    inliers = (
        daily.withColumns(
            {
                "_size": log1p(greatest(volume_col, lit(0))),
                "_time": unix_date(date_col).cast("double"),
                "weekday": weekday(date_col),
            }
        )
        .withColumns(
            {
                "training_days": count("*").over(key_window),
                "mean_volume": avg(volume_col).over(key_window),
                "_typical": median(log_volume).over(key_window),
            }
        )
        .withColumn("_is_usual", abs_deviation <= OUTLIER_DEVIATIONS * mad)
        .filter((col("training_days") >= least_days) & col("_is_usual"))
    )
    weekday_stats = inliers.groupBy(
        key_col, "training_days", "mean_volume", "weekday"
    ).agg(
        avg(epoch_day).alias("time"),
        avg(log_volume).alias("size"),
        regr_sxy(log_volume, epoch_day).alias("sxy"),
        regr_sxx(log_volume, epoch_day).alias("sxx"),
    )
    slope = coalesce(try_divide(F.sum("sxy"), F.sum("sxx")), lit(0.0))
    return weekday_stats.groupBy(key_col, "training_days", "mean_volume").agg(
        F.round(slope, 10).alias("trend"),
        struct(avg("time").alias("time"), avg("size").alias("size")).alias("overall"),
        map_from_entries(collect_list(struct("weekday", struct("time", "size")))).alias(
            "by_weekday"
        ),
    )


def expected_volume(date_col: Column | str) -> Column:
    """Predict a day's volume from a ``learn_volumes`` row. The result is finite and non-negative."""
    baseline = coalesce(try_element_at("by_weekday", weekday(date_col)), col("overall"))
    drift = col("trend") * (unix_date(date_col) - baseline["time"])
    log_volume = baseline["size"] + greatest(
        lit(-MAX_TREND), least(drift, lit(MAX_TREND))
    )
    return F.round(greatest(expm1(log_volume), lit(0.0)), 3)
