"""Fixed-size sketches for approximating metrics that are too expensive to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadmark.errors import require_columns

# 2^14 registers: a standard error of 0.8 percent, and nearly exact at low cardinality.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null and approximate distinct counts per column, in one pass with no row shuffle."""
    require_columns(df, columns, "the uniqueness profile")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_rows"),
            least(hll_sketch_estimate(distinct_sketch(col(name))), count(name)).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("profiles")).select(inline("profiles"))


def daily_sketches(df: DataFrame, day: Column, value_col: str) -> DataFrame:
    """Return the non-null count and a mergeable HyperLogLog sketch of ``value_col`` per day."""
    return (
        df.filter(day.isNotNull() & col(value_col).isNotNull())
        .groupBy(day.alias("day"))
        .agg(count("*").alias("rows"), distinct_sketch(col(value_col)).alias("sketch"))
    )


def trailing_distinct(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts from ``daily_sketches``, per day and over the trailing ``days``."""
    is_same_day = col("days_later") == 0
    return (
        sketches_df.withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("rows"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("of_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing"),
        )
        .dropna(subset="rows")
    )


def quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate ``value`` into an array of approximate quantiles, one per probability."""
    return percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
