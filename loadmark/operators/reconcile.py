"""Source-to-target reconciliation and snapshot comparison.

Both sides must have the same column names. Where possible, they are tagged, unioned and
aggregated once instead of joined, which needs only one shuffle and tolerates key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from loadmark.functions.amounts import subtract_amounts, sum_or_zero

_IS_SOURCE = "_is_source"


def _union_sides(
    source_df: DataFrame, target_df: DataFrame
) -> tuple[DataFrame, Column]:
    tagged_dfs = source_df.withColumn(_IS_SOURCE, lit(True)), target_df.withColumn(
        _IS_SOURCE, lit(False)
    )
    return tagged_dfs[0].unionByName(tagged_dfs[1]), col(_IS_SOURCE)


def count_differences(
    source_df: DataFrame,
    target_df: DataFrame,
    group_col: str,
    key: str,
    amount_col: str,
) -> DataFrame:
    """Compare source and target row counts and total amounts per group."""
    combined_df, is_source = _union_sides(source_df, target_df)
    totals = (
        sum_or_zero(when(side, col(amount_col))) for side in (is_source, ~is_source)
    )
    differences_df = combined_df.groupBy(group_col).agg(
        count_if(is_source).alias("source_rows"),
        count_distinct(when(is_source, col(key))).alias("source_keys"),
        count_if(~is_source).alias("target_rows"),
        (count_if(is_source) - count_if(~is_source)).alias("row_difference"),
        subtract_amounts(*totals).alias("amount_difference"),
    )
    is_match = (col("row_difference") == 0) & (col("amount_difference") == 0)
    return differences_df.withColumn("matches", is_match)


def surplus_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each distinct row that occurs more often on one ``side``, with its ``surplus`` count."""
    combined_df, is_source = _union_sides(source_df, target_df)
    count_diff = col("balance")
    return (
        combined_df.groupBy(*source_df.columns)
        .agg(F.sum(when(is_source, 1).otherwise(-1)).alias("balance"))
        .filter(count_diff != 0)
        .select(
            when(count_diff > 0, "source").otherwise("target").alias("side"),
            *source_df.columns,
            F.abs(count_diff).alias("surplus"),
        )
    )


def find_unmatched_keys(
    source_df: DataFrame, target_df: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Return keys found on only one side, with ``in_source``, row count and earliest timestamp."""
    combined_df, is_source = _union_sides(source_df, target_df)
    return (
        combined_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            bool_or(is_source).alias("in_source"),
            bool_or(~is_source).alias("in_target"),
            count("*").alias("row_count"),
            F.min(timestamp_col).alias(timestamp_col),
        )
        .filter(col("in_source") != col("in_target"))
        .drop("in_target")
    )


def differing_columns(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Count mismatches per column, and how many of them have the same timestamp on both sides.

    An incremental load will never pick up such a silent change. Both sides must have one row
    per key.
    """
    joined_df = source_df.alias("source").join(target_df.alias("target"), key)

    def values_match(name: str) -> Column:
        return col(f"source.{name}").eqNullSafe(col(f"target.{name}"))

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("compared"),
            count_if(~values_match(name)).alias("mismatches"),
            count_if(~values_match(name) & values_match(timestamp_col)).alias(
                "silent_mismatches"
            ),
            F.min(when(~values_match(name), col(key))).alias("example"),
        )
        for name in columns
    ]
    return joined_df.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )


def group_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, group_col: str, amount_col: str
) -> DataFrame:
    """Count added, removed and changed keys for each group that differs between two snapshots.

    Both snapshots must have one row per key. A key that changes group counts in both groups.
    """
    before, after = col("before"), col("after")
    state = struct(group_col, amount_col)
    joined_df = old_df.select(key, state.alias("before")).join(
        new_df.select(key, state.alias("after")), key, "full"
    )
    is_same_group = (
        before.isNotNull()
        & after.isNotNull()
        & before[group_col].eqNullSafe(after[group_col])
    )
    exploded_df = joined_df.select(
        is_same_group.alias("stays"),
        (before != after).alias("differs"),
        posexplode(array(before, after)).alias("side", "state"),
    )
    is_old = col("side") == 0
    amount = col("state")[amount_col]
    return (
        exploded_df.dropna(subset="state")
        .groupBy(col("state")[group_col].alias(group_col))
        .agg(
            count_if(~is_old & ~col("stays")).alias("added"),
            count_if(is_old & ~col("stays")).alias("removed"),
            count_if(is_old & col("stays") & col("differs")).alias("changed"),
            sum_or_zero(when(is_old, amount)).alias("old_amount"),
            sum_or_zero(when(~is_old, amount)).alias("new_amount"),
        )
        .filter(greatest("added", "removed", "changed") > 0)
        .withColumn("delta", subtract_amounts(col("new_amount"), col("old_amount")))
    )
