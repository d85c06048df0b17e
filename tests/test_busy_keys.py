"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from loadmark.operators import ordered
from loadmark.operators.aggregates import running_totals
from loadmark.operators.keys import assign_surrogate_keys
from loadmark.operators.skew import (
    ROWS_PER_CHUNK_SETTING,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tests.support import overridden, collect_row_multiset

ROW_COUNT = 1200


@pytest.fixture
def skewed():
    """Return (key, place, value) rows. One key has about half of them; null is also a hot key."""
    rng = random.Random(1)
    keys = rng.choices(["busy", None, "rare"], weights=[3, 1, 2], k=ROW_COUNT)
    keys = [f"rare {rng.randrange(200)}" if key == "rare" else key for key in keys]
    values = [rng.choice([None, rng.randrange(-99, 99)]) for _ in keys]
    return list(zip(keys, rng.sample(range(ROW_COUNT), ROW_COUNT), values))


@pytest.fixture
def rows(frame, skewed):
    return frame("key string, place bigint, value bigint", skewed)


def get_max_task_share(df):
    """Return the largest fraction of the hot key's rows in any one task of the final stage."""
    rows_with_task = df.withColumn("task", spark_partition_id()).collect()
    counts_by_task = Counter(row.task for row in rows_with_task if row.key == "busy")
    return max(counts_by_task.values()) / counts_by_task.total()


def test_window_functions_match_python_reference(rows, skewed, as_if_large):
    value_col = col("value")
    order_col = col("place")
    result_df = ordered.KeyOrder(rows, ["key"], ["place"]).extend(
        rows,
        position=ordered.position(),
        total=ordered.total(value_col),
        overall=ordered.overall_total(order_col),
        highest=ordered.running_max(value_col),
        lowest=ordered.running_min(value_col),
        highest_before=ordered.max_before(value_col),
        lowest_before=ordered.min_before(value_col),
        last_known=ordered.forward_fill(value_col),
        previous=ordered.previous_value(order_col),
        following=ordered.next_value(order_col),
        final=ordered.final_value(order_col),
    )

    def compute_expected(key, position, value):
        group_rows = sorted(row[1:] for row in skewed if row[0] == key)
        positions = [p for p, _ in group_rows]
        preceding_values = [v for p, v in group_rows if p < position and v is not None]
        running_values = (
            preceding_values if value is None else [*preceding_values, value]
        )
        index = positions.index(position)
        extremes = [
            agg(values, default=None)
            for values in (running_values, preceding_values)
            for agg in (max, min)
        ]
        lag_lead_last = (
            [None, *positions][index],
            [*positions, None][index + 1],
            positions[-1],
        )
        return (
            index + 1,
            sum(running_values),
            sum(positions),
            *extremes,
            [None, *running_values][-1],
            *lag_lead_last,
        )

    assert collect_row_multiset(result_df) == Counter(
        (*row, *compute_expected(*row)) for row in skewed
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_is_key", [False, True])
def test_lookup_join_matches_regular_join(frame, rows, as_if_large, how, null_is_key):
    lookup_df = frame(
        "key string, label int", [("busy", 1), (None, 2), ("rare 7", 3), ("other", 4)]
    )
    join_condition = (
        rows.key.eqNullSafe(lookup_df.key) if null_is_key else rows.key == lookup_df.key
    )
    expected_df = rows.join(lookup_df, join_condition, how).drop(lookup_df.key)
    joined_df = lookup_join(rows, lookup_df, ["key"], how, null_is_key=null_is_key)
    assert collect_row_multiset(joined_df) == collect_row_multiset(expected_df)


def test_salted_join_returns_all_matches(frame, rows, as_if_large, uncoalesced):
    right_df = frame(
        "key string, label int", [("busy", 1), ("busy", 2), (None, 3), ("rare 7", 4)]
    )
    joined_df = salted_join(rows, right_df, "key", spread_by="place")
    assert collect_row_multiset(joined_df) == collect_row_multiset(
        rows.join(right_df, "key")
    )
    assert get_max_task_share(joined_df) < 0.5


def test_detects_only_a_few_hot_keys(rows, as_if_large):
    assert 2 <= len(find_hot_keys(rows, ["key"])) <= 5


def test_hot_key_threshold_scales_with_input_size(spark):
    df = spark.range(40_000).select(greatest(col("id") % 300, lit(100)).alias("key"))
    with overridden(spark, {ROWS_PER_CHUNK_SETTING: "1"}):
        assert len(find_hot_keys(df, ["key"])) == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("busy_rows", [0, 600])
def test_large_decimal_totals_are_exact_with_or_without_skew(
    spark, frame, as_if_large, ansi, busy_rows
):
    large_amount = Decimal("2e19")
    rows = [
        ("rare", 0, large_amount),
        *(("busy", n, Decimal(1) if n else large_amount) for n in range(busy_rows)),
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        df = frame("key string, place int, amount decimal(38,18)", rows)
        totals = collect_row_multiset(
            running_totals(df, "key", ["place"], "amount"), "running_amount"
        )
    assert totals == Counter((large_amount + position,) for _, position, _ in rows)


def test_hot_key_is_distributed_across_tasks(
    spark, frame, rows, as_if_large, uncoalesced
):
    numbered_df = ordered.KeyOrder(rows, ["key"], ["place"]).extend(
        rows, n=ordered.position()
    )
    assert get_max_task_share(numbered_df) < 0.35
    joined_df = lookup_join(
        rows.repartition(8), frame("key string", [("busy",)]), ["key"]
    )
    assert get_max_task_share(joined_df) < 0.35


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(100_000).withColumn("key", when(col("id") < 10, col("id")))
    results = [
        collect_row_multiset(
            assign_surrogate_keys(df.repartition(n), "key", ["id"], above=50)
        )
        for n in (1, 7)
    ]
    keys_by_id = dict(results[0].keys())
    assert results[0] == results[1]
    assert len(set(keys_by_id.values())) == 100_000
    assert all(
        key == row_id if row_id < 10 else key > 50 for row_id, key in keys_by_id.items()
    )
