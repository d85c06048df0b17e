"""Tests that a load's shuffle volume scales with the batch rather than the target table."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, lit, when

from loadmark.operators import bitmaps, merge
from loadmark.operators.dedupe import flag_duplicate_keys
from loadmark.sources.table import TableSpec
from tests.support import to_multiset, collect_row_multiset

DAYS_SPEC = TableSpec(
    "test.days", "k bigint, day int, v string", key=("k",), partition_by="day"
)
ROW_COUNT = 80_000


def generate_synthetic_rows(spark, step=1, salt="old"):
    """Generate rows across two days, each with a 128-digit hex string that compresses poorly."""
    value_expr = f"sha2(concat(id, '{salt}'), 512) AS v"
    return spark.range(0, ROW_COUNT, step, 2).selectExpr(
        "id AS k", "int(id % 2) AS day", value_expr
    )


@contextmanager
def shuffling_at_most(spark, most_bytes):
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before <= most_bytes


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, as_if_large):
    table = warehouse.create(DAYS_SPEC)
    batch_df = generate_synthetic_rows(spark, 101, "new")
    table.replace(generate_synthetic_rows(spark))
    with shuffling_at_most(spark, 40 * ROW_COUNT):
        merge.upsert(table, batch_df.withColumn("day", lit(1)))
    unchanged_df = generate_synthetic_rows(spark).filter("k % 101 > 0")
    assert collect_row_multiset(table.read()) == collect_row_multiset(
        unchanged_df.union(batch_df.withColumn("day", lit(1)))
    )


def test_skewed_partition_does_not_cause_shuffle_of_other_partitions(
    spark, warehouse, as_if_large
):
    table = warehouse.create(DAYS_SPEC)
    skewed_day = expr("int(if(k < 50000, 0, 1 + k % 5))")
    table.replace(generate_synthetic_rows(spark).withColumn("day", skewed_day))
    batch_df = generate_synthetic_rows(spark, 101, "new")
    with shuffling_at_most(spark, 20 * ROW_COUNT):
        merge.upsert(table, batch_df.withColumn("day", skewed_day))
    expected_df = generate_synthetic_rows(spark).filter("k % 101 > 0").union(batch_df)
    assert collect_row_multiset(table.read()) == collect_row_multiset(
        expected_df.withColumn("day", skewed_day)
    )


@pytest.mark.parametrize("most_bitmaps", [1, 100])
def test_repeated_upserts_do_not_accumulate_small_files(
    spark, warehouse, as_if_large, most_bitmaps
):
    table = warehouse.create(DAYS_SPEC)
    expected_df = generate_synthetic_rows(spark)
    table.replace(expected_df)
    for batch_no in range(4):
        is_changed = col("k") % 1001 == batch_no
        expected_df = expected_df.withColumn(
            "v", when(is_changed, "new").otherwise(col("v"))
        )
        with patch.object(bitmaps, "MOST_BITMAPS", most_bitmaps):
            merge.upsert(table, expected_df.filter(is_changed))
    assert (
        collect_row_multiset(table.read()) == collect_row_multiset(expected_df)
        and len(table.read().inputFiles()) == 4
    )


def test_upsert_latest_replaces_all_target_rows_with_duplicate_key(warehouse, frame):
    table = warehouse.create(DAYS_SPEC)
    table.replace(
        frame(
            DAYS_SPEC.columns, [(1, 0, "a"), (1, 0, "z"), (2, 0, "a"), (None, 0, "a")]
        )
    )
    merge.keep_newest(table, frame(DAYS_SPEC.columns, [(1, 0, "m")]), ["v"])
    assert collect_row_multiset(table.read()) == to_multiset(
        (1, 0, "m"), (2, 0, "a"), (None, 0, "a")
    )


def test_upsert_accepts_untyped_null_column(warehouse, frame):
    table = warehouse.create(DAYS_SPEC)
    table.replace(frame(DAYS_SPEC.columns, [(1, 0, "a")]))
    merge.upsert(table, frame("k bigint", [(1,)]).withColumn("v", lit(None)))
    assert collect_row_multiset(table.read()) == to_multiset((1, 0, None))


def test_flagging_many_duplicate_keys_does_not_shuffle_full_rows(spark, as_if_large):
    df = generate_synthetic_rows(spark).union(
        generate_synthetic_rows(spark, 10, "again")
    )
    with shuffling_at_most(spark, 40 * ROW_COUNT):
        result = flag_duplicate_keys(df, ["k"], "shared").toArrow()
    flagged_keys = result.filter(result["shared"])["k"].to_pylist()
    duplicate_keys = [key for key in flagged_keys if key % 10 == 0]
    assert (
        len(result) == ROW_COUNT + ROW_COUNT // 10
        and len(duplicate_keys) == 2 * ROW_COUNT // 10
    )
    assert len(flagged_keys) - len(duplicate_keys) < 0.04 * ROW_COUNT


def test_merge_does_not_shuffle_all_target_keys(spark, warehouse, as_if_large):
    table = warehouse.create(
        TableSpec("test.hashes", DAYS_SPEC.columns, ("v",), partition_by="day")
    )
    table.replace(generate_synthetic_rows(spark))
    batch_df = generate_synthetic_rows(spark, 400).union(
        generate_synthetic_rows(spark, 800, "new")
    )
    with shuffling_at_most(spark, 10 * ROW_COUNT):
        assert merge.upsert(table, batch_df) == merge.MergeCounts(
            matched=200, inserted=100
        )
    assert table.read().count() == ROW_COUNT + 100


def test_upsert_matches_key_with_narrower_type(warehouse, frame, as_if_large):
    table = warehouse.create(DAYS_SPEC)
    table.replace(frame(DAYS_SPEC.columns, [(1, 0, "a")]))
    merge.upsert(table, frame("k int, v string", [(1, "b")]))
    assert collect_row_multiset(table.read()) == to_multiset((1, 0, "b"))
