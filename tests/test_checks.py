"""Tests for declarative data quality checks, their results, and strict mode in quality jobs."""

import pytest

from loadmark.errors import MissingColumnError, QualityError
from loadmark.functions.dates import utc
from loadmark.jobs import quality
from loadmark.operators import checks, dedupe, drift
from tests.support import to_multiset, collect_row_multiset

SCHEMA = "id int, code string, low int, high int"
ROWS = [(1, "a", 1, 2), (1, "b\n", 3, 2), (None, None, None, 9), (None, "B", 0, None)]


def test_counts_violations_per_check(frame):
    expected = {
        checks.HasColumns("columns", "id int, code int, absent date"): 2,
        checks.RowCount("enough", at_least=4, at_most=4): 0,
        checks.RowCount("too many", at_most=3): 1,
        checks.SumEquals("total", "low", 4): 0,
        checks.NotNull("filled", ("code", "high")): 2,
        checks.NotNull("absent is null", ("absent",)): 4,
        checks.InRange("range", "low", at_least=1, below=3): 2,
        checks.Matches("pattern", "code", "[a-z]"): 2,
        checks.OneOf("list", "code", ("a", "B")): 1,
        checks.NotBefore("order", "high", "low"): 1,
        checks.NoDuplicates("excess", ("id",)): 2,
        checks.UniqueConstraint("unique", ("id",)): 2,
        checks.UniqueConstraint("primary", ("id",), primary=True): 4,
        checks.ForeignKey("parent", "low", "numbers", "n"): 2,
    }
    parent_tables = {"numbers": frame("n int", [(1,), (1,), (None,)])}
    results_df = checks.run_checks(frame(SCHEMA, ROWS), list(expected), parent_tables)
    assert collect_row_multiset(results_df) == to_multiset(
        *((c.name, 4, n, n == 0) for c, n in expected.items())
    )


def test_empty_table_fails_only_row_count_check(frame):
    table_checks = [checks.primary_key(["id"]), checks.RowCount("filled", at_least=1)]
    with pytest.raises(QualityError, match=r"things failed: filled \(1\)$"):
        checks.require_passed(
            checks.run_checks(frame(SCHEMA, []), table_checks), "things"
        )


def test_rule_on_missing_column_raises_with_column_name(frame):
    with pytest.raises(MissingColumnError, match="gone"):
        checks.find_rule_violations(
            frame(SCHEMA, ROWS), [checks.InRange("r", "gone", 0)], ["id"]
        )


@pytest.mark.parametrize(
    "job, complaint",
    [
        (quality.null_check, "nulls in tx_hash"),
        (quality.duplicate_key_check, r"excess rows by id \(\d+\)"),
        (quality.quality_suite, "share_trades failed"),
    ],
)
def test_strict_mode_raises_descriptive_error(spark, awkward_dir, job, complaint):
    with pytest.raises(QualityError, match=complaint):
        job(spark, awkward_dir, strict=True)


def test_hash_collisions_are_not_reported_as_duplicates(frame):
    rows = [(1, "x", None), (2, None, "x"), (3, "y", "y"), (3, "y", "y")]
    df = frame("id int, a string, b string", rows)
    duplicates_df = dedupe.find_duplicate_rows(
        df.withColumn("v", df.id), ["a", "b"], "id", ["v"]
    )
    assert collect_row_multiset(duplicates_df, "id", "kind") == to_multiset(
        (3, "copy"), (3, "copy")
    )


def test_last_per_key_breaks_ties_and_supports_map_columns(frame):
    rows = [
        (None, 1, "a", {}),
        (None, 1, "b", {}),
        (1, None, "c", {}),
        (1, 0, "d", {2: 3}),
    ]
    df = frame("k int, at int, v string, extra map<int,int>", rows)
    latest_df = dedupe.last_per_key(df.drop("extra"), ["k"], ["at"], count_as="n")
    assert collect_row_multiset(latest_df) == to_multiset(
        (None, 1, "b", 2), (1, 0, "d", 2)
    )
    assert dedupe.last_per_key(df, ["k"], ["at"]).filter("k = 1").first().extra == {
        2: 3
    }


def test_detects_schema_drift_between_snapshots(frame):
    old_snapshot = drift.schema_snapshot(
        frame("a int, b int, c int", []), "t", utc(2025, 1, 1)
    )
    new_snapshot = drift.schema_snapshot(
        frame("d date, B bigint, A int", []), "t", utc(2025, 1, 2)
    )
    changes_df = drift.schema_changes(old_snapshot.union(new_snapshot))
    assert collect_row_multiset(
        changes_df, "column_name", "drift", "old_type", "new_type"
    ) == to_multiset(
        ("b", "retyped", "int", "bigint"),
        ("c", "removed", "int", None),
        ("d", "added", None, "date"),
    )


def test_type_mismatch_does_not_block_other_checks(spark, data_dir, tmp_path):
    for name in "account_dim", "instruments":
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    trades_df = spark.read.parquet(f"{data_dir}/share_trades.parquet")
    wrong_types = {"traded_at": "long", "account_id": "string"}
    cast_columns = {
        name: trades_df[name].cast(dtype) for name, dtype in wrong_types.items()
    }
    trades_df.withColumns(cast_columns).write.parquet(
        f"{tmp_path}/share_trades.parquet"
    )

    def count_violations(input_dir):
        results_df = quality.quality_suite(spark, input_dir)
        return dict(collect_row_multiset(results_df, "check_name", "violations").keys())

    assert count_violations(str(tmp_path)) == count_violations(data_dir) | {
        "schema": 2,
        "date_range": 0,
    }
