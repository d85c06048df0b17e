"""Tests for failures, crashes and reruns of staging, dimension, fact and summary jobs."""

from datetime import timedelta
from decimal import Decimal

import pytest

from loadmark.errors import QualityError, TableError
from loadmark.jobs import dimensions, facts, reports
from loadmark.jobs.inputs import AS_OF, read_input
from loadmark.ledger.store import COMPLETE, ERROR, Ledger
from loadmark.operators.scd import UNKNOWN_MEMBER, find_range_defects
from loadmark.plans.refresh import Stage, read_non_empty, run_stages
from loadmark.plans.summary import Summary
from tests.support import (
    query_duckdb,
    to_multiset,
    get_changed_partitions,
    collect_row_multiset,
    retry_until_complete,
)


def test_pipeline_halts_and_resumes_at_failed_stage(warehouse):
    ledger, calls = Ledger(warehouse), []

    def make_stage(name):
        def load():
            calls.append(name)
            if calls == ["a", "b"]:
                raise QualityError("not yet")
            return 1

        return Stage(f"s.{name}", (), load)

    pipeline = [make_stage(name) for name in "abc"]
    with pytest.raises(QualityError):
        run_stages(ledger, pipeline, AS_OF)
    run_stages(ledger, pipeline, AS_OF)
    assert calls == ["a", "b", "b", "c"]
    assert collect_row_multiset(ledger.runs(), "target_table", "status") == to_multiset(
        ("s.a", COMPLETE), ("s.b", ERROR), ("s.b", COMPLETE), ("s.c", COMPLETE)
    )
    for stages in pipeline, pipeline[:2], pipeline:
        calls.clear()
        calls.append("again")
        run_stages(ledger, stages, AS_OF)
        assert calls == ["again", *"abc"[: len(stages)]]


def test_staging_keeps_existing_rows_when_new_batch_fails_validation(
    spark, awkward_dir, warehouse
):
    changes_df = read_input(spark, awkward_dir, "account_changes")
    with pytest.raises(TableError, match="is empty"):
        read_non_empty(warehouse.create(dimensions.ACCOUNT_STAGING))
    staged_count = dimensions.stage_accounts(warehouse, changes_df)
    with pytest.raises(QualityError, match="not empty"):
        dimensions.stage_accounts(warehouse, changes_df.filter("account_id IS NULL"))
    assert warehouse.read(dimensions.ACCOUNT_STAGING).count() == staged_count

    rejects_sql = "SELECT DISTINCT * FROM account_changes WHERE account_id IS NULL"
    rejects_df = warehouse.read("staging.account_rejects")
    assert rejects_df.count() == len(query_duckdb(awkward_dir, rejects_sql)) > 0


def test_second_refresh_leaves_dimension_and_report_unchanged(
    spark, awkward_dir, warehouse
):
    def refresh(now):
        report_df = facts.refresh_star_schema(spark, awkward_dir, warehouse, now)
        return collect_row_multiset(report_df), collect_row_multiset(
            warehouse.read(dimensions.ACCOUNT_DIM)
        )

    assert refresh(AS_OF) == refresh(AS_OF + timedelta(days=1))
    assert collect_row_multiset(Ledger(warehouse).runs(), "status") == {(COMPLETE,): 8}
    dimension_keys = collect_row_multiset(
        warehouse.read(dimensions.ACCOUNT_DIM), "account_key"
    )
    assert dimension_keys[UNKNOWN_MEMBER,] == 1
    assert (
        collect_row_multiset(warehouse.read(facts.REVENUE_FACT), "account_key").keys()
        <= dimension_keys.keys()
    )
    assert all(
        "/date_key=" in file for file in warehouse.read(facts.REVENUE_FACT).inputFiles()
    )


def test_rekeying_recovers_from_crash_and_rewrites_only_affected_partitions(
    spark, data_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(facts, "rekey_revenue", lambda *args: 1 / 0)
        facts.rekey_revenue_fact(spark, data_dir, warehouse)
    fact_table = warehouse.table(facts.REVENUE_FACT)
    loaded_version = fact_table.version()
    rekeyed_df = facts.rekey_revenue_fact(spark, data_dir, warehouse).filter(
        "is_rekeyed"
    )
    dates = {str(key) for (key,) in collect_row_multiset(rekeyed_df, "date_key")}
    rekeyed_version = fact_table.version()
    assert get_changed_partitions(loaded_version, rekeyed_version) == dates and 0 < len(
        dates
    ) < len(loaded_version.folders)
    facts.rekey_revenue_fact(spark, data_dir, warehouse)
    assert fact_table.version() == rekeyed_version


def test_late_members_are_inferred_once(spark, data_dir, warehouse):
    inferred_count = dimensions.infer_late_members(spark, data_dir, warehouse).count()
    assert (
        inferred_count
        and dimensions.infer_late_members(spark, data_dir, warehouse).isEmpty()
    )
    original_rows = collect_row_multiset(read_input(spark, data_dir, "account_dim"))
    stored_rows = collect_row_multiset(warehouse.read(dimensions.ACCOUNT_DIM))
    assert (
        original_rows <= stored_rows
        and stored_rows.total() == original_rows.total() + inferred_count
    )


def test_rebuilt_scd2_history_has_valid_ranges_and_records_retired_keys(
    spark, awkward_dir, warehouse
):
    history_df = dimensions.scd2_late_changes(spark, awkward_dir, warehouse)
    assert find_range_defects(history_df, dimensions.ACCOUNTS).isEmpty()
    original_keys = collect_row_multiset(
        read_input(spark, awkward_dir, "account_dim"), "account_key"
    )
    retired_keys = collect_row_multiset(
        warehouse.read("warehouse.retired_account_keys"), "account_key"
    )
    assert retired_keys == original_keys - collect_row_multiset(
        history_df, "account_key"
    )


def test_repaired_dimension_has_no_range_defects(spark, data_dir):
    assert not dimensions.scd2_range_check(spark, data_dir).isEmpty()
    repaired_df = dimensions.repair_account_ranges(spark, data_dir)
    assert find_range_defects(repaired_df, dimensions.ACCOUNTS).isEmpty()


def test_revenue_view_reads_input_files_directly(spark, data_dir):
    reports.revenue_view(spark, data_dir)
    total_df = spark.sql(
        f"SELECT trades FROM {reports.REVENUE_VIEW} WHERE level = 'all'"
    )
    assert any(file.endswith("share_trades.parquet") for file in total_df.inputFiles())


def test_summary_refresh_tolerates_crashes_and_replayed_batches(
    warehouse, frame, stop_after_each_write
):
    summary = Summary(
        "test.totals", item="item", group="owner", amount="amount", newest_by=("at",)
    )
    batches = [
        [(1, "x", Decimal(5), 1), (2, None, Decimal(7), 5), (3, None, None, 1)],
        [(1, None, Decimal(1), 2), (2, "late", Decimal(9), 4)],
    ]

    def refresh_all():
        for batch_no, rows in enumerate(batches, start=1):
            batch_df = frame(
                "item int, owner string, amount decimal(38,18), at int", rows
            )
            summary.refresh(warehouse, batch_df, batch_no)

    assert retry_until_complete(refresh_all) == 6
    assert collect_row_multiset(warehouse.read(summary.name)) == to_multiset(
        (None, 3, 8)
    )
    deltas = collect_row_multiset(
        warehouse.read(summary.changes_table), "batch_no", "owner", "delta_amount"
    )
    assert deltas == to_multiset((1, "x", 5), (1, None, 7), (2, "x", -5), (2, None, 1))
