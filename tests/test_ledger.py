"""Tests for the run ledger, the load windows derived from it, and argument overrides."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest

from loadmark.errors import NoMarkError, SettingsError
from loadmark.functions.dates import utc
from loadmark.jobs.monitoring import ledger_retention
from loadmark.ledger.retention import BY_AGE, BY_COUNT, apply_retention
from loadmark.ledger.store import (
    COMPLETE,
    ENVIRONMENT_SETTING,
    ERROR,
    FULL,
    IN_PROGRESS,
    Ledger,
    TargetState,
)
from loadmark.plans.arguments import NEXT_WINDOW, LoadRequest, parse_arguments
from loadmark.plans.windows import WindowRules, backfill_days
from loadmark.sources.table import BatchId
from loadmark.sources.window import LoadWindow
from tests.support import query_duckdb, to_multiset, overridden, collect_row_multiset


def january(day):
    return utc(2025, 1, 1) + timedelta(days=day - 1)


WINDOW = LoadWindow(january(1), january(31))


def record_run(ledger, target, status, watermark):
    run = ledger.open(ledger.position(target), ["a", "b"], FULL, WINDOW)
    return (
        run
        if status == IN_PROGRESS
        else ledger.close(run, status, 1, (WINDOW.start, watermark))
    )


def test_watermark_comes_from_latest_complete_run_of_target(warehouse):
    ledger = Ledger(warehouse)
    record_run(ledger, "s.t", COMPLETE, january(9))
    record_run(ledger, "s.t", COMPLETE, january(5))
    record_run(ledger, "s.other", COMPLETE, january(20))
    record_run(ledger, "s.t", ERROR, january(30))
    record_run(ledger, "s.t", IN_PROGRESS, None)
    state = Ledger(warehouse).position("s.t")
    assert (state.mark, ledger.last_key()) == (january(5), 5)
    assert collect_row_multiset(
        ledger.runs().filter("etl_runs_key > 3"), "status", "sources"
    ) == to_multiset((ERROR, "a, b"), (IN_PROGRESS, "a, b"))


def test_concurrent_runs_get_distinct_keys(warehouse):
    ledger = Ledger(warehouse)
    states = [ledger.position(target) for target in ("s.a", "s.b")]
    assert [ledger.open(state, [], FULL, WINDOW).etl_runs_key for state in states] == [
        1,
        2,
    ]


def test_many_concurrent_runs_all_complete(warehouse):
    def run_load(index):
        return record_run(Ledger(warehouse), f"s.t{index}", COMPLETE, january(2))

    with ThreadPoolExecutor(32) as pool:
        assert len(list(pool.map(run_load, range(32)))) == 32
    expected = to_multiset(*((key, COMPLETE) for key in range(1, 33)))
    assert (
        collect_row_multiset(Ledger(warehouse).runs(), "etl_runs_key", "status")
        == expected
    )


def test_watermark_lookup_reads_only_target_files(warehouse):
    ledger = Ledger(warehouse)
    for target in "s.t", "s.other":
        record_run(ledger, target, COMPLETE, january(9))
    other_target_files = list(Path(warehouse.root).glob("**/s.other/*.parquet"))
    for file in other_target_files:
        file.write_text("deliberately corrupted for this test")
    assert other_target_files and ledger.position("s.t").mark == january(9)


def test_run_closed_during_ledger_rewrite_is_preserved(warehouse):
    ledger = Ledger(warehouse)
    run = record_run(ledger, "s.t", IN_PROGRESS, None)

    def close_run_during_rewrite(events_df):
        ledger.close(run, COMPLETE, 1, (january(1), january(7)))
        return events_df

    ledger.rewrite(close_run_during_rewrite)
    assert ledger.position("s.t").mark == january(7)
    assert record_run(ledger, "s.t", ERROR, None).etl_runs_key == 2


def test_ledger_supports_point_in_time_reads(warehouse):
    ledger = Ledger(warehouse, clock=iter([january(2), january(4)]).__next__)
    record_run(ledger, "s.t", COMPLETE, january(1))
    statuses = [
        collect_row_multiset(ledger.runs(as_of=january(day)), "status")
        for day in (1, 2, 4)
    ]
    assert statuses == [
        to_multiset(),
        to_multiset((IN_PROGRESS,)),
        to_multiset((COMPLETE,)),
    ]


def test_runs_record_session_environment(spark, warehouse):
    with overridden(spark, {ENVIRONMENT_SETTING: "DEVELOPMENT"}):
        assert (
            record_run(Ledger(warehouse), "s.t", IN_PROGRESS, None).environment
            == "DEVELOPMENT"
        )
    assert (
        record_run(Ledger(warehouse), "s.t", IN_PROGRESS, None).environment
        == "PRODUCTION"
    )


def test_streaming_batch_logging_is_idempotent(warehouse):
    ledger = Ledger(warehouse)
    for target, batch_no in ("s.a", 0), ("s.a", 0), ("s.b", 0), ("s.a", 1):
        ledger.log_batch(target, ["feed"], BatchId(batch_no), WINDOW, 3)
    assert collect_row_multiset(ledger.events(), "target_table") == to_multiset(
        ("s.a",), ("s.b",), ("s.a",)
    )


@pytest.mark.parametrize("mode", [BY_COUNT, BY_AGE])
def test_retention_preserves_watermark_and_last_key(warehouse, mode):
    backdated_ledger = Ledger(warehouse, clock=lambda: january(1))
    for status in COMPLETE, COMPLETE, ERROR, ERROR:
        record_run(backdated_ledger, "s.t", status, january(3))
    ledger = Ledger(warehouse, clock=lambda: january(20))
    apply_retention(ledger, mode, 1)
    assert collect_row_multiset(ledger.events(), "etl_runs_key") == to_multiset(
        (2,), (4,)
    )
    assert ledger.position("s.t").mark == january(3)


def test_retention_report_reconciles_with_run_count(spark, awkward_dir, warehouse):
    retained_counts = collect_row_multiset(
        ledger_retention(spark, awkward_dir, warehouse), "mode"
    )
    total_runs = len(query_duckdb(awkward_dir, "FROM etl_runs"))
    expected = to_multiset(
        *(
            (mode, count, total_runs - count)
            for (mode,), count in retained_counts.items()
        )
    )
    assert collect_row_multiset(warehouse.read("audit.retention_report")) == expected


@pytest.mark.parametrize(
    "rules, request_, start, end",
    [
        (WindowRules(3), NEXT_WINDOW, 10, 13),
        (WindowRules(30), NEXT_WINDOW, 10, 20),
        (WindowRules(3, increment_sdt=True), NEXT_WINDOW, 11, 14),
        (WindowRules(3, lookback_days=2), NEXT_WINDOW, 8, 13),
        (WindowRules(30), LoadRequest(FULL), 10, 40),
        (WindowRules(30), LoadRequest(FULL, date(2025, 1, 2), 45), 2, 47),
        (
            WindowRules(30),
            LoadRequest(FULL, date(2025, 1, 2), end=date(2025, 1, 5)),
            2,
            5,
        ),
    ],
)
def test_next_window_applies_rules_and_request_to_watermark(
    rules, request_, start, end
):
    state = TargetState("s.t", january(10))
    window = rules.next_window(request_, state, now=january(20))
    assert window == LoadWindow(january(start), january(end))


def test_next_window_requires_watermark_or_start_date():
    with pytest.raises(NoMarkError, match="s.t"):
        WindowRules().next_window(NEXT_WINDOW, TargetState("s.t", None), january(1))


def test_data_dates_are_clamped_to_window():
    assert WINDOW.clamp(utc(1970, 1, 1), utc(2099, 1, 1)) == (january(1), january(31))
    assert WINDOW.clamp(None, None) == (january(1), january(1))


def test_last_backfill_window_is_truncated_but_never_empty():
    first = date(2025, 1, 1)
    middle = date(2025, 1, 6)
    last = date(2025, 1, 8)
    assert backfill_days(first, last, 5) == [(first, middle), (middle, last)]
    assert backfill_days(first, middle, 5) == [(first, middle)]
    assert backfill_days(last, first, 5) == backfill_days(first, first, 5) == []


def test_arguments_are_parsed_in_any_order():
    assert parse_arguments([]) == NEXT_WINDOW
    assert parse_arguments(
        ["config=F45", "project=trades", "sdt=2025-11-01"]
    ) == LoadRequest(FULL, date(2025, 11, 1), 45, project="trades")
    assert parse_arguments(["sdt=2025-11-01", "config=F"]).days is None


@pytest.mark.parametrize(
    "arguments",
    [
        "sdt=2025-11-01",
        "config=F",
        "sdt=2025-11-01 config=F config=F",
        "sdt=2025-11-1 config=F",
        "sdt=2025-02-30 config=F",
        "sdt=2025-11-01 config=I",
        "days=3",
        "project",
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SettingsError):
        parse_arguments(arguments.split())
