"""Boundary tests for jobs, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from loadmark.functions.dates import utc
from loadmark.jobs import estimates, facts, loads, monitoring, reconciliation, reports
from loadmark.plans.lookback import learned_rules
from tests.support import to_multiset, collect_row_multiset, write_input

TRADE_COLUMNS = "trade_id account_id symbol commission traded_at"
RUN_COLUMNS = "etl_runs_key target_table status"
TIMED_RUN_COLUMNS = (
    f"{RUN_COLUMNS} script_execution_start_time script_execution_end_time"
)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def given(tmp_path, data_dir):
    return partial(write_input, tmp_path, data_dir)


def test_trailing_week_includes_days_before_period_but_month_to_date_does_not(
    spark, given
):
    given("instruments", "symbol", [("A",), ("idle",)])
    timestamps = [
        utc(2025, 6, 25) - ONE_MICROSECOND,
        utc(2025, 6, 25),
        utc(2025, 7, 1),
        utc(2025, 7, 3) - ONE_MICROSECOND,
    ]
    trades = [
        (n, 1, "A", Decimal(10**n), traded_at) for n, traded_at in enumerate(timestamps)
    ]
    input_dir = given(
        "share_trades",
        TRADE_COLUMNS,
        [*trades, *trades, (9, 1, "a", Decimal(5), timestamps[2])],
    )
    first_day = date(2025, 7, 1)
    second_day = date(2025, 7, 2)
    assert collect_row_multiset(
        reports.moving_revenue(spark, input_dir, first_day, second_day)
    ) == to_multiset(
        ("A", first_day, 100, 110, 100),
        ("A", second_day, 1000, 1100, 1100),
        ("idle", first_day, 0, 0, 0),
        ("idle", second_day, 0, 0, 0),
    )


def test_boundary_amount_falls_in_higher_bucket(spark, given):
    versions = [
        (1, "w", "old", utc(2024, 1, 1), True),
        (2, "w", "gold", utc(2025, 1, 1), True),
    ]
    versions.append((3, "w", "closed", utc(2025, 6, 1), False))
    given(
        "account_dim", "account_key wallet_address tier valid_from is_current", versions
    )
    amounts = [
        ("w", "0.099999999999999999"),
        ("w", "0.1"),
        ("w", "1"),
        ("w", "10"),
        ("W", "0"),
    ]
    rows = [(sender, Decimal(amount)) for sender, amount in amounts] + [(None, None)]
    input_dir = given("tx_target", "sender_address ethereum_amount", rows)
    assert collect_row_multiset(
        reports.amount_buckets(spark, input_dir), "tier", "bucket", "share_of_tier"
    ) == to_multiset(
        *(("gold", bucket, 0.25) for bucket in ("small", "medium", "large", "huge")),
        ("unknown", "zero", 0.5),
        ("unknown", "missing", 0.5),
    )


def test_month_without_trades_marks_account_stopped_then_started(spark, given):
    monthly_commissions = [(7, Decimal(-4)), (8, Decimal(2)), (10, None)]
    trades = [
        (month, 1, "A", commission, utc(2025, month, 1))
        for month, commission in monthly_commissions
    ]
    input_dir = given("share_trades", TRADE_COLUMNS, trades)
    deltas_df = reports.revenue_period_delta(spark, input_dir)
    assert collect_row_multiset(
        deltas_df.selectExpr("month(month_start)", "delta", "growth", "movement")
    ) == to_multiset(
        (7, -4, None, "started"),
        (8, 6, 1.5, "up"),
        (9, -2, -1.0, "stopped"),
        (10, 0, None, "started"),
        (11, 0, None, "stopped"),
    )


def test_watermark_stall_requires_three_runs_without_progress(spark, given):
    watermark_days = [1, 1, 1, 5, 5, 4, 9, 4, 6]
    statuses = ["Complete"] * 6 + ["Error"] + ["Complete"] * 2
    runs = [
        (n, "s.t", statuses[n], utc(2025, 7, day), 10)
        for n, day in enumerate(watermark_days)
    ]
    input_dir = given("etl_runs", f"{RUN_COLUMNS} data_max_date num_of_records", runs)
    expected_stall = "s.t", 4, 7, 3, 30, utc(2025, 7, 4), False
    assert collect_row_multiset(
        monitoring.stalled_marks(spark, input_dir)
    ) == to_multiset(expected_stall)


def test_run_of_exactly_twenty_minutes_meets_sla(spark, given):
    start = utc(2025, 12, 31, 22)
    sla_deadline = start + timedelta(minutes=20)
    timeout = start + timedelta(hours=1)
    end_times = [
        sla_deadline,
        sla_deadline + ONE_MICROSECOND,
        timeout,
        timeout + ONE_MICROSECOND,
        None,
    ]
    runs = [
        (n, "s.t", "Complete" if n == 2 else "Error", start, end)
        for n, end in enumerate(end_times)
    ]
    breaches_df = monitoring.run_sla_breaches(
        spark, given("etl_runs", TIMED_RUN_COLUMNS, runs)
    )
    assert collect_row_multiset(
        breaches_df, "etl_runs_key", "finding", "recovered_by"
    ) == to_multiset(
        (1, "over_sla", 2),
        (2, "over_sla", None),
        (3, "over_timeout", None),
        (4, "abandoned", None),
    )


def test_adjacent_run_does_not_count_toward_backfill_window(spark, given):
    targets = [("s.t", 10, date(2025, 12, 10)), ("s.late", 10, date(2026, 1, 1))]
    given("load_targets", "target_table max_days_to_load forced_sdt", targets)
    dec_10, dec_20, dec_30 = (utc(2025, 12, day) for day in (10, 20, 30))
    windows = [
        (dec_10, dec_20),
        (dec_10, dec_20 + ONE_MICROSECOND),
        (dec_30 + ONE_MICROSECOND, dec_30 + ONE_MICROSECOND),
    ]
    runs = [("s.t", "Complete", *window) for window in windows]
    runs.append(("s.t", "Error", dec_10, dec_30))
    input_dir = given(
        "etl_runs", "target_table status start_load_date end_load_date", runs
    )
    assert collect_row_multiset(
        monitoring.plan_backfill_windows(spark, input_dir)
    ) == to_multiset(
        ("s.t", 1, dec_10, dec_20, 2),
        ("s.t", 2, dec_20, dec_30, 1),
        ("s.t", 3, dec_30, utc(2026, 1, 1), 0),
    )


def test_mismatch_is_silent_when_update_timestamps_match(spark, given):
    updated_at = utc(2025, 7, 1)
    source_rows = [
        ("10", "a", "same", None),
        ("9", "a", None, None),
        ("1", "b", "new", updated_at),
    ]
    source_rows.append(("2", "c", None, updated_at))
    given("tx_source", "id tx_hash required_field source_updated_at", source_rows)
    target_rows = [
        ("a", "same", None),
        ("b", "New", None),
        ("c", None, updated_at),
        ("d", "alone", updated_at),
    ]
    input_dir = given(
        "tx_target", "tax_hash required_field source_updated_at", target_rows
    )
    mismatches = collect_row_multiset(
        reconciliation.column_mismatches(spark, input_dir)
    )
    assert len(mismatches) == 7
    assert (
        to_multiset(("required_field", 3, 2, 1, "a"), ("gas_limit", 3, 0, 0, None))
        <= mismatches
    )


def test_only_trades_at_or_after_late_change_are_restated(spark, given):
    changed_at = utc(2025, 8, 1, 12)
    version = 1, 1, "basic", utc(2024, 1, 1), True
    given("account_dim", "account_key account_id tier valid_from is_current", [version])
    changes = [(1, 1, "gold", changed_at), (2, 1, "basic", utc(2025, 9, 1))]
    given("account_changes", "change_id account_id tier changed_at", changes)
    timestamps = [changed_at - ONE_MICROSECOND, changed_at, utc(2025, 9, 1)]
    trades = [
        (n, 1, "A", Decimal(10**n), traded_at) for n, traded_at in enumerate(timestamps)
    ]
    restated_df = facts.dates_to_restate(
        spark, given("share_trades", TRADE_COLUMNS, trades * 2)
    )
    assert collect_row_multiset(restated_df) == to_multiset(
        (changed_at.date(), 1, 1, 10)
    )


def test_back_to_back_runs_do_not_overlap(spark, given):
    intervals = [
        ("s.t", 0, 30),
        ("s.t", 10, 15),
        ("s.t", 20, 25),
        ("s.t", 30, 40),
        ("s.other", 5, 50),
    ]
    runs = [
        (n, target, "Complete", utc(2025, 7, 1, 0, start), utc(2025, 7, 1, 0, end))
        for n, (target, start, end) in enumerate(intervals)
    ]
    overlaps_df = monitoring.overlapping_runs(
        spark, given("etl_runs", TIMED_RUN_COLUMNS, runs)
    )
    assert collect_row_multiset(
        overlaps_df, "etl_runs_key", "running_key", "early_seconds"
    ) == to_multiset((1, 0, 1200.0), (2, 0, 600.0))


def test_run_order_groups_cyclic_targets_and_ignores_self_dependencies(spark, given):
    runs = [
        ("a", "Error", "d"),
        ("a", "Complete", "origin, a"),
        ("b", "Error", "a, c"),
        ("c", "In Progress", "b, b"),
        ("d", "Complete", "a, c"),
        ("e", "Error", "e, d,a"),
    ]
    rows = [(key, *run) for key, run in enumerate(runs)]
    input_dir = given("etl_runs", f"{RUN_COLUMNS} sources", rows)
    assert collect_row_multiset(
        monitoring.plan_run_order(spark, input_dir).drop("last_status")
    ) == to_multiset(
        ("a", "a", 1, True, 1, None),
        ("b", "b", 2, True, 2, "c"),
        ("c", "b", 2, True, 2, "b"),
        ("d", "d", 1, False, 3, "b"),
        ("e", "e", 1, True, 1, None),
    )


def test_learned_lookback_covers_exact_quantile_and_sets_window_rules(
    spark, given, warehouse
):
    given("tx_feed", "", [])
    given("account_changes", "", [])
    timestamp_pairs = [(utc(2025, 7, 1), utc(2025, 7, 2) - ONE_MICROSECOND)] * 19 + [
        (utc(2025, 7, 1), utc(2025, 7, 4))
    ]
    timestamp_pairs.append((utc(2025, 12, 20), utc(2025, 12, 22)))
    trades = [(trade_id, *pair) for trade_id, pair in enumerate(timestamp_pairs)]
    input_dir = given("share_trades", "trade_id traded_at received_at", trades)
    lookback_df = estimates.learned_lookback(
        spark, input_dir, warehouse, (950, 951)
    ).drop("source")
    assert collect_row_multiset(lookback_df) == to_multiset(
        (950, 20, 0, 1, 1, 1, 0), (951, 20, 3, 1, 0, 1, 2)
    )
    assert learned_rules(warehouse, "share_trades", 951).lookback_days == 3


def test_custom_project_labels_recency_relative_to_run_time(spark, given, warehouse):
    today = utc(2025, 12, 31)
    past_day = utc(2025, 7, 1)
    rows = [
        ("a", "07/01/2025", past_day, past_day),
        ("b", "31/12/2025", today - ONE_MICROSECOND, today - ONE_MICROSECOND),
        ("c", "soon", today, today),
        ("d", "2026-01-01", today, utc(2026, 1, 1)),
        ("e", "", None, today),
        ("f", None, past_day + ONE_MICROSECOND, past_day + ONE_MICROSECOND),
    ]
    input_dir = given(
        "tx_source", "id event_date source_created_at source_updated_at", rows * 2
    )
    loaded_df = loads.custom_project_load(spark, input_dir, warehouse)
    assert collect_row_multiset(
        loaded_df, "id", "event_date", "recency", "run_no"
    ) == to_multiset(
        ("a", past_day.date(), "earlier", 1),
        ("b", today.date(), "yesterday", 2),
        ("c", None, "today", 2),
        ("d", date(2026, 1, 1), "later", 2),
        ("f", None, "earlier", 2),
    )
    report_df = warehouse.read("datastore.recent_transactions_unreadable")
    assert collect_row_multiset(report_df) == to_multiset((2, "event_date", "soon", 1))
