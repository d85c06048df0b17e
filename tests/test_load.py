"""The load job over a few orders. Their unreadable amounts are made up for the tests."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadmark.errors import MissingColumnError, NoMarkError
from loadmark.functions.dates import utc
from loadmark.jobs import loads
from loadmark.ledger.store import COMPLETE, ERROR, FULL, IN_PROGRESS, Ledger
from loadmark.operators.checks import ForeignKey, InRange
from loadmark.operators.drift import schema_changes
from loadmark.operators.merge import MergeCounts
from loadmark.operators.transform import Transform
from loadmark.plans.arguments import LoadRequest
from loadmark.plans.backfill import backfill
from loadmark.plans.continuous import load_continuously
from loadmark.plans.deletes import flag_deleted_rows
from loadmark.plans.evolution import AddColumn, SetDefault, evolve
from loadmark.plans.load import SOURCE_COLUMNS, LoadJob
from loadmark.plans.preview import preview
from loadmark.plans.quarantine import QuarantineRelease, latest_corrections
from loadmark.plans.settings import AUDIT_COLUMNS, FeedSettings, LoadSettings
from loadmark.plans.windows import WindowRules
from loadmark.session import shared_folder
from loadmark.sources.files import FileSource
from loadmark.sources.layout import Layout
from loadmark.sources.source import ConnectorSource
from loadmark.sources.stage_file import read_stage_files
from loadmark.sources.table import TableSpec
from tests.support import (
    Stopped,
    to_multiset,
    get_changed_partitions,
    collect_row_multiset,
    stopping_after,
    retry_until_complete,
    write_rows,
)


def march(day):
    return utc(2025, 3, day)


NOW = march(31)
FIRST_TEN_DAYS_REQUEST = LoadRequest(FULL, date(2025, 3, 1))
TARGET_COLUMNS_DDL = (
    f"code string, amount int, made timestamp, changed timestamp, {AUDIT_COLUMNS}"
)
ORDERS_SPEC = TableSpec(
    "shop.orders", f"id bigint, {TARGET_COLUMNS_DDL}", key=("code",), surrogate_key="id"
)
AMOUNT_TRANSFORM = Transform(integers={"amount": "int"})


def make_order(code, amount, created_day, updated_day=None):
    return (
        code,
        amount,
        created_day and march(created_day),
        march(updated_day or created_day),
    )


@pytest.fixture
def job_over(warehouse, tmp_path):
    """Return a factory for load jobs whose source contains only the given orders."""

    def make_job(*orders, now=NOW, **overrides):
        schema = "code string, amount string, made timestamp, changed timestamp"
        source = FileSource(
            "shop.raw", write_rows(tmp_path / "orders.parquet", schema, orders)
        )
        settings = LoadSettings(
            source, ORDERS_SPEC, ("made", "changed"), AMOUNT_TRANSFORM
        )
        settings = replace(settings, **{"windows": WindowRules(10), **overrides})
        return LoadJob(warehouse, Ledger(warehouse, clock=lambda: now), settings)

    return make_job


@pytest.fixture
def no_stage_is_left(spark):
    before = set(Path(shared_folder(spark)).glob("stage-*"))
    yield
    assert set(Path(shared_folder(spark)).glob("stage-*")) == before


def test_each_run_resumes_from_watermark(job_over, no_stage_is_left):
    first = job_over(
        make_order("a", "1", 2), make_order("b", "2", 3, 5), now=march(12)
    ).run(FIRST_TEN_DAYS_REQUEST)
    assert (first.run.data_min_date, first.run.data_max_date) == (march(2), march(5))

    job = job_over(
        make_order("a", "1", 2), make_order("b", "", 3, 15), make_order("c", "3", 6, 30)
    )
    second = job.run()
    assert second.counts == MergeCounts(matched=1, inserted=1)
    assert (second.run.prev_max_date, second.run.data_max_date) == (march(5), march(15))
    assert collect_row_multiset(
        job.target.read(), "code", "amount", "etl_runs_key", "created_at"
    ) == to_multiset(
        ("a", 1, 1, march(12)), ("b", None, 2, march(12)), ("c", 3, 2, NOW)
    )


def test_run_without_watermark_raises_and_writes_nothing(job_over):
    job = job_over(make_order("a", "1", 2))
    with pytest.raises(NoMarkError, match="shop.orders"):
        job.run()
    assert job.ledger.last_key() == 0 and preview(job).isEmpty()


def test_empty_run_completes_with_watermark_at_window_start(job_over, no_stage_is_left):
    job = job_over(make_order("a", "1", 20))
    run = job.run(FIRST_TEN_DAYS_REQUEST).run
    assert (run.status, run.num_of_records, run.data_max_date) == (
        COMPLETE,
        0,
        march(1),
    )
    assert job.target.is_new()


@pytest.mark.parametrize(
    "second, changes, complaint",
    [
        (make_order("b", "1.5", 3), {}, "unreadable amount"),
        (make_order(None, "2", 3), {}, "null code"),
        (make_order("b", "2", None, 3), {}, "null made"),
        (make_order("a", "1", 2), {}, "code repeat"),
        (
            make_order("b", "-2", 3),
            {"checks": (InRange("positive", "amount", 1),)},
            "positive",
        ),
        (
            make_order("b", "1", 3),
            {"transform": replace(AMOUNT_TRANSFORM, unique=["amount"])},
            "by amount",
        ),
    ],
)
def test_invalid_data_leaves_target_and_watermark_unchanged(
    job_over, no_stage_is_left, second, changes, complaint
):
    job = job_over(make_order("a", "1", 2), second, **changes)
    assert complaint in str(job.run(FIRST_TEN_DAYS_REQUEST).error)
    assert collect_row_multiset(job.ledger.events(), "status") == to_multiset(
        (IN_PROGRESS,), (ERROR,)
    )
    assert job.target.is_new() and job.ledger.position(ORDERS_SPEC.name).mark is None


def test_foreign_key_is_validated_against_warehouse(job_over, warehouse, frame):
    warehouse.store("shop.codes", frame("code string", [("a",)]))
    checks = (ForeignKey("known", "code", "shop.codes", "code"),)
    assert (
        job_over(make_order("b", "1", 2), checks=checks)
        .run(FIRST_TEN_DAYS_REQUEST)
        .error
    )
    assert (
        not job_over(make_order("a", "1", 2), checks=checks)
        .run(FIRST_TEN_DAYS_REQUEST)
        .error
    )


def test_non_quality_error_is_recorded_and_raised(job_over):
    job = job_over(make_order("a", "1", 2), transform=Transform(strip=["gone"]))
    with pytest.raises(MissingColumnError, match="gone"):
        job.run(FIRST_TEN_DAYS_REQUEST)
    assert collect_row_multiset(job.ledger.runs(), "status") == to_multiset((ERROR,))


def test_unpopulated_target_column_is_named_in_error(job_over):
    extended_spec = replace(
        ORDERS_SPEC, columns=f"{ORDERS_SPEC.columns}, forgotten int"
    )
    with pytest.raises(MissingColumnError, match="forgotten"):
        job_over(make_order("a", "1", 2), target=extended_spec).run(
            FIRST_TEN_DAYS_REQUEST
        )


def test_load_succeeds_after_adding_column(job_over, warehouse):
    job_over(make_order("a", "1", 2)).run(FIRST_TEN_DAYS_REQUEST)
    changes = [AddColumn("tag", "string", "old"), SetDefault("tag", "new")]
    evolve(warehouse, ORDERS_SPEC.name, changes, NOW)
    job = job_over(make_order("a", "2", 2, 3), make_order("b", "3", 4))
    job.run()
    assert collect_row_multiset(job.target.read(), "amount", "tag") == to_multiset(
        (2, "old"), (3, "new")
    )


def test_supports_custom_connector_and_prepare_hook(job_over, tmp_path):
    source = ConnectorSource(
        "shop.raw", "parquet", {"path": f"{tmp_path}/orders.parquet"}
    )
    job = job_over(
        make_order("a", "one", 2),
        source=source,
        prepare=lambda df, _: df.replace("one", "1"),
    )
    job.run(FIRST_TEN_DAYS_REQUEST)
    assert collect_row_multiset(job.target.read(), "code", "amount") == to_multiset(
        ("a", 1)
    )


@pytest.mark.parametrize(
    "kind, stamps",
    [
        ("string", ["2025-03-01T01:00:00+02:00", "2025-03-11", "soon"]),
        ("date", [date(2025, 2, 28), date(2025, 3, 11), None]),
        ("timestamp_ntz", [datetime(2025, 2, 28, 23), datetime(2025, 3, 11), None]),
    ],
)
def test_naive_timestamps_are_treated_as_utc(job_over, tmp_path, kind, stamps):
    rows = [
        (str(index), "1", timestamp, timestamp)
        for index, timestamp in enumerate(stamps)
    ]
    schema = f"code string, amount string, made {kind}, changed {kind}"
    source = FileSource(
        "shop.raw", write_rows(tmp_path / "other.parquet", schema, rows)
    )
    job = job_over(
        source=source,
        transform=replace(AMOUNT_TRANSFORM, timestamps=["made", "changed"]),
    )
    assert job.run(FIRST_TEN_DAYS_REQUEST).run.data_max_date == march(11)
    assert collect_row_multiset(job.target.read(), "code", "changed") == to_multiset(
        ("1", march(11))
    )


def test_watch_schema_records_source_schema_drift(job_over, warehouse, tmp_path):
    job_over(now=march(20), watch_schema=True).run(FIRST_TEN_DAYS_REQUEST)
    schema = "code string, amount int, made timestamp, changed timestamp, unread date"
    path = write_rows(tmp_path / "other.parquet", schema, [])
    source = FileSource("shop.raw", path, columns=("code", "amount", "made", "changed"))
    job_over(source=source, watch_schema=True).run()
    drift_df = schema_changes(warehouse.read(SOURCE_COLUMNS))
    assert collect_row_multiset(drift_df, "column_name", "drift") == to_multiset(
        ("amount", "retyped"), ("unread", "added")
    )


def test_lenient_load_merges_or_quarantines_every_row(
    job_over, warehouse, no_stage_is_left
):
    old = make_order("a", "1", 2)
    new = make_order("a", "2", 2, 4)
    invalid = make_order("a", "x", 2, 9)
    job = job_over(
        old,
        old,
        new,
        new,
        new,
        invalid,
        make_order("b", "3", 3),
        newest_by=("changed",),
    )
    assert job.run(FIRST_TEN_DAYS_REQUEST).run.num_of_records == 2
    assert collect_row_multiset(job.target.read(), "code", "amount") == to_multiset(
        ("a", 2), ("b", 3)
    )
    quarantine_df = warehouse.read("shop.orders_quarantine")
    assert collect_row_multiset(
        quarantine_df, "reason", "copies", "raw.amount"
    ) == to_multiset(
        ("superseded", 2, "1"), ("repeated", 2, "2"), ("unreadable amount", 1, "x")
    )


def test_lookback_loads_late_rows_without_rewinding_watermark(job_over):
    job_over(make_order("a", "1", 8)).run(FIRST_TEN_DAYS_REQUEST)
    job = job_over(make_order("late", "1", 7), windows=WindowRules(10, lookback_days=2))
    assert job.run().run.data_max_date == march(8)
    assert collect_row_multiset(job.target.read(), "code") == to_multiset(
        ("a",), ("late",)
    )


def test_run_not_yet_due_leaves_watermark_unchanged(job_over):
    job = job_over(
        make_order("a", "1", 8),
        now=march(8),
        windows=WindowRules(10, increment_sdt=True),
    )
    assert [
        outcome.run.data_max_date for outcome in job.catch_up(FIRST_TEN_DAYS_REQUEST)
    ] == [march(8)] * 2


@pytest.mark.parametrize("skip, loaded", [(False, 1), (True, 2)])
def test_long_data_gap_stalls_job_unless_empty_windows_are_skipped(
    job_over, skip, loaded
):
    rules = WindowRules(10, skip_quiet_windows=skip)
    job = job_over(make_order("a", "1", 9), make_order("b", "1", 28), windows=rules)
    assert (
        sum(outcome.counts.inserted for outcome in job.catch_up(FIRST_TEN_DAYS_REQUEST))
        == loaded
    )


def test_source_without_change_timestamps_is_fully_loaded_and_exported(
    spark, job_over, tmp_path
):
    job = job_over(
        make_order("a;b", "1", 25), change_stamps=(), export_to=str(tmp_path / "out")
    )
    (outcome,) = job.catch_up(FIRST_TEN_DAYS_REQUEST)
    assert (outcome.counts.inserted, outcome.run.data_max_date) == (1, march(11))
    exported_df = read_stage_files(
        spark, str(tmp_path / "out" / "1"), TARGET_COLUMNS_DDL
    )
    assert collect_row_multiset(exported_df) == collect_row_multiset(
        job.target.read().drop("id")
    )


def test_backfill_resumes_and_retries_only_incomplete_windows(job_over, monkeypatch):
    period = date(2025, 3, 1), date(2025, 3, 25), 10
    job = job_over(
        make_order("a", "1", 2), make_order("b", "x", 12), make_order("c", "3", 22)
    )
    original_run = job.run

    def interrupt_third_window(request):
        if request.start == date(2025, 3, 21):
            raise InterruptedError
        return original_run(request)

    monkeypatch.setattr(job, "run", interrupt_third_window)
    with pytest.raises(InterruptedError):
        backfill(job, *period)

    repaired_job = job_over(
        make_order("a", "1", 2), make_order("b", "2", 12), make_order("c", "3", 22)
    )
    report_columns = "window_no", "status", "target_rows"
    resumed = collect_row_multiset(backfill(repaired_job, *period), *report_columns)
    assert resumed == to_multiset((1, COMPLETE, 1), (2, ERROR, 1), (3, COMPLETE, 2))
    retried = collect_row_multiset(
        backfill(repaired_job, *period, retry_failed=True), *report_columns
    )
    assert retried == to_multiset((1, COMPLETE, 1), (2, COMPLETE, 3), (3, COMPLETE, 2))
    assert repaired_job.ledger.last_key() == 4


def test_interrupted_backfill_does_not_repeat_completed_run(job_over, monkeypatch):
    period = date(2025, 3, 1), date(2025, 3, 21), 10
    job = job_over(make_order("a", "1", 2), make_order("b", "2", 12))
    original_run = job.run
    monkeypatch.setattr(job, "run", lambda request: original_run(request) and 1 / 0)
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            backfill(job, *period)
    assert collect_row_multiset(
        backfill(job, *period), "window_no", "target_rows"
    ) == to_multiset((1, 1), (2, 2))
    assert collect_row_multiset(job.ledger.runs(), "status") == {(COMPLETE,): 2}


def test_daily_loads_write_only_affected_partitions_and_scan_source_once(
    spark, job_over
):
    extracted_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            extracted_count.add(len(batch))
            yield batch

    orders = [
        (str(n), "1", utc(2025, 3, n, 9), utc(2025, 3, n + 2, 9)) for n in range(1, 25)
    ]
    job = job_over(
        *orders,
        target=replace(ORDERS_SPEC, partition_by=Layout("made", days=1)),
        prepare=lambda df, _: df.mapInArrow(count_rows, df.schema),
    )
    job.run(FIRST_TEN_DAYS_REQUEST)
    for day in range(11, 21):
        previous_version, extracted_count.value = job.target.version(), 0
        job.run(LoadRequest(FULL, date(2025, 3, day), 1))
        expected_partitions = {
            f"2025-03-{created_day:02}" for created_day in (day - 2, day)
        }
        assert (
            get_changed_partitions(previous_version, job.target.version())
            == expected_partitions
            and extracted_count.value == 2
        )
    assert (
        len(collect_row_multiset(job.target.read(), "id"))
        == job.target.read().count()
        == 20
    )


def test_default_full_load_resumes_from_watermark_and_extends_past_now(job_over):
    job = job_over(
        make_order("a", "1", 8), now=march(9), windows=WindowRules(10, load_type=FULL)
    )
    with pytest.raises(NoMarkError):
        job.run()
    job.run(FIRST_TEN_DAYS_REQUEST)
    run = job.run().run
    assert (run.load_type, run.start_load_date, run.end_load_date) == (
        FULL,
        march(8),
        march(18),
    )


def test_null_if_unreadable_nullifies_and_reports_unparseable_values(
    job_over, warehouse
):
    lenient_transform = replace(AMOUNT_TRANSFORM, null_if_unreadable=["amount"])
    job = job_over(
        make_order("a", "x", 2),
        make_order("b", "x", 2),
        make_order("c", "3", 2),
        transform=lenient_transform,
    )
    job.run(FIRST_TEN_DAYS_REQUEST)
    assert collect_row_multiset(job.target.read(), "amount") == to_multiset(
        (None,), (None,), (3,)
    )
    assert collect_row_multiset(
        warehouse.read("shop.orders_unreadable")
    ) == to_multiset((1, "amount", "x", 2))


def test_soft_delete_tracks_deleted_and_restored_rows_without_moving_watermark(
    job_over,
):
    job_over(make_order("a", "1", 2), make_order("b", "2", 3)).run(
        FIRST_TEN_DAYS_REQUEST
    )
    flag_columns = "code", "is_deleted", "deleted_at", "etl_runs_key"

    flag_deleted_rows(
        job := job_over(make_order("a", "too bad to load", 20), make_order("B", "2", 3))
    )
    assert collect_row_multiset(job.target.read(), *flag_columns) == to_multiset(
        ("a", False, None, 1), ("b", True, NOW, 2)
    )
    flagged_version = job.target.version()
    flag_deleted_rows(job)
    assert job.target.version() == flagged_version

    flag_deleted_rows(
        job := job_over(
            make_order("a", "1", 2), make_order("b", "2", 1), make_order("c", "3", 4)
        )
    )
    assert job.run().run.prev_max_date == march(3)
    assert collect_row_multiset(job.target.read(), *flag_columns) == to_multiset(
        ("a", False, None, 1), ("b", False, None, 4), ("c", False, None, 5)
    )
    counts = collect_row_multiset(
        job.ledger.runs().filter("etl_runs_key IN (2, 3, 4)"), "num_of_records"
    )
    assert counts == to_multiset((1,), (0,), (0,))


def test_corrected_rows_are_released_from_quarantine_exactly_once_despite_crashes(
    job_over, warehouse, frame
):
    # Each row is identified by its creation date (the "made" column).
    orders = [
        make_order("a", "1", 1, 5),
        make_order("b", "1", 2, 9),
        *[make_order("a", "x", 3, 5)] * 2,
    ]
    orders += [
        make_order("b", "x", 4),
        make_order(None, "7", 5),
        make_order("d", "x", 6),
        make_order("e", "x", 7),
    ]
    job = job_over(*orders, newest_by=("changed", "made"))
    job.run(FIRST_TEN_DAYS_REQUEST)
    corrections = [
        (3, 1, None, "2"),
        (3, 2, None, "3"),
        (3, 3, None, None),
        (4, 1, None, "4"),
    ]
    corrections += [(5, 1, "c", None), (6, 1, None, "y"), (1, 1, None, "9")]
    schema = "made timestamp, turn int, code string, amount string"
    corrections = frame(schema, [(march(day), *rest) for day, *rest in corrections])
    release = QuarantineRelease(
        job, latest_corrections(corrections, "made", ["turn"]), "made"
    )

    for last_written_table in "shop.orders_quarantine_released", "shop.orders":
        with stopping_after(last_written_table), pytest.raises(Stopped):
            release.run()
    release.run()
    versions = job.target.version(), warehouse.table("shop.orders_quarantine").version()
    release.run()
    assert versions == (
        job.target.version(),
        warehouse.table("shop.orders_quarantine").version(),
    )
    assert collect_row_multiset(job.target.read(), "code", "amount") == to_multiset(
        ("a", 3), ("b", 1), ("c", 7)
    )
    outcomes = enumerate(
        ["updated", "superseded", "inserted", "still_bad", "waiting"], start=3
    )
    expected = to_multiset(*((march(day), outcome) for day, outcome in outcomes))
    assert collect_row_multiset(release.outcomes(), "made", "outcome") == expected
    assert collect_row_multiset(
        warehouse.read("shop.orders_quarantine"), "raw.code"
    ) == to_multiset(("d",), ("e",))
    assert (
        warehouse.read("shop.orders_quarantine_released")
        .agg(F.sum("copies"))
        .first()[0]
        == 4
    )
    assert job.ledger.position(ORDERS_SPEC.name).mark == march(9)


def test_continuous_load_ingests_new_files_despite_crashes(
    job_over, warehouse, tmp_path, request
):
    feed = FeedSettings(str(tmp_path / "inbox"))
    ordering_columns = ("changed", "amount")
    job = job_over(
        make_order("a", "9", 2),
        make_order("b", "1", 5),
        newest_by=ordering_columns,
        feed=feed,
    )
    job.run(FIRST_TEN_DAYS_REQUEST)
    request.getfixturevalue("stop_after_each_write")
    schema = "code string, amount string, made timestamp, changed timestamp"
    batches = [
        [make_order("a", "5", 2), make_order("b", "2", 4), make_order("c", "x", 3)],
        [make_order("a", "4", 2), make_order("c", "3", 3)],
    ]
    for batch_no, orders in enumerate(batches):
        write_rows(tmp_path / "inbox" / f"{batch_no}.parquet", schema, orders)
        assert (
            retry_until_complete(lambda: load_continuously(job, until_loaded=True)) >= 2
        )
    assert collect_row_multiset(job.target.read(), "code", "amount") == to_multiset(
        ("a", 5), ("b", 1), ("c", 3)
    )
    assert collect_row_multiset(
        warehouse.read("shop.orders_quarantine"), "raw.amount"
    ) == to_multiset(("x",))
    assert collect_row_multiset(job.ledger.runs(), "status", "data_max_date") == {
        (COMPLETE, march(5)): 3
    }


def test_interrupted_attempts_stay_in_progress_and_share_window_start(
    spark, data_dir, warehouse
):
    loads.restart_stopped_load(spark, data_dir, warehouse)
    attempts = Ledger(warehouse).runs().orderBy("etl_runs_key").tail(3)
    assert [run.status for run in attempts] == [IN_PROGRESS, IN_PROGRESS, COMPLETE]
    assert len({run.start_load_date for run in attempts}) == 1


def test_first_load_adds_target_comments_and_is_idempotent(spark, data_dir, warehouse):
    loads.first_load(spark, data_dir, warehouse)
    target = warehouse.table("datastore.tx_target")
    loaded_version = target.version()
    loads.first_load(spark, data_dir, warehouse)
    assert target.version() == loaded_version
    comments_df = warehouse.comments(target.spec.name).dropna(subset="comment")
    assert collect_row_multiset(comments_df, "column_name") == to_multiset(
        (None,), ("tx_key",), ("etl_runs_key",)
    )
