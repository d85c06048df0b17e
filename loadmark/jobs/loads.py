"""Data store load jobs: incremental and full loads, backfills, recovery and quarantine.

A new warehouse is bootstrapped from the existing ``tx_target`` and ``etl_runs`` tables, without
copying or modifying their files.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, nullif
from pyspark.sql.types import StructType

from loadmark.errors import NoMarkError, QualityError
from loadmark.functions.amounts import sum_or_zero
from loadmark.functions.dates import utc
from loadmark.jobs import projects
from loadmark.jobs.inputs import AS_OF, FIRST_DAY, find_input_path, read_input
from loadmark.jobs.projects import (
    DEDUP_ORDER_COLUMNS,
    TRANSACTIONS,
    get_project_settings,
)
from loadmark.ledger.store import FULL, Clock, Ledger
from loadmark.operators.combine import union_all
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.merge import MergeCounts, upsert
from loadmark.operators.skew import lookup_join
from loadmark.operators.transform import FAULT
from loadmark.plans.arguments import NEXT_WINDOW, LoadRequest, parse_arguments
from loadmark.plans.backfill import backfill
from loadmark.plans.batches import quarantine_name
from loadmark.plans.deletes import flag_deleted_rows
from loadmark.plans.load import LoadJob, RunResult
from loadmark.plans.preview import preview
from loadmark.plans.quarantine import QuarantineRelease, latest_corrections
from loadmark.plans.settings import LoadSettings
from loadmark.plans.windows import WindowRules, backfill_days
from loadmark.session import create_small_df
from loadmark.sources.layout import Layout
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import Table, TableSpec
from loadmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Three full loads of past periods, then an incremental run that resumes where they end.
AUDITED_REQUESTS = (
    LoadRequest(FULL, date(2025, 9, 10), 10),
    LoadRequest(FULL, date(2025, 6, 1), 10),
    LoadRequest(FULL, date(2025, 11, 1), 20),
    NEXT_WINDOW,
)
CATCH_UP_RUNS = TableSpec(
    "audit.catch_up_runs",
    """
    run_no int, load_type string, start_load_date timestamp, end_load_date timestamp,
    num_of_records bigint, inserted bigint, data_min_date timestamp, data_max_date timestamp
    """,
)
MERGED_DATES = TableSpec(
    "audit.merged_dates",
    """
    load_no int, confirmed_date date, inserted bigint, updated bigint, moved_in bigint,
    moved_out bigint, rows_after bigint, amount_after decimal(38,18)
    """,
)
# Target columns included in the quarantine release report.
RELEASE_OUTPUT_COLUMNS = (
    "tx_key",
    "etl_runs_key",
    "raw_number_value",
    "ethereum_amount",
    "transaction_index",
    "sender_address",
    "event_date",
    "raw_id_str",
    "raw_value_float",
    "source_created_at",
    "source_updated_at",
    "created_at",
    "modified_at",
)
LATEST_TRADES = TableSpec(
    "datastore.last_trades",
    """
    row_key bigint, account_id bigint, symbol string, trade_id bigint, quantity int,
    price decimal(12,4), received_at timestamp, first_batch int, last_batch int
    """,
    key=("account_id", "symbol"),
    surrogate_key="row_key",
    partition_by=Layout("account_id", buckets=16),
)


def bootstrap_load_job(
    warehouse: Warehouse, data_dir: str, settings: LoadSettings, clock: Clock
) -> LoadJob:
    """Create a job that resumes from the target and ledger in ``data_dir``, if they exist."""
    _seed_target(warehouse, data_dir, settings)
    history_path = find_input_path(warehouse.spark, data_dir, "etl_runs")
    return LoadJob(warehouse, Ledger(warehouse, history_path, clock), settings)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all source rows as a load would; ``is_bad`` flags rows that would fail the load."""
    settings = projects.transactions(data_dir)
    columns = StructType.fromDDL(projects.CLEAN_TRANSACTION_COLUMNS).names
    cleaned = settings.clean(settings.source.read(spark))
    return cleaned.select(*columns, col(FAULT).isNotNull().alias("is_bad"))


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    arguments: Sequence[str] = (),
    now: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Run the scheduled load: merge changes since the watermark and return the target table.

    Pass ``name=value`` arguments to load a different project or window. A rejected or failed run
    leaves the target unchanged; the error is logged, or raised if ``strict`` is set.
    """
    request = parse_arguments(arguments)
    job = _bootstrap_job_at(
        now, spark, data_dir, warehouse, get_project_settings(request.project, data_dir)
    )
    if not strict:
        _try_run(job, request)
    elif error := job.run(request).error:
        raise error
    return job.target.read()


def full_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    arguments: Sequence[str] = ("sdt=2025-11-01", "config=F45"),
    now: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Reload the given period regardless of the watermark and return the target table."""
    return incremental_load(spark, data_dir, warehouse, arguments, now, strict)


def first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    arguments: Sequence[str] = ("sdt=2025-12-02", "config=F"),
    now: datetime = AS_OF,
) -> DataFrame:
    """Create a documented target table and its ledger from scratch, and run the initial load.

    With no watermark for an incremental run, this falls back to the full load in ``arguments``.
    A previously loaded target is left unchanged.
    """
    job = _create_job(
        now, warehouse or Warehouse(spark), projects.transactions(data_dir)
    )
    if job.target.is_new() and _try_run(job, NEXT_WINDOW) is None:
        job.run(parse_arguments(arguments))
    return job.target.read()


def preview_next_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Dry-run the next incremental load, counting the rows it would insert, update or fail on."""
    return preview(_bootstrap_job_at(now, spark, data_dir, warehouse))


def audited_run_sequence(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    requests: Sequence[LoadRequest] = AUDITED_REQUESTS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run the requests in order, continuing after failures, and return their ledger rows."""
    job = _bootstrap_job_at(now, spark, data_dir, warehouse)
    results = [_try_run(job, request) for request in requests]
    run_keys = [result.run.etl_runs_key for result in results if result]
    runs = job.ledger.runs().filter(col("etl_runs_key").isin(run_keys))
    window_columns = "prev_max_date", "start_load_date", "end_load_date"
    result_columns = "status", "num_of_records", "data_min_date", "data_max_date"
    return runs.select("etl_runs_key", "load_type", *window_columns, *result_columns)


def restart_stopped_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Simulate crash recovery with two interrupted attempts and a third that runs to completion.

    The first stops after staging and the second after publishing, the worst-case failure points.
    Attempts start ten minutes apart, each as a new job that relies only on persisted state.
    """
    warehouse = warehouse or Warehouse(spark)

    def create_job_after(minutes: int) -> LoadJob:
        return _bootstrap_job_at(
            now + timedelta(minutes=minutes), spark, data_dir, warehouse
        )

    with suppress(NoMarkError, QualityError):
        create_job_after(0).start().stage()
    with suppress(NoMarkError, QualityError):
        second_attempt = create_job_after(10).start()
        second_attempt.publish(second_attempt.stage())
    _try_run(create_job_after(20), NEXT_WINDOW)
    value_columns = (
        "id",
        "ethereum_amount",
        "sender_address",
        "is_valid",
        "source_updated_at",
    )
    return warehouse.read(TRANSACTIONS).select(
        "tax_hash",
        "tx_key",
        "etl_runs_key",
        *value_columns,
        "created_at",
        "modified_at",
    )


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    project: str = "transactions",
    start: date = FIRST_DAY,
    end: date = AS_OF.date(),
    load_days: int = 30,
    now: datetime = AS_OF,
) -> DataFrame:
    """Backfill a project one window at a time and report the outcome of each window."""
    warehouse = warehouse or Warehouse(spark)
    settings = get_project_settings(project, data_dir)
    _seed_target(warehouse, data_dir, settings)
    return backfill(_create_job(now, warehouse, settings), start, end, load_days)


def catch_up_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = FIRST_DAY,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load trades from ``start`` in successive runs until the watermark stops advancing."""
    job = _create_job(now, warehouse or Warehouse(spark), projects.trades(data_dir))
    records = [
        vars(result.run) | {"run_no": run_no, "inserted": result.counts.inserted}
        for run_no, result in enumerate(job.catch_up(LoadRequest(FULL, start)), start=1)
    ]
    report = job.warehouse.create(CATCH_UP_RUNS)
    report.replace(records)
    return report.read()


def quarantine_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load all valid rows from the entire source and return the target table.

    Invalid, superseded and duplicate rows are written to ``datastore.tx_target_quarantine``.
    """
    settings = replace(projects.transactions(data_dir), newest_by=DEDUP_ORDER_COLUMNS)
    job = _bootstrap_job_at(now, spark, data_dir, warehouse, settings)
    job.run_whole_source()
    return job.target.read()


def lookback_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lookback_days: int = 10,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run an incremental load with a lookback window and report the merge action for each row.

    ``behind_mark`` flags late-arriving rows that a run starting at the watermark would miss.
    """
    settings = replace(
        projects.transactions(data_dir),
        windows=WindowRules(lookback_days=lookback_days),
        newest_by=DEDUP_ORDER_COLUMNS,
        reported=("ethereum_amount", "source_updated_at"),
    )
    job = _bootstrap_job_at(now, spark, data_dir, warehouse, settings)
    result = _try_run(job, NEXT_WINDOW)
    run_keys = [result.run.etl_runs_key] if result else []
    return (
        job.actions.read()
        .filter(col("etl_runs_key").isin(run_keys))
        .drop("etl_runs_key")
    )


def upsert_composite_key(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    second_batch_from: datetime = utc(2025, 12, 1),
) -> DataFrame:
    """Upsert the latest trade per account and symbol in two batches, preserving surrogate keys."""
    table = (warehouse or Warehouse(spark)).create(LATEST_TRADES)
    key_columns = list(LATEST_TRADES.key)
    trades = read_input(spark, data_dir, "share_trades").dropna(subset=key_columns)
    trades = trades.select(*key_columns, "trade_id", "quantity", "price", "received_at")
    is_second_batch = col("received_at") >= second_batch_from
    for batch_no, in_batch in enumerate([~is_second_batch, is_second_batch], start=1):
        latest_trades = last_per_key(
            trades.filter(in_batch), key_columns, ["received_at", "trade_id"]
        )
        batch = latest_trades.withColumns(
            {"first_batch": lit(batch_no), "last_batch": lit(batch_no)}
        )
        with WorkFolder(spark, "stage") as work_folder:
            upsert(table, work_folder.keep(batch), keep=["first_batch"])
    return table.read()


def release_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF + timedelta(days=1),
) -> DataFrame:
    """Reprocess quarantined rows corrected in ``tx_repairs`` and report the outcome of each.

    If there is no quarantine table yet, ``quarantine_load`` runs first as of the previous day.
    """
    warehouse = warehouse or Warehouse(spark)
    settings = projects.live_transactions(data_dir)
    job = _bootstrap_job_at(now, spark, data_dir, warehouse, settings)
    if job.target.is_new() or not warehouse.table(quarantine_name(settings)).exists():
        quarantine_load(spark, data_dir, warehouse, now - timedelta(days=1))
    repairs = read_input(spark, data_dir, "tx_repairs")
    release = QuarantineRelease(
        job, latest_corrections(repairs, "id", ["repaired_at", "repair_id"]), "id"
    )
    release.run()

    outcomes = warehouse.store("reports.quarantine_outcomes", release.outcomes())
    target_df = job.target.read().select(
        "tax_hash", col("id").alias("stored_id"), *RELEASE_OUTPUT_COLUMNS
    )
    target_df = target_df.join(
        outcomes.select("tax_hash").distinct(), "tax_hash", "left_semi"
    )
    output_columns = *outcomes.columns, "stored_id", *RELEASE_OUTPUT_COLUMNS
    return lookup_join(outcomes, target_df, ["tax_hash"]).select(*output_columns)


def propagate_source_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = AS_OF,
    nights: int = 2,
) -> DataFrame:
    """Soft-delete target rows whose hash is no longer in the source, over several nightly runs."""
    warehouse = warehouse or Warehouse(spark)
    for day_offset in range(nights):
        flag_deleted_rows(
            _bootstrap_job_at(
                now + timedelta(days=day_offset), spark, data_dir, warehouse
            )
        )
    return warehouse.read(TRANSACTIONS)


def custom_project_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: Sequence[Sequence[str]] = (("sdt=2025-07-01", "config=F90"), ()),
    now: datetime = utc(2025, 12, 31, 12),
) -> DataFrame:
    """Run a project with a custom step and date formats, once per argument list.

    An empty argument list runs a full load from the watermark. ``run_no`` identifies which of
    these runs last wrote each row.
    """
    job = _create_job(
        now, warehouse or Warehouse(spark), projects.recent_transactions(data_dir)
    )
    run_keys = [
        job.run(parse_arguments(arguments)).run.etl_runs_key for arguments in runs
    ]
    run_no = array_position(lit(run_keys).cast("array<bigint>"), col("etl_runs_key"))
    target_df = job.target.read().withColumn(
        "run_no", nullif(run_no.cast("int"), lit(0))
    )
    return target_df.drop("etl_runs_key", "created_at", "modified_at")


def partitioned_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = date(2025, 12, 1),
    end: date = AS_OF.date(),
    load_days: int = 3,
    now: datetime = AS_OF,
) -> DataFrame:
    """Merge changes into a date-partitioned target and report metrics per load and partition.

    Each load rewrites only the partitions that rows in its batch belong to or move out of.
    """
    job = _create_job(
        now, warehouse or Warehouse(spark), projects.confirmed_transactions(data_dir)
    )
    if job.target.is_new():
        job.target.replace(
            projects.with_confirmed_date(read_input(spark, data_dir, "tx_target"))
        )
    report = job.warehouse.create(MERGED_DATES)
    report.replace([])
    for load_no, (window_start, window_end) in enumerate(
        backfill_days(start, end, load_days), start=1
    ):
        if (
            counts := job.run(
                LoadRequest(FULL, window_start, load_days, window_end)
            ).counts
        ).moves:
            report.append(
                _summarize_merge_by_date(job.target, counts).withColumn(
                    "load_no", lit(load_no)
                )
            )
    return report.read()


def _summarize_merge_by_date(target: Table, counts: MergeCounts) -> DataFrame:
    """Return merge action counts and post-merge totals for each affected date partition."""
    counts_by_day = defaultdict(Counter)
    for (old_partition, new_partition), row_count in counts.moves.items():
        if old_partition in (None, new_partition):
            counts_by_day[new_partition][
                "updated" if old_partition else "inserted"
            ] += row_count
        else:
            counts_by_day[new_partition]["moved_in"] += row_count
            counts_by_day[old_partition]["moved_out"] += row_count
    actions = "inserted", "updated", "moved_in", "moved_out"
    schema = ", ".join(["day string", *(f"{action} bigint" for action in actions)])
    counts_df = create_small_df(
        target.spark,
        [{"day": day, **day_counts} for day, day_counts in counts_by_day.items()],
        schema,
    )
    target_df = target.read(partitions=counts_by_day.keys()).selectExpr(
        "confirmed_date", "1 AS rows_after", "ethereum_amount AS amount_after"
    )
    combined = union_all(
        [counts_df.withColumn("confirmed_date", col("day").try_cast("date")), target_df]
    )
    sums = (
        sum_or_zero(name).alias(name)
        for name in (*actions, "rows_after", "amount_after")
    )
    return combined.groupBy("confirmed_date").agg(*sums)


def _seed_target(warehouse: Warehouse, data_dir: str, settings: LoadSettings) -> None:
    if settings.target == TRANSACTIONS:
        warehouse.create(
            TRANSACTIONS, find_input_path(warehouse.spark, data_dir, "tx_target")
        )


def _bootstrap_job_at(
    now: datetime,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    settings: LoadSettings | None = None,
) -> LoadJob:
    settings = settings or projects.transactions(data_dir)
    return bootstrap_load_job(
        warehouse or Warehouse(spark), data_dir, settings, lambda: now
    )


def _create_job(now: datetime, warehouse: Warehouse, settings: LoadSettings) -> LoadJob:
    """Create a job whose ledger contains only this warehouse's runs, with no imported history."""
    return LoadJob(warehouse, Ledger(warehouse, clock=lambda: now), settings)


def _try_run(job: LoadJob, request: LoadRequest) -> RunResult | None:
    """Run the request and return its result, or ``None`` if a required watermark is missing."""
    try:
        return job.run(request)
    except NoMarkError as error:
        log.warning("%s", error)
        return None
