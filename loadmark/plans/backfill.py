"""Backfill a date range one window at a time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadmark.functions.dates import start_of_day
from loadmark.ledger.series import RunSeries
from loadmark.ledger.store import COMPLETE, FULL, is_successful
from loadmark.operators.dedupe import last_per_key
from loadmark.plans.arguments import LoadRequest
from loadmark.plans.load import LoadJob
from loadmark.plans.windows import backfill_days
from loadmark.sources.table import TableSpec

REPORT = TableSpec(
    "audit.backfill_windows",
    """
    backfill string, etl_runs_key bigint, window_no int, start_load_date timestamp,
    end_load_date timestamp, status string, num_of_records bigint, data_min_date timestamp,
    data_max_date timestamp, target_rows bigint
    """,
    comment="How each window of each backfill ended.",
)


def backfill(
    job: LoadJob, start: date, end: date, load_days: int, *, retry_failed: bool = False
) -> DataFrame:
    """Run a full load for each window in chronological order and return each window's outcome.

    A data quality failure in one window does not block later ones. Rerunning the same date range
    skips windows marked complete in the ledger and, unless ``retry_failed`` is set, windows that
    failed validation.
    """
    windows = backfill_days(start, end, load_days)
    backfill_id = f"{job.target.spec.name} {start} {end} {load_days}"
    report_table = job.warehouse.create(REPORT)

    def get_latest_results() -> DataFrame:
        results_df = report_table.read().filter(col("backfill") == backfill_id)
        return last_per_key(results_df, ["window_no"], ["etl_runs_key"])

    is_backfill_run = col("etl_runs_key") > RunSeries(job.ledger, backfill_id).resume()
    runs_df = job.ledger.events(job.target.spec.name).filter(
        is_backfill_run & (col("load_type") == FULL)
    )
    successful_runs = runs_df.filter(is_successful()).toArrow().to_pylist()
    run_by_window = {
        (run["start_load_date"], run["end_load_date"]): run for run in successful_runs
    }
    status_by_window = dict(
        get_latest_results().select("window_no", "status").collect()
    )
    target_count = job.target.read().count()
    for window_no, (window_start, window_end) in enumerate(windows, start=1):
        if status_by_window.get(window_no) == COMPLETE or (
            window_no in status_by_window and not retry_failed
        ):
            continue
        run = run_by_window.get((start_of_day(window_start), start_of_day(window_end)))
        if run is None:
            outcome = job.run(LoadRequest(FULL, window_start, load_days, window_end))
            run, target_count = (
                vars(outcome.run),
                target_count + outcome.counts.inserted,
            )
        report_table.append(
            [
                run
                | {
                    "backfill": backfill_id,
                    "window_no": window_no,
                    "target_rows": target_count,
                }
            ]
        )
    return get_latest_results().drop("backfill", "etl_runs_key")
