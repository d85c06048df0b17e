"""Full refresh loads that rebuild an entire table, such as a staging, dimension or fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadmark.errors import TableError
from loadmark.functions.dates import EPOCH
from loadmark.ledger.series import RunSeries
from loadmark.ledger.store import COMPLETE, ERROR, FULL, Ledger, is_successful
from loadmark.operators.checks import Check, primary_key, require_passed, run_checks
from loadmark.sources.table import Table
from loadmark.sources.window import LoadWindow


@dataclass(frozen=True)
class Stage:
    """A step whose ``load`` populates ``target`` from ``sources`` and returns the row count."""

    target: str
    sources: tuple[str, ...]
    load: Callable[[], int]


def overwrite_validated(
    table: Table,
    df: DataFrame,
    checks: Sequence[Check] = (),
    parent_dfs: Mapping[str, DataFrame] | None = None,
) -> int:
    """Overwrite a table if the new data passes the checks, and return the row count.

    The primary key is always checked for nulls and duplicates. Checks run against the written
    draft, so ``df`` is computed once and exactly the validated data is published.
    """
    draft = table.draft(df)
    all_checks = [primary_key(table.spec.key), *checks]
    count = require_passed(
        run_checks(table.read(draft), all_checks, parent_dfs), table.spec.name
    )
    table.publish(draft)
    return count


def read_non_empty(table: Table) -> DataFrame:
    """Read an upstream table, raising an error if it is missing or empty."""
    df = table.read()
    if df.isEmpty():
        raise TableError(f"table {table.spec.name} is empty")
    return df


def run_stages(ledger: Ledger, stages: Sequence[Stage], as_of: datetime) -> None:
    """Run the refresh stages for ``as_of`` in order, recording each in the ledger.

    The pipeline stops at the first failure. When rerun with the same ``as_of``, an incomplete
    pipeline resumes at the failed stage and a completed one restarts from the beginning.
    """
    window = LoadWindow(EPOCH, as_of)
    targets = [stage.target for stage in stages]
    series = RunSeries(ledger, f"{' '.join(targets)} {as_of.timestamp()}")
    after_key, completed_targets = series.resume(), set()
    if after_key < ledger.last_key():
        is_in_series = (col("etl_runs_key") > after_key) & (
            col("end_load_date") == as_of
        )
        runs_df = ledger.events(*targets).filter(is_in_series & is_successful())
        completed_targets = {
            name for (name,) in runs_df.select("target_table").distinct().collect()
        }
    if completed_targets == set(targets):
        series.begin()
        completed_targets.clear()
    for stage in dropwhile(lambda stage: stage.target in completed_targets, stages):
        run = ledger.open(ledger.position(stage.target), stage.sources, FULL, window)
        try:
            row_count = stage.load()
        except Exception:
            ledger.close(run, ERROR)
            raise
        ledger.close(run, COMPLETE, row_count, (window.start, window.end))
