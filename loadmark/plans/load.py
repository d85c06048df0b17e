"""Load job that extracts a source's change window, stages and validates it, and upserts it.

The step order makes runs idempotent. The target is committed before the ledger entry is closed,
and only a closed entry advances the watermark. If a run is interrupted at any point, the next
run uses the same window, which is safe to merge again.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from loadmark.errors import QualityError
from loadmark.functions.dates import EPOCH
from loadmark.ledger.store import (
    COMPLETE,
    ERROR,
    FULL,
    DataDateRange,
    Ledger,
    TargetState,
    Run,
)
from loadmark.operators.checks import ForeignKey, require_passed, run_checks
from loadmark.operators.drift import schema_snapshot
from loadmark.operators.merge import MergeCounts, upsert
from loadmark.operators.transform import UNREADABLE
from loadmark.plans.arguments import NEXT_WINDOW, LoadRequest
from loadmark.plans.batches import Batch, stage_all, stage_valid
from loadmark.plans.settings import LoadSettings
from loadmark.sources.database import DatabaseTable
from loadmark.sources.stage_file import write_stage_files
from loadmark.sources.storage import WorkFolder
from loadmark.sources.table import BatchId, Table, TableSpec
from loadmark.sources.warehouse import Warehouse
from loadmark.sources.window import LoadWindow

log = logging.getLogger(__name__)

SOURCE_COLUMNS = "audit.source_columns"


@dataclass(frozen=True)
class RunResult:
    """The result of a run: its closed ledger entry, merge counts and data quality error, if any."""

    run: Run
    counts: MergeCounts = MergeCounts()
    error: QualityError | None = None

    @property
    def moved_mark(self) -> bool:
        """Whether the watermark passed the window start and, if incremental, its previous value."""
        run = self.run
        baseline = run.start_load_date if run.load_type == FULL else run.prev_max_date
        return not self.error and run.data_max_date > max(baseline, run.start_load_date)

    def __str__(self) -> str:
        run, counts = self.run, self.counts
        summary = f"{counts.inserted} inserted, {counts.matched} updated, mark {run.data_max_date}"
        return (
            f"run {run.etl_runs_key} of {run.target_table} from {run.start_load_date} to "
            f"{run.end_load_date}: {run.status}, {self.error or summary}"
        )


class LoadJob:
    """Loads a single target table, creating it on initialization if it does not exist."""

    def __init__(self, warehouse: Warehouse, ledger: Ledger, settings: LoadSettings):
        self.warehouse = warehouse
        self.ledger = ledger
        self.settings = settings
        self.target: Table | DatabaseTable
        if settings.database:
            self.target = DatabaseTable(
                warehouse.spark, settings.database, settings.target
            )
            self.upsert = self.target.create().upsert
        else:
            self.target = warehouse.create(settings.target)
            self.upsert = partial(upsert, self.target)

    @cached_property
    def actions(self) -> Table:
        """The audit table of per-row merge actions, populated if ``settings.reported`` is set."""
        spec = self.settings.target
        schema = self.settings.target.schema
        key_fields = [schema[name] for name in ("etl_runs_key", *spec.key)]
        action_fields = StructType.fromDDL("action string, behind_mark boolean")
        fields = [
            *key_fields,
            *action_fields,
            *(schema[name] for name in self.settings.reported),
        ]
        return self.warehouse.create(
            TableSpec(f"{spec.name}_actions", StructType(fields))
        )

    def run(self, request: LoadRequest = NEXT_WINDOW) -> RunResult:
        """Execute a single run.

        A data quality failure returns a result with status ``Error``. Any other exception is
        recorded in the ledger and re-raised.

        Raises:
            NoMarkError: The window start cannot be determined. Nothing is written.
        """
        return self.start(request).finish()

    def run_whole_source(self) -> RunResult:
        """Run a full load of every source row, regardless of its change timestamps."""
        target_state = self.ledger.position(self.settings.target.name)
        run = self._open(target_state, FULL, LoadWindow(EPOCH, self.ledger.clock()))
        return LoadAttempt(self, run, whole_source=True).finish()

    def start(self, request: LoadRequest = NEXT_WINDOW) -> "LoadAttempt":
        """Compute the load window from the ledger and open a run for it."""
        target_state = self.ledger.position(self.settings.target.name)
        window = self.settings.windows.next_window(
            request, target_state, self.ledger.clock()
        )
        load_type = self.settings.windows.type_of(request)
        return LoadAttempt(self, self._open(target_state, load_type, window))

    def catch_up(self, first_request: LoadRequest = NEXT_WINDOW) -> Iterator[RunResult]:
        """Run ``first_request``, then later windows until a run fails or the watermark stalls."""
        request = first_request
        while True:
            result = self.run(request)
            yield result
            if not (result.moved_mark and self.settings.change_stamps):
                return
            request = NEXT_WINDOW

    def run_checks(self, batch: Batch) -> None:
        """Raise a ``QualityError`` if a staged batch fails the configured data quality checks."""
        if checks := self.settings.checks:
            parent_names = {
                check.parent for check in checks if isinstance(check, ForeignKey)
            }
            parent_dfs = {name: self.warehouse.read(name) for name in parent_names}
            require_passed(run_checks(batch.staged, checks, parent_dfs), "the batch")

    def stamped(self, df: DataFrame, run_key: int) -> DataFrame:
        """Add the audit columns to staged rows, using the run key and the current time."""
        now = lit(self.ledger.clock())
        return df.drop(UNREADABLE).withColumns(
            {
                "etl_runs_key": lit(run_key).cast("bigint"),
                "created_at": now,
                "modified_at": now,
            }
        )

    def report_unreadable(
        self, batch: Batch, run: int, batch_id: BatchId | None = None
    ) -> None:
        """Record unparseable values that the transform set to null in ``<target>_unreadable``."""
        if self.settings.transform.null_if_unreadable:
            values_df = batch.staged.select(inline(UNREADABLE)).dropna(subset="value")
            counts_df = values_df.groupBy("column_name", "value").agg(
                count("*").alias("rows")
            )
            report_df = counts_df.select(
                lit(run).cast("bigint").alias("etl_runs_key"), "*"
            )
            self.warehouse.append(
                f"{self.target.spec.name}_unreadable", report_df, batch=batch_id
            )

    def _open(
        self, target_state: TargetState, load_type: str, window: LoadWindow
    ) -> Run:
        sources = [self.settings.source.name]
        version = self.settings.script_version
        return self.ledger.open(target_state, sources, load_type, window, version)


class LoadAttempt:
    """The steps of a single open run, which ``finish`` executes in order."""

    def __init__(self, job: LoadJob, run: Run, *, whole_source: bool = False):
        self._job = job
        self._settings = job.settings
        self._run = run
        self._window = LoadWindow(run.start_load_date, run.end_load_date)
        self._whole_source = whole_source
        self._stage = WorkFolder(job.warehouse.spark, f"stage-{run.etl_runs_key}")
        self._records: int | None = None

    def finish(self) -> RunResult:
        """Stage and publish the batch, then close the run. Staging data is always cleaned up."""
        ledger = self._job.ledger
        try:
            with self._stage:
                batch = self.stage()
                counts = self.publish(batch)
        except QualityError as error:
            result = RunResult(
                ledger.close(self._run, ERROR, self._records), error=error
            )
        except Exception:
            ledger.close(self._run, ERROR, self._records)
            raise
        else:
            run = ledger.close(
                self._run, COMPLETE, batch.records, self._data_dates(batch)
            )
            result = RunResult(run, counts)
        log.log(logging.WARNING if result.error else logging.INFO, "%s", result)
        return result

    def stage(self) -> Batch:
        """Extract the batch to this run's staging directory and validate it.

        Raises:
            QualityError: The batch failed validation and must not be loaded.
        """
        if self._settings.watch_schema:
            self._note_source_columns()
        batch = self._extract_and_stage()
        self._records = batch.records
        if batch.problems:
            raise QualityError("; ".join(batch.problems))
        if batch.records:
            self._job.run_checks(batch)
        return batch

    def publish(self, batch: Batch) -> MergeCounts:
        """Atomically upsert a staged batch into the target."""
        if not batch.records:
            return MergeCounts()
        settings = self._settings
        run_key = self._run.etl_runs_key
        batch_df = self._job.stamped(batch.staged, run_key)
        self._job.report_unreadable(batch, run_key)
        if settings.export_to:
            write_stage_files(batch_df, f"{settings.export_to}/{run_key}")
        actions_draft = None
        if settings.reported:
            actions_draft = self._job.actions.draft(
                self._actions(batch_df), dropping=()
            )
        counts = self._job.upsert(
            batch_df, keep=["created_at"], checked_rows=batch.records
        )
        if actions_draft:
            self._job.actions.publish(actions_draft)
        return counts

    def _note_source_columns(self) -> None:
        run, warehouse = self._run, self._job.warehouse
        df = replace(self._settings.source, columns=()).read(warehouse.spark)
        warehouse.append(
            SOURCE_COLUMNS, schema_snapshot(df, run.target_table, run.created_at)
        )

    def _extract_and_stage(self) -> Batch:
        settings = self._settings
        warehouse = self._job.warehouse
        window = None if self._whole_source else self._window
        source_df = settings.extract(
            warehouse.spark, window, self._run.script_execution_start_time
        )
        if settings.newest_by:
            return stage_valid(
                source_df, settings, self._stage, warehouse, self._run.etl_runs_key
            )
        return stage_all(source_df, settings, self._stage)

    def _data_dates(self, batch: Batch) -> DataDateRange:
        run, window = self._run, self._window
        if not self._settings.change_stamps:
            return window.start, window.end
        min_date, max_date = window.clamp(batch.first, batch.last)
        if run.load_type == FULL:
            return min_date, max_date
        if window.end < window.start:
            # A run that is not due yet must not advance the watermark into the future.
            return run.prev_max_date, run.prev_max_date
        # The lookback must not move the watermark backward.
        max_date = max(max_date, run.prev_max_date)
        has_no_new_data = max_date <= max(window.start, run.prev_max_date)
        is_past_window = window.end < run.script_execution_start_time
        if (
            self._settings.windows.skip_quiet_windows
            and has_no_new_data
            and is_past_window
        ):
            max_date = max(max_date, window.end)
        return min_date, max_date

    def _actions(self, df: DataFrame) -> DataFrame:
        """Classify each row as ``inserted``, ``changed`` or ``same`` against the current target."""
        key_cols = list(self._settings.target.key)
        reported_cols = self._settings.reported
        new = struct(*reported_cols)
        old = col("_stored")
        target_df = self._job.target.read().select(*key_cols, new.alias("_stored"))
        action = (
            when(old.isNull(), "inserted").when(old != new, "changed").otherwise("same")
        )
        since_watermark = replace(
            self._window, start=self._run.prev_max_date or self._window.start
        )
        return df.join(target_df, key_cols, "left").select(
            "etl_runs_key",
            *key_cols,
            action.alias("action"),
            (~since_watermark.holds_any(df, self._settings.loaded_stamps)).alias(
                "behind_mark"
            ),
            *reported_cols,
        )
