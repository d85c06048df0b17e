"""The run ledger: an event log with one open event and one close event per run.

A target's *watermark* is the ``data_max_date`` of its successful run with the highest key: the
timestamp up to which its source has been loaded. Only a close event can update it, so an
interrupted run leaves it unchanged.

Each event is written as a separate file in its target's directory, and each run key is reserved
with an empty marker file, so concurrent runs never block each other. Inherited, imported and
compacted events are stored in an archive table.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by

from loadmark.errors import ConcurrentWriteError
from loadmark.functions.dates import as_utc, utc_now
from loadmark.operators.dedupe import last_per_key
from loadmark.operators.keys import max_surrogate_key
from loadmark.sources.storage import Storage, as_parquet, literal_path
from loadmark.sources.table import BatchId, TableSpec, Version
from loadmark.sources.warehouse import Warehouse, split_name
from loadmark.sources.window import LoadWindow
from loadmark.version import __version__

IN_PROGRESS = "In Progress"
COMPLETE = "Complete"
ERROR = "Error"
INCREMENTAL, FULL = "I", "F"
SOURCE_SEPARATOR = ", "
ENVIRONMENT_SETTING = "spark.loadmark.environment"

LEDGER_TABLE = "audit.etl_runs"
ARCHIVE = TableSpec(
    f"{LEDGER_TABLE}_archive",
    """
    etl_runs_key bigint, load_type string, sources string, script_version string, status string,
    environment string, num_of_records bigint, start_load_date timestamp, end_load_date timestamp,
    prev_max_date timestamp, data_min_date timestamp, data_max_date timestamp,
    script_execution_start_time timestamp, script_execution_end_time timestamp,
    target_database string, target_table string, created_at timestamp, modified_at timestamp
    """,
    comment="Earlier events of load runs; the latest event of a run is its state.",
)

Clock = Callable[[], datetime]
DataDateRange = tuple[datetime, datetime]
# Archive table properties: the exclusive lower bound for new run keys, and the first and last
# generations of event files that have not been archived yet.
_KEYS_ABOVE = "keys above"
_GENERATIONS = "generations"


@dataclass(frozen=True)
class Run:
    """The state of a single run, with fields matching the ledger schema."""

    etl_runs_key: int
    load_type: str
    sources: str
    script_version: str
    status: str
    environment: str
    start_load_date: datetime
    end_load_date: datetime
    prev_max_date: datetime | None
    script_execution_start_time: datetime
    target_database: str
    target_table: str
    created_at: datetime
    modified_at: datetime
    num_of_records: int | None = None
    data_min_date: datetime | None = None
    data_max_date: datetime | None = None
    script_execution_end_time: datetime | None = None


@dataclass(frozen=True)
class TargetState:
    """A target table and its current watermark."""

    target: str
    mark: datetime | None


class Ledger:
    """A warehouse's run ledger, created if it does not exist.

    Args:
        history_path: Parquet files of historical runs, one row per run, used to seed a new ledger.
        clock: Returns the timestamp for each event.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        history_path: str | None = None,
        clock: Clock = utc_now,
    ):
        self.warehouse = warehouse
        self.clock = clock
        self._archive = warehouse.create(ARCHIVE, history_path)
        self._folder = warehouse.table(LEDGER_TABLE).folder
        self._storage = Storage(warehouse.spark, self._folder)
        self._environment = warehouse.spark.conf.get(ENVIRONMENT_SETTING, "PRODUCTION")

    def events(self, *targets: str) -> DataFrame:
        """Return all events for the given targets, or for every target if none are given."""
        archive_version = self._archive.version()
        archived = self._archive.read(archive_version)
        if targets:
            archived = archived.filter(col("target_table").isin(*targets))
        recent = self._recent_events(archive_version, targets)
        return archived if recent is None else archived.union(recent)

    def append(self, events: DataFrame) -> None:
        """Import externally recorded events. Duplicate events do not affect run state."""
        self.skip_keys_through(max_surrogate_key(events, "etl_runs_key"))
        self._archive.append(events)

    def runs(self, as_of: datetime | None = None) -> DataFrame:
        """Return one row per run with its current state, or its state at ``as_of``."""
        return get_run_states(self.events(), as_of)

    def position(self, target: str) -> TargetState:
        """Look up the target's watermark, falling back to the archive only when necessary."""
        archive_version = self._archive.version()
        recent = self._recent_events(archive_version, [target])
        key, watermark = (
            (None, None) if recent is None else _get_last_successful_run(recent)
        )
        if archive_version.has_data and (
            key is None or key <= self._keys_above(archive_version)
        ):
            _, watermark = _get_last_successful_run(self.events(target))
        return TargetState(target, as_utc(watermark))

    def last_key(self) -> int:
        """Return the highest run key allocated so far."""
        lower_bound = self._keys_above(self._archive.version())
        return self._storage.last_number(self._key_path, after=lower_bound)

    def skip_keys_through(self, key: int) -> None:
        """Ensure future run keys are greater than ``key``, which is already in use elsewhere."""
        if key > self._keys_above(self._archive.version()):
            self._archive.publish(self._archive.version().next(**{_KEYS_ABOVE: key}))

    def open(
        self,
        target_state: TargetState,
        sources: Sequence[str],
        load_type: str,
        window: LoadWindow,
        script_version: str = __version__,
    ) -> Run:
        """Allocate a unique run key and record the start of the run."""
        run = self._new_run(self._claim_key(), target_state, sources, load_type, window)
        return self._record(replace(run, script_version=script_version))

    def close(
        self,
        run: Run,
        status: str,
        record_count: int | None = None,
        date_range: DataDateRange | None = None,
    ) -> Run:
        """Record a run's outcome. Call this only after its target has been published."""
        now = self.clock()
        min_date, max_date = date_range or (None, None)
        closed_run = replace(
            run,
            status=status,
            num_of_records=record_count,
            data_min_date=min_date,
            data_max_date=max_date,
            script_execution_end_time=now,
            modified_at=now,
        )
        return self._record(closed_run)

    def run_beside_mark(
        self, target: str, sources: Sequence[str], operation: Callable[[int], int]
    ) -> Run:
        """Execute and log an operation with a zero-length load window, preserving the watermark.

        Args:
            operation: Takes the run key and returns the number of records processed.
        """
        target_state = self.position(target)
        timestamp = target_state.mark or self.clock()
        run = self.open(target_state, sources, FULL, LoadWindow(timestamp, timestamp))
        try:
            record_count = operation(run.etl_runs_key)
        except Exception:
            self.close(run, ERROR)
            raise
        return self.close(
            run, COMPLETE, record_count, (target_state.mark, target_state.mark)
        )

    def batch_key(self, target: str, batch_id: BatchId) -> int:
        """Get or allocate the run key for a micro-batch. The key is stable across replays."""
        path = (
            f"{self._folder}/batches/{target}/{batch_id.checkpoint}-{batch_id.number}"
        )
        if not self._storage.exists(path):
            self._storage.create_once(path, str(self._claim_key()))
        return int(self._storage.read_text(path))

    def log_batch(
        self,
        target: str,
        sources: Sequence[str],
        batch_id: BatchId,
        window: LoadWindow,
        record_count: int,
        *,
        moves_mark: bool = True,
    ) -> None:
        """Record a published micro-batch as a successful run. Idempotent across replays."""
        target_state = self.position(target)
        run = self._new_run(
            self.batch_key(target, batch_id), target_state, sources, INCREMENTAL, window
        )
        date_range = (
            (window.start, window.end)
            if moves_mark
            else (target_state.mark, target_state.mark)
        )
        self.close(run, COMPLETE, record_count, date_range)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all existing events with the output of ``transform``, without blocking runs.

        New events are first redirected to a new generation of directories, so that older
        generations remain stable during the rewrite.
        """
        self.skip_keys_through(self.last_key())
        snapshot = self._archive.version()
        first_gen, last_gen = _get_generations(snapshot)
        self._archive.publish(
            rotated := snapshot.next(**{_GENERATIONS: [first_gen, last_gen + 1]})
        )

        archived = self._archive.read(snapshot)
        recent = self._recent_events(snapshot, ())
        retained = transform(archived if recent is None else archived.union(recent))
        properties = {
            _GENERATIONS: [last_gen + 1, last_gen + 1],
            _KEYS_ABOVE: self.last_key(),
        }
        base = replace(rotated, properties=rotated.properties | properties)
        self._archive.publish(self._archive.draft(retained, base=base))

    def _recent_events(
        self, archive_version: Version, targets: Sequence[str]
    ) -> DataFrame | None:
        first_gen, last_gen = _get_generations(archive_version)
        folders = [
            f"{self._folder}/events/{generation}/{target}"
            for generation in range(first_gen, last_gen + 1)
            for target in targets or [""]
        ]
        paths = [
            literal_path(folder) for folder in folders if self._storage.exists(folder)
        ]
        reader = self.warehouse.spark.read.schema(archive_version.schema)
        return reader.parquet(*paths, recursiveFileLookup=True) if paths else None

    def _keys_above(self, archive_version: Version) -> int:
        lower_bound = archive_version.properties.get(_KEYS_ABOVE)
        if lower_bound is None and archive_version.inherited:
            lower_bound = max_surrogate_key(
                self._archive.read(archive_version), "etl_runs_key"
            )
            with suppress(ConcurrentWriteError):
                self._archive.publish(
                    archive_version.next(**{_KEYS_ABOVE: lower_bound})
                )
        return lower_bound or 0

    def _key_path(self, key: int) -> str:
        return f"{self._folder}/keys/{key}"

    def _claim_key(self) -> int:
        key = self.last_key() + 1
        while not self._storage.create_once(self._key_path(key), ""):
            key = self._storage.last_number(self._key_path, after=key) + 1
        return key

    def _record(self, event: Run) -> Run:
        name = f"{event.etl_runs_key}-{'opened' if event.status == IN_PROGRESS else 'closed'}"
        written_generation = None
        while True:
            archive_version = self._archive.version()
            _, generation = _get_generations(archive_version)
            if generation == written_generation:
                return event
            # A concurrent rewrite may miss this file, so write it again if the generation changes.
            path = f"{self._folder}/events/{generation}/{event.target_table}/{name}.parquet"
            self._storage.create_once(
                path, as_parquet([vars(event)], archive_version.schema)
            )
            written_generation = generation

    def _new_run(
        self,
        key: int,
        target_state: TargetState,
        sources: Sequence[str],
        load_type: str,
        window: LoadWindow,
    ) -> Run:
        now = self.clock()
        return Run(
            etl_runs_key=key,
            load_type=load_type,
            sources=SOURCE_SEPARATOR.join(sources),
            script_version=__version__,
            status=IN_PROGRESS,
            environment=self._environment,
            start_load_date=window.start,
            end_load_date=window.end,
            prev_max_date=target_state.mark,
            script_execution_start_time=now,
            target_database=split_name(target_state.target)[0],
            target_table=target_state.target,
            created_at=now,
            modified_at=now,
        )


def _get_generations(archive_version: Version) -> Sequence[int]:
    return archive_version.properties.get(_GENERATIONS, (0, 0))


def _get_last_successful_run(events: DataFrame) -> tuple[int | None, datetime | None]:
    key = col("etl_runs_key")
    return (
        events.filter(is_successful())
        .agg(F.max(key), max_by("data_max_date", key))
        .first()
    )


def is_successful() -> Column:
    """Return a predicate that matches successful runs."""
    return col("status") == COMPLETE


def get_run_states(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest event for each run, tolerating duplicate and out-of-order events.

    If ``as_of`` is set, only consider events up to that time, for runs that had started by then.
    """
    if as_of is not None:
        has_started = col("script_execution_start_time") <= as_of
        events = events.filter(has_started & (event_time() <= as_of))
    return last_per_key(
        events, ["etl_runs_key"], ["script_execution_end_time", "modified_at"]
    )


def event_time() -> Column:
    """Return the event timestamp: the run's end time for a close event, else its start time."""
    return coalesce("script_execution_end_time", "script_execution_start_time")


def get_run_progress(ledger: Ledger, as_of: datetime) -> DataFrame:
    """Return each run's progress and latest event time as of the given timestamp."""
    return ledger.runs(as_of).select(
        "etl_runs_key",
        "target_table",
        "status",
        "num_of_records",
        "data_max_date",
        event_time().alias("event_at"),
        col("script_execution_end_time").isNotNull().alias("is_closed"),
    )


def get_last_successful_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return the run key and the given columns of each target's latest successful run."""
    successful_runs = runs.filter(is_successful()).select(
        "target_table", "etl_runs_key", *columns
    )
    return last_per_key(successful_runs, ["target_table"], ["etl_runs_key"])


def get_target_watermark(runs: DataFrame, target: str) -> Column:
    """Return a target's watermark as a scalar subquery, which is null if it has none."""
    successful_runs = runs.filter(is_successful() & (col("target_table") == target))
    return successful_runs.agg(max_by("data_max_date", "etl_runs_key")).scalar()
