"""The command line, for a scheduler to call.

The exit code is 0 after success, 1 if the run failed, and 2 if its settings were refused.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from loadmark.errors import LoadmarkError, NoMarkError, QualityError, SettingsError
from loadmark.functions.dates import utc_now
from loadmark.jobs.catalog import discover_jobs
from loadmark.jobs.loads import bootstrap_load_job
from loadmark.jobs.projects import get_project_settings
from loadmark.ledger.health import summarize_run_health
from loadmark.ledger.retention import BY_AGE, BY_COUNT, apply_retention
from loadmark.ledger.store import ARCHIVE, ERROR, LEDGER_TABLE, Clock, Ledger
from loadmark.plans.arguments import parse_arguments
from loadmark.plans.backfill import backfill
from loadmark.plans.continuous import load_continuously
from loadmark.plans.deletes import flag_deleted_rows
from loadmark.plans.load import LoadJob
from loadmark.plans.settings import read_settings
from loadmark.session import build_session
from loadmark.sources.files import FORMATS, export
from loadmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, REFUSED = 0, 1, 2
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options, stray = parser.parse_known_args(argv)
    if options.command is _load:
        options.arguments += stray
    elif stray:
        parser.error(f"unrecognized arguments: {' '.join(stray)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadmark").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadmarkError as error:
        log.error("%s", error)
        return REFUSED if isinstance(error, SettingsError | NoMarkError) else FAILED
    return SUCCEEDED


def _load(options: argparse.Namespace) -> None:
    """Load a project's next window, or the one that sdt=yyyy-mm-dd config=F<days> name."""
    request = parse_arguments(options.arguments)
    if options.feed and request.start:
        raise SettingsError("a continuous load takes no window")
    job = _build_load_job(options, request.project)
    if options.feed:
        load_continuously(job, until_loaded=options.catch_up)
        return
    outcomes = job.catch_up(request) if options.catch_up else [job.run(request)]
    for outcome in outcomes:
        if outcome.error:
            raise outcome.error


def _backfill(options: argparse.Namespace) -> None:
    """Load a long period window by window, or resume doing so."""
    period = options.start, options.end, options.load_days
    job = _build_load_job(options, options.project)
    windows = backfill(job, *period, retry_failed=options.retry_failed)
    _show(windows.orderBy("window_no"))
    if failed := windows.filter(col("status") == ERROR).count():
        raise QualityError(f"{failed} window(s) failed")


def _deletes(options: argparse.Namespace) -> None:
    """Flag the rows of a project's target that its source no longer has."""
    flag_deleted_rows(_build_load_job(options, options.project))


def _compact(options: argparse.Namespace) -> None:
    """Put together the partitions of a table that many small writes have scattered."""
    _open_warehouse(options).table(options.name).compact()


def _status(options: argparse.Namespace) -> None:
    """Show how the runs of the warehouse's targets went, those in trouble first."""
    health = summarize_run_health(_open_existing_ledger(options).runs())
    _show(health.orderBy(desc("errors_since_success"), "target_table"))


def _thin(options: argparse.Namespace) -> None:
    """Thin out the ledger to so many runs per target (mode N) or so many days (mode R)."""
    apply_retention(_open_existing_ledger(options), options.mode, options.number)


def _run(options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs, and show or export its result."""
    job = discover_jobs()[options.job]
    warehouse = _open_warehouse(options)
    offered = {
        "warehouse": warehouse,
        "now": _get_clock(options)(),
        "strict": options.strict,
    }
    taken = {
        name: offered[name]
        for name in inspect.signature(job).parameters
        if name in offered
    }
    _output_result(job(warehouse.spark, options.data, **taken), options)


def _table(options: argparse.Namespace) -> None:
    """Show or export a table of the warehouse."""
    is_ledger = options.name == LEDGER_TABLE
    rows = (
        _open_existing_ledger(options).runs()
        if is_ledger
        else _open_warehouse(options).read(options.name)
    )
    _output_result(rows, options)


def _jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_load_job(options: argparse.Namespace, project: str | None) -> LoadJob:
    if options.data:
        settings = get_project_settings(project, options.data)
        return bootstrap_load_job(
            _open_warehouse(options), options.data, settings, _get_clock(options)
        )
    if project:
        raise SettingsError("name either a project or a settings file")
    settings = read_settings(options.settings)
    warehouse = _open_warehouse(options)
    return LoadJob(warehouse, Ledger(warehouse, clock=_get_clock(options)), settings)


def _open_existing_ledger(options: argparse.Namespace) -> Ledger:
    warehouse = _open_warehouse(options)
    if not warehouse.table(ARCHIVE).exists():
        raise SettingsError(f"there is no ledger in {warehouse.root}")
    return Ledger(warehouse, clock=_get_clock(options))


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        SparkSession.getActiveSession() or build_session(), options.warehouse
    )


def _get_clock(options: argparse.Namespace) -> Clock:
    return (lambda: options.now) if options.now else utc_now


def _output_result(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        export(rows, options.output, options.format)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (
        _load,
        _backfill,
        _deletes,
        _status,
        _thin,
        _table,
        _compact,
        _run,
        _jobs,
    ):
        name = command.__name__.removeprefix("_")
        summary = command.__doc__
        commands[name] = subparsers.add_parser(name, help=summary, description=summary)
        commands[name].set_defaults(command=command)

    for name in commands.keys() - {"jobs"}:
        commands[name].add_argument(
            "--warehouse", required=name != "run", help="its root folder"
        )
        commands[name].add_argument(
            "--now", type=_instant, help="run as if at this ISO time"
        )
    for name in "load", "backfill", "deletes":
        project = commands[name].add_mutually_exclusive_group(required=True)
        project.add_argument("--settings", help="a TOML file that declares the project")
        project.add_argument("--data", help="the input folder of a built-in project")
    for name in "backfill", "deletes":
        commands[name].add_argument("--project", help="the name of a built-in project")
    for name in "table", "compact":
        commands[name].add_argument("name", metavar="schema.table")
    for name in "table", "run":
        commands[name].add_argument("--output", help="a new folder for all rows")
        commands[name].add_argument("--format", choices=FORMATS, default="parquet")

    commands["load"].add_argument("arguments", nargs="*", metavar="name=value")
    commands["load"].add_argument(
        "--catch-up", action="store_true", help="repeat until up to date"
    )
    commands["load"].add_argument(
        "--feed",
        action="store_true",
        help="load the project's feed, for ever without --catch-up",
    )

    commands["backfill"].add_argument("start", type=date.fromisoformat)
    commands["backfill"].add_argument("end", type=date.fromisoformat)
    commands["backfill"].add_argument("load_days", type=int)
    commands["backfill"].add_argument("--retry-failed", action="store_true")

    commands["thin"].add_argument("mode", choices=[BY_COUNT, BY_AGE])
    commands["thin"].add_argument("number", type=int)

    commands["run"].add_argument("job", choices=discover_jobs(), metavar="job")
    commands["run"].add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    commands["run"].add_argument(
        "--strict", action="store_true", help="let a failed check fail"
    )
    return parser
