"""Load job configuration, defined in code or in a TOML file."""

import os
import re
import tomllib
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadmark.errors import SettingsError, require_columns
from loadmark.operators import checks
from loadmark.operators.checks import Check
from loadmark.operators.transform import Transform
from loadmark.plans.windows import WindowRules
from loadmark.sources.database import Database, DatabaseSource
from loadmark.sources.files import FileSource
from loadmark.sources.layout import Layout
from loadmark.sources.source import ConnectorSource, Source
from loadmark.sources.table import TableSpec
from loadmark.sources.window import LoadWindow

# Target columns that record which run wrote each row, and when.
AUDIT_COLUMNS = "etl_runs_key bigint, created_at timestamp, modified_at timestamp"

# Maps each ``kind`` in a settings file to its check class.
CHECK_KINDS = {
    "has_columns": checks.HasColumns,
    "row_count": checks.RowCount,
    "not_null": checks.NotNull,
    "in_range": checks.InRange,
    "matches": checks.Matches,
    "one_of": checks.OneOf,
    "not_before": checks.NotBefore,
    "no_duplicates": checks.NoDuplicates,
    "foreign_key": checks.ForeignKey,
}


@dataclass(frozen=True)
class FeedSettings:
    """File source configuration for a streaming load.

    Attributes:
        location: The landing directory for Parquet files with the source's columns.
        every: The trigger interval at which to poll for new files.
        schema: The file schema as DDL. Required only if the directory may be empty at startup.
        files_per_batch: Maximum files per micro-batch. By default, batches are limited by size.
    """

    location: str
    every: str = "1 minute"
    schema: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load job.

    Attributes:
        target: Must have the transformed columns, the ``AUDIT_COLUMNS`` and a natural key.
        change_stamps: Source timestamp columns that record when a row was created or updated.
            If empty, every run loads the entire source.
        prepare: A custom preprocessing hook, called with the extracted rows and the run
            timestamp before the transform.
        checks: Data quality checks that a non-empty batch must pass in addition to the
            transform's validation. Foreign key parents are warehouse tables.
        database: If set, the target table is in this database instead of the warehouse.
        drop_copies: Deduplicate rows that are identical in every column.
        newest_by: Ordering columns for deduplication. By default, an invalid row or duplicate
            key fails the run. If set, the latest valid row per key is loaded and all others go
            to ``<target>_quarantine``.
        reported: If set, ``<target>_actions`` records whether each loaded row was inserted,
            changed in one of these columns, or unchanged.
        export_to: A directory to which each run exports its batch as stage files, under its
            run key.
        watch_schema: Append a snapshot of the full source schema to ``audit.source_columns`` on
            each run, so that ``operators.drift`` can detect schema drift.
        feed: Allows the job to also run as a streaming load; see ``plans.continuous``.
    """

    source: Source
    target: TableSpec
    change_stamps: tuple[str, ...] = ()
    transform: Transform = field(default_factory=Transform)
    prepare: Callable[[DataFrame, datetime], DataFrame] | None = None
    checks: tuple[Check, ...] = ()
    windows: WindowRules = field(default_factory=WindowRules)
    database: Database | None = None
    drop_copies: bool = False
    newest_by: tuple[str, ...] = ()
    reported: tuple[str, ...] = ()
    export_to: str | None = None
    watch_schema: bool = False
    feed: FeedSettings | None = None
    script_version: str = "1.0"

    def __post_init__(self) -> None:
        if not self.target.key:
            raise SettingsError(f"target {self.target.name} needs a natural key")
        if self.newest_by and self.transform.on_duplicates == "drop":
            raise SettingsError(
                "a load with a quarantine must not drop duplicates unrecorded"
            )

    @property
    def loaded_stamps(self) -> list[str]:
        """The names of the change timestamp columns in the target."""
        return [self.transform.new_name(name) for name in self.change_stamps]

    def extract(
        self, spark: SparkSession, window: LoadWindow | None, now: datetime
    ) -> DataFrame:
        """Read the source rows that changed in ``window``, or all rows if no window is given."""
        if window and self.change_stamps:
            return self.prepared(
                self.source.read_changes(spark, self.change_stamps, window), now
            )
        return self.prepared(self.source.read(spark), now)

    def prepared(self, df: DataFrame, now: datetime) -> DataFrame:
        """Apply the optional deduplication and ``prepare`` hook that precede the transform."""
        if self.drop_copies:
            df = df.distinct()
        return df.transform(self.prepare, now) if self.prepare else df

    def clean(self, df: DataFrame, *, raw_as: str | None = None) -> DataFrame:
        """Transform source rows to the target schema and flag validation errors.

        Key and change timestamp columns are always required.
        """
        required_cols = [
            *self.target.key,
            *self.loaded_stamps,
            *self.transform.required,
        ]
        cleaned_df = replace(self.transform, required=required_cols).flag(
            df, raw_as=raw_as
        )
        generated_cols = {
            self.target.surrogate_key,
            *StructType.fromDDL(AUDIT_COLUMNS).names,
        }
        expected_cols = [
            name for name in self.target.schema.names if name not in generated_cols
        ]
        require_columns(cleaned_df, expected_cols, f"target {self.target.name}")
        return cleaned_df


def read_settings(path: str | Path) -> LoadSettings:
    """Read a TOML file whose keys and tables map to the attributes of ``LoadSettings``.

    The ``AUDIT_COLUMNS`` are added to the target automatically, and ``prepare`` is specified as
    ``module:function``. In any string value, ``${NAME}`` expands to an environment variable,
    which keeps secrets out of the file.
    """
    try:
        return _parse_settings(
            _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )
    except KeyError as error:
        raise SettingsError(f"{path}: {error} is missing or unknown") from error
    except (AttributeError, ImportError, OSError, TypeError, ValueError) as error:
        raise SettingsError(f"{path}: {error}") from error


def _expand_env_vars(value: Any) -> Any:
    """Recursively expand environment variables in a config value and convert lists to tuples."""
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(map(_expand_env_vars, value))
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value


def _parse_settings(config: dict[str, Any]) -> LoadSettings:
    parsers = {
        "source": _parse_source,
        "target": _parse_target,
        "transform": Transform.from_settings,
        "prepare": resolve_name,
        "checks": lambda tables: tuple(_parse_check(**table) for table in tables),
        "windows": lambda table: WindowRules(**table),
        "database": lambda table: Database(**table),
        "feed": lambda table: FeedSettings(**table),
    }
    parsed = {
        name: parse(config[name]) for name, parse in parsers.items() if name in config
    }
    return LoadSettings(**config | parsed)


def _parse_source(table: dict[str, Any]) -> Source:
    if "database" in table:
        return DatabaseSource(**table | {"database": Database(**table["database"])})
    return ConnectorSource(**table) if "connector" in table else FileSource(**table)


def _parse_target(table: dict[str, Any]) -> TableSpec:
    if isinstance(layout := table.get("partition_by"), dict):
        table = table | {"partition_by": Layout(**layout)}
    return TableSpec(**table | {"columns": f"{table['columns']}, {AUDIT_COLUMNS}"})


def _parse_check(kind: str, **options: Any) -> Check:
    return CHECK_KINDS[kind](**{"name": kind} | options)
