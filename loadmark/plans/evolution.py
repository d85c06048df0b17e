"""Schema evolution for populated tables, driven by a history of declarative migrations.

The history is defined in code and is append-only. Each table tracks which changes have been
applied, so the call is idempotent and can run before every load.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import StructType

from loadmark.errors import SettingsError, TableError, require_columns
from loadmark.operators.checks import Check, require_filled, require_passed, run_checks
from loadmark.sources.layout import Layout
from loadmark.sources.table import (
    DEFAULTS,
    KEY,
    MOVED_TO,
    SURROGATE_KEY,
    Table,
    TableSpec,
    Version,
)
from loadmark.sources.warehouse import Warehouse, split_name

HISTORY = TableSpec(
    "audit.schema_changes",
    "table_name string, change_no int, change string, applied_at timestamp",
    comment="Every change that was applied to a table, under the table's first name.",
)
Default = bool | int | float | str


@dataclass(frozen=True)
class TableState:
    """Intermediate table state during a migration. Nothing is written until all changes apply.

    Attributes:
        names: Mapping from stored column name to current name, excluding dropped columns.
    """

    name: str
    rows: DataFrame
    defaults: Mapping[str, Default]
    not_null: frozenset[str]
    names: Mapping[str, str]


class SchemaChange(ABC):
    """A single step in a table's migration history."""

    @abstractmethod
    def apply(self, state: TableState) -> TableState:
        """Return the table state after applying this change."""


@dataclass(frozen=True)
class AddColumn(SchemaChange):
    """Add a column. If ``default`` is given, existing rows are also backfilled with it."""

    column: str
    data_type: str
    default: Default | None = None

    def apply(self, state: TableState) -> TableState:
        _require_column_absent(state, self.column)
        df = state.rows.withColumn(self.column, lit(self.default).cast(self.data_type))
        return SetDefault(self.column, self.default).apply(replace(state, rows=df))


@dataclass(frozen=True)
class SetDefault(SchemaChange):
    """Set a column's default for future rows that omit it; ``None`` drops the default."""

    column: str
    default: Default | None

    def apply(self, state: TableState) -> TableState:
        require_columns(state.rows, [self.column], repr(self))
        defaults = {**state.defaults, self.column: self.default}
        return replace(
            state, defaults={k: v for k, v in defaults.items() if v is not None}
        )


@dataclass(frozen=True)
class SetNotNull(SchemaChange):
    """Add a NOT NULL constraint to a column, or drop it with ``required=False``."""

    column: str
    required: bool = True

    def apply(self, state: TableState) -> TableState:
        require_columns(state.rows, [self.column], repr(self))
        if not self.required:
            return replace(state, not_null=state.not_null - {self.column})
        require_filled(state.rows, [self.column])
        return replace(state, not_null=state.not_null | {self.column})


@dataclass(frozen=True)
class Verify(SchemaChange):
    """Abort the migration unless the data satisfies a constraint at this step."""

    check: Check

    def apply(self, state: TableState) -> TableState:
        require_passed(run_checks(state.rows, [self.check]), state.name)
        return state


@dataclass(frozen=True)
class RenameColumn(SchemaChange):
    """Rename a column, preserving its default and nullability."""

    column: str
    new_name: str

    def apply(self, state: TableState) -> TableState:
        require_columns(state.rows, [self.column], repr(self))
        _require_column_absent(state, self.new_name)
        renames = {self.column: self.new_name}
        return replace(
            state,
            rows=state.rows.withColumnsRenamed(renames),
            defaults={
                renames.get(name, name): value for name, value in state.defaults.items()
            },
            not_null=frozenset(renames.get(name, name) for name in state.not_null),
            names={
                stored: renames.get(name, name) for stored, name in state.names.items()
            },
        )


@dataclass(frozen=True)
class ChangeType(SchemaChange):
    """Cast a column to a new type. Rounds half away from zero and fails if a value does not fit."""

    column: str
    data_type: str

    def apply(self, state: TableState) -> TableState:
        require_columns(state.rows, [self.column], repr(self))
        original = col(self.column)
        cast_error = raise_error(
            f"a value of {self.column} does not fit {self.data_type}"
        )
        converted = coalesce(
            original.try_cast(self.data_type), when(original.isNotNull(), cast_error)
        )
        metadata = state.rows.schema[self.column].metadata
        df = state.rows.withColumn(self.column, converted).withMetadata(
            self.column, metadata
        )
        return replace(state, rows=df)


@dataclass(frozen=True)
class DropColumn(SchemaChange):
    """Drop a column and its data."""

    column: str

    def apply(self, state: TableState) -> TableState:
        require_columns(state.rows, [self.column], repr(self))
        state = SetNotNull(self.column, False).apply(
            SetDefault(self.column, None).apply(state)
        )
        column_mapping = {
            stored: name for stored, name in state.names.items() if name != self.column
        }
        return replace(state, rows=state.rows.drop(self.column), names=column_mapping)


@dataclass(frozen=True)
class RenameTable(SchemaChange):
    """Rename the table within its current schema."""

    new_name: str

    def apply(self, state: TableState) -> TableState:
        return replace(state, name=f"{split_name(state.name)[0]}.{self.new_name}")


@dataclass(frozen=True)
class MoveToSchema(SchemaChange):
    """Move the table to another schema, keeping its name."""

    schema: str

    def apply(self, state: TableState) -> TableState:
        return replace(state, name=f"{self.schema}.{split_name(state.name)[1]}")


def evolve(
    warehouse: Warehouse, name: str, history: Sequence[SchemaChange], now: datetime
) -> Table:
    """Apply the pending changes in ``history`` to the table originally named ``name``.

    All pending changes are committed atomically, with at most one rewrite of the data.
    Returns the table with its current name and key column names.
    """
    table = warehouse.table(name)
    while moved_to := table.moved_to():
        table = warehouse.table(moved_to)
    applied = table.version().properties.get("changes", [])
    descriptions = [repr(change) for change in history]
    if descriptions[: len(applied)] != applied:
        raise SettingsError(
            f"the history of {name} no longer starts with what was applied"
        )
    if len(applied) < len(history):
        table = _apply(warehouse, table, history[len(applied) :], descriptions)
    _record(warehouse.create(HISTORY), name, descriptions, now)
    return table.as_stored()


def _apply(
    warehouse: Warehouse,
    table: Table,
    pending: Sequence[SchemaChange],
    descriptions: list[str],
) -> Table:
    base_version = table.version()
    stored_df = table.read(base_version)
    not_null = frozenset(
        column.name for column in base_version.schema if not column.nullable
    )
    column_mapping = {name: name for name in stored_df.columns}
    state = TableState(
        table.spec.name,
        stored_df,
        base_version.properties.get(DEFAULTS, {}),
        not_null,
        column_mapping,
    )
    for change in pending:
        state = change.apply(state)

    schema = StructType()
    for column in state.rows.schema:
        schema.add(
            column.name,
            column.dataType,
            column.name not in state.not_null,
            column.metadata,
        )
    key = [state.names.get(name) for name in base_version.properties[KEY]]
    properties = base_version.properties | {
        DEFAULTS: dict(state.defaults),
        KEY: key if all(key) else [],
        SURROGATE_KEY: state.names.get(base_version.properties[SURROGATE_KEY]),
        "changes": descriptions,
    }
    partition_column = state.names.get(base_version.layout.column)
    layout = (
        replace(base_version.layout, column=partition_column)
        if partition_column
        else Layout()
    )
    evolved_version = replace(
        base_version, columns=schema.jsonValue(), layout=layout, properties=properties
    )

    def publish_to(destination: Table, parent_version: Version) -> None:
        # Partition values encoded in directory names can only be read under the table's own path.
        can_reuse_files = (
            state.rows is stored_df and layout.folder_column not in schema.names
        )
        draft = (
            parent_version.next()
            if can_reuse_files
            else destination.draft(state.rows, base=parent_version)
        )
        destination.publish(draft)

    if state.name == table.spec.name:
        publish_to(table, evolved_version)
        return table
    new_table = warehouse.table(state.name)
    if not new_table.exists():
        publish_to(new_table, replace(evolved_version, number=-1))
    elif new_table.version().properties.get("changes") != descriptions:
        raise TableError(f"cannot move {table.spec.name}: {state.name} exists")
    table.publish(base_version.without(None).next(**{MOVED_TO: state.name}))
    return new_table


def _record(
    history_table: Table, name: str, descriptions: Sequence[str], now: datetime
) -> None:
    recorded_count = history_table.read().filter(col("table_name") == name).count()
    records = [
        {
            "table_name": name,
            "change_no": change_no,
            "change": change,
            "applied_at": now,
        }
        for change_no, change in enumerate(descriptions, start=1)
        if change_no > recorded_count
    ]
    if records:
        history_table.append(records)


def _require_column_absent(state: TableState, column: str) -> None:
    if column.lower() in map(str.lower, state.rows.columns):
        raise SettingsError(f"{state.name} already has a column {column}")
