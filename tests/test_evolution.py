"""Tests for schema evolution of populated tables."""

from decimal import Decimal

import pytest

from loadmark.errors import MissingColumnError, QualityError, SettingsError, TableError
from loadmark.functions.dates import utc
from loadmark.operators.checks import InRange
from loadmark.operators.merge import upsert
from loadmark.plans.evolution import (
    HISTORY,
    AddColumn,
    ChangeType,
    DropColumn,
    MoveToSchema,
    RenameColumn,
    RenameTable,
    SetDefault,
    SetNotNull,
    Verify,
    evolve,
)
from loadmark.sources.layout import Layout
from loadmark.sources.table import TableSpec
from tests.support import to_multiset, collect_row_multiset

NOW = utc(2025, 1, 1)
ROWS = [(1, Decimal("0.125"), "a"), (2, Decimal("-0.125"), None)]


@pytest.fixture
def apply(warehouse, frame):
    warehouse.store("old.things", frame("k int, price decimal(9,3), note string", ROWS))
    return lambda *migrations: evolve(warehouse, "old.things", migrations, NOW)


def test_migrations_are_idempotent(apply, warehouse, frame):
    migrations = [
        AddColumn("filled", "int", default=7),
        AddColumn("later", "boolean"),
        SetDefault("later", True),
        RenameColumn("later", "active"),
        ChangeType("price", "decimal(4,2)"),
        RenameTable("items"),
    ]
    apply(*migrations)
    migrations += [DropColumn("note"), MoveToSchema("new")]
    apply(*migrations).insert(frame("k int", [(3,)]))
    assert apply(*migrations).spec.name == "new.items"
    assert collect_row_multiset(warehouse.read("new.items")) == to_multiset(
        (1, Decimal("0.13"), 7, None),
        (2, Decimal("-0.13"), 7, None),
        (3, None, 7, True),
    )
    applied_migrations = collect_row_multiset(
        warehouse.read(HISTORY), "change_no", "change"
    )
    assert applied_migrations == to_multiset(*enumerate(map(repr, migrations), start=1))
    with pytest.raises(TableError, match="is now old.items"):
        warehouse.read("old.things")


def test_rename_table_and_set_default_do_not_rewrite_data(apply, warehouse):
    original_dirs = warehouse.table("old.things").version().folders
    assert (
        apply(SetDefault("note", "-"), RenameTable("items")).version().folders
        == original_dirs
    )


def test_upsert_matches_on_renamed_key_even_with_null_surrogate_keys(warehouse, frame):
    ddl = "id bigint, old int, v string"
    bucketed_layout = Layout("old", buckets=2)
    warehouse.create(TableSpec("test.keyed", ddl, ("old",), "id", bucketed_layout))
    table = evolve(
        warehouse, "test.keyed", [RenameColumn("old", "k"), RenameTable("moved")], NOW
    )
    table.insert(frame("k int", [(1,), (2,)]))
    upsert(table, frame("k int, v string", [(1, "a"), (3, "c")]))
    assert collect_row_multiset(table.read(), "k", "v") == to_multiset(
        (1, "a"), (2, None), (3, "c")
    )


def test_not_null_constraint_is_enforced_until_dropped(apply, frame):
    missing_key_df = frame("note string", [("c",)])
    with pytest.raises(Exception, match="must not be null"):
        apply(SetNotNull("k")).insert(missing_key_df)
    apply(SetNotNull("k"), SetNotNull("k", required=False)).insert(missing_key_df)


@pytest.mark.parametrize(
    "change, error, complaint",
    [
        (DropColumn("gone"), MissingColumnError, "gone"),
        (RenameColumn("k", "NOTE"), SettingsError, "already has"),
        (SetNotNull("note"), QualityError, "nulls in note"),
        (Verify(InRange("positive", "price", at_least=0)), QualityError, "positive"),
        (ChangeType("note", "int"), Exception, "does not fit int"),
    ],
)
def test_failed_migration_aborts_all_pending_migrations(
    apply, warehouse, change, error, complaint
):
    original_version = warehouse.table("old.things").version()
    with pytest.raises(error, match=complaint):
        apply(AddColumn("harmless", "int"), change)
    assert warehouse.table("old.things").version() == original_version


def test_applied_migrations_cannot_be_modified(apply):
    apply(AddColumn("a", "int"))
    with pytest.raises(SettingsError, match="no longer starts with"):
        apply(AddColumn("b", "int"))
