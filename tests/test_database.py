"""Tests for JDBC reads and upserts against a Derby database embedded in Spark's JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from loadmark.errors import QualityError, SettingsError
from loadmark.functions.dates import utc
from loadmark.operators.merge import MergeCounts
from loadmark.sources.database import DIALECTS, Database, DatabaseSource, DatabaseTable
from loadmark.sources.table import TableSpec
from loadmark.sources.window import LoadWindow
from tests.support import to_multiset, collect_row_multiset

COLUMNS_DDL = "k string, v int, born int"
THINGS = TableSpec(
    "test.things", f"id bigint, {COLUMNS_DDL}", key=("k",), surrogate_key="id"
)


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    high_precision_overrides = dict.fromkeys(
        ["eth_amt_001", "ethereum_amount"], "string"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database("derby", url, connections=3, column_types=high_precision_overrides)


@pytest.fixture
def things(spark, frame, database):
    table = DatabaseTable(spark, database, THINGS).create()
    table.upsert(frame(COLUMNS_DDL, [("a", 1, 1), ("b", 2, 1)]))
    yield table.create()
    tables_df = database.query(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_row_multiset(tables_df) == to_multiset(("THINGS",))


def test_upsert_updates_inserts_and_preserves_surrogate_keys(things, frame):
    old_keys = collect_row_multiset(things.read(), "k", "id")
    counts = things.upsert(
        frame(COLUMNS_DDL, [("b", None, 2), ("c", 3, 2)]), keep=["born"]
    )
    assert counts == MergeCounts(matched=1, inserted=1)
    assert collect_row_multiset(things.read().drop("id")) == to_multiset(
        ("a", 1, 1), ("b", None, 1), ("c", 3, 2)
    )
    ((natural_key, new_key),) = (
        collect_row_multiset(things.read(), "k", "id") - old_keys
    )
    assert natural_key == "c" and all(new_key > key for _, key in old_keys)


def test_failed_upsert_leaves_table_unchanged(spark, things, database, frame):
    database.execute(spark, 'ALTER TABLE test.things ADD CHECK ("v" < 10)')
    with pytest.raises(Py4JJavaError):
        things.upsert(frame(COLUMNS_DDL, [("a", 5, 2), ("z", 10, 2)]))
    with pytest.raises(QualityError):
        things.upsert(frame(COLUMNS_DDL, [("a", 5, 2), ("a", 6, 2)]))
    assert collect_row_multiset(things.read(), "k", "v") == to_multiset(
        ("a", 1), ("b", 2)
    )


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(
    things, frame, monkeypatch
):
    original_write = Database.write
    staging_tables = []

    def write_with_duplicates(self, df, table, key=()):
        staging_tables.append(table)
        original_write(
            self, df.union(df) if table == staging_tables[0] else df, table, key
        )

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    assert things.upsert(frame(COLUMNS_DDL, [("c", 3, 2)])) == MergeCounts(inserted=1)
    assert len(set(staging_tables)) == 2 and things.read().count() == 3


def test_partitioned_read_returns_all_rows_in_load_window(spark, database, frame):
    timestamps = [None, *(utc(2025, 3, day) for day in (1, 10, 15, 20, 30))]
    rows = [
        (created_at, updated_at)
        for created_at in timestamps
        for updated_at in timestamps
    ]
    database.write(frame("made timestamp, changed timestamp", rows), "stamped")
    window = LoadWindow(utc(2025, 3, 10), utc(2025, 3, 20))
    source = DatabaseSource("stamped", database, "stamped", split_by="made")

    changes_df = source.read_changes(spark, ["made", "changed"], window)
    assert collect_row_multiset(changes_df) == to_multiset(
        *(row for row in rows if set(row) & set(timestamps[2:5]))
    )
    assert changes_df.rdd.getNumPartitions() == database.connections
    assert collect_row_multiset(source.read(spark)) == to_multiset(*rows)


def test_builds_dialect_specific_merge_statements():
    def build_merge_sql(engine):
        return DIALECTS[engine].merge_statement("t", "s", ["k"], ['v"'], ["born"])

    assert build_merge_sql("postgresql") == (
        'MERGE INTO t held USING s fresh ON (held."k" = fresh."k") '
        'WHEN MATCHED THEN UPDATE SET "v""" = fresh."v""" WHEN NOT MATCHED THEN '
        'INSERT ("k", "v""", "born") VALUES (fresh."k", fresh."v""", fresh."born")'
    )
    assert build_merge_sql("sqlserver") == build_merge_sql("postgresql") + ";"
    assert build_merge_sql("mysql").endswith(
        'FROM s fresh ON DUPLICATE KEY UPDATE `v"` = fresh.`v"`'
    )
    with pytest.raises(SettingsError, match="unknown engine"):
        Database("abacus", "jdbc:abacus:")


def test_connection_failure_is_not_treated_as_missing_table(spark, database):
    assert not DatabaseTable(spark, database, THINGS).exists()
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseTable(
            spark, Database("derby", "jdbc:derby:memory:nowhere"), THINGS
        ).exists()
