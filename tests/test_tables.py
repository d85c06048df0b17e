"""Table writes are atomic, and merges touch only the affected partitions."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from loadmark.errors import (
    ConcurrentWriteError,
    QualityError,
    SettingsError,
    TableError,
)
from loadmark.functions.dates import utc
from loadmark.operators import merge
from loadmark.operators.merge import MergeCounts
from loadmark.sources.layout import NULL_PARTITION, Layout
from loadmark.sources.storage import Storage, WorkFolder
from loadmark.sources.table import HIGHEST_KEY, BatchId, TableSpec
from loadmark.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    get_changed_partitions,
    collect_row_multiset,
    write_rows,
)

COLUMNS_DDL = "k int, v string"
NATURAL_KEY_SPEC = TableSpec("test.plain", COLUMNS_DDL, key=("k",))
SURROGATE_KEY_SPEC = TableSpec(
    "test.keyed", f"id bigint, {COLUMNS_DDL}, born int", key=("k",), surrogate_key="id"
)


def test_repeated_create_preserves_rows_and_comments(warehouse, frame):
    spec = TableSpec(
        "test.noted", "k int COMMENT 'The key.', v string", comment="Things."
    )
    assert not warehouse.has_schema("test") and not warehouse.table(spec).exists()
    warehouse.create(spec).append(frame(COLUMNS_DDL, [(1, "a")]))
    assert collect_row_multiset(warehouse.create(spec).read()) == to_multiset((1, "a"))
    comments = collect_row_multiset(warehouse.comments("test.noted"))
    assert comments == to_multiset((None, "Things."), ("k", "The key."), ("v", None))


def test_store_overwrites_report_table_schema(warehouse, frame):
    warehouse.store("test.report", frame("k int", [(1,)]))
    assert collect_row_multiset(
        warehouse.store("test.report", frame(COLUMNS_DDL, [(2, "b")]))
    ) == to_multiset((2, "b"))


def test_rejects_missing_tables_and_invalid_names(warehouse):
    with pytest.raises(TableError, match="test.plain does not exist"):
        warehouse.read(NATURAL_KEY_SPEC)
    with pytest.raises(SettingsError):
        warehouse.table("../outside.table")


def test_readers_have_snapshot_isolation(warehouse, frame):
    table = warehouse.create(NATURAL_KEY_SPEC)
    table.replace(frame(COLUMNS_DDL, [(1, "old")]))
    draft = table.draft(frame(COLUMNS_DDL, [(2, "new")]))
    snapshot_df = table.read()
    table.publish(draft)
    assert (collect_row_multiset(snapshot_df), collect_row_multiset(table.read())) == (
        to_multiset((1, "old")),
        to_multiset((2, "new")),
    )


def test_publish_fails_after_concurrent_write(warehouse):
    table = warehouse.create(NATURAL_KEY_SPEC)
    stale_draft = table.draft([{"k": 1}])
    table.append([{"k": 2}])
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_draft)
    assert collect_row_multiset(table.read()) == to_multiset((2, None))


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for trial in range(20):
            try_create = partial(storage.create_once, f"{tmp_path}/{trial}")
            successful_writes = [
                text
                for text, created in zip("abcdefgh", pool.map(try_create, "abcdefgh"))
                if created
            ]
            assert successful_writes == [storage.read_text(f"{tmp_path}/{trial}")]


def test_failed_write_leaves_table_unchanged(warehouse, frame):
    table = warehouse.create(TableSpec("test.strict", "k int NOT NULL, v string"))
    table.append([{"k": 1}])
    with pytest.raises(Exception, match="column k of test.strict must not be null"):
        table.replace(frame(COLUMNS_DDL, [(2, "b"), (None, "c")]))
    assert collect_row_multiset(table.read()) == to_multiset((1, None))


def test_batch_appends_are_idempotent_and_only_compaction_merges_files(warehouse):
    table = warehouse.create(NATURAL_KEY_SPEC)
    expected = to_multiset(*((batch_number,) for batch_number in range(53)))
    for batch_number in range(53):
        table.append([{"k": batch_number}], batch=BatchId(batch_number))
        table.append([{"k": batch_number}], batch=BatchId(batch_number))
    assert (
        collect_row_multiset(table.read(), "k") == expected
        and len(table.read().inputFiles()) == 53
    )
    table.compact()
    assert (
        collect_row_multiset(table.read(), "k") == expected
        and len(table.read().inputFiles()) == 1
    )
    assert table.has_batch(BatchId(52)) and not table.has_batch(
        BatchId(0, "another stream")
    )


def test_replace_partitions_overwrites_target_range_and_preserves_other_files(
    warehouse, frame
):
    table = warehouse.create(TableSpec("test.parts", COLUMNS_DDL, partition_by="k"))
    table.replace(frame(COLUMNS_DDL, [(1, "old"), (2, "old"), (3, "old"), (10, "old")]))
    unaffected_files = {file for file in table.read().inputFiles() if "/k=1" in file}
    replacement_df = frame(COLUMNS_DDL, [(2, "new"), (4, "new"), (10, "new")])
    for _ in range(30):
        table.replace_partitions(replacement_df, {"2", "3", "4"})
    assert collect_row_multiset(table.read()) == to_multiset(
        (1, "old"), (2, "new"), (4, "new"), (10, "old")
    )
    assert len(unaffected_files) == 2 and unaffected_files <= set(
        table.read().inputFiles()
    )


def test_rejects_unsupported_partition_column_type(warehouse):
    with pytest.raises(SettingsError, match="needs a column of type"):
        warehouse.create(replace(NATURAL_KEY_SPEC, partition_by="v"))


def test_upsert_moves_rows_between_partitions_including_from_external_files(
    warehouse, frame, tmp_path
):
    schema = "id bigint, k int, at timestamp"
    spec = TableSpec("test.dated", schema, ("k",), "id", Layout("at", days=1))
    day1, day2, day3 = (utc(2025, 3, day, 23) for day in (1, 2, 3))
    existing_rows = [(7, 1, day1), (8, 2, day1), (9, 3, day2), (None, 4, None)]
    table = warehouse.create(
        spec, write_rows(tmp_path / "old.parquet", schema, existing_rows)
    )

    batch_df = frame("k int, at timestamp", [(1, day3), (4, day3), (5, day2)])
    expected_moves = {
        ("2025-03-01", "2025-03-03"),
        (NULL_PARTITION, "2025-03-03"),
        (None, "2025-03-02"),
    }
    assert merge.upsert(table, batch_df).moves.keys() == expected_moves
    assert table.version().rewritten == ["2025-03-01", NULL_PARTITION]
    new_key = table.version().properties[HIGHEST_KEY]
    assert new_key > 9 and collect_row_multiset(table.read()) == to_multiset(
        (7, 1, day3), (8, 2, day1), (9, 3, day2), (None, 4, day3), (new_key, 5, day2)
    )
    assert collect_row_multiset(
        table.read(partitions={"2025-03-02"}), "k"
    ) == to_multiset((3,), (5,))


def test_upsert_does_not_modify_external_files(spark, frame, tmp_path):
    external_file = tmp_path / "a b [1]" / "100%.parquet"
    write_rows(external_file, COLUMNS_DDL, [(1, "a"), (2, "b")])
    original_content = external_file.read_bytes()
    table = Warehouse(spark, str(tmp_path / "ware {house}")).create(
        NATURAL_KEY_SPEC, str(external_file.parent)
    )
    for value in "xy":
        merge.upsert(table, frame(COLUMNS_DDL, [(2, value)]))
    assert collect_row_multiset(table.read()) == to_multiset((1, "a"), (2, "y"))
    assert external_file.read_bytes() == original_content


def test_upsert_overwrites_with_nulls_and_preserves_surrogate_keys(warehouse, frame):
    table = warehouse.create(SURROGATE_KEY_SPEC)
    schema = f"{COLUMNS_DDL}, born int"
    merge.upsert(table, frame(schema, [(1, "a", 1), (2, "b", None)]))
    old_keys = dict(collect_row_multiset(table.read(), "k", "id").keys())
    batch_df = frame(schema, [(2, None, 2), (3, "c", 2)])

    assert merge.upsert(table, batch_df, keep=["born"]) == MergeCounts(
        matched=1, inserted=1
    )
    upserted_rows = collect_row_multiset(table.read())
    keys = dict(collect_row_multiset(table.read(), "k", "id").keys())
    assert {row[1:] for row in upserted_rows} == {
        (1, "a", 1),
        (2, None, None),
        (3, "c", 2),
    }
    assert keys.pop(3) > max(old_keys.values()) and keys == old_keys

    assert merge.upsert(table, batch_df, keep=["born"]) == MergeCounts(
        matched=2, inserted=0
    )
    assert collect_row_multiset(table.read()) == upserted_rows


@pytest.mark.parametrize("rows", [[(2, "x"), (2, "y")], [(None, "z")]])
def test_upsert_rejects_null_and_duplicate_keys(warehouse, frame, rows):
    table = warehouse.create(NATURAL_KEY_SPEC)
    with pytest.raises(QualityError, match="null or repeated k"):
        merge.upsert(table, frame(COLUMNS_DDL, rows))
    assert table.is_new()


MERGE_STRATEGIES = {
    "upsert": merge.upsert,
    "keep_newest": lambda table, df: merge.keep_newest(table, df, ["v"]),
    "replace_groups": lambda table, df: merge.replace_groups(table, df.select("k"), df),
    "replace_where": lambda table, df: merge.replace_where(table, col("k") == 2, df),
}


@pytest.mark.parametrize("how", MERGE_STRATEGIES)
def test_merge_rewrites_only_affected_partitions(warehouse, frame, how):
    table = warehouse.create(replace(NATURAL_KEY_SPEC, partition_by="k"))
    table.append([{"k": key, "v": "a"} for key in (1, 2, None)])
    previous_version = table.version()
    MERGE_STRATEGIES[how](table, frame(COLUMNS_DDL, [(2, "b"), (4, "b")]))
    assert collect_row_multiset(table.read()) == to_multiset(
        (1, "a"), (2, "b"), (None, "a"), (4, "b")
    )
    assert get_changed_partitions(previous_version, table.version()) == {"2", "4"}


def test_merge_prunes_partitions_when_partition_column_is_immutable(warehouse, frame):
    schema = "id bigint, k int, day int"
    daily_layout = Layout("day", fixed=True)
    table = warehouse.create(TableSpec("test.days", schema, ("k",), "id", daily_layout))
    merge.upsert(table, frame("k int, day int", [(1, 1), (2, 2)]))
    (unaffected_file,) = Path(table.folder).glob("**/day=1/*.parquet")
    unaffected_file.write_text("deliberately corrupted for this test")
    assert merge.upsert(
        table, frame("k int, day int", [(2, 2), (3, 2)])
    ) == MergeCounts(1, 1)


def test_upsert_latest_ignores_older_rows(warehouse, frame):
    table = warehouse.create(NATURAL_KEY_SPEC)
    table.append([{"k": 1, "v": "m"}, {"k": 2, "v": None}])
    merge.keep_newest(table, frame(COLUMNS_DDL, [(1, "a"), (2, "a"), (2, "b")]), ["v"])
    assert collect_row_multiset(table.read()) == to_multiset((1, "m"), (2, "b"))


def test_work_folder_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), WorkFolder(spark, "test") as work_folder:
        assert (
            work_folder.keep(spark.range(3)).count() == 3
            and Path(work_folder.path).exists()
        )
        raise ZeroDivisionError
    assert not Path(work_folder.path).exists()
