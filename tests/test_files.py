"""Tests for file round trips and ingestion. Malformed lines and edge-case strings are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from loadmark.errors import MissingColumnError, QualityError, SettingsError
from loadmark.functions.dates import utc
from loadmark.session import shuffle_partitions
from loadmark.sources import partner_files, remote
from loadmark.sources.children import create_parent_view
from loadmark.sources.files import FORMATS, FileSource, export
from loadmark.sources.stage_file import read_stage_files, write_stage_files
from loadmark.streaming.feed import file_feed
from tests.support import to_multiset, collect_row_multiset, write_rows

TYPED_SCHEMA = (
    "text string, amount decimal(38,18), at timestamp, day date, flag boolean"
)
TIMESTAMP = datetime(2025, 11, 2, 4, 30, 0, 123_456, UTC)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\\N",
    " 007 ",
    'a,"b";\\',
    "#",
    "a\nb",
    "a\r\nb",
    "支払\t",
    "x" * 70_000,
]
TYPED_ROWS = [
    (text, Decimal("-1e-18"), TIMESTAMP, TIMESTAMP.date(), True)
    for text in EDGE_CASE_TEXTS
]
TYPED_ROWS += [(None,) * 5]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_in_each_format(spark, frame, tmp_path, file_format):
    export(frame(TYPED_SCHEMA, TYPED_ROWS), f"{tmp_path}/out", file_format)
    source = FileSource("exported", f"{tmp_path}/out", file_format, TYPED_SCHEMA)
    assert collect_row_multiset(source.read(spark)) == to_multiset(*TYPED_ROWS)


def test_file_source_validates_format_schema_and_columns(spark, tmp_path):
    with pytest.raises(SettingsError, match="unknown format 'xls'"):
        FileSource("s", "anywhere", "xls")
    with pytest.raises(SettingsError, match="declared schema"):
        FileSource("s", "anywhere", "csv")
    with pytest.raises(MissingColumnError, match="gone"):
        FileSource(
            "s", write_rows(tmp_path / "a", "a int", []), columns=("gone",)
        ).read(spark)


def test_stage_files_preserve_all_types(spark, frame, tmp_path):
    row_count = write_stage_files(frame(TYPED_SCHEMA, TYPED_ROWS), f"{tmp_path}/out")
    staged_df = read_stage_files(spark, f"{tmp_path}/out", TYPED_SCHEMA, row_count)
    assert collect_row_multiset(staged_df) == to_multiset(*TYPED_ROWS)
    headers = {file.read_text().split("\n")[0] for file in tmp_path.glob("out/part-*")}
    assert headers == {"text;amount;at;day;flag"}


def test_stage_files_preserve_special_character_combinations(spark, frame, tmp_path):
    tokens = ["", "text", *'\\;Nnbse0 "#\n\r\t\0\ufeff\u2028']
    rows = [(None,), *(("".join(parts),) for parts in product(tokens, repeat=3))]
    row_count = write_stage_files(frame("text string", rows), f"{tmp_path}/out")
    assert collect_row_multiset(
        read_stage_files(spark, f"{tmp_path}/out", "text string", row_count)
    ) == to_multiset(*rows)


@pytest.mark.parametrize(
    "content, complaint",
    [("b;a\n1;2\n", "header"), ("a;b\n1;2;3\n", "2 fields"), ("a;b\n", "holds 0 rows")],
)
def test_corrupt_stage_files_are_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "part").write_text(content)
    with pytest.raises(QualityError, match=complaint):
        read_stage_files(spark, str(tmp_path), "a int, b int", expected_rows=1)


@pytest.fixture
def deliver(frame, warehouse):
    """Return a loader for one partner's files, each given as (name, day, delivery hour, lines)."""

    def load_files(*files):
        schema = """
            file_name string, line_no int, partner string, file_date date, delivered_at timestamp,
            line string
        """
        rows = [
            (name, line_no, "p", date(2025, 1, day), utc(2025, 2, 1, hour), line)
            for name, day, hour, lines in files
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]
        partner_files.load_partner_files(warehouse, frame(schema, rows))
        return collect_row_multiset(
            warehouse.read(partner_files.ENTRIES), "entry_id", "amount", "memo"
        )

    return load_files


def test_partner_files_are_parsed_using_their_own_headers(deliver, warehouse):
    valid_lines = ["Memo;AMOUNT;entry\\_id;amount", '"a\\;b\\\\;-1.5;007;x', ";;8;\\"]
    malformed_lines = ["", "m;1;9", "m;1;;x", "m;1,5;9;x", "m;1.234;9;x"]
    bad_header_files = ("headless", 2, 0, [None, "1;2"]), (
        "other",
        3,
        0,
        ["entry_id;total", "1;2"],
    )
    entries = deliver(("mixed", 1, 0, valid_lines + malformed_lines), *bad_header_files)
    assert entries == to_multiset(("007", Decimal("-1.5"), '"a;b\\'), ("8", None, None))
    assert collect_row_multiset(
        warehouse.read(partner_files.REJECTS), "line_no", "reason"
    ) == to_multiset(
        (4, "wrong number of fields"),
        (5, "wrong number of fields"),
        (6, "empty entry_id"),
        (7, "unreadable amount"),
        (8, "unreadable amount"),
        (2, "no header"),
        (2, "header lacks entry_id or amount"),
    )


def test_only_newer_delivery_overwrites_file_date(deliver):
    header = "entry_id;amount"
    original_files = ("a", 1, 1, [header, "old;1"]), ("b", 2, 1, [header, "kept;2"])
    assert deliver(*original_files) == to_multiset(("old", 1, None), ("kept", 2, None))
    assert deliver(("a again", 1, 2, [header])) == to_multiset(("kept", 2, None))
    assert deliver(*original_files) == to_multiset(("kept", 2, None))


def test_parent_view_unions_by_name_and_widens_types(spark, frame):
    child_dfs = {
        "x": frame("a int, b string", [(1, "b")]),
        "y": frame("c int, a bigint", [(3, 2)]),
    }
    parent_df = create_parent_view("family", child_dfs)
    assert dict(parent_df.dtypes)["a"] == "bigint"
    assert collect_row_multiset(spark.sql("SELECT * FROM family")) == to_multiset(
        ("x", 1, "b", None), ("y", 2, None, 3)
    )


def test_files_are_landed_once_with_line_numbers(warehouse, tmp_path, as_if_large):
    (inbox := tmp_path / "inbox").mkdir()
    for name in "one.txt", "ignored.log", "two.txt":
        (inbox / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 101))
        )
        remote.land_files(warehouse, "raw.lines", str(inbox), "*.txt")
    expected = [
        (n, f"{name} {n}") for name in ("one.txt", "two.txt") for n in range(1, 101)
    ]
    assert collect_row_multiset(
        warehouse.read("raw.lines"), "line_no", "line"
    ) == to_multiset(*expected)


def test_only_failed_pages_are_refetched(warehouse, frame, tmp_path):
    early_page = tmp_path / "early"
    late_page = tmp_path / "late"
    urls_df = frame(
        "url string", [(page.as_uri(),) for page in (early_page, early_page, late_page)]
    )
    for page in early_page, late_page:
        page.write_text(page.name)
        remote.land_pages(warehouse, "raw.pages", urls_df, connections=2, attempts=1)
    pages_df = warehouse.read("raw.pages").selectExpr("body", "error IS NULL")
    assert collect_row_multiset(pages_df) == to_multiset(
        ("early", True), (None, False), ("late", True)
    )


def test_page_fetching_uses_all_connections(spark, warehouse, frame):
    urls_df = frame("url string", [(f"data:,{i}",) for i in range(40)])
    remote.land_pages(
        warehouse, "raw.pages", urls_df, connections=shuffle_partitions(spark)
    )
    assert len(warehouse.read("raw.pages").inputFiles()) == shuffle_partitions(spark)


def test_kafka_feed_requires_connector_package(spark):
    with pytest.raises(AnalysisException, match="Failed to find data source: kafka"):
        remote.kafka_feed(spark, "broker.invalid:9092", "topic")


def test_broker_messages_are_landed_once(spark, warehouse, tmp_path):
    records = [("topic", 0, offset, TIMESTAMP, None, b"\xff") for offset in range(2)]
    for i, record in enumerate(records):
        write_rows(tmp_path / "topic" / str(i), remote.RAW_MESSAGES_SCHEMA, [record])
        topic_feed = file_feed(
            spark, f"{tmp_path}/topic", remote.RAW_MESSAGES_SCHEMA, files_per_batch=9
        )
        remote.land_messages(warehouse, "raw.records", topic_feed)
    assert collect_row_multiset(warehouse.read("raw.records")) == to_multiset(*records)
