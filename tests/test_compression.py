"""Tests for Parquet compression of stored tables, using synthetic hashes."""

from pathlib import Path

import pyarrow.parquet as pq

from loadmark.session import COMPRESSION_SETTING
from loadmark.sources.table import TableSpec
from tests.support import overridden

ROW_COUNT = 20_000


def write_hashes_file(warehouse):
    table = warehouse.create(TableSpec("test.hashes", "hash string"))
    table.replace(
        warehouse.spark.range(0, ROW_COUNT, 1, 1).selectExpr(
            "sha2(string(id), 256) AS hash"
        )
    )
    (parquet_path,) = Path(table.folder).rglob("*.parquet")
    return parquet_path


def test_hex_hashes_compress_to_under_40_bytes_per_row(warehouse):
    assert write_hashes_file(warehouse).stat().st_size < 40 * ROW_COUNT


def test_uses_session_compression_codec(spark, warehouse):
    with overridden(spark, {COMPRESSION_SETTING: "snappy"}):
        parquet_path = write_hashes_file(warehouse)
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "SNAPPY"
