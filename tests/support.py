"""Helpers for building small test inputs and comparing results against DuckDB."""

import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import starmap
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from loadmark.session import as_arrow
from loadmark.sources.table import Table

# Maps each input table to its key columns and its other non-nullable columns.
TABLES = {
    "tx_source": ("id", ""),
    "tx_target": ("tx_key", "tax_hash"),
    "tx_feed": ("message_id", "received_at"),
    "account_dim": ("account_key", "account_id, valid_from, is_current"),
    "account_changes": ("change_id", "received_at"),
    "share_trades": ("trade_id", "received_at"),
    "instruments": ("symbol", ""),
    "revenue_files": ("file_name, line_no", "partner, file_date, delivered_at, line"),
    "etl_runs": (
        "etl_runs_key",
        "load_type, sources, status, start_load_date, end_load_date, target_database, "
        "target_table, script_execution_start_time, created_at, modified_at",
    ),
    "load_targets": (
        "target_table",
        "load_type, max_days_to_load, increment_sdt, script_frequency",
    ),
    "source_columns": ("target_table, captured_at, column_name", "ordinal, data_type"),
    "tx_repairs": ("repair_id", "repaired_at"),
}
TABLES_WITH_DUPLICATES = (
    "tx_source",
    "tx_feed",
    "account_changes",
    "share_trades",
    "tx_repairs",
)
SKEWED_KEYS = {
    "tx_source": {"tx_hash": "'0xbusy'", "unique_key_test": "'busy'"},
    "tx_target": {"sender_address": "'0xbusy'"},
    "tx_feed": {"tx_hash": "'0xbusy'", "sender_address": "'0xbusy'"},
    "account_dim": {"account_id": "1"},
    "account_changes": {"account_id": "1"},
    "share_trades": {"account_id": "1", "symbol": "'QAA0'"},
    "etl_runs": {"target_table": "'datastore.tx_target'"},
}


class Stopped(Exception):
    """Stands in for the process being killed."""


@contextmanager
def stopping_after(*names):
    """Simulate a crash right after a commit to a named table, or any table if none are named."""
    original_publish = Table.publish

    def publish_and_crash(table, version):
        original_publish(table, version)
        if version.number and (table.spec.name in names or not names):
            raise Stopped(Stopped.__doc__)

    with patch.object(Table, "publish", publish_and_crash):
        yield


def retry_until_complete(job):
    """Rerun a job after each simulated crash and return the number of crashes."""
    for crash_count in range(15):
        try:
            job()
        except (Stopped, StreamingQueryException) as error:
            if Stopped.__doc__ not in str(error):
                raise
        else:
            return crash_count
    raise AssertionError("the job makes no progress")


@contextmanager
def overridden(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_arrow_table(ddl, rows):
    schema = StructType.fromDDL(ddl)
    return as_arrow([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def make_frame(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_rows(path, ddl, rows):
    """Write one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(ddl, rows), path)
    return str(path)


def write_input(folder, data_dir, name, columns, rows):
    """Write an input table with only the given columns populated and return its directory."""
    schema = pq.read_schema(f"{data_dir}/{name}.parquet")
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet")
    return str(folder)


def get_changed_partitions(before, after):
    """Return the partitions whose directories differ between two table versions."""
    partitions = before.folders.keys() | after.folders.keys()
    return {
        name
        for name in partitions
        if before.folders.get(name) != after.folders.get(name)
    }


def collect_row_multiset(df, *columns):
    """Collect the rows as a multiset of tuples with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(*rows):
    return Counter(rows)


def evaluate_expression(spark, data_type, values, expression):
    """Apply a column function to each value and return the results in input order."""
    df = make_frame(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(df["value"])).toArrow().column(0).to_pylist()


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the input tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if Path(path := f"{data_dir}/{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df, data_dir, query, new_key=None, keyed_by=()):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query.

    Args:
        new_key: Surrogate key column. Where the query returns null, the DataFrame must have
            a unique value greater than every key the query returns.
        keyed_by: Natural key columns, if rows can share a surrogate key. Rows must share one
            if and only if they match on these columns.
    """
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, query)
    schema = from_arrow_schema(expected.schema)
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]

    actual_rows = actual.to_pylist()
    expected_rows = expected.to_pylist()
    if new_key:
        surrogate_keys = [row[new_key] for row in actual_rows]
        natural_keys = [
            tuple(row[name] for name in keyed_by) or i
            for i, row in enumerate(actual_rows)
        ]
        assert keyed_by or None not in surrogate_keys
        max_key = max((row[new_key] or 0 for row in expected_rows), default=0)
        key_pairs = {
            pair
            for pair in zip(surrogate_keys, natural_keys)
            if not keyed_by or (pair[0] or 0) > max_key
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )
        for row in actual_rows:
            if (row[new_key] or 0) > max_key:
                row[new_key] = None

    actual_exact, actual_floats = _split_float_values(actual_rows)
    expected_exact, expected_floats = _split_float_values(expected_rows)
    extra = actual_exact - expected_exact
    missing = expected_exact - actual_exact
    assert not (
        extra or missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
    assert actual_floats == pytest.approx(
        expected_floats, rel=1e-9, abs=1e-9, nan_ok=True
    )


def _split_float_values(rows):
    """Return a multiset of the rows with floats masked, and the floats in deterministic order."""

    def normalize_value(name, value):
        if value is None:
            return None
        if name == "metadata":
            return json.dumps(json.loads(value), sort_keys=True)
        return "a float" if isinstance(value, float) else str(value)

    def extract_floats(row):
        return [value for value in row.values() if isinstance(value, float)]

    pairs = sorted(
        (
            (tuple(starmap(normalize_value, row.items())), extract_floats(row))
            for row in rows
        ),
        key=repr,
    )
    return Counter(row for row, _ in pairs), [
        value for _, values in pairs for value in values
    ]


def write_dirty_copy(data_dir, folder):
    """Copy the input tables, injecting synthetic key skew, nulls and duplicates."""
    for name, (key_columns, non_null_columns) in TABLES.items():
        select_exprs = []
        for column in pq.read_schema(f"{data_dir}/{name}.parquet").names:
            expr = column
            hash_expr = f"hash({key_columns}, '{column}')"
            if hot_key := SKEWED_KEYS.get(name, {}).get(column):
                expr = f"if({hash_expr} % 3 = 0, {hot_key}, {expr})"
            if column not in f"{key_columns}, {non_null_columns}".split(", "):
                expr = f"if({hash_expr} % 23 = 0, NULL, {expr})"
            select_exprs.append(f"{expr} AS {column}")
        query = f"SELECT {', '.join(select_exprs)} FROM {name}"
        if name in TABLES_WITH_DUPLICATES:
            query += f" UNION ALL {query} WHERE hash({key_columns}) % 10 = 0"
        pq.write_table(query_duckdb(data_dir, query), f"{folder}/{name}.parquet")
