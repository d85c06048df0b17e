"""Test that every job with an exact result matches its SQL definition."""

import re
from pathlib import Path

import pytest

from loadmark.jobs.catalog import discover_jobs
from loadmark.jobs.sql import load_sql
from tests.support import assert_matches_sql, get_query_plan

JOBS = discover_jobs()
# These jobs return approximate results; test_estimates.py checks their error bounds.
APPROXIMATE_JOBS = {
    "approx_uniqueness",
    "approx_active_senders",
    "approx_delay_percentiles",
    "learned_volume_forecast",
}
EXACT_JOBS = [name for name in JOBS if name not in APPROXIMATE_JOBS]
SURROGATE_KEYS = {
    "incremental_load": "tx_key",
    "full_load": "tx_key",
    "first_load": "tx_key",
    "restart_stopped_load": "tx_key",
    "quarantine_load": "tx_key",
    "upsert_composite_key": "row_key",
    "load_account_dim": "account_key",
    "load_transaction_dim": "dim_key",
    "scd2_late_changes": "account_key",
    "infer_late_members": "account_key",
    "release_quarantined_rows": "tx_key",
    "rekey_revenue_fact": "account_key",
}
# In these results, rows with the same natural key share a surrogate key.
NATURAL_KEYS = {
    "release_quarantined_rows": ["tax_hash"],
    "rekey_revenue_fact": ["account_id", "valid_from"],
}


def assert_matches_definition(result_df, data_dir, name):
    assert_matches_sql(
        result_df,
        data_dir,
        load_sql(name),
        SURROGATE_KEYS.get(name),
        NATURAL_KEYS.get(name, ()),
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_definition(JOBS[name](spark, data_dir), data_dir, name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_with_nulls_duplicates_and_skewed_keys(
    spark, awkward_dir, as_if_large, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_matches_definition(result_df, awkward_dir, name)


@pytest.mark.parametrize(
    "name", ["incremental_load", "evolve_target_schema", "load_account_dim"]
)
def test_matches_sql_with_existing_partitioned_tables(spark, data_dir, tmp_path, name):
    partition_columns = {
        "tx_target": "is_valid",
        "etl_runs": "status",
        "account_dim": "is_current",
    }
    for table_path in Path(data_dir).glob("*.parquet"):
        if table_path.stem in partition_columns:
            df = spark.read.parquet(str(table_path))
            df.write.parquet(
                str(tmp_path / table_path.name),
                partitionBy=partition_columns[table_path.stem],
            )
        else:
            (tmp_path / table_path.name).symlink_to(table_path)
    assert_matches_definition(JOBS[name](spark, str(tmp_path)), data_dir, name)
