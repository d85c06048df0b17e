"""Tests for physical plan properties that affect performance on large tables."""

import re
from unittest.mock import Mock

import pytest

from loadmark.errors import SettingsError
from loadmark.functions.dates import utc
from loadmark.jobs import loads, projects, quality, reports
from loadmark.session import SHARED_FOLDER_SETTING, materialize, shared_folder
from loadmark.sources.window import LoadWindow
from tests.support import get_query_plan


def test_load_window_filter_is_pushed_down_to_scan(spark, data_dir):
    window = LoadWindow(utc(2025, 12, 1), utc(2025, 12, 2))
    plan = get_query_plan(
        projects.transactions(data_dir).extract(spark, window, window.end)
    )
    assert re.search(
        r"PushedFilters: \[Or\(And\(.*source_created_at.*source_updated_at", plan
    )


def test_cleaning_avoids_shuffle_and_fits_jit_method_size_limit(spark, data_dir):
    cleaned_df = loads.clean_transactions(spark, data_dir)
    assert "Exchange" not in get_query_plan(cleaned_df)
    (max_method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(cleaned_df, "codegen")
    )
    assert int(max_method_size) < 8000


def test_jobs_prune_unused_columns(spark, data_dir):
    for job in (
        quality.duplicate_key_check,
        reports.snapshot_delta,
        reports.period_volumes,
    ):
        assert "input_data" not in get_query_plan(job(spark, data_dir))


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_session_requires_shared_folder():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(SettingsError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
