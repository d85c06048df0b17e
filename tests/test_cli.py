"""Tests for the CLI and the example settings files."""

import shlex
from pathlib import Path

import pytest

from loadmark.cli import FAILED, REFUSED, SUCCEEDED, main
from loadmark.errors import SettingsError
from loadmark.ledger.store import Ledger
from loadmark.plans.settings import read_settings
from tests.support import query_duckdb, collect_row_multiset

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def loadmark(warehouse):
    def run_command(line):
        return main(
            [*shlex.split(line), "--warehouse", warehouse.root, "--now", "2026-01-01"]
        )

    return run_command


def write_modified_example(tmp_path, old, new):
    path = tmp_path / "project.toml"
    path.write_text((EXAMPLES_DIR / "trades.toml").read_text().replace(old, new))
    return path


def test_loads_monitors_and_maintains_project_from_settings_file(
    loadmark, warehouse, data_dir, tmp_path, capsys
):
    settings_path = write_modified_example(tmp_path, '"data/', f'"{data_dir}/')
    assert loadmark(f"load --settings {settings_path}") == REFUSED
    assert (
        loadmark(f"load sdt=2025-07-01 config=F --settings {settings_path} --catch-up")
        == SUCCEEDED
    )
    expected_sql = "SELECT DISTINCT trade_id FROM share_trades WHERE received_at "
    expected_sql += "BETWEEN TIMESTAMPTZ '2025-07-01' AND TIMESTAMPTZ '2026-01-01'"
    assert warehouse.read("datastore.trades").count() == len(
        query_duckdb(data_dir, expected_sql)
    )

    assert (
        loadmark("status") == SUCCEEDED
        and "datastore.trades" in capsys.readouterr().out
    )
    assert (
        loadmark("table datastore.trades") == SUCCEEDED
        and "revenue" in capsys.readouterr().out
    )
    assert loadmark("thin N 1") == SUCCEEDED and Ledger(warehouse).events().count() == 1
    assert loadmark("compact datastore.trades") == SUCCEEDED
    assert loadmark(f"deletes --settings {settings_path}") == SUCCEEDED
    assert collect_row_multiset(
        warehouse.read("datastore.trades"), "is_deleted"
    ).keys() == {(False,)}


def test_loads_feed_defined_in_settings_file(loadmark, warehouse, data_dir, tmp_path):
    settings_path = tmp_path / "project.toml"
    example_toml = (EXAMPLES_DIR / "account_feed.toml").read_text()
    settings_path.write_text(example_toml.replace('"data/', f'"{data_dir}/'))
    assert read_settings(settings_path).feed.every == "5 minutes"
    assert loadmark(f"load --settings {settings_path} --feed --catch-up") == SUCCEEDED
    expected_sql = "SELECT DISTINCT account_id FROM account_changes "
    expected_sql += "WHERE account_id IS NOT NULL AND changed_at IS NOT NULL"
    assert warehouse.read("datastore.accounts").count() == len(
        query_duckdb(data_dir, expected_sql)
    )


def test_invalid_data_returns_failure_exit_code(loadmark, awkward_dir):
    assert loadmark(f"load sdt=2025-09-01 --data {awkward_dir} config=F60") == FAILED
    assert loadmark(f"backfill 2025-09-01 2025-10-01 30 --data {awkward_dir}") == FAILED
    for job in "null_check", "full_load":
        assert loadmark(f"run {job} --strict --data {awkward_dir}") == FAILED


@pytest.mark.parametrize(
    "line",
    [
        "load --data x config=F",
        "load --data x project=unheard_of",
        "status",
        "thin N 1",
    ],
)
def test_rejects_invalid_commands_before_writing(loadmark, warehouse, line):
    assert loadmark(line) == REFUSED
    assert not Path(warehouse.root).exists()


def test_lists_jobs_and_exports_results(spark, loadmark, data_dir, tmp_path, capsys):
    assert (
        main(["jobs"]) == SUCCEEDED
        and "stale_targets: Whether" in capsys.readouterr().out
    )
    assert (
        loadmark(f"run stale_targets --data {data_dir} --output {tmp_path}/out")
        == SUCCEEDED
    )
    assert ("fresh",) in collect_row_multiset(
        spark.read.parquet(f"{tmp_path}/out"), "state"
    )


def test_secrets_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    path = EXAMPLES_DIR / "transactions_postgresql.toml"
    # Dummy credentials for this test only.
    for prefix in "SOURCE", "TARGET":
        for suffix in "URL", "USER", "PASSWORD":
            monkeypatch.setenv(f"{prefix}_{suffix}", f"made-up {prefix} {suffix}")
    settings = read_settings(path)
    assert settings.source.database.url == "made-up SOURCE URL"
    assert settings.database.properties["password"] == "made-up TARGET PASSWORD"
    assert "made-up" not in repr(settings)

    monkeypatch.delenv("TARGET_USER")
    with pytest.raises(SettingsError, match="TARGET_USER"):
        read_settings(path)


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        ("drop_copies", "drop_twins", "drop_twins"),
        ("drop_copies = true", 'prepare = "os:unheard_of"', "unheard_of"),
        ('"one_of"', '"none_of"', "none_of"),
        ('key = ["trade_id"]', "", "natural key"),
        ("[target]", "[target", "project.toml"),
    ],
)
def test_invalid_settings_file_raises_descriptive_error(tmp_path, old, new, complaint):
    with pytest.raises(SettingsError, match=complaint):
        read_settings(write_modified_example(tmp_path, old, new))
