"""Shared fixtures for the Spark session and input tables."""

import os
from functools import partial

import pytest

from loadmark.operators.skew import ROWS_PER_CHUNK_SETTING
from loadmark.session import SHARED_FOLDER_SETTING, build_session
from loadmark.sources.warehouse import Warehouse
from tests.support import make_frame, overridden, stopping_after, write_dirty_copy

# On tiny datasets, run time is dominated by compilation, bookkeeping and spawning chmod processes.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms1g"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    config = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        **TEST_SPARK_CONFIG,
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and a list of tuples."""
    return partial(make_frame, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and treat keys with about a dozen rows or more as hot."""
    config = {
        ROWS_PER_CHUNK_SETTING: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, config):
        yield


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Copy the smallest sample tables, adding nulls, duplicates and hot keys (a third of rows)."""
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_dirty_copy(sample_data_dir("0.001"), folder)
    return folder


@pytest.fixture
def uncoalesced(spark):
    """Force eight shuffle partitions regardless of data size by disabling AQE coalescing."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, config):
        yield


@pytest.fixture
def stop_after_each_write():
    with stopping_after():
        yield
