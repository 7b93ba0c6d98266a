"""Shared fixtures for the Spark session and test table directories."""

import os
from pathlib import Path

import pytest

from seisframe.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, tiny_tables) -> str:
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), models_from=tiny_tables
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, tiny_tables) -> str:
    return awkward_tables.write_test_tables(
        tmp_path_factory.mktemp("empty"), models_from=tiny_tables
    )


@pytest.fixture
def conf(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(conf):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
