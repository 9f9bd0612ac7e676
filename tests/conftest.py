"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), small_dir, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_option(spark):
    """Override Spark config values for one test and restore them on teardown."""
    previous_values = []

    def set_conf(name: str, value) -> None:
        previous_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_conf
    for name, previous_value in reversed(previous_values):
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def no_automatic_broadcast(set_option) -> None:
    """Disable automatic broadcast joins, so joins are planned as if every table were large."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
