"""Shared fixtures for Spark sessions and input data."""

import os
from pathlib import Path

import pytest

from staylens.operators.skew import SKEW_THRESHOLD_SETTING
from staylens.session import build_session
from staylens.sources.warehouse import Warehouse
from tests import odd_rows, samples


@pytest.fixture(scope="session")
def spark():
    # A fractional-hour UTC offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # Some tests sum the input rows of stages. Above this limit, Spark evicts skipped stages
        # even if they are recent.
        "spark.ui.retainedStages": "100000",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session that splits even tiny tables and groups across partitions, as at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set(SKEW_THRESHOLD_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Write the small dataset with edge-case rows appended, and return its path."""
    tables = {
        name: samples.read_rows(small_data, name) + rows
        for name, rows in odd_rows.tables().items()
    }
    return samples.write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "published here"))
