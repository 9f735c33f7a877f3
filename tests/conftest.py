"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tallyhouse import Warehouse, build_session
from tests.odd_shop import write_edge_case_archive
from tests.support import settings

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    # A large UTC offset and daylight saving time expose unintended date or hour shifts.
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    dir_settings = {
        "spark.checkpoint.dir": f"{tmp_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{tmp_dir}/catalog",
    }
    session = build_session(TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_huge(spark):
    """Lower the session's size thresholds so that small inputs get the query plans used for very large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def as_if_large(spark, as_if_huge):
    """Like ``as_if_huge``, but with broadcast joins enabled at a threshold too low for any table to qualify."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield
