"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from packlens import build_session
from tests.made_up import generate_synthetic_tables
from tests.support import query_to_pandas, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def sliced_spark(spark):
    """A session with partition coalescing and auto-broadcast disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The directory of realistic sample feeds for about 1,800 subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    """Rows for small synthetic feeds covering every kind of data quality issue."""
    return generate_synthetic_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), odd_tables)
    assert (
        query_to_pandas(data_dir, "FROM cohort_sizes").baskets.min() > 100
    ), "too few baskets to mine at 1%"
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
