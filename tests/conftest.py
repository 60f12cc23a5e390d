"""Shared fixtures for the local SparkSession and the test data directories."""

import os
from itertools import count

import pytest

from funnelworks.operators.skew import MIN_HOT_ROWS_SETTING
from funnelworks.runtime import session_builder
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Results must not depend on the time zone, so use one with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """A session with large-table plans: no auto-broadcast or coalescing, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    """Run a test twice: once with no hot keys, and once with frequent keys treated as hot."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    """Path to a sample dataset with about fifty segments."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium() -> str:
    """Path to a sample dataset large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Path to tables with nulls, ties, duplicates and boundary values, each with a hot key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given rows to a new directory; other tables are empty."""
    counter = count()
    return lambda **table_rows: write_tables(
        tmp_path / f"tables-{next(counter)}", **table_rows
    )
