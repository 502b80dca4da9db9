"""Shared fixtures for the Spark session and test snapshots."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from sensorlake.session import CHECKPOINT_SETTING, session_builder
from tests.awkward import generate_edge_case_tables
from tests.builders import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST to expose unintended time zone conversions."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small snapshot with many ties, nulls, orphaned rows and malformed records."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot in which every table is empty."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins for the duration of the test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
