"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sensorlake.llm.tables import BROADCAST_CONFIG_KEY


@pytest.fixture
def no_broadcasts(spark: SparkSession, nothing_is_small: None) -> Iterator[None]:
    """Disable count-based broadcasts so lookups use shuffle joins, as on a large corpus."""
    spark.conf.set(BROADCAST_CONFIG_KEY, -1)
    yield
    spark.conf.unset(BROADCAST_CONFIG_KEY)
