"""Spark session setup, shared scratch space and concurrent execution of independent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

ROWS_PER_TASK = 50_000

# These settings only reduce run time or storage use; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured for the library's jobs."""
    return SparkSession.builder.appName("sensorlake").config(map=SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sensorlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/sensorlake-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count ``rows``, coalescing small results into fewer partitions."""
    rows, parallelism = (
        checkpoint(rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    row_count = rows.coalesce(parallelism).count()
    return rows.coalesce(max(parallelism, row_count // ROWS_PER_TASK)), row_count


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block and unpersist on exit, leaving no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before returning or raising the first error in that order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
