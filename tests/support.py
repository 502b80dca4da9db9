"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from sensorlake.sources.parquet import CommitLog
from sensorlake.sources.snapshot import SCHEMAS

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def data_dir(name: str) -> str:
    """Return the path of the named test data snapshot."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.fromisoformat(text)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        dataset_path = f"{folder}/{name}.parquet"
        pattern = (
            f"{dataset_path}/*.parquet" if os.path.isdir(dataset_path) else dataset_path
        )
        connection.read_parquet(pattern).create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed or written within the block."""
    plans = []
    original_checkpoint = ClassicFrame.checkpoint
    original_write = ClassicFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            ClassicFrame, "write", property(lambda df: original_write(record_plan(df)))
        )
        yield plans


def count_shuffles_per_scan(plan: str, marker: str) -> list[int]:
    """Count the shuffles downstream of each file scan whose plan line contains ``marker``."""
    counts, path = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        path = [
            *(
                (ancestor_depth, name)
                for ancestor_depth, name in path
                if ancestor_depth < depth
            ),
            (depth, node),
        ]
        if node.startswith("FileScan") and marker in node:
            counts.append(sum(name.startswith("Exchange") for _, name in path))
    return counts


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], context: str = ""
) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{context} {actual_row} != {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual) == len(
        expected
    ), f"{context} {len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame's schema and rows match the DuckDB query result on the snapshot."""
    expected = connect_duckdb(folder).sql(query)
    types = (str(dtype).lower() for dtype in expected.types)
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected.fetchall(), folder)


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash between writing and committing a table's files; expect the block to raise.

    The table's first ``after`` commits succeed.
    """
    original_add, commits = CommitLog.add, []

    def add_or_fail(commit_log: CommitLog, entry: dict) -> None:
        if f"/{table}/" in commit_log.folder:
            commits.append(entry)
            if len(commits) > after:
                raise RuntimeError("simulated stop")
        original_add(commit_log, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(CommitLog, "add", add_or_fail)
        yield


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
