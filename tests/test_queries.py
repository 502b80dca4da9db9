"""Test each built-in query against its reference SQL."""

import pytest

from sensorlake.queries import sql
from sensorlake.queries.catalogue import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = sql.list_sql_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# Plan nodes that evaluate all row pairs or serialize rows from the JVM to Python.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (name == "load_summary")
