"""Tests for loading facts from batches and raw readings, and for unit conversion."""

import re
from datetime import date
from math import inf, nan

import pytest
from sensorlake.model import FACT_KEY
from sensorlake.plans.loading import assign_ids
from sensorlake.queries.loads import assign_row_id
from sensorlake.sources.snapshot import Snapshot
from tests.builders import fact, make_store, reading, table
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    data_dir,
    connect_duckdb,
    collect_rows,
    stopped_before_commit,
)

STORED_FACTS = [
    fact(7, "2025-01-15", 1.0),
    fact(8, "2025-03-30", 1.0),
    fact(9, "2025-03-31", 1.0, sd=0.5),
]
BATCH = [
    fact(1, "2025-03-31", 2.0),
    fact(2, "2025-03-31", 3.0, sd=inf),
    fact(3, "2025-03-31", nan),
    fact(4, "2025-04-01", -4.0),
    fact(5, "2025-04-01", 5.0),
    fact(6, "2025-04-01", 6.0, station=404),
]
EXPECTED_REJECTS = [
    (3, "missing_max_val,missing_min_val,missing_value"),
    (6, "unknown_location_id"),
]


@pytest.fixture
def store(spark, tmp_path):
    return make_store(spark, tmp_path, aqi=STORED_FACTS)


def facts_after_stop_and_replay(store, job):
    """Assert that the job updates the facts atomically and idempotently, then return them."""
    facts_before = collect_rows(store.facts())
    with stopped_before_commit("aqi"):
        job()
    assert collect_rows(store.facts()) == facts_before
    job()
    committed_state = (
        collect_rows(store.read("aqi")),
        store.table("aqi").current_folders(),
    )
    job()
    assert (
        collect_rows(store.read("aqi")),
        store.table("aqi").current_folders(),
    ) == committed_state
    return collect_rows(store.facts())


def test_partition_scheme_is_independent_of_data_size(spark):
    stores = (
        Snapshot(spark, data_dir(scale_factor)).start_store()
        for scale_factor in ("sf0.001", "sf0.1")
    )
    assert {store.table("aqi").partition_by for store in stores} == {"date(datetime)"}


def test_assigns_unique_id_per_key_regardless_of_row_order(spark, awkward_dir):
    assigned = collect_rows(assign_row_id(spark, awkward_dir))
    expected_keys = connect_duckdb(awkward_dir).sql(f"""
        SELECT {", ".join(FACT_KEY)}, max(id) FROM (FROM aqi UNION ALL BY NAME FROM aqi_batch)
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in FACT_KEY)} GROUP BY ALL
    """)
    assert_same_rows([row[:-1] for row in assigned], expected_keys.fetchall())
    assert all(
        stored_id in (None, assigned_id) for *_, stored_id, assigned_id in assigned
    )
    assert len({row[-1] for row in assigned} - {None}) == len(assigned)

    shuffled_dfs = (
        Snapshot(spark, awkward_dir).read(name).repartition(5)
        for name in ("aqi", "aqi_batch")
    )
    assert collect_rows(assign_ids(*shuffled_dfs)) == assigned


def test_duplicate_rows_do_not_change_assigned_ids(spark):
    stored_df = table(spark, "aqi", STORED_FACTS)
    batch_df = table(
        spark, "aqi_batch", [fact(n, "2025-04-01", 1.0, station=n) for n in range(9)]
    )
    duplicated_df = batch_df.selectExpr("*", "explode(sequence(1, 20000))")
    assert collect_rows(assign_ids(stored_df, duplicated_df)) == collect_rows(
        assign_ids(stored_df, batch_df)
    )
