"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from sensorlake.operators import skew
from sensorlake.operators.constraints import find_duplicate_keys
from sensorlake.plans.integrity import duplicate_keys
from sensorlake.plans.quality import find_stuck_runs
from sensorlake.queries.catalogue import all_queries
from sensorlake.sources.snapshot import Snapshot
from tests.builders import PM25, fact, write_snapshot
from tests.support import data_dir, physical_plan, count_shuffles_per_scan


def explain_query(spark, name):
    result_df = all_queries()[name](spark, data_dir("sf0.001"))
    return spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )


def count_nodes(plan, node):
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_country_daily_mean_reads_four_columns_and_shuffles_once(spark):
    plan = explain_query(spark, "country_daily_mean")
    assert (
        "<datetime:timestamp_ntz,location_id:bigint,pollutant_id:bigint,value:double>"
        in plan
    )
    assert (
        count_nodes(plan, "Exchange") == 1 and count_nodes(plan, "HashAggregate") == 2
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("pm25_vs_gdp", "LessThan(value,300.0)"),
        ("pm25_episodes", "GreaterThanOrEqual(value,35.5)"),
        ("explorer_bounds", "In(country_name"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, pushed):
    assert pushed in "".join(
        re.findall(r"PushedFilters: .*", explain_query(spark, name))
    )


@pytest.mark.parametrize(
    "name", ["flatten_measurements", "explode_sensors", "known_sensors"]
)
def test_json_bodies_are_parsed_once(spark, name):
    assert explain_query(spark, name).count("from_json") == 1


def test_window_group_limit_is_applied_before_shuffle(spark):
    assert count_nodes(explain_query(spark, "reject_samples"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    [
        "country_daily_mean",
        "capital_daily_pm25",
        "nearest_pm25_station",
        "hourly_profile",
        "orphan_rows",
        "known_sensors",
        "pm25_gap_estimate",
    ],
)
def test_broadcast_is_not_forced_for_unbounded_tables(spark, nothing_is_small, name):
    assert "Broadcast" not in explain_query(spark, name)


@pytest.mark.parametrize("name", ["explorer_series", "explorer_bounds"])
def test_filtered_stations_are_broadcast_when_full_table_exceeds_threshold(
    spark, tmp_path, nothing_is_small, name
):
    snapshot_dir = write_snapshot(
        tmp_path,
        countries=[(1, "Varnesia", None, None), (2, "Elsewhere", None, None)],
        pollutants=[PM25],
        locations=[(n, "1", "2", 1 if n < 5 else 2, f"place {n}") for n in range(3000)],
        aqi=[fact(n, "2025-03-01", float(n), station=n) for n in range(3000)],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    join_strategies = re.findall(
        r"(\w+Join) \[location_id",
        physical_plan(all_queries()[name](spark, snapshot_dir)),
    )
    assert set(join_strategies) == {"BroadcastHashJoin"}


def test_large_table_is_shuffled_once(spark):
    snapshot = Snapshot(spark, data_dir("sf0.001"))
    duplicates_df = duplicate_keys(snapshot.read("aqi"), snapshot.read("aqi_batch"))
    assert count_shuffles_per_scan(physical_plan(duplicates_df), "min_val") == [1, 2]
    # The second shuffle contains only the detected runs.
    stuck_sensors_plan = physical_plan(
        all_queries()["stuck_sensors"](spark, snapshot.path)
    )
    assert re.findall(
        r"hashpartitioning\(sensor_id\S+ ([a-z_]+)", stuck_sensors_plan
    ) == ["_inner", "slice"]


def fixed_partition_counts(df):
    return list(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(df))))


@pytest.mark.parametrize("partitions", [500, 5000])
def test_duplicate_check_partitions_scale_with_row_count(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    facts_df = spark.range(10 * partitions - 5).selectExpr(
        "id",
        "id AS seq",
        "TIMESTAMP_NTZ '2025-03-01' AS datetime",
        "id AS location_id",
        "2L AS pollutant_id",
        *(f"1D AS {name}" for name in ("value", "min_val", "max_val", "sd")),
    )
    assert fixed_partition_counts(
        duplicate_keys(facts_df, facts_df.filter("id < 2"))
    ) == [partitions]
    assert fixed_partition_counts(find_duplicate_keys(facts_df, ["id"])) == [partitions]


@pytest.mark.parametrize("partitions", [500, 5000])
def test_stuck_run_detection_partitions_scale_with_row_count(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 10)
    readings_df = spark.range(10 * partitions - 5).selectExpr(
        "id AS seq",
        "id AS sensor_id",
        "make_timestamp_ntz(2025, 3, 1, id % 24, 0, 0) AS ts",
    )
    assert (
        fixed_partition_counts(
            find_stuck_runs(readings_df.selectExpr("*", "1D AS value"))
        )
        == [partitions] * 2
    )
