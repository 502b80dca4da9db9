"""Test approximations against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sensorlake.plans import models, trends
from sensorlake.queries import analytics, sql
from sensorlake.queries.defaults import PREDICTION_START
from sensorlake.sources.snapshot import Snapshot
from tests.builders import fact, table, tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_timestamp,
    data_dir,
    connect_duckdb,
    collect_rows,
)

FORECAST_CASES_SQL = """
    WITH sound AS (FROM aqi WHERE pollutant_id = 2 AND value >= 0 AND value < 300)
    SELECT a.location_id, a.datetime, a.value, b.value
    FROM sound a JOIN sound b
      ON a.location_id = b.location_id AND a.datetime = b.datetime + INTERVAL 24 HOURS
    WHERE a.datetime >= '2025-03-15'
"""
ESTIMATE_CASES_SQL = """
    SELECT location_id, datetime, a.value, b.value
    FROM (FROM aqi WHERE pollutant_id = 1 AND value >= 0 AND value < 500) a
    LEFT JOIN (FROM aqi WHERE pollutant_id = 2 AND value >= 0 AND value < 300) b
    USING (location_id, datetime)
"""
PROFILES_SQL = """
    SELECT location_id, sum(n), list(mean ORDER BY hour)
    FROM (
        SELECT location_id, hour(ts) AS hour, avg(value) AS mean, count(*) AS n FROM readings
        WHERE pollutant_id = 2 AND location_id IS NOT NULL AND ts IS NOT NULL
          AND value >= 0 AND value < 300
        GROUP BY ALL
    ) GROUP BY 1 HAVING count(*) = 24 AND avg(mean) > 0 ORDER BY 1
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def mean_absolute_error(pairs):
    return np.mean(
        [abs(predicted - actual) for actual, predicted in pairs if actual is not None]
    )


def lloyd_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql("""
        SELECT country_id, pollutant_id, list(value ORDER BY value)
        FROM aqi JOIN locations l ON l.id = location_id WHERE value >= 0 GROUP BY ALL ORDER BY 1, 2
    """)
    estimates = collect_rows(analytics.approx_value_quantiles(spark, folder))
    for (*key, values), row in zip(groups.fetchall(), estimates, strict=True):
        count = len(values)
        assert row[:3] == (*key, count) and row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_station_counts_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT pollutant_id, period, count(*), count(DISTINCT location_id)
        FROM (SELECT *, unnest([strftime(datetime, '%Y-%m'), 'all']) AS period FROM aqi)
        GROUP BY ALL ORDER BY 1, 2
    """)
    estimates = collect_rows(analytics.approx_active_stations(spark, folder))
    for (*expected_key, exact_count), (*actual_key, estimate) in zip(
        exact.fetchall(), estimates, strict=True
    ):
        assert actual_key == expected_key and estimate >= 1
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_station_counts_are_within_tolerance_at_high_cardinality(spark):
    facts_df = spark.range(1_000_000).selectExpr(
        "id AS location_id",
        "2 AS pollutant_id",
        "TIMESTAMP_NTZ '2025-03-01' AS datetime",
    )
    estimates = [row.n_stations for row in trends.active_stations(facts_df).collect()]
    assert estimates == pytest.approx([1e6, 1e6], rel=0.05)


def test_adjusted_series_matches_sql_when_stations_are_hot_keys(spark, awkward_dir):
    input_dfs = (
        Snapshot(spark, awkward_dir).read(name) for name in ("aqi", "locations")
    )
    adjusted_df = models.adjusted_country_pm25(*input_dfs, rows_per_task=12)
    assert_matches_sql(
        adjusted_df, sql.read_statement("adjusted_country_pm25"), awkward_dir
    )


def test_forecasts_cover_all_cases_and_beat_persistence_baseline(spark, folder):
    rows = collect_rows(analytics.pm25_next_day_forecast(spark, folder))
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(folder).sql(FORECAST_CASES_SQL).fetchall(),
    )
    assert all(0 <= row[-1] < np.inf for row in rows)
    if len(rows) >= 1000:
        assert mean_absolute_error(
            row[2::2] for row in rows
        ) <= 0.95 * mean_absolute_error(row[2:4] for row in rows)


@pytest.mark.parametrize("cut", [PREDICTION_START, parse_timestamp("2025-03-20")])
def test_forecasts_are_independent_of_partitioning_and_have_no_lookahead(spark, cut):
    snapshot = Snapshot(spark, data_dir("sf0.01"))
    facts_df = snapshot.read("aqi")
    is_recent = f"datetime > TIMESTAMP_NTZ '{cut}' - INTERVAL 1 DAY AND value < 300"
    perturbed_df = facts_df.withColumn(
        "value", expr(f"IF({is_recent}, value / 2, value)")
    )

    def collect_forecasts(df):
        result_df = models.forecast_next_day(
            df, snapshot.read("locations"), PREDICTION_START
        )
        rows = collect_rows(result_df, "datetime", "location_id", "predicted")
        return [row for row in rows if row[0] <= cut]

    assert (
        collect_forecasts(facts_df)
        == collect_forecasts(perturbed_df.repartition(7))
        != []
    )


def test_estimates_cover_all_cases_and_beat_mean_baseline(spark, folder):
    cases = connect_duckdb(folder).sql(ESTIMATE_CASES_SQL).fetchall()
    rows = collect_rows(analytics.pm25_gap_estimate(spark, folder))
    assert_same_rows(
        [row[:-1] for row in rows],
        [case for case in cases if case[1] >= PREDICTION_START],
    )
    assert all(0 <= row[-1] < np.inf for row in rows)
    if len(rows) >= 1000:
        training_mean = np.mean(
            [
                case[3]
                for case in cases
                if case[1] < PREDICTION_START and case[3] is not None
            ]
        )
        baseline_mae = mean_absolute_error((row[3], training_mean) for row in rows)
        assert mean_absolute_error(row[3:] for row in rows) <= 0.4 * baseline_mae


def test_estimates_are_independent_of_partitioning_and_have_no_target_leakage(spark):
    snapshot = Snapshot(spark, data_dir("sf0.01"))
    facts_df = snapshot.read("aqi")
    without_targets_df = facts_df.filter(
        "pollutant_id = 1 OR datetime < TIMESTAMP_NTZ '2025-03-15'"
    ).repartition(7)
    expected, actual = (
        collect_rows(
            models.estimate_pm25_from_pm10(
                df, snapshot.read("locations"), PREDICTION_START
            ).drop("actual")
        )
        for df in (facts_df, without_targets_df)
    )
    assert expected == actual


def test_models_fall_back_to_input_value_without_training_data(spark):
    rows = [
        fact(1, "2025-03-20", 8.0),
        fact(2, "2025-03-21", 9.0),
        fact(3, "2025-03-21", 20.0, pollutant=1),
    ]
    model_args = (
        table(spark, "aqi", rows),
        table(spark, "locations", []),
        PREDICTION_START,
    )
    assert models.forecast_next_day(*model_args).first().predicted == pytest.approx(8.0)
    assert models.estimate_pm25_from_pm10(
        *model_args
    ).first().estimate == pytest.approx(20.0)


def test_clustering_cost_is_comparable_to_best_of_ten_lloyd_runs(spark, folder):
    stations = connect_duckdb(folder).sql(PROFILES_SQL).fetchall()
    rows = collect_rows(analytics.station_profile_clusters(spark, folder))
    assert [row[:2] for row in rows] == [station[:2] for station in stations]

    profiles = np.array([station[2] for station in stations])
    profiles /= profiles.mean(axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    assert set(labels) == {0, 1, 2}
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(3)])
    distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    assert [row[3] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 1.01 * min(
        lloyd_cost(profiles, seed) for seed in range(10)
    )

    shuffled_df = Snapshot(spark, folder).read("readings").repartition(7)
    assert [
        row[2] for row in collect_rows(models.cluster_station_profiles(shuffled_df))
    ] == labels.tolist()


@pytest.mark.parametrize(
    ("gdp", "pm25", "line"),
    [
        ([1.0, np.e], [30.0, 10.0], (2, -20.0, 30.0, -1.0)),
        ([1.0, np.e], [10.1, 10.1], (2, 0.0, 10.1, None)),
        ([5.0, 5.0], [30.0, 10.0], (2, None, None, None)),
    ],
)
def test_gdp_regression_handles_zero_variance(spark, gdp, pm25, line):
    store = tables(
        spark,
        countries=[(n, "Same", value, None) for n, value in enumerate(gdp)],
        locations=[(n, "0", "0", n, None) for n in range(2)],
        aqi=[fact(n, "2025-03-01", value, station=n) for n, value in enumerate(pm25)],
    )
    assert_same_rows(collect_rows(models.pm25_gdp_fit(store)), [line])
