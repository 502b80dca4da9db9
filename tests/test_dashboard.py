"""Tests for reports, the dashboard and the explorer, using hand-computed expected results."""

import pytest

from sensorlake.jobs.dashboard import publish_explorer_table, refresh_dashboard
from sensorlake.plans import dashboard, explorer, reports
from sensorlake.sources.store import TableFolder
from tests.builders import PM10, PM25, fact, make_df, table, tables
from tests.support import parse_timestamp, collect_rows, stopped_before_commit

PUBLISHED_TABLES = [
    "country_means",
    "wide_series",
    "pm25_extremes",
    "pm25_vs_gdp",
    "country_list",
    "pollutant_labels",
]


def means(spark, *rows):
    schema = (
        "datetime timestamp_ntz, country string, pollutant string, avg_value double"
    )
    return make_df(spark, schema, [(parse_timestamp(ts), *rest) for ts, *rest in rows])


def test_latest_readings_are_empty_for_country_with_stale_data(spark):
    store = tables(
        spark, aqi=[fact(1, "2025-03-30", 1.0), fact(2, "2025-03-31", 1.0, station=404)]
    )
    assert reports.latest_country_readings(store, "Aland").isEmpty()


def test_trailing_month_includes_window_start(spark):
    timestamps = ["2024-02-29 17:59:59", "2024-02-29 18:00", "2024-03-31 18:00"]
    store = tables(
        spark, aqi=[fact(n, ts, n + 0.0005) for n, ts in enumerate(timestamps)]
    )
    assert collect_rows(reports.locality_trailing_mean(store, "Aland")) == [
        (parse_timestamp(timestamps[2]), "Old Town", "pm25", 1.501, 2)
    ]


def test_high_outliers_are_excluded_from_gdp_table_but_not_ranking(spark):
    store = tables(
        spark, aqi=[fact(1, "2025-03-01", 100.0), fact(2, "2025-03-02", 300.0)]
    )
    assert collect_rows(dashboard.pm25_vs_gdp(store)) == [
        ("Aland", "pm25", 100.0, 1000.0, "North")
    ]
    assert collect_rows(reports.pm25_country_ranking(store)) == [
        (1, "Aland", 200.0, 2, 1)
    ]


def test_gdp_table_excludes_means_that_round_to_zero(spark):
    assert dashboard.pm25_vs_gdp(
        tables(spark, aqi=[fact(1, "2025-03-01", 0.004)])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "found"), [("Ny'Harrow", [(2,)]), ("x' OR '1' = '1", [])]
)
def test_sql_parameters_are_bound_as_literals(spark, name, found):
    store = tables(
        spark, countries=[(1, "Aland", None, None), (2, "Ny'Harrow", None, None)]
    )
    statement = "SELECT id FROM countries WHERE country_name = "
    assert (
        collect_rows(reports.run_sql(store, statement + ":name", {"name": name}))
        == found
    )
    assert collect_rows(reports.run_sql(store, statement + "?", [name])) == found


@pytest.mark.parametrize(("countries", "size"), [("ABCDEF", 6), ("ABCDE", 10)])
def test_sparse_snapshot_includes_previous_day(spark, countries, size):
    timestamps = ["2025-03-29 23:59:59", "2025-03-30", "2025-03-31"]
    rows = [(ts, country, "pm25", 1.0) for ts in timestamps for country in countries]
    assert dashboard.pm25_snapshot(means(spark, *rows)).count() == size


@pytest.mark.parametrize(
    "negative_at", ["2025-03-02 06:00", "2025-03-03 06:00", "2025-03-31"]
)
def test_snapshot_timestamp_ignores_negative_means(spark, negative_at):
    facts = [
        fact(1, "2025-03-01", 1.0),
        fact(2, "2025-03-02", 2.0),
        fact(3, negative_at, -999.0),
    ]
    snapshot_df = dashboard.pm25_snapshot(
        dashboard.recent_chartable_means(tables(spark, aqi=facts))
    )
    assert collect_rows(snapshot_df, "as_of", "pm25") == [
        (parse_timestamp("2025-03-02"), 1.0),
        (parse_timestamp("2025-03-02"), 2.0),
    ]


@pytest.mark.parametrize(
    ("countries", "lowest", "highest"), [("ABCD", "ABC", "BCD"), ("AB", "AB", "AB")]
)
def test_highest_and_lowest_pm25_countries_can_overlap(
    spark, countries, lowest, highest
):
    rows = [
        ("2025-03-03", country, "pm25", float(n)) for n, country in enumerate(countries)
    ]
    extremes_df = dashboard.pm25_extremes(dashboard.pm25_snapshot(means(spark, *rows)))
    assert collect_rows(extremes_df, "side", "position", "country") == [
        (side, position, country)
        for side, side_countries in [("highest", highest), ("lowest", lowest)]
        for position, country in enumerate(side_countries, 1)
    ]


def test_pm10_series_preserves_gaps_and_has_no_severity(spark):
    means_df = means(
        spark,
        ("2025-03-01", "X", "pm10", 5.0),
        ("2025-03-02", "X", "pm25", 6.0),
        ("2025-03-01", "Y", "pm25", 7.0),
    )
    labels_df = explorer.pollutant_labels(table(spark, "pollutants", [PM10, PM25]))
    assert collect_rows(explorer.pollutant_series(means_df, labels_df, "pm10")) == [
        (parse_timestamp("2025-03-01"), "X", 5.0, "PM10 (µg/m³)", None),
        (parse_timestamp("2025-03-02"), "X", None, "PM10 (µg/m³)", None),
    ]


def test_bounds_pad_single_timestamp_by_one_week(spark):
    bounds_df = explorer.bounds(means(spark, ("2024-01-10", "X", "pm25", 20.0)), "pm25")
    assert collect_rows(bounds_df) == [
        (parse_timestamp("2024-01-03"), parse_timestamp("2024-01-17"), 23.0)
    ]


def test_explorer_table_omits_all_null_columns(spark, tmp_path):
    output = TableFolder(spark, str(tmp_path))
    rows = [
        ("2025-03-01", "X", "pm2.5", 5.0),
        ("2025-03-02", "X", "co", 6.0),
        ("2025-03-01", "Y", "no2", 7.0),
    ]
    cells_df = publish_explorer_table(means(spark, *rows), ["X"], output)
    assert output.read("explorer_table").columns == [
        "datetime",
        "country",
        "co",
        "pm2.5",
    ]
    assert collect_rows(cells_df, "position", "pollutant", "avg_value") == [
        (1, "co", None),
        (1, "pm2.5", 5.0),
        (2, "co", 6.0),
        (2, "pm2.5", None),
    ]


def test_refresh_overwrites_all_tables_after_interrupted_run(spark, tmp_path):
    output = TableFolder(spark, str(tmp_path))
    with stopped_before_commit("wide_series"):
        refresh_dashboard(tables(spark, aqi=[fact(1, "2025-03-01", 9.0)]), output)

    pollutants = [PM25, (3, "PM25", None, None), (4, "Country", None, None)]
    facts = [fact(n, "2025-03-03", float(n), pollutant=n) for n in (2, 3, 4)]
    refresh_dashboard(tables(spark, pollutants=pollutants, aqi=facts), output)
    assert [output.read(name).count() for name in PUBLISHED_TABLES] == [
        3,
        1,
        2,
        1,
        1,
        3,
    ]
    assert output.read("wide_series").first().asDict() == {
        "datetime": parse_timestamp("2025-03-03"),
        "country": "Aland",
        "Country_": 4.0,
        "PM25": 3.0,
        "pm25_": 2.0,
    }
