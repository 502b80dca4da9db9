"""Test queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from sensorlake.plans.dashboard import wide_series
from sensorlake.queries.catalogue import all_queries
from tests.builders import (
    COUNTRY,
    FETCHED_AT,
    PM10,
    PM25,
    STATION,
    fact,
    make_df,
    measurement_response,
    reading,
    sensor,
    station_response,
    summary,
    write_snapshot,
)
from tests.support import assert_same_rows, parse_timestamp, collect_rows

DAY = "2025-03-01"
NEIGHBOUR = (11, "1.2", "2.0", 1, None)
CAPITAL = ("Aland", "A", Decimal(1), Decimal(2))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner whose input defaults to one country, two pollutants and two stations."""

    def run_query(name, **table_rows):
        table_rows = {
            "countries": [COUNTRY],
            "pollutants": [PM10, PM25],
            "locations": [STATION, NEIGHBOUR],
            **table_rows,
        }
        return collect_rows(
            all_queries()[name](spark, write_snapshot(tmp_path, **table_rows))
        )

    return run_query


def test_incremental_window_starts_one_day_before_latest_fact_regardless_of_value(
    answer,
):
    facts = [fact(1, "2025-02-01", 1.0), fact(2, f"{DAY} 06:00", -999.0, station=404)]
    assert answer("incremental_window", aqi=facts) == [
        (parse_timestamp(f"{DAY} 06:00"), date(2025, 2, 28), date(2025, 4, 7))
    ]


def test_classifies_sensors_as_known_changed_or_new_from_latest_payload(answer):
    payloads = [
        station_response(1, 10, [sensor(99)]),
        station_response(
            2,
            10,
            [sensor(100), sensor(101), sensor(101, PM10), sensor(102), sensor(None)],
        ),
        (3, 10, FETCHED_AT, None),
    ]
    stored_sensors = [(99, 2, 10), (100, 2, 10), (101, 2, 10)]
    assert answer(
        "known_sensors", location_payloads=payloads, sensors=stored_sensors
    ) == [
        (100, 10, 2, "known"),
        (101, 10, 1, "changed"),
        (102, 10, 2, "new"),
    ]


def test_reverting_to_previous_locality_creates_new_version(answer):
    timestamps = [parse_timestamp(f"2025-04-0{day}") for day in range(1, 6)]
    bodies = [
        station_response(0, 10, locality=name)[-1] for name in ("A", "A", None, "A")
    ]
    payloads = [
        (n, 10, timestamps[n], body)
        for n, body in enumerate([bodies[0], None, *bodies[1:]])
    ]
    assert answer("station_changes", location_payloads=payloads) == [
        (10, 1, 1.0, 2.0, 1, "A", timestamps[0], timestamps[3], 2),
        (10, 2, 1.0, 2.0, 1, None, timestamps[3], timestamps[4], 1),
        (10, 3, 1.0, 2.0, 1, "A", timestamps[4], None, 1),
    ]


def test_sensor_conflicts_use_latest_result_per_sensor(answer):
    payloads = [
        measurement_response(
            1, 100, 10, summary(DAY, 99.0), summary("2025-03-02", 1.0)
        ),
        measurement_response(
            2, 101, 10, summary(DAY, 7.0), summary("2025-03-02", -1.0)
        ),
        measurement_response(3, 100, 10, summary(DAY, 1.0), summary(DAY, 5.0)),
    ]
    assert answer("competing_sensors", measurement_payloads=payloads) == [
        (parse_timestamp(DAY), 10, 2, 2, 100, 5.0, 5.0, 7.0)
    ]


def test_station_list_drift_compares_against_capital_bounding_box(answer):
    outside_bbox = {"latitude": 1.200001, "longitude": 2.0}
    drift = answer(
        "station_list_drift",
        capitals=[CAPITAL],
        country_payloads=[
            (1, FETCHED_AT, json.dumps({"results": [{"id": 1, "name": "Aland"}]}))
        ],
        location_payloads=[
            station_response(1, 1),
            station_response(2, 2),
            station_response(3, 3, coordinates=outside_bbox),
        ],
        station_lists=[(1, "2, 3,x,4\n")],
    )
    assert drift == [(1, "add"), (2, "keep"), (3, "drop"), (4, "drop")]


def test_counts_orphan_rows_per_violated_foreign_key(answer):
    orphans = answer(
        "orphan_rows",
        aqi=[fact(1, DAY, 1.0), fact(2, DAY, 1.0, station=404, pollutant=9)],
        aqi_batch=[
            fact(n, DAY, 1.0, station=station)
            for n, station in enumerate((404, 404, None))
        ],
        sensors=[(100, 8, 10)],
        locations=[STATION, (12, "1", "2", 7, None)],
    )
    assert orphans == [
        ("aqi", "location_id", 404, 1),
        ("aqi", "pollutant_id", 9, 1),
        ("aqi_batch", "location_id", 404, 2),
        ("locations", "country_id", 7, 1),
        ("sensors", "pollutant_id", 8, 1),
    ]


def test_samples_first_five_rejected_rows_per_reason(answer):
    batch = [fact(seq, DAY, 1.0, station=404) for seq in range(7, 1, -1)]
    samples = answer(
        "reject_samples",
        aqi_batch=[*batch, fact(1, None, 1.0, station=-1), fact(0, DAY, 1.0)],
    )
    assert [row[:4] for row in samples] == [
        ("missing_datetime", 1, 1, 1),
        ("range_location_id", 1, 1, 1),
        *(("unknown_location_id", rank, 6, rank + 1) for rank in range(1, 6)),
    ]


def test_metadata_validation_reports_each_invalid_field(answer):
    sensors = [sensor(100), sensor(2**32, (None, "n" * 30, "u" * 11, None))]
    payload = station_response(
        1, 10, sensors, country=None, locality="ł" * 50, coordinates={"latitude": 1.0}
    )
    violations = answer("validate_station_metadata", location_payloads=[payload])
    assert [row[2:] for row in violations] == [
        (0, "coordinates.longitude", "missing"),
        (0, "country.id", "missing"),
        (2, "sensors.id", "out_of_range"),
        (2, "sensors.parameter.id", "missing"),
        (2, "sensors.parameter.units", "too_long"),
    ]


def test_completeness_spans_series_start_to_latest_date_in_store(answer):
    timestamps = DAY, f"{DAY} 12:00", "2025-03-04"
    facts = [
        *(fact(n, ts, -1.0) for n, ts in enumerate(timestamps)),
        fact(9, "2025-03-10", 1.0, station=11),
    ]
    sensors = [(1, 2, 10), (2, 2, 10), (3, 1, 10)]
    assert answer("sensor_completeness", aqi=facts, sensors=sensors) == [
        (10, 1, 1, None, None, 0, None, None),
        (10, 2, 2, date(2025, 3, 1), date(2025, 3, 4), 2, 0.2, 6),
    ]


def test_flags_contradictory_facts(answer):
    facts = [
        (1, parse_timestamp(DAY), 10, 2, 9.0, 1.0, 3.0, 2.5),
        fact(2, DAY, 8.0, pollutant=1),
        (3, parse_timestamp(DAY), 11, 2, 3.0, 1.0, 3.0, 2.0),
        fact(4, DAY, -999.0, station=11, pollutant=1),
    ]
    assert answer("contradictory_facts", aqi=facts) == [
        (parse_timestamp(DAY), 10, 2, 9.0, reason)
        for reason in ("impossible_spread", "mean_outside_extremes", "pm25_above_pm10")
    ]


def test_monthly_trend_compares_only_exact_prior_month_and_year(answer):
    values = {
        "2024-03-31": 1.0,
        "2025-01-01": 2.0,
        "2025-02-01": -1.0,
        DAY: 3.0,
        "2025-03-31": 4.0,
        "2025-04-01": 5.0,
    }
    facts = [fact(n, day, value) for n, (day, value) in enumerate(values.items())]
    assert [row[2:] for row in answer("monthly_country_trend", aqi=facts)] == [
        (date(2024, 3, 1), 1, 1.0, None, None),
        (date(2025, 1, 1), 1, 2.0, None, None),
        (date(2025, 3, 1), 2, 3.5, None, 1.0),
        (date(2025, 4, 1), 1, 5.0, 3.5, None),
    ]


def test_moderate_or_missing_day_ends_pm25_episode(answer):
    values = {
        "01": 35.5,
        "02": 40.0,
        "02 12:00": 150.5,
        "03": 35.4,
        "04": 55.5,
        "06": 36.0,
    }
    facts = [
        fact(n, f"2025-03-{day}", value)
        for n, (day, value) in enumerate(values.items())
    ]
    assert answer("pm25_episodes", aqi=facts) == [
        (10, date(2025, 3, 1), date(2025, 3, 2), 2, 150.5, "Very Unhealthy"),
        (10, date(2025, 3, 4), date(2025, 3, 4), 1, 55.5, "Unhealthy"),
        (
            10,
            date(2025, 3, 6),
            date(2025, 3, 6),
            1,
            36.0,
            "Unhealthy for Sensitive Groups",
        ),
    ]


def test_hourly_profile_weights_stations_equally(answer):
    raw_readings = [
        reading(n, f"2025-03-0{n + 1} 07:59", value)
        for n, value in enumerate((1.0, 2.0, 3.0, -1.0, inf))
    ]
    raw_readings += [
        reading(8, f"{DAY} 07:00", 10.0, station=11),
        reading(9, f"{DAY} 07:00", 99.0, station=404),
    ]
    assert answer("hourly_profile", readings=raw_readings) == [(1, 2, 7, 6.0, 2, 4)]


def test_capital_mean_uses_inclusive_bounding_box(answer):
    stations = [
        STATION,
        NEIGHBOUR,
        (12, "1.200001", "2", 1, None),
        (13, "1,0", "2", 1, None),
    ]
    facts = [
        fact(n, DAY, value, station=n)
        for n, value in enumerate((1.0, 1.01, 50.0, 50.0), 10)
    ]
    assert answer(
        "capital_daily_pm25", capitals=[CAPITAL], locations=stations, aqi=facts
    ) == [("Aland", "A", parse_timestamp(DAY), 2, 1.01)]


def test_boundary_value_falls_in_higher_severity_band(answer):
    facts = [
        fact(n, f"2025-03-0{n}", value)
        for n, value in enumerate((0.0, 11.99, 12.0, 900.0, -1.0), 1)
    ]
    assert answer(
        "pm25_severity_shares", aqi=[*facts, fact(9, DAY, 40.0, pollutant=1)]
    ) == [
        (1, "Aland", "Good", 2, 0.5),
        (1, "Aland", "Hazardous", 1, 0.25),
        (1, "Aland", "Moderate", 1, 0.25),
    ]


def test_explorer_choices_rank_countries_by_code_point_and_label_by_lowest_pollutant_id(
    answer,
):
    choices = answer(
        "explorer_choices",
        countries=[(1, "aland", None, None), (2, "Zland", None, None)],
        locations=[STATION, (11, "1", "2", 2, None)],
        pollutants=[(1, "pm10", "µg/m³", None), PM25, (3, "pm25", "ug", "optical")],
        aqi=[
            fact(1, DAY, 1.0, pollutant=3),
            fact(2, DAY, -1.0, pollutant=1),
            fact(3, DAY, 0.0, station=11, pollutant=1),
        ],
    )
    assert choices == [
        ("Zland", "pm10", 1, None),
        ("aland", "pm25", 2, "PM2.5 (µg/m³)"),
    ]


def test_country_means_are_grouped_by_units(answer):
    ozone = [(3, "o3", "ppm", None), (4, "o3", "µg/m³", None)]
    facts = [
        fact(1, DAY, 0.02, pollutant=3),
        fact(2, DAY, 0.03, 11, 3),
        fact(3, DAY, 60.0, pollutant=4),
    ]
    assert answer("country_means_by_units", pollutants=ozone, aqi=facts) == [
        (parse_timestamp(DAY), "Aland", "o3", "ppm", 0.03, 2),
        (parse_timestamp(DAY), "Aland", "o3", "µg/m³", 60.0, 1),
    ]


def test_explorer_series_include_every_available_pollutant_with_separate_axes(answer):
    chart_rows = answer(
        "explorer_session",
        countries=[(1, "Varnesia", None, None), (2, "Kédrovia", None, None)],
        locations=[STATION, (11, "1", "2", 2, None)],
        aqi=[
            fact(1, "2025-02-01", 90.0),
            fact(2, DAY, 20.0),
            fact(3, "2025-04-08", 5.0, 11, 1),
        ],
    )
    pm10_axes = (
        "PM10 (µg/m³)",
        parse_timestamp("2025-04-01"),
        parse_timestamp("2025-04-15"),
        None,
    )
    pm25_axes = (
        "PM2.5 (µg/m³)",
        parse_timestamp("2025-02-01"),
        parse_timestamp(DAY),
        23.0,
    )
    assert chart_rows == [
        (parse_timestamp("2025-02-01"), "Varnesia", "pm10", None, False, *pm10_axes),
        (parse_timestamp("2025-02-01"), "Varnesia", "pm25", 90.0, True, *pm25_axes),
        (parse_timestamp(DAY), "Varnesia", "pm10", None, False, *pm10_axes),
        (parse_timestamp(DAY), "Varnesia", "pm25", 20.0, True, *pm25_axes),
        (parse_timestamp("2025-04-08"), "Kédrovia", "pm10", 5.0, True, *pm10_axes),
        (parse_timestamp("2025-04-08"), "Kédrovia", "pm25", None, False, *pm25_axes),
    ]


def test_reconciles_facts_with_deduplicated_readings_from_preceding_24_hours(answer):
    # DST starts on 9 March in the session time zone; this must not shorten the 24-hour window.
    facts = [
        (1, parse_timestamp("2025-03-09 06:30"), 10, 2, 2.0, 1.0, 3.0, None),
        fact(2, "2025-03-10", 5.0),
        fact(3, DAY, 1.0),
    ]
    raw_readings = [
        reading(1, "2025-03-08 06:29:59", 50.0),
        reading(2, "2025-03-08 06:30", 50.0),
        reading(3, "2025-03-08 06:30", -1.0),
        reading(4, "2025-03-08 07:29:59.5", 2.0, sensor=101),
        reading(5, "2025-03-09 02:30", 3.0),
        reading(6, "2025-03-09 04:00", 3.0),
        reading(7, "2025-03-09 04:00", nan),
        reading(8, "2025-03-09 06:30", 5.0),
    ]
    assert_same_rows(
        answer("reconcile_facts", aqi=facts, readings=raw_readings),
        [
            (parse_timestamp("2025-03-09 06:30"), 10, 2, 2.0, 3, 2, 4 / 3, 1),
            (parse_timestamp("2025-03-10"), 10, 2, 5.0, 2, 2, 4.0, 1),
        ],
    )


def test_wide_series_averages_means_with_duplicate_keys(spark):
    schema = (
        "datetime timestamp_ntz, country string, pollutant string, avg_value double"
    )
    means_df = make_df(
        spark,
        schema,
        [(parse_timestamp(DAY), "Aland", "pm25", value) for value in (1.0, 4.0)],
    )
    assert collect_rows(wide_series(means_df, ["pm25"])) == [
        (parse_timestamp(DAY), "Aland", 2.5)
    ]
