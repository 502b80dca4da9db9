"""Test the daily load and related jobs on a sensor network small enough to verify by hand."""

import json
from datetime import date
from math import inf

import pytest
from sensorlake.plans.ingest import (
    cap_days_per_sensor,
    flatten_results,
    latest_documents,
)
from sensorlake.plans.loading import LoadWindow, build_fetch_plan, prepare_responses
from sensorlake.sources.responses import LOCATION_FEED, MEASUREMENT_FEED
from tests.builders import (
    FETCHED_AT,
    fact,
    land,
    measurement_response,
    responses,
    sensor,
    station_response,
    summary,
    table,
)
from tests.support import parse_timestamp, collect_rows

TODAY = date(2025, 4, 7)
AMMONIA = (30, "nh3", "ppb", "NH₃")
STORED_FACTS = [fact(41, "2025-02-01", 1.0), fact(42, "2025-03-31", 2.0, sd=0.5)]

STATIONS = [
    station_response(1, 10, [sensor(99)]),
    station_response(
        2,
        10,
        [sensor(100), sensor(101), sensor(102, (31, "x", "far too long", None))],
        coordinates={"latitude": 1.23456789, "longitude": -2.5},
        locality=None,
    ),
    (3, 10, FETCHED_AT, None),
    station_response(
        4, 11, [sensor(110, AMMONIA)], country={"id": 1, "name": "New Aland"}
    ),
    station_response(
        5, 12, [sensor(120)], country={"id": 2, "name": "Bland"}, coordinates=None
    ),
    station_response(6, 13, [sensor(130)]),
    station_response(7, 14, [sensor(140)]),
]
MEASUREMENTS = [
    measurement_response(
        1,
        100,
        10,
        summary("2025-03-30T00:00:00Z", 3.0),
        summary("2025-03-31T00:00:00+09:00", 4.0),
        summary("2025-04-07T00:00:00Z", 5.0),
        summary("2025-04-08T00:00:00Z", 6.0),
        summary("pending", 7.0),
    ),
    measurement_response(
        2, 101, 10, summary("2025-04-07", 8.0), summary("2025-04-07", 9.0)
    ),
    measurement_response(3, 101, 10, summary("2025-04-07", 10.0, summary=None)),
    measurement_response(4, 99, 10, summary("2025-04-02", 11.0)),
    measurement_response(5, 110, 11, summary("2025-04-01", 0.0, pollutant=30)),
    measurement_response(6, 120, 12, summary("2025-04-01", 12.0)),
    measurement_response(
        7, 130, 13, summary("2025-04-01", -999.0), summary("2025-04-02", None)
    ),
    measurement_response(8, 140, 14, summary("2025-04-01", 13.0)),
    # Synthetic response with a truncated JSON body.
    (9, 100, 10, FETCHED_AT, '{"results":['),
]


def read_store_contents(store):
    tables = {name: collect_rows(df) for name, df in store.tables().by_name().items()}
    return tables | {
        log_name: collect_rows(store.read_log(log_name))
        for log_name in ("quarantine", "load_runs")
    }


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "list.csv").write_text("10,11,12,13,10,77\r\n")
    return (
        str(input_dir / "list.csv"),
        land(input_dir / "stations", "location_payloads", STATIONS),
        land(input_dir / "days", "measurement_payloads", MEASUREMENTS),
        TODAY,
    )


def test_day_cap_keeps_earliest_days_with_latest_values(spark):
    results_df = flatten_results(responses(spark, MEASUREMENT_FEED, MEASUREMENTS[:3]))
    assert collect_rows(cap_days_per_sensor(results_df, limit=2)) == [
        (100, parse_timestamp("2025-03-30"), 1, 3.0, 2),
        (100, parse_timestamp("2025-03-31"), 2, 4.0, 2),
        (101, parse_timestamp("2025-04-07"), 1, 10.0, 0),
    ]


def test_prepare_responses_filters_to_listed_sensors_and_load_window(spark):
    documents_df = latest_documents(responses(spark, LOCATION_FEED, STATIONS[:3]))
    measurements_df = responses(spark, MEASUREMENT_FEED, MEASUREMENTS)
    prepared_df = prepare_responses(
        measurements_df, documents_df, LoadWindow(date(2025, 3, 30), TODAY)
    )
    assert collect_rows(prepared_df, "seq", "results.value", "n_outside") == [
        (1, [4.0, 5.0, 7.0], 2),
        (2, [8.0, 9.0], 0),
        (3, [10.0], 0),
        (9, None, None),
    ]
