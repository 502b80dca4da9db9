"""Tests for station discovery and the daily refresh, from landed responses to the dashboard."""

import json
from datetime import date
from decimal import Decimal

import pytest

from sensorlake.jobs.discovery import run_discovery, station_list_path
from sensorlake.jobs.refresh import run_refresh
from sensorlake.queries import sql
from sensorlake.queries.loads import end_to_end_refresh, load_summary
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.station_lists import read_entries
from tests.builders import (
    FETCHED_AT,
    measurement_response,
    sensor,
    station_response,
    summary,
    write_snapshot,
)
from tests.support import parse_timestamp, collect_rows, stopped_before_commit

FEEDS = ("country_payloads", "location_payloads", "measurement_payloads")
LATITUDES = {**dict.fromkeys(range(1, 12), 1.0), 0: 1.2, 50: 1.200001, 60: 9.0}
NETWORK = {
    "capitals": [
        ("Aland", "A", Decimal("1"), Decimal("2")),
        ("Bland", "B", Decimal("1.4"), Decimal("2")),
        ("Cland", "C", Decimal("40"), Decimal("2")),
        ("dland", "D", Decimal("9"), Decimal("2")),
    ],
    "country_payloads": [
        (
            1,
            FETCHED_AT,
            json.dumps({"results": [{"name": f"{initial}land"} for initial in "ABCD"]}),
        )
    ],
    "location_payloads": [
        station_response(
            n, n, [sensor(100 + n)], coordinates={"latitude": latitude, "longitude": 2}
        )
        for n, latitude in LATITUDES.items()
    ],
    "measurement_payloads": [
        measurement_response(n, 100 + n, n, summary("2025-04-07", float(n)))
        for n in LATITUDES
    ],
}
EXPECTED_STATION_IDS = [0, *range(10), 50]
EXPECTED_MEAN = round(
    sum(set(EXPECTED_STATION_IDS)) / len(set(EXPECTED_STATION_IDS)), 2
)


@pytest.fixture
def snapshot(spark, tmp_path):
    return Snapshot(spark, write_snapshot(tmp_path / "snapshot", **NETWORK))


def test_discovery_saves_lowest_station_ids_and_reports_totals(spark, snapshot):
    output = snapshot.output()
    run_discovery(*snapshot.land(*FEEDS[:2]), snapshot.read("capitals"), output)
    entries_df = read_entries(spark, station_list_path(output))
    assert collect_rows(entries_df, "location_id") == list(zip(EXPECTED_STATION_IDS))
    assert collect_rows(output.read("discovery_totals")) == [
        (2, 12, 1, 1, ["Cland"], ["Dland"])
    ]


def test_refresh_resumes_if_interrupted_and_restarts_if_completed(snapshot):
    output = snapshot.output()
    store = snapshot.start_store()
    refresh_args = (
        *snapshot.land(*FEEDS),
        snapshot.read("capitals"),
        store,
        output,
        date(2025, 4, 7),
    )
    with stopped_before_commit("aqi"):
        run_refresh(*refresh_args)
    assert run_refresh(*refresh_args) == ["load", "dashboard"]
    facts = collect_rows(store.facts())
    assert run_refresh(*refresh_args) == ["discovery", "load", "dashboard"]
    assert collect_rows(store.facts()) == facts
    assert collect_rows(output.read("wide_series")) == [
        (parse_timestamp("2025-04-07"), "Aland", EXPECTED_MEAN)
    ]


def test_end_to_end_refresh_returns_data_for_discovered_stations(spark, snapshot):
    series_df = end_to_end_refresh(spark, snapshot.path)
    assert collect_rows(series_df, "datetime", "country", "pm25") == [
        (parse_timestamp("2025-04-07"), "Aland", EXPECTED_MEAN)
    ]
