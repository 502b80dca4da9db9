"""Station discovery and geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.audits import clean_coordinates
from sensorlake.jobs.discovery import (
    report_coverage,
    run_discovery,
    find_stations_near_capitals,
)
from sensorlake.model import PM25_ID
from sensorlake.plans import discovery, geography
from sensorlake.sources.responses import COUNTRY_FEED, LOCATION_FEED
from sensorlake.sources.snapshot import Snapshot


def station_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save up to ten stations near each capital as the load's station list and return them."""
    snapshot = Snapshot(spark, data_dir)
    landing_dirs = snapshot.land("country_payloads", "location_payloads")
    return run_discovery(*landing_dirs, snapshot.read("capitals"), snapshot.output())


def stations_near_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate stations near each catalogue country's capital."""
    _, nearby_stations = _search_snapshot_capitals(Snapshot(spark, data_dir))
    return nearby_stations


def capital_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalogue country's capital is known and how many stations are nearby."""
    snapshot = Snapshot(spark, data_dir)
    return report_coverage(*_search_snapshot_capitals(snapshot), snapshot.output())


def station_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a new discovery run against the tracked list to find stations to add, keep and drop."""
    selected_stations = discovery.select_stations(
        stations_near_capitals(spark, data_dir)
    )
    return discovery.diff_station_lists(
        selected_stations, Snapshot(spark, data_dir).tracked()
    )


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored stations' coordinate strings as numbers, flagging invalid ones."""
    snapshot = Snapshot(spark, data_dir)
    return clean_coordinates(snapshot.read("locations"), snapshot.output())


def capital_daily_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PM2.5 for each capital from all stored stations near it."""
    snapshot = Snapshot(spark, data_dir)
    return geography.capital_daily_pm25(
        *map(snapshot.read, ("capitals", "locations", "aqi"))
    )


def nearest_pm25_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station without a PM2.5 sensor, find the nearest station that has one."""
    snapshot = Snapshot(spark, data_dir)
    return geography.find_nearest_donors(
        snapshot.read("locations"), snapshot.read("sensors"), PM25_ID
    )


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations into sites."""
    return geography.assign_sites(Snapshot(spark, data_dir).read("locations"))


def _search_snapshot_capitals(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    responses = snapshot.responses(COUNTRY_FEED), snapshot.responses(LOCATION_FEED)
    return find_stations_near_capitals(*responses, snapshot.read("capitals"))
