"""Queries that parse and audit landed responses and station lists."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import audits
from sensorlake.plans import feeds, ingest
from sensorlake.sources.responses import FEEDS, LOCATION_FEED, MEASUREMENT_FEED
from sensorlake.sources.snapshot import Snapshot


def read_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracked station ids from single-row CSV lists of any length."""
    snapshot = Snapshot(spark, data_dir)
    return audits.audit_station_lists(snapshot.land_numbered_lists(), snapshot.output())


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, corrupt, empty and non-empty responses per feed and day."""
    snapshot = Snapshot(spark, data_dir)
    landing_dirs = snapshot.land(*(feed.table for feed in FEEDS))
    return audits.audit_responses(dict(zip(FEEDS, landing_dirs)), snapshot.output())


def failed_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the retry list and return its stations with their failure reasons."""
    snapshot = Snapshot(spark, data_dir)
    return audits.save_retry_list(
        snapshot.tracked(),
        snapshot.responses(LOCATION_FEED),
        snapshot.responses(MEASUREMENT_FEED),
        f"{snapshot.output().path}/retry_list",
    )


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each non-empty station response into one row of station and country fields."""
    responses = Snapshot(spark, data_dir).responses(LOCATION_FEED)
    return ingest.flatten_stations(ingest.station_documents(responses))


def explode_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode station responses into one row per sensor, with the pollutant it measures."""
    responses = Snapshot(spark, data_dir).responses(LOCATION_FEED)
    return ingest.flatten_sensors(ingest.station_documents(responses))


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten measurement responses into daily rows, dropping negative and missing values."""
    return ingest.flatten_measurements(
        Snapshot(spark, data_dir).responses(MEASUREMENT_FEED)
    )


def cap_days_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first 365 daily rows and the number of rows dropped."""
    responses = Snapshot(spark, data_dir).responses(MEASUREMENT_FEED)
    return ingest.cap_days_per_sensor(ingest.flatten_results(responses))


def known_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the sensors in the latest station responses as new, known or changed."""
    snapshot = Snapshot(spark, data_dir)
    documents = ingest.latest_documents(snapshot.responses(LOCATION_FEED))
    return feeds.known_sensors(documents, snapshot.read("sensors"))


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's history of position, country and locality, which upserts overwrite."""
    responses = Snapshot(spark, data_dir).responses(LOCATION_FEED)
    return feeds.station_versions(ingest.station_documents(responses))


def competing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys reported by multiple sensors of a station, where one overwrites the rest."""
    return feeds.competing_sensors(flatten_measurements(spark, data_dir))
