"""Streaming jobs. Archived input is replayed in several batches. After each batch lands, the job
resumes from its checkpoint, processes the new data and stops."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.dashboard import MEAN_KEY
from sensorlake.plans.rollup import DAILY_COLUMNS
from sensorlake.session import checkpoint
from sensorlake.sources.snapshot import Snapshot
from sensorlake.streaming import facts, readings
from sensorlake.streaming.inbox import Inbox


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert measurement responses as they land and return the updated fact table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    tracked_stations = checkpoint(snapshot.tracked())
    for landing_dir in snapshot.deliveries("measurement_payloads", "seq"):
        facts.load_responses(Inbox(landing_dir), tracked_stations, store)
    return store.facts().drop("id")


def stream_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update country means incrementally from a stream of new and revised facts."""
    snapshot = Snapshot(spark, data_dir)
    stored_tables = snapshot.tables()
    for landing_dir in snapshot.deliveries("aqi_batch", "seq"):
        means = facts.maintain_country_means(
            Inbox(landing_dir), stored_tables, snapshot.output()
        )
    return means.select(*MEAN_KEY, "avg_value", "n_facts")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed facts, keeping the first row for each key."""
    snapshot = Snapshot(spark, data_dir)
    output = snapshot.output()
    for landing_dir in snapshot.deliveries("aqi_batch", "seq"):
        deduplicated_facts = facts.append_deduplicated_facts(Inbox(landing_dir), output)
    return deduplicated_facts


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sensor statistics from streamed raw readings, allowing one day of lateness."""
    snapshot = Snapshot(spark, data_dir)
    for landing_dir in snapshot.deliveries("readings", "received_at"):
        summaries = readings.maintain_daily_summaries(
            Inbox(landing_dir), snapshot.output()
        )
    return summaries.select(*DAILY_COLUMNS)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's current PM2.5 reading and severity band from streamed raw readings."""
    snapshot = Snapshot(spark, data_dir)
    for landing_dir in snapshot.deliveries("readings", "received_at"):
        status = readings.keep_station_status(Inbox(landing_dir), snapshot.output())
    return status


def stream_sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's streamed readings into uptime periods separated by outages."""
    snapshot = Snapshot(spark, data_dir)
    for landing_dir in snapshot.deliveries("readings", "received_at"):
        uptime_sessions = readings.keep_sensor_spells(
            Inbox(landing_dir), snapshot.output()
        )
    return uptime_sessions
