"""Jobs that write to the store, each replayed on a store initialized from the snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import fact_loads
from sensorlake.jobs.daily_load import (
    backfill_from_responses,
    load_country_indicators,
    load_station_metadata,
    preview_load,
    run_daily_load,
)
from sensorlake.jobs.dashboard import read_published_series
from sensorlake.jobs.refresh import run_refresh
from sensorlake.model import FACT_COLUMNS, FACT_KEY
from sensorlake.plans import loading, rollup
from sensorlake.plans.stored import denormalize_sensors
from sensorlake.queries.defaults import MAIN_POLLUTANTS, RUN, TODAY
from sensorlake.sources.responses import LOCATION_FEED, MEASUREMENT_FEED
from sensorlake.sources.snapshot import Snapshot
from sensorlake.sources.store import Store


def incremental_window(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the store's high-water mark and the date range for the next incremental load."""
    return loading.incremental_window(Snapshot(spark, data_dir).read("aqi"), today)


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    history_from: date | None = None,
) -> DataFrame:
    """Return the date ranges to fetch per tracked sensor, so that lagging series also catch up."""
    snapshot = Snapshot(spark, data_dir)
    stored_tables = snapshot.read("sensors"), snapshot.read("aqi")
    return loading.build_fetch_plan(
        snapshot.tracked(), *stored_tables, today, history_from=history_from
    )


def daily_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily load from landed files and return the updated fact table."""
    return _run_daily_load(Snapshot(spark, data_dir), today).facts().drop("id")


def catch_up_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load each series from its own high-water mark to today and return every fact's outcome."""
    store = _run_daily_load(Snapshot(spark, data_dir), today, catch_up=True)
    facts = store.facts().join(store.read_log("catch_up"), FACT_KEY, "left")
    return facts.selectExpr(*FACT_COLUMNS, "coalesce(outcome, 'untouched') AS outcome")


def load_summary(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily load and summarize its date range, facts, stations and rejects per table."""
    return (
        _run_daily_load(Snapshot(spark, data_dir), today)
        .read_log("load_runs")
        .drop("run")
    )


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Discover and load stations, refresh the dashboard and return its series in wide format."""
    snapshot = Snapshot(spark, data_dir)
    output = snapshot.output()
    landing_dirs = snapshot.land(
        "country_payloads", "location_payloads", "measurement_payloads"
    )
    run_refresh(
        *landing_dirs, snapshot.read("capitals"), snapshot.start_store(), output, today
    )
    return read_published_series(output, MAIN_POLLUTANTS)


def station_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata of tracked stations with data and return all sensors, denormalized."""
    return denormalize_sensors(_run_metadata_load(Snapshot(spark, data_dir)).tables())


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station metadata and return the updated locations table, including coordinates."""
    return _run_metadata_load(Snapshot(spark, data_dir)).read("locations")


def load_run_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Preview the daily load per tracked station: results, new facts and overwritten facts."""
    snapshot = Snapshot(spark, data_dir)
    return preview_load(
        snapshot.start_store(),
        snapshot.tracked(),
        snapshot.responses(LOCATION_FEED),
        snapshot.responses(MEASUREMENT_FEED),
        today,
        snapshot.output(),
    )


def backfill_display_name(
    spark: SparkSession, data_dir: str, column: str = "display_name"
) -> DataFrame:
    """Backfill one pollutant column from station responses and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    backfill_from_responses(
        store, snapshot.responses(LOCATION_FEED), "pollutants", [column], RUN
    )
    return store.read("pollutants")


def country_indicator_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill GDP per capita and region from the external feed and return all countries."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    load_country_indicators(store, snapshot.read("country_indicators"), RUN)
    return store.read("countries")


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into the store and return the updated fact table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    fact_loads.upsert_batch(store, snapshot.read("aqi_batch"), RUN)
    return store.facts().drop("id")


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch, skipping existing keys, and return the updated fact table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    fact_loads.insert_batch(store, snapshot.read("aqi_batch"), RUN)
    return store.facts().drop("id")


def apply_late_revisions(
    spark: SparkSession, data_dir: str, today: date = TODAY, overlap_days: int = 1
) -> DataFrame:
    """Apply the batch within the load's overlap window and return the outcome per batch key."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    batch = snapshot.read("aqi_batch")
    return fact_loads.apply_revisions(
        store, batch, today, RUN, overlap_days
    ).selectExpr(*FACT_KEY, "outcome", "value AS batch_value", "old_value", "new_value")


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored or incoming fact a surrogate key, stable across updates and replays."""
    snapshot = Snapshot(spark, data_dir)
    return loading.assign_ids(snapshot.read("aqi"), snapshot.read("aqi_batch"))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw readings to daily mean, min, max and standard deviation per sensor."""
    readings = Snapshot(spark, data_dir).read("readings")
    return rollup.daily_summaries(readings).select(*rollup.DAILY_COLUMNS)


def readings_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts directly from raw readings and return the updated fact table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    fact_loads.load_readings(store, snapshot.read("readings"), RUN)
    return store.facts().drop("id")


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gas facts from ppm and ppb to µg/m³; return all facts with their source pollutant."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.start_store()
    fact_loads.convert_units(store)
    return store.read("aqi").selectExpr(
        *FACT_COLUMNS,
        "coalesce(source_pollutant_id, pollutant_id) AS source_pollutant_id",
        "converted IS TRUE AS converted",
    )


def _run_daily_load(snapshot: Snapshot, today: date, catch_up: bool = False) -> Store:
    store = snapshot.start_store()
    landing_dirs = snapshot.land(
        "station_lists", "location_payloads", "measurement_payloads"
    )
    run_daily_load(store, *landing_dirs, today, catch_up)
    return store


def _run_metadata_load(snapshot: Snapshot) -> Store:
    store = snapshot.start_store()
    responses = snapshot.responses(LOCATION_FEED), snapshot.responses(MEASUREMENT_FEED)
    load_station_metadata(store, snapshot.tracked(), *responses, RUN)
    return store
