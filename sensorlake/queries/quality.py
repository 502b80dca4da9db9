"""Constraint validation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import audits
from sensorlake.model import FACTS
from sensorlake.plans import integrity, quality
from sensorlake.plans.ingest import station_documents
from sensorlake.plans.loading import validate_facts
from sensorlake.sources.responses import LOCATION_FEED
from sensorlake.sources.snapshot import Snapshot


def validate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the batch into accepted and rejected rows and return each row's validation result."""
    snapshot = Snapshot(spark, data_dir)
    dimensions = snapshot.read("locations"), snapshot.read("pollutants")
    return audits.validate_and_split_batch(
        snapshot.read("aqi_batch"), *dimensions, snapshot.output()
    )


def reject_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected batch rows for the run log: a count and the first five rows per reason."""
    snapshot = Snapshot(spark, data_dir)
    dimensions = snapshot.read("locations"), snapshot.read("pollutants")
    return integrity.reject_samples(
        validate_facts(snapshot.read("aqi_batch"), *dimensions, FACTS)
    )


def validate_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in station responses that violate the stored tables' constraints."""
    responses = Snapshot(spark, data_dir).responses(LOCATION_FEED)
    return integrity.find_document_errors(station_documents(responses))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the store and the batch that violate a foreign key constraint."""
    snapshot = Snapshot(spark, data_dir)
    return integrity.orphan_rows(snapshot.tables(), snapshot.read("aqi_batch"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys that appending the batch would duplicate, and whether their rows conflict."""
    snapshot = Snapshot(spark, data_dir)
    return audits.audit_keys(
        snapshot.read("aqi"), snapshot.read("aqi_batch"), snapshot.output()
    )


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting completeness and lag per station and pollutant."""
    snapshot = Snapshot(spark, data_dir)
    return quality.series_completeness(snapshot.read("sensors"), snapshot.read("aqi"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing days in each series, as date ranges to backfill."""
    return quality.find_reporting_gaps(Snapshot(spark, data_dir).read("aqi"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive raw readings in which a sensor reports the same value."""
    return quality.find_stuck_runs(Snapshot(spark, data_dir).read("readings"))


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored mean with its raw readings, and count the readings and hours."""
    snapshot = Snapshot(spark, data_dir)
    return quality.reconciliation(snapshot.read("aqi"), snapshot.read("readings"))


def contradictory_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose measures are inconsistent with each other or the station's PM10."""
    return quality.find_inconsistent_facts(Snapshot(spark, data_dir).read("aqi"))


def outlier_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that are outliers for their station and pollutant."""
    return quality.find_outliers(Snapshot(spark, data_dir).read("aqi"))
