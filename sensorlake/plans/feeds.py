"""Feed monitoring: failed fetches, station changes and conflicting sensor readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, expr, max_by

from sensorlake.model import FACT_KEY, WRITE_ORDER
from sensorlake.operators.merge import last_per_key
from sensorlake.operators.ranking import with_group_position
from sensorlake.operators.runs import find_equal_value_runs
from sensorlake.plans.ingest import flatten_sensors
from sensorlake.session import checkpoint
from sensorlake.sources.responses import OK, Feed

# seq is unique per response, so this also bounds the number of rows in a slice.
SEQS_PER_SLICE = 1_000_000


def fetch_outcomes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the outcome of each fetch, in a schema common to all feeds."""
    return responses.selectExpr(
        f"'{feed.name}' AS feed",
        "seq",
        "date(fetched_at) AS fetch_date",
        "status",
        "coalesce(array_size(results), 0) AS n_results",
        "body",
    )


def status_counts(outcomes: DataFrame) -> DataFrame:
    """Count responses and results per feed, fetch date and status."""
    return outcomes.groupBy("feed", "fetch_date", "status").agg(
        count("*").alias("n_payloads"), F.sum("n_results").alias("n_results")
    )


def failed_stations(
    tracked_stations: DataFrame,
    location_responses: DataFrame,
    measurement_responses: DataFrame,
) -> DataFrame:
    """Return the tracked stations that need to be refetched, with the ``reason``.

    Only the latest attempt is considered for each station and for each sensor it lists. An empty
    results array means the sensor has no data and is not treated as a failure.
    """
    sensor_key = ["location_id", "sensor_id"]
    station_attempts = location_responses.selectExpr(
        "location_id",
        "seq",
        f"status = '{OK}' AS described",
        "array_distinct(array_compact(get(results, 0).sensors.id)) AS sensor_ids",
    )
    sensor_attempts = measurement_responses.selectExpr(
        *sensor_key, "seq", "results IS NOT NULL AS answered"
    )
    per_station = (
        last_per_key(station_attempts, ["location_id"], ["seq"])
        .select(
            "location_id", "described", explode_outer("sensor_ids").alias("sensor_id")
        )
        .join(last_per_key(sensor_attempts, sensor_key, ["seq"]), sensor_key, "left")
        .groupBy("location_id", "described")
        .agg(
            expr("count_if(sensor_id IS NOT NULL AND answered IS NOT TRUE) AS failures")
        )
    )
    reason_sql = """CASE WHEN described IS NULL THEN 'never_fetched'
                     WHEN NOT described THEN 'station_failed'
                     WHEN failures > 0 THEN 'sensor_failed' END AS reason"""
    return (
        tracked_stations.join(per_station, "location_id", "left")
        .selectExpr(
            "location_id", reason_sql, "coalesce(failures, 0) AS n_failed_sensors"
        )
        .dropna(subset="reason")
    )


def known_sensors(latest_documents: DataFrame, sensors: DataFrame) -> DataFrame:
    """Classify each incoming sensor as "new", "known" or "changed" against the stored sensors."""
    incoming_sensors = flatten_sensors(latest_documents).select(
        "sensor_id", "location_id", "pollutant_id", *WRITE_ORDER
    )
    stored_sensors = sensors.selectExpr(
        "id AS sensor_id", "struct(location_id, pollutant_id) AS stored"
    )
    status_sql = """CASE WHEN stored IS NULL THEN 'new'
                     WHEN stored = struct(location_id, pollutant_id) THEN 'known'
                     ELSE 'changed' END AS status"""
    return (
        last_per_key(
            incoming_sensors.dropna(subset="sensor_id"), ["sensor_id"], WRITE_ORDER
        )
        .join(stored_sensors, "sensor_id", "left")
        .selectExpr("sensor_id", "location_id", "pollutant_id", status_sql)
    )


def station_versions(
    documents: DataFrame, seqs_per_slice: int = SEQS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history of each station's coordinates, country and locality."""
    fetches = documents.selectExpr(
        "location_id",
        "struct(seq, fetched_at) AS fetched",
        f"seq DIV {seqs_per_slice:d} AS slice",
        """struct(
            station.coordinates.latitude,
            station.coordinates.longitude,
            station.country.id AS country_id,
            station.locality
        ) AS details""",
    )
    runs = checkpoint(
        find_equal_value_runs(
            fetches, ["location_id"], "fetched", "details"
        ).selectExpr(
            "location_id",
            "details",
            "first.seq",
            f"first.seq DIV {seqs_per_slice:d} AS slice",
            "first.fetched_at AS valid_from",
            "length AS n_fetches",
        )
    )
    versions = with_group_position(runs, ["location_id"], ["slice"], ["seq"])
    end_times = versions.selectExpr(
        "location_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["location_id", "position"], "left").selectExpr(
        "location_id",
        "int(position) AS version",
        "details.*",
        "valid_from",
        "valid_to",
        "n_fetches",
    )


def competing_sensors(measurements: DataFrame) -> DataFrame:
    """Return facts reported by multiple sensors, with the last-written reading and value range."""
    readings = measurements.dropna(subset=FACT_KEY).select(
        *FACT_KEY, "sensor_id", "value", *WRITE_ORDER
    )
    return (
        last_per_key(readings, [*FACT_KEY, "sensor_id"], WRITE_ORDER)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("n_sensors"),
            max_by("sensor_id", "seq").alias("winner_sensor_id"),
            max_by("value", "seq").alias("winner_value"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .filter("n_sensors > 1")
    )
