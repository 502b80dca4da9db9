"""Flatten parsed API responses into rows, without validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, inline, lit

from sensorlake.functions.geo import format_degrees
from sensorlake.functions.times import parse_local_timestamp
from sensorlake.model import FACT_COLUMNS, WRITE_ORDER
from sensorlake.operators.merge import last_per_key
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.session import checkpoint
from sensorlake.sources.responses import OK

# Maximum number of daily summaries returned by one sensor request.
DAYS_PER_REQUEST = 365

RESULT_COLUMNS = [*WRITE_ORDER, "sensor_id", *FACT_COLUMNS]

DISPLAY_NAME_SQL = (
    "coalesce(sensor.parameter.display_name, sensor.parameter.displayName)"
)


def country_catalogue(country_responses: DataFrame) -> DataFrame:
    """Return each country's ``id``, ``name`` and ``code`` from the latest non-empty catalogue."""
    latest = country_responses.filter(col("status") == OK).orderBy(desc("seq")).limit(1)
    return latest.select(inline("results"))


def station_documents(location_responses: DataFrame) -> DataFrame:
    """Return the responses that have results, with the first result as ``station``."""
    return location_responses.filter(col("status") == OK).selectExpr(
        "seq", "location_id", "fetched_at", "get(results, 0) AS station"
    )


def latest_documents(location_responses: DataFrame) -> DataFrame:
    """Return the latest document for each station, ignoring failed fetches."""
    return last_per_key(station_documents(location_responses), ["location_id"], ["seq"])


def flatten_stations(documents: DataFrame) -> DataFrame:
    """Flatten each document into one row of station and country attributes."""
    return documents.selectExpr(
        "seq",
        "station.id AS location_id",
        "station.coordinates.latitude",
        "station.coordinates.longitude",
        "station.country.id AS country_id",
        "station.country.name AS country_name",
        "station.locality",
        "coalesce(array_size(station.sensors), 0) AS n_sensors",
    )


def flatten_sensors(documents: DataFrame) -> DataFrame:
    """Explode each document into one row per sensor, with the pollutant it measures."""
    return documents.selectExpr(
        "*", "posexplode(station.sensors) AS (index, sensor)"
    ).selectExpr(
        "seq",
        "index + 1 AS position",
        "sensor.id AS sensor_id",
        "station.id AS location_id",
        "sensor.parameter.id AS pollutant_id",
        "sensor.parameter.name",
        "sensor.parameter.units",
        f"{DISPLAY_NAME_SQL} AS display_name",
    )


def extract_dimension_rows(documents: DataFrame) -> dict[str, DataFrame]:
    """Extract each dimension table's rows with their write order, parent tables first."""
    stations = flatten_stations(documents).withColumn("position", lit(0))
    sensors = flatten_sensors(documents)
    return {
        "countries": stations.selectExpr(
            *WRITE_ORDER, "country_id AS id", "country_name"
        ),
        "pollutants": sensors.selectExpr(
            *WRITE_ORDER, "pollutant_id AS id", "name", "units", "display_name"
        ),
        "locations": stations.select(
            *WRITE_ORDER,
            col("location_id").alias("id"),
            format_degrees(col("latitude")).alias("latitude"),
            format_degrees(col("longitude")).alias("longitude"),
            "country_id",
            "locality",
        ),
        "sensors": sensors.selectExpr(
            *WRITE_ORDER, "sensor_id AS id", "pollutant_id", "location_id"
        ),
    }


def result_fields(result: Column, index: Column) -> list[Column]:
    """Build the flattened columns for the daily summary at ``index`` of a measurement response."""
    local_time = coalesce(
        result.period.datetime_to.local, result.period.datetimeTo.local
    )
    return [
        (index + 1).alias("position"),
        parse_local_timestamp(local_time).alias("datetime"),
        result.parameter.id.alias("pollutant_id"),
        result.value.alias("value"),
        result.summary["min"].alias("min_val"),
        result.summary["max"].alias("max_val"),
        result.summary.sd.alias("sd"),
    ]


def flatten_results(measurement_responses: DataFrame) -> DataFrame:
    """Return one row per daily summary, unfiltered and attributed to the requested station."""
    return (
        measurement_responses.selectExpr("*", "posexplode(results) AS (index, result)")
        .select("*", *result_fields(col("result"), col("index")))
        .select(*RESULT_COLUMNS)
    )


def flatten_measurements(measurement_responses: DataFrame) -> DataFrame:
    """Return the daily summaries with a non-negative value; negatives are sensor error codes."""
    return flatten_results(measurement_responses).filter("value >= 0")


def cap_days_per_sensor(results: DataFrame, limit: int = DAYS_PER_REQUEST) -> DataFrame:
    """Keep each sensor's earliest ``limit`` deduplicated results; ``n_cut`` counts the rest."""
    key = ["sensor_id", "datetime"]
    timestamped = results.dropna(subset="datetime").select(*key, "value", *WRITE_ORDER)
    deduplicated = checkpoint(
        last_per_key(timestamped, key, WRITE_ORDER).drop(*WRITE_ORDER)
    )
    excess_counts = deduplicated.groupBy("sensor_id").agg(
        (count("*") - limit).alias("n_cut")
    )
    return (
        top_n_per_group(deduplicated, ["sensor_id"], ["datetime"], limit)
        .join(excess_counts.filter("n_cut > 0"), "sensor_id", "left")
        .selectExpr(*key, "position", "value", "coalesce(n_cut, 0) AS n_cut")
    )
