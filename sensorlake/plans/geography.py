"""Spatial queries over the stored stations, whose coordinates are stored as strings."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sensorlake.functions.exact import rounded_mean
from sensorlake.functions.geo import (
    MICRODEGREES_PER_DEGREE,
    parse_degrees,
    to_microdegrees,
    extract_numeric_string,
)
from sensorlake.model import PM25_ID, STATION_DAY
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.spatial import cluster_by_proximity, find_nearest_points
from sensorlake.plans.discovery import capital_boxes, join_stations_to_boxes
from sensorlake.session import checkpoint

# Per-axis thresholds in degrees: the maximum distance to a donor (substitute) station, and the
# maximum distance at which two stations are linked into one site.
MAX_DONOR_DISTANCE = Decimal("0.2")
SITE_LINK_DISTANCE = Decimal("0.001")


def parse_coordinates(locations: DataFrame) -> DataFrame:
    """Parse station coordinates to decimals, keeping the raw strings in ``*_text``.

    ``status`` is "ok", "unparsable" or "out_of_range". Both coordinates are null unless it is "ok".
    """
    status_sql = """CASE WHEN north_number IS NULL OR east_number IS NULL THEN 'unparsable'
                     WHEN north IS NULL OR east IS NULL THEN 'out_of_range'
                     ELSE 'ok' END"""
    return (
        locations.withColumns(
            {
                "north_number": extract_numeric_string("latitude"),
                "east_number": extract_numeric_string("longitude"),
            }
        )
        .withColumns(
            {
                "north": parse_degrees(col("north_number"), 90),
                "east": parse_degrees(col("east_number"), 180),
            }
        )
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "id AS location_id",
            "IF(status = 'ok', north, NULL) AS latitude",
            "IF(status = 'ok', east, NULL) AS longitude",
            "status",
            "country_id",
            "locality",
            "latitude AS latitude_text",
            "longitude AS longitude_text",
        )
    )


def stored_station_points(locations: DataFrame) -> DataFrame:
    """Return the ``(x, y)`` point, in microdegrees, of each station with valid coordinates."""
    x = to_microdegrees("longitude").alias("x")
    y = to_microdegrees("latitude").alias("y")
    return (
        parse_coordinates(locations).filter("status = 'ok'").select("location_id", x, y)
    )


def capital_daily_pm25(
    capitals: DataFrame, locations: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute mean PM2.5 per capital and timestamp over the stations in its bounding box."""
    capital_stations = join_stations_to_boxes(
        checkpoint(stored_station_points(locations)), capital_boxes(capitals)
    )
    pm25 = facts.filter(f"pollutant_id = {PM25_ID} AND value >= 0").select(
        *STATION_DAY, "value"
    )
    return (
        join_lookup(pm25, capital_stations, ["location_id"])
        .groupBy("country", "capital", "datetime")
        .agg(count("*").alias("n_stations"), rounded_mean("value").alias("avg_pm25"))
    )


def find_nearest_donors(
    locations: DataFrame,
    sensors: DataFrame,
    pollutant_id: int,
    max_distance: Decimal = MAX_DONOR_DISTANCE,
) -> DataFrame:
    """For each station without a sensor for the pollutant, find the nearest station with one."""
    points = checkpoint(stored_station_points(locations))
    stations_with_sensor = (
        sensors.filter(col("pollutant_id") == pollutant_id)
        .select("location_id")
        .distinct()
    )
    recipients = points.join(stations_with_sensor, "location_id", "anti")
    donors = points.join(stations_with_sensor, "location_id", "semi").withColumnRenamed(
        "location_id", "id"
    )
    return find_nearest_points(
        recipients, donors, int(max_distance * MICRODEGREES_PER_DEGREE)
    ).selectExpr(
        "location_id",
        "nearest_id AS donor_id",
        f"sqrt(squared_distance) / {MICRODEGREES_PER_DEGREE} AS distance",
    )


def assign_sites(
    locations: DataFrame, link_distance: Decimal = SITE_LINK_DISTANCE
) -> DataFrame:
    """Cluster nearby stations transitively into sites, identified by their lowest station id."""
    clustered = cluster_by_proximity(
        checkpoint(stored_station_points(locations)),
        int(link_distance * MICRODEGREES_PER_DEGREE),
    )
    sites = clustered.groupBy("group").agg(
        F.min("location_id").alias("site_id"), count("*").alias("site_size")
    )
    members = join_lookup(clustered, sites, ["group"])
    return members.select("location_id", "site_id", "site_size")
