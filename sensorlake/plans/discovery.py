"""Station discovery: selecting the stations to track near each country's capital."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from sensorlake.functions.geo import (
    MICRODEGREES_PER_DEGREE,
    bounding_box,
    to_microdegrees,
)
from sensorlake.operators.merge import last_per_key
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.operators.spatial import join_points_to_boxes
from sensorlake.plans.ingest import country_catalogue, station_documents

# Half-width of a capital's bounding box in degrees, and the maximum stations selected from it.
CAPITAL_BOX_HALF_WIDTH = Decimal("0.2")
STATIONS_PER_CAPITAL = 10

BBOX_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]


def capital_boxes(capitals: DataFrame) -> DataFrame:
    """Return each ``country`` with its ``capital`` and bounding box (null without coordinates)."""
    bbox = bounding_box(col("latitude"), col("longitude"), CAPITAL_BOX_HALF_WIDTH)
    return capitals.withColumns(bbox).selectExpr(
        "country_name AS country", "capital", *BBOX_COLUMNS
    )


def catalogue_boxes(country_responses: DataFrame, capitals: DataFrame) -> DataFrame:
    """Return each country name in the latest catalogue with its capital's box, if known."""
    country_names = (
        country_catalogue(country_responses)
        .selectExpr("name AS country")
        .dropna()
        .distinct()
    )
    return country_names.join(capital_boxes(capitals), "country", "left")


def reported_station_points(location_responses: DataFrame) -> DataFrame:
    """Return each station's ``(x, y)`` coordinates, in microdegrees, from its latest document."""
    station_points = station_documents(location_responses).select(
        "location_id",
        "seq",
        to_microdegrees("station.coordinates.longitude").alias("x"),
        to_microdegrees("station.coordinates.latitude").alias("y"),
    )
    return last_per_key(station_points, ["location_id"], ["seq"]).drop("seq")


def join_stations_to_boxes(station_points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the stations inside each bounding box, regardless of the station's own country.

    Boxes don't wrap at the antimeridian.
    """
    bbox_cols = {
        "min_x": to_microdegrees("min_lon"),
        "min_y": to_microdegrees("min_lat"),
        "max_x": to_microdegrees("max_lon"),
        "max_y": to_microdegrees("max_lat"),
    }
    cell_size = int(2 * CAPITAL_BOX_HALF_WIDTH * MICRODEGREES_PER_DEGREE)
    matched_stations = join_points_to_boxes(
        station_points, boxes.withColumns(bbox_cols), cell_size
    )
    return matched_stations.select("country", "capital", "location_id")


def select_stations(
    nearby_stations: DataFrame, limit: int = STATIONS_PER_CAPITAL
) -> DataFrame:
    """Select up to ``limit`` stations per capital, lowest ids first, with their ``position``."""
    return top_n_per_group(nearby_stations, ["country"], ["location_id"], limit)


def country_coverage(
    boxes: DataFrame, nearby_stations: DataFrame, limit: int = STATIONS_PER_CAPITAL
) -> DataFrame:
    """Return station counts and a discovery ``status`` for each catalogue country.

    The status is "skipped" without a bounding box, "not_found" if the box is empty, else "found".
    """
    status_sql = """CASE WHEN min_lon IS NULL THEN 'skipped'
                     WHEN n_stations = 0 THEN 'not_found'
                     ELSE 'found' END AS status"""
    station_counts = nearby_stations.groupBy("country").agg(
        count("*").alias("n_stations")
    )
    return (
        boxes.join(station_counts, "country", "left")
        .fillna(0, "n_stations")
        .selectExpr("country", "capital", status_sql, *BBOX_COLUMNS, "n_stations")
        .withColumn("n_saved", least("n_stations", lit(limit)))
    )


def coverage_totals(coverage: DataFrame) -> DataFrame:
    """Aggregate per-country coverage into one row, listing the countries without stations."""
    return coverage.selectExpr(
        "count_if(status = 'found') AS n_found",
        "coalesce(sum(n_saved), 0) AS n_stations_saved",
        "count_if(status = 'not_found') AS n_not_found",
        "count_if(status = 'skipped') AS n_skipped",
        "sort_array(collect_list(IF(status = 'not_found', country, NULL))) AS not_found",
        "sort_array(collect_list(IF(status = 'skipped', country, NULL))) AS skipped",
    )


def diff_station_lists(
    selected_stations: DataFrame, tracked_stations: DataFrame
) -> DataFrame:
    """Compare selected stations with tracked ones and label each "add", "keep" or "drop"."""
    selected_ids = selected_stations.selectExpr(
        "location_id", "true AS discovered"
    ).distinct()
    tracked_ids = tracked_stations.selectExpr("location_id", "true AS listed")
    return selected_ids.join(tracked_ids, "location_id", "full").selectExpr(
        "location_id", "IF(discovered, IF(listed, 'keep', 'add'), 'drop') AS status"
    )
