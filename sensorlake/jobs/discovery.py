"""Station discovery: build the load's station list from landed catalogue and station responses."""

from pyspark.sql import DataFrame

from sensorlake.plans import discovery
from sensorlake.session import checkpoint, run_concurrently
from sensorlake.sources.responses import COUNTRY_FEED, LOCATION_FEED, read_responses
from sensorlake.sources.station_lists import save_station_list
from sensorlake.sources.store import TableFolder


def station_list_path(output: TableFolder) -> str:
    """Return the path where discovery saves the station list for the daily load."""
    return f"{output.path}/station_list"


def run_discovery(
    country_folder: str,
    location_folder: str,
    capitals: DataFrame,
    output: TableFolder,
    limit: int = discovery.STATIONS_PER_CAPITAL,
) -> DataFrame:
    """Read the landed response files and run ``discover_stations`` on them."""
    countries = read_responses(output.spark, country_folder, COUNTRY_FEED)
    locations = read_responses(output.spark, location_folder, LOCATION_FEED)
    return discover_stations(countries, locations, capitals, output, limit)


def discover_stations(
    country_responses: DataFrame,
    location_responses: DataFrame,
    capitals: DataFrame,
    output: TableFolder,
    limit: int = discovery.STATIONS_PER_CAPITAL,
) -> DataFrame:
    """Select up to ``limit`` stations near each capital, save their IDs and return the stations.

    Writes the CSV station list, and publishes ``discovered_stations`` and the coverage report.
    """
    spark = output.spark
    boxes, nearby_stations = find_stations_near_capitals(
        country_responses, location_responses, capitals
    )
    selected_stations = discovery.select_stations(nearby_stations, limit)
    published_df, _, _ = run_concurrently(
        spark,
        lambda: output.publish("discovered_stations", selected_stations),
        lambda: save_station_list(selected_stations, station_list_path(output)),
        lambda: report_coverage(boxes, nearby_stations, output, limit),
    )
    return published_df


def find_stations_near_capitals(
    country_responses: DataFrame, location_responses: DataFrame, capitals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the catalogue countries' bounding boxes and their stations, checkpointed for reuse."""
    boxes, station_points = run_concurrently(
        capitals.sparkSession,
        lambda: checkpoint(discovery.catalogue_boxes(country_responses, capitals)),
        lambda: checkpoint(discovery.reported_station_points(location_responses)),
    )
    return boxes, checkpoint(discovery.join_stations_to_boxes(station_points, boxes))


def report_coverage(
    boxes: DataFrame,
    nearby_stations: DataFrame,
    output: TableFolder,
    limit: int = discovery.STATIONS_PER_CAPITAL,
) -> DataFrame:
    """Publish ``capital_coverage`` and ``discovery_totals``; return the coverage table."""
    coverage = output.publish(
        "capital_coverage", discovery.country_coverage(boxes, nearby_stations, limit)
    )
    output.publish("discovery_totals", discovery.coverage_totals(coverage))
    return coverage
