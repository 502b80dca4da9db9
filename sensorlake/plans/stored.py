"""Base views of the stored tables, shared by most analyses."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sensorlake.functions.exact import partial_aggregates
from sensorlake.model import Tables
from sensorlake.operators.joins import broadcast_if_small


def filter_by_countries(tables: Tables, country_names: Sequence[str]) -> Tables:
    """Keep only the named countries and their stations. Facts are filtered when joined to them.

    The filtered stations are counted so that they can be broadcast even if the full table cannot.
    """
    countries = tables.countries.filter(col("country_name").isin(*country_names))
    stations = tables.locations.join(
        countries.selectExpr("id AS country_id"), "country_id", "semi"
    )
    stations = stations.select(*tables.locations.columns)
    return replace(
        tables,
        countries=countries,
        locations=broadcast_if_small(stations, stations.count()),
    )


def with_country_id(
    df: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``country_id`` of each row's station."""
    return df.join(
        locations.selectExpr("id AS location_id", "country_id"), "location_id", how
    )


def facts_with_location(
    tables: Tables, facts: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Join facts to their station and country, dropping unmatched facts by default.

    Pass a subset or a per-station aggregate as ``facts`` to use it instead of the stored facts.
    Neither join has a broadcast hint: Spark broadcasts a dimension if it is small enough, and
    otherwise shuffles and splits the skewed partitions of high-volume stations.
    """
    facts = tables.aqi if facts is None else facts
    stations = tables.locations.selectExpr(
        "id AS location_id", "country_id", "locality"
    )
    countries = tables.countries.withColumnsRenamed(
        {"id": "country_id", "country_name": "country"}
    )
    return facts.join(stations, "location_id", how).join(countries, "country_id", how)


def facts_with_pollutant(tables: Tables, how: str = "inner") -> DataFrame:
    """Join facts to the pollutant dimension, with its ``name`` column renamed to ``pollutant``."""
    pollutants = tables.pollutants.withColumnsRenamed(
        {"id": "pollutant_id", "name": "pollutant"}
    )
    return tables.aqi.join(pollutants, "pollutant_id", how)


def denormalize_facts(tables: Tables, how: str = "inner") -> DataFrame:
    """Join facts to the station, country and pollutant dimensions."""
    return facts_with_pollutant(
        replace(tables, aqi=facts_with_location(tables, how=how)), how
    )


def station_subtotals(tables: Tables, facts: DataFrame) -> DataFrame:
    """Pre-aggregate values per station to shuffle fewer rows, then join station and country."""
    return facts_with_location(
        tables, facts.groupBy("location_id").agg(*partial_aggregates("value"))
    )


def denormalize_sensors(tables: Tables) -> DataFrame:
    """Left join sensors to their station, country and pollutant, with nulls where unmatched."""
    stations = tables.locations.selectExpr(
        "id AS location_id", "country_id", "locality"
    )
    return (
        tables.sensors.withColumnRenamed("id", "sensor_id")
        .join(stations, "location_id", "left")
        .join(
            tables.countries.withColumnRenamed("id", "country_id"), "country_id", "left"
        )
        .join(
            tables.pollutants.withColumnRenamed("id", "pollutant_id"),
            "pollutant_id",
            "left",
        )
        .selectExpr(
            "sensor_id",
            "location_id",
            "locality",
            "country_id",
            "country_name",
            "gdp_per_capita",
            "region",
            "pollutant_id",
            "name AS pollutant",
            "units",
            "display_name",
        )
    )


def high_water_mark(df: DataFrame) -> Column:
    """Return the latest ``datetime`` in ``df`` as a scalar subquery."""
    return df.agg(F.max("datetime")).scalar()
