"""Common reporting queries over the five stored tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from sensorlake.functions.exact import rounded_mean, rounded_mean_from_partials
from sensorlake.functions.times import subtract_month
from sensorlake.model import FACT_KEY, MEASURES, PM25_ID, Tables
from sensorlake.operators.ranking import with_global_position
from sensorlake.plans.stored import (
    denormalize_facts,
    high_water_mark,
    facts_with_location,
    filter_by_countries,
    station_subtotals,
)


def run_sql(
    tables: Tables, statement: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Run SQL against the five tables, binding parameters to ``:name`` or ``?`` markers."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return tables.aqi.sparkSession.sql(statement, sql_args)


def pollutants_in_country(tables: Tables, country: str) -> DataFrame:
    """Return the pollutants with at least one sensor in the given country."""
    country_ids = tables.countries.filter(col("country_name") == country).selectExpr(
        "id AS country_id"
    )
    stations = tables.locations.join(country_ids, "country_id", "semi").selectExpr(
        "id AS location_id"
    )
    sensors = tables.sensors.join(stations, "location_id", "semi")
    pollutants = tables.pollutants.selectExpr(
        "id AS pollutant_id", "name", "display_name", "units"
    )
    return pollutants.join(
        sensors.select("pollutant_id").distinct(), "pollutant_id", "semi"
    )


def latest_country_readings(tables: Tables, country: str) -> DataFrame:
    """Return a country's facts at the global high-water mark; empty if the country lags behind."""
    return (
        denormalize_facts(tables)
        .filter(col("country") == country)
        .filter(col("datetime") == high_water_mark(tables.aqi))
        .select(*FACT_KEY, "pollutant", "value")
    )


def locality_trailing_mean(tables: Tables, country: str) -> DataFrame:
    """Compute mean and count per locality and pollutant for the month up to the high-water mark."""
    return (
        denormalize_facts(filter_by_countries(tables, [country]))
        .filter(col("datetime") >= subtract_month(high_water_mark(tables.aqi)))
        .groupBy("locality", "pollutant")
        .agg(
            F.max("datetime").alias("datetime"),
            rounded_mean("value", 3).alias("average_value"),
            count("value").alias("data_points"),
        )
        .select("datetime", "locality", "pollutant", "average_value", "data_points")
    )


def measurements_per_country(tables: Tables) -> DataFrame:
    """Count the facts of each country that has any, numbering the rows by country name."""
    counts = (
        facts_with_location(tables, tables.aqi.groupBy("location_id").count())
        .groupBy("country_id", "country")
        .agg(F.sum("count").alias("n_measurements"))
    )
    return with_global_position(counts, ["country", "country_id"])


def pm25_first_rows(tables: Tables, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` positive PM2.5 facts by country, timestamp and station."""
    sort_cols = ["country", "datetime", "location_id"]
    positive_pm25 = facts_with_location(tables).filter(
        f"pollutant_id = {PM25_ID} AND value > 0"
    )
    first_rows = (
        positive_pm25.select(*sort_cols, *MEASURES).orderBy(*sort_cols).limit(limit)
    )
    return with_global_position(first_rows, sort_cols).select(
        "position", *sort_cols, *MEASURES
    )


def pm25_country_ranking(tables: Tables) -> DataFrame:
    """Rank the countries with a positive all-time mean PM2.5, highest first."""
    means = (
        station_subtotals(tables, tables.aqi.filter(col("pollutant_id") == PM25_ID))
        .groupBy("country_id", "country")
        .agg(
            rounded_mean_from_partials().alias("avg_pm25"),
            F.sum("n_values").alias("n_measurements"),
        )
        .filter("avg_pm25 > 0")
    )
    return with_global_position(means, [desc("avg_pm25"), "country_id"])
