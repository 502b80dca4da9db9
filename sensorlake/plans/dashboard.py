"""Tables for the dashboard's front page, mostly derived from the country means."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from sensorlake.functions.exact import rounded_mean, rounded_mean_from_partials
from sensorlake.functions.pollution import UPPER_CUTOFFS, capped, pm25_severity
from sensorlake.functions.times import (
    day_interval,
    format_long_date,
    timestamp_ntz_literal,
)
from sensorlake.model import PM25_NAME, Tables
from sensorlake.operators.ranking import with_global_position
from sensorlake.operators.trailing import trailing_extremes
from sensorlake.plans.stored import (
    denormalize_facts,
    high_water_mark,
    facts_with_location,
    facts_with_pollutant,
    station_subtotals,
)
from sensorlake.session import checkpoint

MEAN_KEY = ["datetime", "country", "pollutant"]
LINE_KEY = ["datetime", "country"]

# Countries in each of the headline's lowest and highest lists. A snapshot needs enough for both.
HEADLINE_SIZE = 3
MIN_SNAPSHOT_SIZE = 2 * HEADLINE_SIZE

# Long-term comparisons treat daily PM2.5 at or above this threshold as a sensor fault.
PM25_PLAUSIBILITY_LIMIT = 300


def country_means(tables: Tables, by_units: bool = False) -> DataFrame:
    """Compute ``avg_value`` and ``n_facts`` per timestamp, country name and pollutant name.

    Pollutants with the same name are combined regardless of units, unless ``by_units`` is set.
    """
    group_cols = [*MEAN_KEY, "units"] if by_units else MEAN_KEY
    return (
        denormalize_facts(tables)
        .groupBy(*group_cols)
        .agg(rounded_mean("value").alias("avg_value"), count("*").alias("n_facts"))
    )


def filter_chartable(means: DataFrame) -> DataFrame:
    """Keep the means the dashboard shows: non-negative, with a non-null country and pollutant."""
    chartable_means = means.filter(
        "avg_value >= 0 AND country IS NOT NULL AND pollutant IS NOT NULL"
    )
    return chartable_means.select(*MEAN_KEY, "avg_value")


def recent_chartable_means(tables: Tables) -> DataFrame:
    """Return chartable means covering at least the 24 hours up to the latest one.

    The last two days of facts are almost always enough. Falls back to aggregating the full history
    only if the most recent day has no chartable means.
    """
    latest_time = tables.aqi.agg(F.max("datetime")).first()[0]
    if latest_time is not None:
        recent_facts = tables.aqi.filter(
            col("datetime") >= timestamp_ntz_literal(latest_time - timedelta(days=2))
        )
        recent_means = checkpoint(
            filter_chartable(country_means(replace(tables, aqi=recent_facts)))
        )
        if not recent_means.filter(
            col("datetime") >= timestamp_ntz_literal(latest_time - timedelta(days=1))
        ).isEmpty():
            return recent_means
    return checkpoint(filter_chartable(country_means(tables)))


def cap_means(
    means: DataFrame, cutoffs: Mapping[str, float] = UPPER_CUTOFFS
) -> DataFrame:
    """Return the means with ``capped_value`` and ``was_capped``, so spikes don't distort charts."""
    capped_value = capped(col("avg_value"), col("pollutant"), cutoffs)
    return means.select(
        *MEAN_KEY, "avg_value", capped_value.alias("capped_value")
    ).selectExpr("*", "capped_value < avg_value AS was_capped")


def pollutant_names(means: DataFrame) -> list[str]:
    """Collect the sorted pollutant names in chartable means (at most one per stored pollutant)."""
    return sorted(
        row.pollutant for row in means.select("pollutant").distinct().collect()
    )


def wide_series(means: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Pivot chartable means to one row per timestamp and country, with a column per pollutant.

    Duplicate means are averaged. Column names are case-insensitive, so name collisions are
    resolved by appending underscores.
    """
    column_names = list(LINE_KEY)
    for name in pollutants:
        while not name or name.lower() in map(str.lower, column_names):
            name += "_"
        column_names.append(name)
    pivoted = means.groupBy(*LINE_KEY).pivot("pollutant", list(pollutants))
    return pivoted.agg(avg("avg_value")).toDF(*column_names)


def pm25_snapshot(means: DataFrame) -> DataFrame:
    """Rank the PM2.5 means at ``as_of``, the latest timestamp of any chartable mean, lowest first.

    If too few countries reported at that timestamp, the preceding 24 hours are included as well.
    """
    reported_count = count_if(expr("datetime = as_of")).over(Window.partitionBy())
    snapshot = (
        means.filter(col("pollutant") == PM25_NAME)
        .withColumn("as_of", high_water_mark(means))
        .filter(col("datetime") >= col("as_of") - day_interval(1))
        .withColumn("reported", reported_count)
        .filter(f"datetime = as_of OR reported < {MIN_SNAPSHOT_SIZE}")
        .selectExpr("as_of", *LINE_KEY, "avg_value AS pm25")
    )
    return with_global_position(snapshot, ["pm25", "country", "datetime"])


def pm25_extremes(snapshot: DataFrame) -> DataFrame:
    """Return a snapshot's "lowest" and "highest" rows for the headline. The two may overlap."""
    unpivot_sql = f"""stack(
        2, 'lowest', place, 'highest', place - greatest(places - {HEADLINE_SIZE}, 0)
    ) AS (side, position)"""
    return (
        snapshot.withColumnRenamed("position", "place")
        .withColumn("places", F.max("place").over(Window.partitionBy()))
        .select(
            expr(unpivot_sql),
            "country",
            "pm25",
            format_long_date("as_of").alias("date_label"),
        )
        .filter(f"position BETWEEN 1 AND {HEADLINE_SIZE}")
    )


def pm25_extremes_history(means: DataFrame) -> DataFrame:
    """Return the point-in-time headline for each timestamp (``as_of``) with a chartable mean."""
    entry_sql = f"IF(pollutant = '{PM25_NAME}', struct(avg_value AS pm25, country, datetime), NULL)"
    # A timestamp has one entry per country; only the lowest and highest can appear in a headline.
    per_timestamp = checkpoint(
        means.groupBy("datetime")
        .agg(expr(f"sort_array(collect_list({entry_sql})) AS entries"))
        .selectExpr(
            "datetime",
            f"size(entries) >= {MIN_SNAPSHOT_SIZE} AS complete",
            f"slice(entries, 1, {HEADLINE_SIZE}) AS own_lowest",
            f"reverse(slice(reverse(entries), 1, {HEADLINE_SIZE})) AS own_highest",
        )
    )
    candidates = per_timestamp.selectExpr(
        "datetime", "explode_outer(array_union(own_lowest, own_highest)) AS entry"
    )
    extremes_24h = trailing_extremes(candidates, "datetime", "entry", 1, HEADLINE_SIZE)
    unpivot_sql = """stack(
        2,
        'lowest', IF(complete, own_lowest, lowest),
        'highest', IF(complete, own_highest, highest)
    ) AS (side, entries)"""
    return (
        per_timestamp.join(extremes_24h, "datetime")
        .selectExpr("datetime AS as_of", unpivot_sql)
        .selectExpr("as_of", "side", "posexplode(entries) AS (index, entry)")
        .selectExpr(
            "as_of", "side", "index + 1 AS position", "entry.country", "entry.pm25"
        )
    )


def plausible_pm25_subtotals(tables: Tables) -> DataFrame:
    """Return station subtotals for all pollutants named pm25, excluding implausibly high values."""
    is_plausible = f"pollutant = '{PM25_NAME}' AND value < {PM25_PLAUSIBILITY_LIMIT}"
    return station_subtotals(tables, facts_with_pollutant(tables).filter(is_plausible))


def pm25_vs_gdp(tables: Tables) -> DataFrame:
    """Return mean PM2.5, GDP per capita and region per country name, keeping only positive means.

    If several countries share a name, GDP and region come from the one with the lowest id.
    """
    per_country = (
        plausible_pm25_subtotals(tables)
        .groupBy("country", lit(PM25_NAME).alias("pollutant"))
        .agg(
            rounded_mean_from_partials().alias("avg_pm25"),
            F.min("country_id").alias("id"),
        )
    )
    return (
        per_country.filter("avg_pm25 > 0")
        .join(tables.countries, "id")
        .select("country", "pollutant", "avg_pm25", "gdp_per_capita", "region")
    )


def pm25_severity_shares(tables: Tables) -> DataFrame:
    """Return the count and ``share`` of each country's PM2.5 facts in each severity band."""
    per_station = (
        facts_with_pollutant(tables)
        .filter(f"pollutant = '{PM25_NAME}' AND value >= 0")
        .groupBy("location_id", pm25_severity(col("value")).alias("severity"))
        .count()
    )
    country_total = F.sum("n_facts").over(Window.partitionBy("country_id"))
    return (
        facts_with_location(tables, per_station)
        .groupBy("country_id", "country", "severity")
        .agg(F.sum("count").alias("n_facts"))
        .withColumn("share", col("n_facts") / country_total)
    )
