"""Menu, chart and table data for the countries selected in the dashboard's explorer.

``means`` are always chartable country means, either published or computed from the tables of
the selected countries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    to_date,
    when,
)

from sensorlake.functions.pollution import axis_label, pm25_severity
from sensorlake.functions.times import day_interval, timestamp_ntz_literal
from sensorlake.model import PM25_NAME
from sensorlake.operators.ranking import with_group_position, with_global_position
from sensorlake.plans.dashboard import LINE_KEY

# Axis padding above the chart's maximum, and on both sides of a series with a single timestamp.
PEAK_PADDING = 1.15
SINGLE_TIME_PADDING_DAYS = 7


def country_list(means: DataFrame) -> DataFrame:
    """Return the countries that have data, numbered in name order."""
    return with_global_position(means.select("country").distinct(), ["country"])


def pollutant_labels(pollutants: DataFrame) -> DataFrame:
    """Return the axis ``label`` for each pollutant name, taken from the row with the lowest id."""
    return (
        pollutants.dropna(subset="name")
        .groupBy(col("name").alias("pollutant"))
        .agg(min_by(axis_label("display_name", "units"), "id").alias("label"))
    )


def choices(means: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the pollutants available for each country, with the country's menu position."""
    return (
        means.select("country", "pollutant")
        .distinct()
        .withColumn("country_position", dense_rank().over(Window.orderBy("country")))
        .join(labels, "pollutant", "left")
        .select("country", "pollutant", "country_position", "label")
    )


def filter_selected_countries(means: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Filter the means to the selected countries."""
    return means.filter(col("country").isin(*countries))


def pollutant_series(
    selected_means: DataFrame, labels: DataFrame, pollutant: str
) -> DataFrame:
    """Return a pollutant's time series for each selected country that measures it.

    ``value`` is null at timestamps where the country reported only other pollutants, so that the
    chart shows a gap. ``severity`` is populated only for PM2.5.
    """
    value = when(col("pollutant") == pollutant, col("avg_value"))
    series = selected_means.groupBy(*LINE_KEY).agg(F.max(value).alias("value"))
    reporting_countries = (
        series.groupBy("country")
        .agg(count("value").alias("points"))
        .filter("points > 0")
    )
    label = labels.filter(col("pollutant") == pollutant).select("label").scalar()
    severity = when(lit(pollutant == PM25_NAME), pm25_severity(col("value")))
    # Safe to broadcast: at most one row per selected country.
    return series.join(broadcast(reporting_countries), "country", "semi").select(
        *LINE_KEY, "value", label.alias("label"), severity.alias("severity")
    )


def bounds(
    selected_means: DataFrame,
    pollutant: str,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
) -> DataFrame:
    """Return the chart's full time range and its padded ``peak`` within ``[start, end]``."""
    matches_pollutant = col("pollutant") == pollutant
    in_range = col("datetime").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    per_country = selected_means.groupBy("country").agg(
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
        F.max(when(matches_pollutant & in_range, col("avg_value"))).alias("highest"),
        bool_or(matches_pollutant).alias("measuring"),
    )
    return per_country.filter("measuring").agg(*_axis_bounds())


def bounds_per_pollutant(
    selected_means: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the chart ``bounds`` and plotted ``countries`` for each pollutant in the selection."""
    in_range = col("datetime").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    country_window = Window.partitionBy("country")
    return (
        selected_means.groupBy("country", "pollutant")
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.max(when(in_range, col("avg_value"))).alias("highest"),
        )
        .withColumn("first", F.min("first").over(country_window))
        .withColumn("last", F.max("last").over(country_window))
        .groupBy("pollutant")
        .agg(*_axis_bounds(), sort_array(collect_list("country")).alias("countries"))
    )


def charts(
    selected_means: DataFrame,
    labels: DataFrame,
    pollutants: Sequence[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the ``value`` per timestamp, country and pollutant, with chart label and axis bounds.

    ``charted`` is true if the country has any data for the pollutant.
    """
    values_by_pollutant = map_from_entries(
        collect_list(struct("pollutant", "avg_value"))
    )
    axes = bounds_per_pollutant(selected_means, start, end).join(
        labels, "pollutant", "left"
    )
    return (
        selected_means.groupBy(*LINE_KEY)
        .agg(values_by_pollutant.alias("values"))
        .withColumn("pollutant", explode(lit(list(pollutants)).cast("array<string>")))
        # Safe to broadcast: at most one row per pollutant name.
        .join(broadcast(axes), "pollutant")
        .selectExpr(
            *LINE_KEY,
            "pollutant",
            "try_element_at(values, pollutant) AS value",
            "array_contains(countries, country) AS charted",
            "label",
            "min_date",
            "max_date",
            "peak",
        )
    )


def unpivot_wide_series(wide_df: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Unpivot a wide series, keeping null values and adding each source row's ``position``."""
    value_cols = [f"_{index}" for index in range(len(pollutants))]
    dated_df = wide_df.toDF(*LINE_KEY, *value_cols).withColumn(
        "day", to_date("datetime")
    )
    values_by_pollutant = map_from_arrays(
        lit(list(pollutants)).cast("array<string>"),
        array(*value_cols).cast("array<double>"),
    )
    return with_group_position(dated_df, [], ["country", "day"], ["datetime"]).select(
        *LINE_KEY,
        explode(values_by_pollutant).alias("pollutant", "avg_value"),
        "position",
    )


def _axis_bounds() -> list[Column]:
    """Build padded axis-bound aggregates over per-country ``first``, ``last`` and ``highest``."""
    min_time, max_time = F.min("first"), F.max("last")
    padding = when(
        min_time == max_time, day_interval(SINGLE_TIME_PADDING_DAYS)
    ).otherwise(day_interval(0))
    return [
        (min_time - padding).alias("min_date"),
        (max_time + padding).alias("max_date"),
        (F.max("highest") * PEAK_PADDING).alias("peak"),
    ]
