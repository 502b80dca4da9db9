"""Aggregate raw readings into daily summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_samp, var_pop

from sensorlake.functions.exact import exact_mean, exact_sum, finite_or_null
from sensorlake.functions.times import next_midnight
from sensorlake.model import (
    FACT_COLUMNS,
    FACT_KEY,
    MEASURES,
    READINGS_SCHEMA,
    TableSpec,
)
from sensorlake.operators.merge import last_per_key

DAILY_KEY = ["sensor_id", *FACT_KEY]
DAILY_COLUMNS = [*DAILY_KEY, *MEASURES, "n_readings"]

READINGS = TableSpec(
    name="readings",
    schema=READINGS_SCHEMA,
    required=("sensor_id", "location_id", "pollutant_id", "ts"),
    parents={"pollutant_id": "pollutants", "location_id": "locations"},
)


def deduplicate_readings(
    readings: DataFrame, slice_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest message per sensor and timestamp, unless it is a retraction (no finite value).

    Readings already partitioned by sensor and the time slices in ``slice_cols`` aren't reshuffled.
    """
    key = ["sensor_id", "ts"]
    latest = last_per_key(readings.dropna(subset=key), [*key, *slice_cols], ["seq"])
    return latest.filter(finite_or_null("value").isNotNull())


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate complete, finite readings per sensor and day, timestamped at the end of the day.

    ``seq`` identifies the day's latest message. ``total`` (exact sum), ``centre`` (mean) and
    ``squares`` (sum of squared deviations) allow partial summaries of a day to be merged.
    """
    return (
        readings.dropna(subset=list(READINGS.required))
        .filter(finite_or_null("value").isNotNull())
        .withColumn("datetime", next_midnight("ts"))
        .groupBy(*DAILY_KEY)
        .agg(
            exact_mean("value").alias("value"),
            F.min("value").alias("min_val"),
            F.max("value").alias("max_val"),
            stddev_samp("value").alias("sd"),
            F.count("value").alias("n_readings"),
            F.max("seq").alias("seq"),
            exact_sum("value").cast("decimal(38)").alias("total"),
            avg("value").alias("centre"),
            (var_pop("value") * F.count("value")).alias("squares"),
        )
    )


def combine_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the daily summaries of two disjoint sets of readings.

    Variances are combined pairwise (Chan, Golub and LeVeque, 1979), which unlike a naive sum of
    squares is numerically stable when the spread is small relative to the mean.
    """
    count = "sum(n_readings)"
    total = "IF(count(total) = count(*), sum(total), NULL)"
    mean = f"sum(centre * n_readings) / {count}"
    between_sum_squares = f"pow(max(centre) - min(centre), 2) * min(n_readings) * max(n_readings) / {count}"
    sum_squares = (
        f"IF(min(min_val) = max(max_val), 0d, sum(squares) + {between_sum_squares})"
    )
    aggregations = {
        "value": f"coalesce(double({total}) / ({count} * 1e6), {mean})",
        "min_val": "min(min_val)",
        "max_val": "max(max_val)",
        "sd": f"sqrt(try_divide({sum_squares}, {count} - 1))",
        "n_readings": count,
        "seq": "max(seq)",
        "total": total,
        "centre": mean,
        "squares": sum_squares,
    }
    grouped = left.unionByName(right).groupBy(*DAILY_KEY)
    return grouped.agg(
        *(expr(expression).alias(name) for name, expression in aggregations.items())
    )


def facts_from_readings(readings: DataFrame) -> DataFrame:
    """Build one fact per day, station and pollutant, using the sensor that reported last."""
    summaries = daily_summaries(deduplicate_readings(readings)).filter("value >= 0")
    return last_per_key(summaries, FACT_KEY, ["seq"]).select(*FACT_COLUMNS)
