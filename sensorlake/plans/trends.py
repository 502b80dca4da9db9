"""Pollution trends: hourly, weekly and monthly means, episodes and distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    percentile_approx,
    to_date,
    trunc,
    year,
)

from sensorlake.functions.exact import finite_or_null
from sensorlake.functions.pollution import PM25_BANDS, pm25_severity
from sensorlake.model import PM25_ID, SERIES_KEY
from sensorlake.operators.trailing import trailing_mean
from sensorlake.plans.stored import with_country_id

EPISODE_THRESHOLD = PM25_BANDS["Unhealthy for Sensitive Groups"]

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Quantiles have a rank error of at most 0.05%; station counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 2_000
SKETCH_BITS = 14


def monthly_trend(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute monthly means per country and pollutant id, with 1-month and 12-month lags."""
    month_index = year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("country_id", "pollutant_id").orderBy(month_index)
    month_start = trunc(to_date("datetime"), "month").alias("month_start")
    series_totals = (
        facts.filter("value >= 0")
        .groupBy(*SERIES_KEY, month_start)
        .agg(count("*").alias("n"), F.sum("value").alias("total"))
    )
    return (
        with_country_id(series_totals, locations)
        .groupBy("country_id", "pollutant_id", "month_start")
        .agg(
            F.sum("n").alias("n_facts"),
            (F.sum("total") / F.sum("n")).alias("avg_value"),
        )
        .withColumns(
            {
                "month_before": F.max("avg_value").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "year_before": F.max("avg_value").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
    )


def weekly_pm25(facts: DataFrame) -> DataFrame:
    """Return each non-negative PM2.5 fact with its station's trailing seven-day mean."""
    series = facts.filter(f"pollutant_id = {PM25_ID} AND value >= 0").select(
        "location_id", "datetime", "value"
    )
    return trailing_mean(
        series, ["location_id"], "datetime", "value", 7
    ).withColumnsRenamed({"trailing_count": "n_facts", "trailing_mean": "week_mean"})


def pm25_episodes(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive dates on which a station's PM2.5 exceeded the moderate band."""
    exceedance_days = (
        facts.filter(
            (col("pollutant_id") == PM25_ID) & (col("value") >= EPISODE_THRESHOLD)
        )
        .groupBy("location_id", to_date("datetime").alias("date"))
        .agg(F.max("value").alias("peak"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    return (
        exceedance_days.withColumn("run", date_sub("date", row_number))
        .groupBy("location_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max("peak").alias("peak"),
        )
        .withColumn("severity", pm25_severity(col("peak")))
        .drop("run")
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute ``mean`` and ``n_readings`` per series and ``local_hour``, excluding error codes."""
    return (
        readings.dropna(subset=[*SERIES_KEY, "ts"])
        .filter(finite_or_null("value") >= 0)
        .groupBy(*SERIES_KEY, hour("ts").alias("local_hour"))
        .agg(avg("value").alias("mean"), count("*").alias("n_readings"))
    )


def hourly_profile(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute means per country, pollutant and hour of day, weighting all stations equally."""
    return (
        with_country_id(hourly_means(readings), locations)
        .groupBy("country_id", "pollutant_id", "local_hour")
        .agg(
            avg("mean").alias("avg_value"),
            count("*").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
        )
    )


def value_quantiles(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 per country and pollutant id using mergeable sketches."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_country_id(facts.filter("value >= 0"), locations)
        .groupBy("country_id", "pollutant_id")
        .agg(count("*").alias("n_facts"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def active_stations(facts: DataFrame) -> DataFrame:
    """Estimate distinct station counts per pollutant, by month and overall (period "all").

    The facts are scanned once; the overall count merges the monthly HyperLogLog sketches.
    """
    month = trunc(to_date("datetime"), "month").alias("month")
    monthly_sketches = facts.groupBy("pollutant_id", month).agg(
        count("*").alias("n_facts"),
        hll_sketch_agg("location_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("pollutant_id", "period")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_stations"),
        )
    )
