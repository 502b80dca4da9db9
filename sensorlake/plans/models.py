"""Statistical models of the measurements, fitted with aggregations and without sampling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    zeroifnull,
)

from sensorlake.functions.exact import exact_mean, rounded_mean_from_partials
from sensorlake.functions.times import day_interval, timestamp_ntz_literal
from sensorlake.model import PM10_ID, PM25_ID, STATION_DAY, Tables
from sensorlake.operators.effects import fit_levels
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.kmeans import assign_clusters
from sensorlake.operators.regression import fit_linear, predict_linear
from sensorlake.operators.trailing import trailing_mean
from sensorlake.plans.dashboard import PM25_PLAUSIBILITY_LIMIT, plausible_pm25_subtotals
from sensorlake.plans.stored import with_country_id
from sensorlake.plans.trends import hourly_means
from sensorlake.session import ROWS_PER_TASK, checkpoint

PM10_PLAUSIBILITY_LIMIT = 500

# Length of the trailing window used for a station's baseline.
BASELINE_DAYS = 28

# Shrinkage strength: days of data at which a station or country mean weighs as much as its prior.
PRIOR_DAYS = 5

_VALID_PM25_FILTER = (
    f"pollutant_id = {PM25_ID} AND value >= 0 AND value < {PM25_PLAUSIBILITY_LIMIT}"
)
_VALID_PM10_FILTER = (
    f"pollutant_id = {PM10_ID} AND value >= 0 AND value < {PM10_PLAUSIBILITY_LIMIT}"
)
_COUNTRY_DAY_KEY = ["country_id", "datetime"]


def adjusted_country_pm25(
    facts: DataFrame,
    locations: DataFrame,
    num_iterations: int = 10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute PM2.5 per country and timestamp, both raw and adjusted for which stations reported.

    Each fact is modelled as a country-day level plus a station fixed effect, so that the series
    doesn't jump when a low- or high-pollution station starts or stops reporting.
    """
    positive_pm25 = facts.filter(f"{_VALID_PM25_FILTER} AND value > 0").select(
        *STATION_DAY, "value"
    )
    observations = with_country_id(positive_pm25, locations)
    return fit_levels(
        observations, _COUNTRY_DAY_KEY, "location_id", num_iterations, rows_per_task
    ).selectExpr(
        *_COUNTRY_DAY_KEY,
        "n_rows AS n_stations",
        "mean AS raw_mean",
        "level AS adjusted_mean",
    )


def pm25_gdp_fit(tables: Tables) -> DataFrame:
    """Fit a least-squares regression of country mean PM2.5 on log GDP per capita."""
    countries = (
        plausible_pm25_subtotals(tables)
        .filter("gdp_per_capita > 0")
        .groupBy("country_id", "gdp_per_capita")
        .agg(rounded_mean_from_partials().alias("y"))
        .filter("y > 0")
        .withColumn("x", ln("gdp_per_capita"))
    )
    return countries.selectExpr(
        "count(*) AS n_countries",
        "IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
        "IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept",
        """IF(
            min(x) < max(x) AND min(y) < max(y),
            covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)),
            NULL
        ) AS correlation""",
    )


def forecast_next_day(
    facts: DataFrame, locations: DataFrame, start: datetime
) -> DataFrame:
    """Forecast each station's PM2.5 one day ahead from ``start`` on, training on earlier data.

    On a log scale, the day-over-day change is regressed on the station's and its country's
    deviations from baseline, since a local spike decays faster than a regional one. All inputs,
    including the training data, are at least 24 hours older than the forecast.
    """
    series = facts.filter(_VALID_PM25_FILTER).selectExpr(
        *STATION_DAY, "value", "log1p(value) AS level"
    )
    with_baseline = trailing_mean(
        series, ["location_id"], "datetime", "level", BASELINE_DAYS
    )
    history = checkpoint(
        with_country_id(with_baseline, locations, "left").selectExpr(
            *series.columns, "country_id", "level - trailing_mean AS excess"
        )
    )
    regional_excess = history.groupBy(*_COUNTRY_DAY_KEY).agg(
        exact_mean("excess").alias("regional_excess")
    )
    lagged_features = (
        join_lookup(history, regional_excess, _COUNTRY_DAY_KEY, "left")
        .withColumn("datetime", col("datetime") + day_interval(1))
        .withColumnRenamed("value", "previous")
    )
    samples = checkpoint(
        history.selectExpr(*STATION_DAY, "value AS actual").join(
            lagged_features, STATION_DAY
        )
    )

    training = samples.filter(
        col("datetime") <= timestamp_ntz_literal(start) - day_interval(1)
    )
    features = ["1", "excess", "coalesce(regional_excess, excess)"]
    coefficients = fit_linear(training, features, "log1p(actual) - level")
    predicted = _log_to_concentration(col("level") + predict_linear(coefficients))
    return samples.filter(col("datetime") >= timestamp_ntz_literal(start)).select(
        *STATION_DAY, "actual", "previous", predicted.alias("predicted")
    )


def estimate_pm25_from_pm10(
    facts: DataFrame, locations: DataFrame, start: datetime
) -> DataFrame:
    """Estimate PM2.5 for every PM10 fact from ``start`` on, training on earlier data.

    The log ratio is fitted per station. Stations with little history are shrunk towards the country
    ratio, which is shrunk towards the global ratio. This also covers unseen stations.
    """
    pm10 = facts.filter(_VALID_PM10_FILTER).selectExpr(*STATION_DAY, "value AS pm10")
    pm25 = facts.filter(_VALID_PM25_FILTER).selectExpr(*STATION_DAY, "value AS actual")
    samples = checkpoint(
        with_country_id(pm10, locations, "left").join(pm25, STATION_DAY, "left")
    )

    in_training_period = col("datetime") < timestamp_ntz_literal(start)
    training = samples.filter(in_training_period).dropna(subset="actual")
    training = training.withColumn("log_ratio", log1p("actual") - log1p("pm10"))
    mean_log_ratio = exact_mean("log_ratio")
    global_log_ratio = training.agg(zeroifnull(mean_log_ratio)).first()[0]

    predictions = samples.filter(~in_training_period).withColumn(
        "log_ratio", lit(global_log_ratio)
    )
    adjustment = expr(f"coalesce((own - log_ratio) * n / (n + {PRIOR_DAYS}), 0)")
    for group_col in ("country_id", "location_id"):
        group_stats = training.groupBy(group_col).agg(
            mean_log_ratio.alias("own"), count("*").alias("n")
        )
        predictions = (
            join_lookup(predictions, group_stats, [group_col], "left")
            .withColumn("log_ratio", col("log_ratio") + adjustment)
            .drop("own", "n")
        )
    estimate = _log_to_concentration(log1p("pm10") + col("log_ratio"))
    return predictions.select(
        *STATION_DAY, "pm10", "actual", estimate.alias("estimate")
    )


def normalized_diurnal_profiles(readings: DataFrame) -> DataFrame:
    """Build a mean-normalized hourly ``profile`` for each station with PM2.5 in all 24 hours."""
    return (
        hourly_means(readings.filter(_VALID_PM25_FILTER))
        .groupBy("location_id")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            expr("sort_array(collect_list(struct(local_hour, mean))).mean AS means"),
        )
        .withColumn(
            "level", expr("aggregate(means, 0d, (total, mean) -> total + mean) / 24")
        )
        .filter("size(means) = 24 AND level > 0")
        .selectExpr(
            "location_id",
            "n_readings",
            "transform(means, mean -> mean / level) AS profile",
        )
    )


def cluster_station_profiles(readings: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Cluster stations by the shape of their diurnal PM2.5 profile, regardless of magnitude."""
    # Profiles are small but CPU-intensive, so partition by core count rather than data size.
    num_cores = readings.sparkSession.sparkContext.defaultParallelism
    profiles = checkpoint(
        normalized_diurnal_profiles(readings).repartition(num_cores, "location_id")
    )
    return assign_clusters(profiles, "location_id", "profile", num_clusters).drop(
        "profile"
    )


def _log_to_concentration(log_level: Column) -> Column:
    return greatest(expm1(log_level), lit(0.0))
