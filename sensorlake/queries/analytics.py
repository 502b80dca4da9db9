"""Trend and model queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans import models, trends
from sensorlake.queries.defaults import PREDICTION_START
from sensorlake.sources.snapshot import Snapshot


def monthly_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly country means with 1-month and 12-month lags."""
    snapshot = Snapshot(spark, data_dir)
    return trends.monthly_trend(snapshot.read("aqi"), snapshot.read("locations"))


def rolling_pm25_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 series with its trailing seven-day mean."""
    return trends.weekly_pm25(Snapshot(spark, data_dir).read("aqi"))


def pm25_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a station's PM2.5 exceeded the moderate band."""
    return trends.pm25_episodes(Snapshot(spark, data_dir).read("aqi"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean concentration per country, pollutant and hour of day."""
    snapshot = Snapshot(spark, data_dir)
    return trends.hourly_profile(snapshot.read("readings"), snapshot.read("locations"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 concentrations per country and pollutant."""
    snapshot = Snapshot(spark, data_dir)
    return trends.value_quantiles(snapshot.read("aqi"), snapshot.read("locations"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations reporting each pollutant, by month and overall."""
    return trends.active_stations(Snapshot(spark, data_dir).read("aqi"))


def adjusted_country_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's PM2.5 series, adjusted for changes in the set of reporting stations."""
    snapshot = Snapshot(spark, data_dir)
    return models.adjusted_country_pm25(
        snapshot.read("aqi"), snapshot.read("locations")
    )


def pm25_gdp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression across countries to test whether PM2.5 falls with GDP per capita."""
    return models.pm25_gdp_fit(Snapshot(spark, data_dir).tables())


def pm25_next_day_forecast(
    spark: SparkSession, data_dir: str, start: datetime = PREDICTION_START
) -> DataFrame:
    """Return day-ahead PM2.5 forecasts per station, with the observed values."""
    snapshot = Snapshot(spark, data_dir)
    return models.forecast_next_day(
        snapshot.read("aqi"), snapshot.read("locations"), start
    )


def pm25_gap_estimate(
    spark: SparkSession, data_dir: str, start: datetime = PREDICTION_START
) -> DataFrame:
    """Estimate PM2.5 from PM10 per station and day, whether or not PM2.5 was measured."""
    snapshot = Snapshot(spark, data_dir)
    return models.estimate_pm25_from_pm10(
        snapshot.read("aqi"), snapshot.read("locations"), start
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by the shape of their hourly PM2.5 profile."""
    return models.cluster_station_profiles(Snapshot(spark, data_dir).read("readings"))
