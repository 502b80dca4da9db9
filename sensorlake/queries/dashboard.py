"""Queries for the dashboard's front page and explorer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.dashboard import (
    publish_explorer_table,
    read_published_series,
    refresh_dashboard,
)
from sensorlake.jobs.explorer import ExplorerSession
from sensorlake.model import PM25_NAME, Tables
from sensorlake.plans import dashboard, explorer
from sensorlake.plans.stored import filter_by_countries
from sensorlake.queries.defaults import (
    CHART_END,
    CHART_START,
    MAIN_POLLUTANTS,
    SELECTED_COUNTRIES,
)
from sensorlake.sources.snapshot import Snapshot


def country_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard base table: mean concentration per timestamp, country and pollutant."""
    return dashboard.country_means(Snapshot(spark, data_dir).tables()).drop("n_facts")


def country_means_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country means grouped by unit, so that ppm isn't averaged with µg/m³."""
    return dashboard.country_means(Snapshot(spark, data_dir).tables(), by_units=True)


def capped_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country means clipped at each pollutant's upper bound."""
    return dashboard.cap_means(country_daily_mean(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables and return the main pollutants' series in wide format."""
    snapshot = Snapshot(spark, data_dir)
    output = snapshot.output()
    refresh_dashboard(snapshot.tables(), output)
    return read_published_series(output, MAIN_POLLUTANTS)


def latest_pm25_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest PM2.5 mean, with a one-day lookback if few have reported."""
    means = dashboard.recent_chartable_means(Snapshot(spark, data_dir).tables())
    return dashboard.pm25_snapshot(means).drop("as_of")


def pm25_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least and three most polluted countries by latest PM2.5."""
    means = dashboard.recent_chartable_means(Snapshot(spark, data_dir).tables())
    return dashboard.pm25_extremes(dashboard.pm25_snapshot(means))


def pm25_extremes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least and most polluted countries by PM2.5 as of each historical timestamp."""
    return dashboard.pm25_extremes_history(
        _chartable_means(Snapshot(spark, data_dir).tables())
    )


def pm25_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's all-time mean PM2.5, GDP per capita and region."""
    return dashboard.pm25_vs_gdp(Snapshot(spark, data_dir).tables())


def pm25_severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's distribution of PM2.5 station-days across the six severity bands."""
    return dashboard.pm25_severity_shares(Snapshot(spark, data_dir).tables())


def explorer_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's filter options: countries with data, their pollutants and labels."""
    tables = Snapshot(spark, data_dir).tables()
    return explorer.choices(
        _chartable_means(tables), explorer.pollutant_labels(tables.pollutants)
    )


def explorer_series(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = SELECTED_COUNTRIES,
    pollutant: str = PM25_NAME,
) -> DataFrame:
    """Return one pollutant's series per selected country, with gaps, axis label and severity."""
    tables = Snapshot(spark, data_dir).tables()
    means = _chartable_means(filter_by_countries(tables, countries))
    return explorer.pollutant_series(
        means, explorer.pollutant_labels(tables.pollutants), pollutant
    )


def explorer_table(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = SELECTED_COUNTRIES
) -> DataFrame:
    """Publish the selected countries' raw-data table and return it in long format."""
    snapshot = Snapshot(spark, data_dir)
    means = _chartable_means(filter_by_countries(snapshot.tables(), countries))
    return publish_explorer_table(means, countries, snapshot.output())


def explorer_bounds(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = SELECTED_COUNTRIES,
    pollutant: str = PM25_NAME,
    start: datetime = CHART_START,
    end: datetime = CHART_END,
) -> DataFrame:
    """Return the explorer chart's axis bounds: its time extent and padded maximum in a range."""
    means = _chartable_means(
        filter_by_countries(Snapshot(spark, data_dir).tables(), countries)
    )
    return explorer.bounds(means, pollutant, start, end)


def explorer_session(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = SELECTED_COUNTRIES,
    start: datetime = CHART_START,
    end: datetime = CHART_END,
) -> DataFrame:
    """Publish the dashboard, then build all explorer charts from the published tables."""
    snapshot = Snapshot(spark, data_dir)
    refresh_dashboard(snapshot.tables(), snapshot.output())
    return ExplorerSession(snapshot.output(), countries, start, end).charts()


def _chartable_means(tables: Tables) -> DataFrame:
    return dashboard.filter_chartable(dashboard.country_means(tables))
