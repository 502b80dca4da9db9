"""Jobs that publish the dashboard tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensorlake.model import Tables
from sensorlake.plans import dashboard, explorer
from sensorlake.session import checkpoint, run_concurrently
from sensorlake.sources.store import TableFolder


def refresh_dashboard(tables: Tables, output: TableFolder) -> None:
    """Publish all dashboard tables, overwriting the previous versions.

    The tables are ``country_means``, ``wide_series``, ``pm25_extremes``, ``pm25_vs_gdp``,
    ``country_list`` and ``pollutant_labels``. Only the means and the GDP table scan the facts.
    """

    def publish_means() -> None:
        published_df = output.publish("country_means", dashboard.country_means(tables))
        means = dashboard.filter_chartable(published_df)
        extremes = dashboard.pm25_extremes(dashboard.pm25_snapshot(means))
        run_concurrently(
            output.spark,
            lambda: _publish_wide_table(means, "wide_series", output),
            lambda: output.publish("pm25_extremes", extremes),
            lambda: output.publish("country_list", explorer.country_list(means)),
        )

    run_concurrently(
        output.spark,
        publish_means,
        lambda: output.publish("pm25_vs_gdp", dashboard.pm25_vs_gdp(tables)),
        lambda: output.publish(
            "pollutant_labels", explorer.pollutant_labels(tables.pollutants)
        ),
    )


def read_published_series(output: TableFolder, pollutants: Sequence[str]) -> DataFrame:
    """Return the published series in wide format, pivoted on exactly the given pollutants."""
    return dashboard.wide_series(
        dashboard.filter_chartable(output.read("country_means")), pollutants
    )


def publish_explorer_table(
    means: DataFrame, countries: Sequence[str], output: TableFolder
) -> DataFrame:
    """Publish the wide ``explorer_table`` for the selected countries and return it unpivoted."""
    selected_means = checkpoint(explorer.filter_selected_countries(means, countries))
    return explorer.unpivot_wide_series(
        *_publish_wide_table(selected_means, "explorer_table", output)
    )


def _publish_wide_table(
    means: DataFrame, table_name: str, output: TableFolder
) -> tuple[DataFrame, list[str]]:
    pollutants = dashboard.pollutant_names(means)
    wide_df = dashboard.wide_series(means, pollutants).orderBy("country", "datetime")
    return output.publish(table_name, wide_df), pollutants
