"""Serve the dashboard explorer from the published tables, without reading the store."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorlake.model import PM25_NAME
from sensorlake.plans import dashboard, explorer
from sensorlake.sources.store import TableFolder


@dataclass(frozen=True)
class ExplorerSession:
    """A user's explorer selection, with a query for each page component.

    The inclusive range from ``start`` to ``end`` scales the y-axes but does not filter rows; it
    defaults to the full time range. If ``pollutant`` is None, all pollutants available for the
    selected countries are charted.
    """

    published: TableFolder
    countries: Sequence[str]
    start: datetime = datetime.min
    end: datetime = datetime.max
    pollutant: str | None = None

    def country_menu(self) -> DataFrame:
        """Return all countries that have data, in menu order."""
        return self.published.read("country_list").orderBy("position")

    def pollutant_menu(self) -> DataFrame:
        """Return the pollutants available for the selected countries, with their axis labels."""
        available_pollutants = self._selected.select("pollutant").distinct()
        return available_pollutants.join(self._labels, "pollutant", "left").orderBy(
            "pollutant"
        )

    def table(self) -> DataFrame:
        """Return the raw table: one row per country and time, one column per available pollutant."""
        return dashboard.wide_series(self._selected, self._offered).orderBy(
            "country", "datetime"
        )

    def series(self) -> DataFrame:
        """Return the time series for one chart (PM2.5 by default), including gaps and severity."""
        series_df = explorer.pollutant_series(
            self._selected, self._labels, self.pollutant or PM25_NAME
        )
        return series_df.orderBy("country", "datetime")

    def bounds(self) -> DataFrame:
        """Return each chart's time range and padded y-axis maximum."""
        axis_bounds = explorer.bounds_per_pollutant(
            self._selected, self.start, self.end
        )
        return axis_bounds.filter(col("pollutant").isin(*self._charted)).orderBy(
            "pollutant"
        )

    def charts(self) -> DataFrame:
        """Return the data points of all charts in one table, with each chart's label and bounds."""
        return explorer.charts(
            self._selected, self._labels, self._charted, self.start, self.end
        )

    @cached_property
    def _selected(self) -> DataFrame:
        means = dashboard.filter_chartable(self.published.read("country_means"))
        return explorer.filter_selected_countries(means, self.countries)

    @cached_property
    def _labels(self) -> DataFrame:
        return self.published.read("pollutant_labels")

    @cached_property
    def _offered(self) -> list[str]:
        return dashboard.pollutant_names(self._selected)

    @property
    def _charted(self) -> list[str]:
        return self._offered if self.pollutant is None else [self.pollutant]
