"""The data model: a daily fact table, four dimension tables, and their constraints.

A *station* is a row of ``locations`` and a *fact* is a row of ``aqi``: the daily mean, minimum,
maximum and standard deviation of one pollutant at one station, timestamped at the end of the local
day. All timestamps are wall-clock times without a time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

PM10_ID = 1
PM25_ID = 2
PM25_NAME = "pm25"

MAX_ID = 4_294_967_295
MAX_COUNTRY_ID = 65_535

FACT_KEY = ["datetime", "location_id", "pollutant_id"]
MEASURES = ["value", "min_val", "max_val", "sd"]
FACT_COLUMNS = [*FACT_KEY, *MEASURES]
SERIES_KEY = ["location_id", "pollutant_id"]
STATION_DAY = ["location_id", "datetime"]

# Last-write-wins ordering for duplicate keys: by response, then by position within the response.
WRITE_ORDER = ["seq", "position"]

FACT_FIELDS = (
    "datetime timestamp_ntz, location_id bigint, pollutant_id bigint, "
    "value double, min_val double, max_val double, sd double"
)
FACT_BATCH_SCHEMA = f"seq bigint, {FACT_FIELDS}"
READINGS_SCHEMA = (
    "seq bigint, sensor_id bigint, location_id bigint, pollutant_id bigint, "
    "ts timestamp_ntz, value double, received_at timestamp_ntz"
)
INDICATORS_SCHEMA = (
    "seq bigint, country_id bigint, gdp_per_capita string, region string"
)
CAPITALS_SCHEMA = (
    "country_name string, capital string, latitude decimal(9,6), longitude decimal(9,6)"
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and the constraints enforced when loading rows into it."""

    name: str
    schema: str
    required: tuple[str, ...]
    max_ids: Mapping[str, int] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


COUNTRIES = TableSpec(
    name="countries",
    schema="id bigint, country_name string, gdp_per_capita double, region string",
    required=("id",),
    max_ids={"id": MAX_COUNTRY_ID},
    max_lengths={"country_name": 50, "region": 30},
)
POLLUTANTS = TableSpec(
    name="pollutants",
    schema="id bigint, name string, units string, display_name string",
    required=("id",),
    max_ids={"id": MAX_ID},
    max_lengths={"name": 30, "units": 10, "display_name": 20},
)
LOCATIONS = TableSpec(
    name="locations",
    schema="id bigint, latitude string, longitude string, country_id bigint, locality string",
    required=("id", "latitude", "longitude", "country_id"),
    max_ids={"id": MAX_ID, "country_id": MAX_COUNTRY_ID},
    max_lengths={"locality": 50},
    parents={"country_id": "countries"},
)
SENSORS = TableSpec(
    name="sensors",
    schema="id bigint, pollutant_id bigint, location_id bigint",
    required=("id", "pollutant_id", "location_id"),
    max_ids={"id": MAX_ID, "pollutant_id": MAX_ID, "location_id": MAX_ID},
    parents={"pollutant_id": "pollutants", "location_id": "locations"},
)
FACTS = TableSpec(
    name="aqi",
    schema=f"id bigint, {FACT_FIELDS}",
    required=(*FACT_KEY, "value", "min_val", "max_val"),
    max_ids={"pollutant_id": MAX_ID, "location_id": MAX_ID},
    parents={"pollutant_id": "pollutants", "location_id": "locations"},
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = {
    spec.name: spec for spec in (COUNTRIES, POLLUTANTS, LOCATIONS, SENSORS, FACTS)
}


@dataclass(frozen=True)
class Tables:
    """DataFrames for the five stored tables, independent of their source."""

    countries: DataFrame
    pollutants: DataFrame
    locations: DataFrame
    sensors: DataFrame
    aqi: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, with parent tables first."""
        return {name: getattr(self, name) for name in STORED_TABLES}
