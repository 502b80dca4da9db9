"""Builders for small test inputs. All names, locations and responses are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.model import STORED_TABLES, Tables
from sensorlake.sources.responses import Feed, parse_responses
from sensorlake.sources.snapshot import SCHEMAS, Snapshot
from sensorlake.sources.store import Store
from tests.support import parse_timestamp

FETCHED_AT = parse_timestamp("2025-04-07 12:00")

COUNTRY = (1, "Aland", 1000.0, "North")
PM10 = (1, "pm10", "µg/m³", "PM10")
PM25 = (2, "pm25", "µg/m³", "PM2.5")
STATION = (10, "1.0", "2.0", 1, "Old Town")


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the schema of the named snapshot table."""
    return make_df(spark, SCHEMAS[table_name], rows)


def tables(spark: SparkSession, **table_rows: Iterable[Sequence]) -> Tables:
    """Build the five stored tables, defaulting to one country, two pollutants and one station."""
    table_rows = {
        "countries": [COUNTRY],
        "pollutants": [PM10, PM25],
        "locations": [STATION],
        **table_rows,
    }
    return Tables(
        **{name: table(spark, name, table_rows.get(name, [])) for name in STORED_TABLES}
    )


def write_snapshot(folder: Path, **table_rows: Iterable[Sequence]) -> str:
    """Write a Parquet snapshot and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, table_rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_store(
    spark: SparkSession, folder: Path, **table_rows: Iterable[Sequence]
) -> Store:
    """Create a store from the rows, defaulting to one country, two pollutants and one station."""
    table_rows = {
        "countries": [COUNTRY],
        "pollutants": [PM10, PM25],
        "locations": [STATION],
        **table_rows,
    }
    snapshot = Snapshot(spark, write_snapshot(folder / "snapshot", **table_rows))
    return snapshot.start_store(str(folder / "store"))


def land(folder: Path, table_name: str, *batches: Iterable[Sequence]) -> str:
    """Write each batch as a file in the landing directory, with increasing modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        file_index = len(list(folder.iterdir()))
        batch_table, path = (
            arrow_table(SCHEMAS[table_name], rows),
            folder / f"delivery-{file_index}",
        )
        if "body" in batch_table.column_names:
            lines = (
                json.dumps(row, default=lambda ts: ts.isoformat())
                for row in batch_table.to_pylist()
            )
            path.write_text("".join(f"{line}\n" for line in lines))
        else:
            pq.write_table(batch_table, path)
        os.utime(path, (FETCHED_AT.timestamp() + file_index,) * 2)
    return str(folder)


def responses(spark: SparkSession, feed: Feed, rows: Iterable[Sequence]) -> DataFrame:
    """Parse the rows as archived responses from the given feed."""
    return parse_responses(table(spark, feed.table, rows), feed)


def fact(
    id_or_seq: int,
    ts: str | None,
    value: float | None,
    station=10,
    pollutant=2,
    sd=None,
) -> tuple:
    """Build a stored fact (with an id) or a batch row (with a seq). Min and max equal ``value``."""
    return (
        id_or_seq,
        ts and parse_timestamp(ts),
        station,
        pollutant,
        value,
        value,
        value,
        sd,
    )


def reading(
    seq: int, ts: str | None, value, sensor=100, station=10, pollutant=2, received=None
) -> tuple:
    """Build a raw reading row. The arrival time defaults to the event time."""
    received_at = parse_timestamp(received or ts or "2025-04-01")
    return (
        seq,
        sensor,
        station,
        pollutant,
        ts and parse_timestamp(ts),
        value,
        received_at,
    )


def sensor(sensor_id: int | None, pollutant: Sequence = PM25) -> dict:
    """Build a sensor entry for a station document."""
    return {
        "id": sensor_id,
        "parameter": dict(zip(("id", "name", "units", "display_name"), pollutant)),
    }


def station_response(
    seq: int, station: int, sensors: Sequence[dict] = (), **overrides
) -> tuple:
    """Build a station metadata response row, applying ``overrides`` to a valid document."""
    document = {
        "id": station,
        "locality": "Old Town",
        "coordinates": {"latitude": 1.0, "longitude": 2.0},
        "country": {"id": 1, "name": "Aland"},
        "sensors": list(sensors),
        **overrides,
    }
    return (seq, station, FETCHED_AT, json.dumps({"results": [document]}))


def summary(
    local_time: str | None, value: float | None, pollutant: int | None = 2, **overrides
) -> dict:
    """Build a daily summary entry for a measurement response."""
    return {
        "value": value,
        "parameter": {"id": pollutant},
        "period": {"datetime_to": {"local": local_time}},
        "summary": {"min": value, "max": value, "sd": None},
        **overrides,
    }


def measurement_response(
    seq: int, sensor_id: int, station: int, *results: dict
) -> tuple:
    """Build a response row containing a sensor's daily summaries."""
    return (seq, sensor_id, station, FETCHED_AT, json.dumps({"results": results}))
