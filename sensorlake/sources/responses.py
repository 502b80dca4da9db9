"""Read and parse raw API responses from the landing zone.

A fetcher writes one JSON line per request. Each line holds the request parameters, a ``seq`` that
gives the write order, and the response text in ``body``, which is null if the request failed::

    {"seq": 7, "location_id": 417, "fetched_at": "2025-04-07T12:00:00", "body": "{...}"}
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

OK = "ok"
EMPTY = "empty"
FAILED = "failed"
CORRUPT = "corrupt"

# One or more input folders, such as those that have landed since the last load.
Folders = str | Sequence[str]

# Randomized so that it can't collide with a field name in a response body.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

_CORRUPT_RECORD_COLUMN = "_damaged"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class Feed:
    """An API response type, with the schemas of its envelope and of each result in its body."""

    name: str
    envelope: str
    result: str

    @property
    def table(self) -> str:
        """The table name under which the feed's responses are archived and quarantined."""
        return f"{self.name}_payloads"

    @property
    def file_schema(self) -> str:
        """The read schema for landed files, including the corrupt record column."""
        return f"{self.envelope}, {_CORRUPT_RECORD_COLUMN} string"


COUNTRY_FEED = Feed(
    name="country",
    envelope="seq bigint, fetched_at timestamp_ntz, body string",
    result="id bigint, name string, code string",
)
LOCATION_FEED = Feed(
    name="location",
    envelope="seq bigint, location_id bigint, fetched_at timestamp_ntz, body string",
    result="""
        id bigint,
        locality string,
        coordinates struct<latitude double, longitude double>,
        country struct<id bigint, name string>,
        sensors array<struct<
            id bigint,
            parameter struct<
                id bigint, name string, units string, display_name string, displayName string
            >
        >>
    """,
)
MEASUREMENT_FEED = Feed(
    name="measurement",
    envelope=(
        "seq bigint, sensor_id bigint, location_id bigint, fetched_at timestamp_ntz, body string"
    ),
    result="""
        value double,
        parameter struct<id bigint>,
        period struct<datetime_to struct<local string>, datetimeTo struct<local string>>,
        summary struct<min double, max double, sd double>
    """,
)
FEEDS = (COUNTRY_FEED, LOCATION_FEED, MEASUREMENT_FEED)


def read_responses(spark: SparkSession, folders: Folders, feed: Feed) -> DataFrame:
    """Recursively read and parse all response files in the given folders."""
    reader = spark.read.schema(feed.file_schema).options(
        recursiveFileLookup=True, **JSON_OPTIONS
    )
    return parse_lines(
        reader.json(folders if isinstance(folders, str) else list(folders)), feed
    )


def parse_lines(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse rows read with the feed's file schema. Malformed lines count as corrupt responses."""
    body = coalesce(concat(lit("damaged line: "), _CORRUPT_RECORD_COLUMN), "body")
    return parse_responses(
        raw_df.withColumn("body", body).drop(_CORRUPT_RECORD_COLUMN), feed
    )


def parse_responses(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each response body into ``status`` and ``results`` columns.

    The status is "failed" for a null body, "corrupt" unless the body is one complete JSON object,
    "empty" if that object has no results, and "ok" otherwise. ``results`` is null unless the body
    contains the array. Only corrupt responses keep their ``body``.
    """
    # from_json stops after the first value, so it would accept trailing content. Wrap the body in
    # an array with a sentinel, which is the second element only if the body is one complete value.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<results array<struct<{feed.result}>>, {_SENTINEL} boolean>>, "
        f"{_CORRUPT_RECORD_COLUMN} string"
    )
    payload = f"get({_SENTINEL}, 0)"
    is_valid = f"get({_SENTINEL}, 1).{_SENTINEL} AND {_CORRUPT_RECORD_COLUMN} IS NULL AND {payload} IS NOT NULL"
    status = f"""
        CASE WHEN body IS NULL THEN '{FAILED}'
             WHEN ({is_valid}) IS NOT TRUE THEN '{CORRUPT}'
             WHEN size({payload}.results) > 0 THEN '{OK}'
             ELSE '{EMPTY}' END
    """
    # The generator blocks predicate pushdown, so each body is parsed exactly once.
    parsed_df = df.select("*", inline(array(from_json(wrapped, schema, JSON_OPTIONS))))
    return parsed_df.selectExpr(
        *(column for column in df.columns if column != "body"),
        f"{status} AS status",
        f"IF({is_valid}, {payload}.results, NULL) AS results",
        f"IF({is_valid}, NULL, body) AS body",
    )


def is_unreadable() -> Column:
    """Return a predicate that matches parsed responses with a failed or corrupt status."""
    return col("status").isin(FAILED, CORRUPT)


def unreadable_responses(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the failed and corrupt responses in the quarantine schema."""
    return parsed_df.filter(is_unreadable()).select(
        lit(feed.table).alias("table"),
        col("status").alias("reasons"),
        "seq",
        to_json(struct(*parsed_df.drop("status", "results").columns)).alias("record"),
    )
