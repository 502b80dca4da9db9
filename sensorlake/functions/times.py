"""Local (wall-clock) timestamp expressions, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    expr,
    lit,
    regexp_extract,
    to_date,
)

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"[T ](?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET_AND_END = r"(?:Z|[+-]\d\d:\d\d)?\z"
_SECONDS = rf":[0-5]\d(?=(?:\.\d+)?{_OFFSET_AND_END})"
# Matches the date, plus the time if the rest of the string is well-formed.
_LOCAL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE}(?:{_HOUR_AND_MINUTE}(?:{_SECONDS}|(?={_OFFSET_AND_END})))?"
)


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as local time, ignoring fractional seconds and the UTC offset.

    A malformed time falls back to midnight of the leading date. Returns null without such a date.
    """
    return regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_interval(days: int) -> Column:
    """Return an interval literal for the given number of days."""
    return expr(f"INTERVAL {days:d} DAYS")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration.total_seconds():f} SECONDS")


def subtract_month(timestamp: Column) -> Column:
    """Subtract one calendar month, clamping to the last day of the resulting month."""
    return timestamp - expr("INTERVAL 1 MONTH")


def next_midnight(timestamp: Column | str) -> Column:
    """Return midnight at the start of the following day."""
    return date_add(to_date(timestamp), 1).cast("timestamp_ntz")


def elapsed_seconds(col_name: str) -> Column:
    """Convert a timestamp column to whole seconds since 0001-01-01 00:00:00."""
    return expr(f"bigint({col_name} - TIMESTAMP_NTZ '0001-01-01 00:00:00')")


def format_long_date(timestamp: Column | str) -> Column:
    """Format the date in English, e.g. "Monday, March 03, 2025"."""
    return date_format(to_date(timestamp), "EEEE, MMMM dd, yyyy")
