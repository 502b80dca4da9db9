"""Coordinate expressions. Exact decimal comparison ensures stations on a boundary are included."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

MICRODEGREES_PER_DEGREE = 1_000_000
DEGREES_TYPE = "decimal(9,6)"

_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def extract_numeric_string(text: Column | str) -> Column:
    """Return a numeric string with surrounding whitespace trimmed, or null if it is not numeric."""
    return nullif(regexp_extract(text, _NUMBER_PATTERN, 1), lit(""))


def parse_degrees(numeric_str: Column, limit: int) -> Column:
    """Parse a numeric string as degrees with 6 decimals; null if its magnitude exceeds ``limit``."""
    # Handle extreme exponents as doubles; a decimal cast would expand all their digits.
    magnitude = F.abs(numeric_str.try_cast("double"))
    return (
        when(magnitude < 1e-7, lit(0).cast(DEGREES_TYPE))
        .when(magnitude > limit, None)
        .when(
            F.abs(numeric_str.try_cast("decimal(38,35)")) <= limit,
            numeric_str.try_cast(DEGREES_TYPE),
        )
    )


def format_degrees(degrees: Column) -> Column:
    """Format a numeric coordinate for storage, as a string with at most 6 decimals."""
    padded = degrees.try_cast("decimal(38,6)").cast("string")
    return coalesce(regexp_replace(padded, r"\.?0{0,6}\z", ""), degrees.cast("string"))


def to_microdegrees(col_name: str) -> Column:
    """Convert a coordinate column to integer microdegrees, or null on overflow."""
    return expr(
        f"bigint(try_cast({col_name} AS decimal(10,6)) * {MICRODEGREES_PER_DEGREE})"
    )


def bounding_box(
    latitude: Column, longitude: Column, half_width: Decimal
) -> dict[str, Column]:
    """Return a point's bounding box edges to 4 decimals; all null if either coordinate is null."""
    edges = {
        "min_lon": longitude - half_width,
        "min_lat": latitude - half_width,
        "max_lon": longitude + half_width,
        "max_lat": latitude + half_width,
    }
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return {
        name: when(has_coordinates, edge.cast("decimal(8,4)"))
        for name, edge in edges.items()
    }
