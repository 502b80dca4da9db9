"""Parsing of numeric strings. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract

_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def parse_number(col_name: str) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double, else null.

    A plain cast would also accept "12f", "0x1p3" and "inf".
    """
    return regexp_extract(col(col_name).cast("string"), _NUMBER_PATTERN, 1).try_cast(
        "double"
    )


def is_missing_sql(col_name: str) -> str:
    """Return a SQL predicate for missing values: null, blank or NaN (case-insensitive)."""
    return rf"coalesce({col_name} RLIKE r'(?i)\A\s*(nan\s*)?\z', true)"
