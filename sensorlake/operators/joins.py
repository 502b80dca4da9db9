"""Join a large, possibly skewed table to a smaller table of unknown size."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sensorlake.session import ROWS_PER_TASK, checkpoint_and_count

# Estimated broadcast size per value. Strings in the stored tables have at most 50 characters.
NUMBER_BYTES = 8
TEXT_BYTES = 64


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` rows fit the session's broadcast threshold."""
    return broadcast(df) if fits_broadcast(df, row_count) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (inner, left, semi or anti).

    Spark shuffles the large side unless it can tell that the other is small, and it splits a hot
    key only if the join has no adjacent aggregation on that key. The lookup is therefore
    materialised and counted first. It is broadcast if it fits; otherwise the hot keys are salted.
    """
    lookup_df, count = checkpoint_and_count(lookup_df)
    if not fits_broadcast(lookup_df, count):
        return salted_join(df, lookup_df, key, how)
    return df.join(broadcast(lookup_df), list(key), how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key across as many tasks as its row count requires.

    Only lookup rows with hot keys are replicated, once per salt value. To reuse existing row
    counts, pass the keys and their ``count`` as ``sizes``.
    """
    sizes = df.groupBy(*key).count() if sizes is None else sizes
    num_salts = ceil(col("count") / rows_per_task).alias("_tasks")
    hot_keys, hot_key_count = checkpoint_and_count(
        sizes.filter(col("count") > rows_per_task).select(*key, num_salts)
    )
    if not hot_key_count:
        return df.join(lookup_df, list(key), how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast_if_small(hot_keys, hot_key_count), list(key), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_tasks")

    num_salts = coalesce("_tasks", lit(1))
    salted_df = with_salt(df, pmod(xxhash64(*hashable_columns(df)), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can hash."""
    names = (name for name, dtype in df.dtypes if not re.search("map<|variant", dtype))
    return [f"`{name.replace('`', '``')}`" for name in names]


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows with this schema fit the session's broadcast threshold."""
    row_bytes = sum(
        TEXT_BYTES if dtype == "string" else NUMBER_BYTES for _, dtype in df.dtypes
    )
    return row_count * row_bytes <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    """Parse the session's broadcast threshold (e.g. "10MB") into bytes; negative if disabled."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, prefix = re.match(r"(-?\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(prefix)
