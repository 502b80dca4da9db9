"""Data skew handling: detecting and splitting groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, to_date

from sensorlake.functions.times import SECONDS_PER_DAY, elapsed_seconds
from sensorlake.operators.joins import broadcast_if_small
from sensorlake.session import ROWS_PER_TASK, checkpoint_and_count

ROWS_PER_PARTITION = 500_000


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count needed to bound the size of per-task hash tables and sorts.

    Spark never exceeds the session's shuffle partition count, and it coalesces partitions by
    compressed size, which greatly underestimates the memory footprint of narrow rows.
    """
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(parallelism, sum(df.count() for df in dfs) // ROWS_PER_PARTITION + 1)


def find_skewed_keys(
    df: DataFrame, key: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys with more than ``rows_per_task`` rows, or None if there are none.

    The result includes each key's ``count`` and is marked for broadcast if small enough.
    """
    skewed_keys, num_keys = checkpoint_and_count(
        df.groupBy(*key).count().filter(col("count") > rows_per_task)
    )
    return broadcast_if_small(skewed_keys, num_keys) if num_keys else None


def split_skewed_rows(
    df: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows. The latter is None if no key is skewed."""
    skewed_keys = find_skewed_keys(df, key, rows_per_task)
    if skewed_keys is None:
        return df, None
    return df.join(skewed_keys, list(key), "anti"), df.join(
        skewed_keys, list(key), "semi"
    )


def with_time_slices(
    df: DataFrame, key: Sequence[str], time_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a numeric ``slice`` column that splits each key's rows into contiguous time ranges.

    A slice covers one day. Days on which a key exceeds ``rows_per_task`` rows are subdivided into
    fixed-width slices.
    """
    dated_df = df.withColumn("_day", to_date(time_col))
    skewed_days = find_skewed_keys(dated_df, [*key, "_day"], rows_per_task)
    seconds = elapsed_seconds(time_col)
    if skewed_days is None:
        return df.withColumn("slice", seconds - seconds % SECONDS_PER_DAY)
    slice_width = coalesce(
        ceil(SECONDS_PER_DAY * rows_per_task / col("count")), lit(SECONDS_PER_DAY)
    )
    return dated_df.join(skewed_days, [*key, "_day"], "left").select(
        *df.columns, (seconds - seconds % SECONDS_PER_DAY % slice_width).alias("slice")
    )
