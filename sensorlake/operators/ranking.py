"""Row numbering and ranking that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the per-group
    limit in each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(position_col, position).filter(col(position_col) <= limit)


def with_global_position(
    summary_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global ``position``. Sorts in one task, so expects only a few rows per country."""
    return summary_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``position``, a 1-based row number per group, ordered by ``slice_cols``, ``order_by``.

    Each slice is numbered independently and offset by the row count of the preceding slices, so
    the group-wide window sees only one row per slice. Group and slice columns must be non-null.
    """
    slice_key = [*group_cols, *slice_cols]
    running_window = Window.partitionBy(*group_cols).orderBy(*slice_cols)
    offsets = df.groupBy(*slice_key).count()
    offsets = offsets.select(
        *slice_key,
        (F.sum("count").over(running_window) - col("count")).alias("_offset")
    )
    position_in_slice = row_number().over(
        Window.partitionBy(*slice_key).orderBy(*order_by)
    )
    return (
        df.withColumn("position", position_in_slice)
        .join(offsets, slice_key)
        .selectExpr(*df.columns, "position + _offset AS position")
    )
