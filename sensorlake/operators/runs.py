"""Gaps-and-islands operators: finding runs of equal values and merging intervals into sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, row_number
from pyspark.sql.window import WindowSpec


def find_equal_value_runs(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    value_col: str,
    min_length: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_col`` within a key.

    ``first`` and ``last`` are the run's ``order_col`` bounds and ``length`` is its row count. The
    input needs a ``slice`` column that splits each key's rows into contiguous ranges. Runs are
    detected per slice; only the first and last run of each slice are then compared with adjacent
    slices, using ``num_partitions`` partitions if given.
    """
    slice_window = Window.partitionBy(*key, "slice").orderBy(order_col)
    marker_cols = {
        "_place": row_number().over(slice_window).cast("bigint"),
        "_outer": lag(order_col).over(slice_window).isNull()
        | lead(order_col).over(slice_window).isNull(),
        "_starts": _differs_from_previous(value_col, slice_window),
        "_ends": ~col(value_col).eqNullSafe(lead(value_col).over(slice_window)),
    }
    # Only a run's endpoints are needed. Interior single-row runs are dropped if min_length > 1.
    endpoint_filter = (
        "_outer OR _starts != _ends" if min_length > 1 else "_outer OR _starts OR _ends"
    )
    partial_runs = (
        df.withColumns(marker_cols)
        .filter(endpoint_filter)
        .withColumn("_run", count_if("_starts").over(slice_window))
        .groupBy(*key, "slice", "_run", value_col)
        .agg(
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            expr("max(_place) - min(_place) + 1 AS length"),
            F.max("_outer").alias("_outer"),
        )
        .filter(f"_outer OR length >= {min_length:d}")
        # An interior run is already complete, so it gets its own group in the cross-slice merge.
        .withColumn("_inner", expr("IF(_outer, NULL, first)"))
    )
    if num_partitions:
        partial_runs = partial_runs.repartition(num_partitions, *key, "_inner")
    merge_window = Window.partitionBy(*key, "_inner").orderBy("first")
    is_run_start = _differs_from_previous(
        value_col, merge_window
    ) | ~_differs_from_previous("slice", merge_window)
    return (
        partial_runs.withColumn("_starts", is_run_start)
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(*key, "_inner", "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop("_inner", "_run")
    )


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], max_gap: Column
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``max_gap`` apart.

    Sessions have ``started_at``, ``ended_at`` and ``n_readings`` columns; ``n_readings`` is summed.
    """
    start_window = Window.partitionBy(*key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("_after_pause", col("started_at") > prev_max_end + max_gap)
        .withColumn("_spell", count_if("_after_pause").over(start_window))
        .groupBy(*key, "_spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("_spell")
    )


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    return ~col(column).eqNullSafe(lag(column).over(window))
