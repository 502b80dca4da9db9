"""Trailing time-window aggregates in linear time, without sorting a whole series in one task.

Time is divided into blocks of the window length, so a row's window is a prefix of its own block
plus a suffix of the previous one. Each row is emitted twice: the original, and a "carried" copy
shifted forward by the window length into the next block. The prefix and suffix are then running
aggregates in opposite directions. A sliding frame would be fully re-aggregated for every row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    when,
)
from pyspark.sql.window import WindowSpec

from sensorlake.functions.times import SECONDS_PER_DAY, day_interval, elapsed_seconds
from sensorlake.operators.skew import split_skewed_rows, with_time_slices
from sensorlake.session import ROWS_PER_TASK

_SUM_COLUMNS = ("_count", "_total")


def trailing_mean(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    window_days: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``trailing_count`` and ``trailing_mean`` per key over ``(time - window_days, time]``.

    Timestamps and values must be non-null. Blocks with more than ``rows_per_task`` rows are
    aggregated in slices, and each slice is then offset by the contributions of the other slices.
    """
    block_key = [*key, "_block"]
    replicated_df = _replicate_to_next_block(df, time_col, window_days).selectExpr(
        "*", "bigint(1) AS _count", f"{value_col} AS _total"
    )
    non_skewed_df, skewed_df = split_skewed_rows(
        replicated_df, block_key, rows_per_task
    )
    window_sums = _with_running_sums(non_skewed_df, block_key)
    if skewed_df is not None:
        sliced_df = with_time_slices(skewed_df, key, "_clock", rows_per_task)
        skewed_sums = (
            _with_running_sums(sliced_df, [*block_key, "slice"])
            .join(_compute_slice_offsets(sliced_df, block_key), [*block_key, "slice"])
            .withColumns(
                {
                    column: col(column) + col(f"_other{column}")
                    for column in _SUM_COLUMNS
                }
            )
        )
        window_sums = window_sums.unionByName(skewed_sums.select(window_sums.columns))
    return window_sums.selectExpr(
        *df.columns, "_count AS trailing_count", "_total / _count AS trailing_mean"
    )


def trailing_extremes(
    df: DataFrame, time_col: str, item_col: str, window_days: int, n: int
) -> DataFrame:
    """Return the bottom and top ``n`` items in ``[time - window_days, time]`` per distinct time.

    The results are the arrays ``lowest`` and ``highest``, both sorted ascending. A row with a null
    item contributes no candidate, but its timestamp still appears in the output.
    """
    block_window = Window.partitionBy("_block")
    preceding_frame = (Window.unboundedPreceding, -1)
    window_parts = {
        "own": (
            block_window.orderBy("_clock", "_asks").rowsBetween(*preceding_frame),
            "NOT _carried",
        ),
        "carried": (
            block_window.orderBy(desc("_clock"), "_asks").rowsBetween(*preceding_frame),
            "_carried",
        ),
    }
    items = df.dropna(subset=item_col).selectExpr(time_col, item_col, "false AS _asks")
    query_times = df.selectExpr(time_col, "true AS _asks").distinct()
    ranked_df = _replicate_to_next_block(
        items.unionByName(query_times, allowMissingColumns=True), time_col, window_days
    ).filter("NOT (_asks AND _carried)")
    for part, (window, predicate) in window_parts.items():
        candidate = expr(f"IF({predicate}, {item_col}, NULL)")
        ranked_df = ranked_df.withColumns({"_low": candidate, "_high": candidate})
        # An item that misses this rank, or the item it evicts, is a candidate for the next rank.
        for rank in range(n):
            low_col = f"_low_{part}_{rank}"
            high_col = f"_high_{part}_{rank}"
            ranked_df = ranked_df.withColumns(
                {
                    low_col: F.min("_low").over(window),
                    high_col: F.max("_high").over(window),
                }
            ).withColumns(
                {
                    "_low": _evicted_item(greatest, "_low", low_col),
                    "_high": _evicted_item(least, "_high", high_col),
                }
            )

    def merge_extremes(side: str, ascending: bool) -> Column:
        candidates = array(
            *(f"_{side}_{part}_{rank}" for part in window_parts for rank in range(n))
        )
        return sort_array(
            F.slice(sort_array(array_compact(candidates), ascending), 1, n)
        )

    return ranked_df.filter("_asks").select(
        time_col,
        merge_extremes("low", True).alias("lowest"),
        merge_extremes("high", False).alias("highest"),
    )


def _with_running_sums(
    replicated_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return each original row with sums over original rows up to it and carried rows after it."""
    forward_window = Window.partitionBy(*partition_cols).orderBy("_clock")
    backward_window = Window.partitionBy(*partition_cols).orderBy(
        desc("_clock"), "_carried"
    )
    sums = {
        column: _sum_own_and_carried(column, forward_window, backward_window)
        for column in _SUM_COLUMNS
    }
    return replicated_df.withColumns(sums).filter("NOT _carried")


def _compute_slice_offsets(sliced_df: DataFrame, block_key: Sequence[str]) -> DataFrame:
    """For each slice, sum the original rows in earlier slices and carried rows in later ones."""
    preceding_window = Window.partitionBy(*block_key).rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier_slices = preceding_window.orderBy("slice")
    later_slices = preceding_window.orderBy(desc("slice"))
    return (
        sliced_df.groupBy(*block_key, "slice", "_carried")
        .agg(*(F.sum(column).alias(column) for column in _SUM_COLUMNS))
        .withColumns(
            {
                f"_other{column}": _sum_own_and_carried(
                    column, earlier_slices, later_slices
                )
                for column in _SUM_COLUMNS
            }
        )
        .filter("NOT _carried")
        .drop("_carried", *_SUM_COLUMNS)
    )


def _sum_own_and_carried(
    column: str, own_window: WindowSpec, carried_window: WindowSpec
) -> Column:
    own_sum = expr(f"sum(IF(_carried, 0, {column}))").over(own_window)
    carried_sum = expr(f"sum(IF(_carried, {column}, 0))").over(carried_window)
    return coalesce(own_sum, lit(0)) + coalesce(carried_sum, lit(0))


def _evicted_item(
    select_evicted: Callable[..., Column], candidate_col: str, current_col: str
) -> Column:
    both_non_null = isnotnull(candidate_col) & isnotnull(current_col)
    return when(both_non_null, select_evicted(candidate_col, current_col))


def _replicate_to_next_block(
    df: DataFrame, time_col: str, window_days: int
) -> DataFrame:
    effective_time = when(
        col("_carried"), col(time_col) + day_interval(window_days)
    ).otherwise(col(time_col))
    return (
        df.selectExpr("*", "explode(array(false, true)) AS _carried")
        .withColumn("_clock", effective_time)
        .withColumn(
            "_block", floor(elapsed_seconds("_clock") / (window_days * SECONDS_PER_DAY))
        )
    )
