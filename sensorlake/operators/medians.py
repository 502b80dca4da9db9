"""Exact medians per group, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, median, percentile_approx

from sensorlake.operators.skew import split_skewed_rows
from sensorlake.session import ROWS_PER_TASK, checkpoint

# The sketch's relative rank error is at most 1 / accuracy; the bounds allow for ten times that.
_SKETCH_ACCURACY = 100_000
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 10 / _SKETCH_ACCURACY, 0.5 + 10 / _SKETCH_ACCURACY]


def with_median_deviation(
    rows: DataFrame, key: Sequence[str], value: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add the group's ``median``, ``mad`` and ``n_rows``, and each row's absolute ``deviation``.

    ``mad`` is the median absolute deviation from the median. Regular groups need one shuffle.
    Groups larger than ``rows_per_task`` are never shuffled into a single partition; they use a
    multi-pass algorithm that gives the same exact result.
    """

    def add_statistics(
        df: DataFrame, with_median: Callable[..., DataFrame]
    ) -> DataFrame:
        median_df = with_median(df, key, value, "median").drop("n_rows")
        median_df = median_df.withColumn("deviation", F.abs(col(value) - col("median")))
        return with_median(median_df, key, "deviation", "mad")

    regular_df, skewed_df = split_skewed_rows(rows, key, rows_per_task)
    result_df = add_statistics(regular_df, _median_by_window)
    if skewed_df is None:
        return result_df
    return result_df.unionByName(add_statistics(skewed_df, _median_by_quantile_bounds))


def _median_by_window(
    rows: DataFrame, key: Sequence[str], value: str, name: str
) -> DataFrame:
    window = Window.partitionBy(*key)
    return rows.withColumns(
        {name: median(value).over(window), "n_rows": count("*").over(window)}
    )


def _median_by_quantile_bounds(
    rows: DataFrame, key: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add exact medians for skewed groups, which are few enough to broadcast one row per group.

    A quantile sketch gives lower and upper bounds on the median. Clamping values to those bounds
    preserves the median and leaves few enough distinct values to rank by cumulative count.
    """
    key = list(key)
    bounds = rows.groupBy(*key).agg(
        percentile_approx(value, _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY).alias(
            "_bracket"
        ),
        count("*").alias("n_rows"),
    )
    clamped = expr(f"least(greatest({value}, _bracket[0]), _bracket[1]) AS _value")
    rank = F.sum("count").over(Window.partitionBy(*key).orderBy("_value"))
    lower_median = expr("min(IF(2 * _rank >= n_rows, _value, NULL))")
    upper_median = expr("min(IF(2 * _rank > n_rows, _value, NULL))")
    medians = (
        rows.join(broadcast(bounds), key)
        .groupBy(*key, "n_rows", clamped)
        .count()
        .withColumn("_rank", rank)
        .groupBy(*key, "n_rows")
        .agg((lower_median / 2 + upper_median / 2).alias(name))
    )
    return rows.join(broadcast(checkpoint(medians)), key)
