"""Fit an additive two-way fixed effects model by alternating group means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit

from sensorlake.operators.joins import broadcast_if_small
from sensorlake.operators.skew import split_skewed_rows
from sensorlake.session import ROWS_PER_TASK, cached, checkpoint


def fit_levels(
    df: DataFrame,
    cell_key: Sequence[str],
    source_column: str,
    num_iterations: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Estimate each cell's ``level``, modelling ``value`` as the cell level plus a source offset.

    Starting from zero offsets, alternate between fitting the levels given the offsets and the
    offsets given the levels. The result also includes each cell's ``n_rows`` and raw ``mean``.

    Rows are shuffled by source once. Later iterations only broadcast the levels, provided they fit
    the broadcast threshold. Skewed sources with too many rows for one task are not repartitioned.
    """
    cell_key, df = list(cell_key), checkpoint(df)
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    regular_df, skewed_df = split_skewed_rows(df, [source_column], rows_per_task)
    skewed_df = None if skewed_df is None else checkpoint(skewed_df)
    offset = expr("avg(value - level)")

    def compute_levels(offset_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*) AS n_rows",
            "avg(value) AS mean",
            "avg(value - offset) AS level",
        )
        return checkpoint(offset_df.groupBy(cell_key).agg(*map(expr, agg_exprs)))

    with cached(
        regular_df.repartition(num_partitions, source_column).sortWithinPartitions(
            source_column
        )
    ) as partitioned_df:
        combined_df = (
            partitioned_df
            if skewed_df is None
            else partitioned_df.unionByName(skewed_df)
        )
        levels = compute_levels(combined_df.withColumn("offset", lit(0.0)))
        level_count = levels.count()
        for _ in range(num_iterations - 1):
            current_levels = broadcast_if_small(
                levels.select(*cell_key, "level"), level_count
            )
            refitted_df = partitioned_df.join(current_levels, cell_key).withColumn(
                "offset", offset.over(Window.partitionBy(source_column))
            )
            if skewed_df is not None:
                skewed_with_levels = skewed_df.join(current_levels, cell_key)
                offsets = skewed_with_levels.groupBy(source_column).agg(
                    offset.alias("offset")
                )
                refitted_df = refitted_df.unionByName(
                    skewed_with_levels.join(broadcast(offsets), source_column)
                )
            levels = compute_levels(refitted_df)
    return levels
