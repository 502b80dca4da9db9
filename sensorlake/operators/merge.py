"""Deduplicate rows by key and upsert batches into a target table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from sensorlake.operators.joins import broadcast_if_small


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    This uses an aggregation rather than a window, so each task reduces a key to one row before the
    shuffle, regardless of how many duplicates it has.
    """
    return _deduplicate_by_key(max_by, df, key, order_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _deduplicate_by_key(min_by, df, key, order_by)


def matching(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Return target rows whose key is in the batch, avoiding a shuffle if the batch is small."""
    return target_df.join(
        broadcast_if_small(batch_df.select(*key), batch_size), list(key), "semi"
    )


def get_unmatched_rows(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Return target rows whose key is not in the batch."""
    unmatched_df = target_df.join(
        broadcast_if_small(batch_df.select(*key), batch_size), list(key), "anti"
    )
    return unmatched_df.select(*target_df.columns)


def get_new_rows(
    batch_df: DataFrame, target_df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Return batch rows whose key is not in the target, given at most ``batch_size`` batch rows."""
    return batch_df.join(
        matching(target_df, batch_df, key, batch_size), list(key), "anti"
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target_df`` with ``batch_df`` upserted. The batch must be unique by ``key``.

    New keys are inserted with the batch's values and nulls in the remaining columns. For existing
    keys, the ``update`` columns (all batch columns by default) are overwritten, even with nulls.
    """
    update_columns = batch_df.columns if update is None else update

    def build_merge_expr(column: str) -> str:
        if column in key:
            return column
        if column not in batch_df.columns:
            return f"stored.{column}"
        use_batch_value = (
            "batch._present" if column in update_columns else "stored._present IS NULL"
        )
        return f"IF({use_batch_value}, batch.{column}, stored.{column}) AS {column}"

    left = target_df.selectExpr("*", "true AS _present").alias("stored")
    right = batch_df.selectExpr("*", "true AS _present").alias("batch")
    return left.join(right, list(key), "full").selectExpr(
        *map(build_merge_expr, target_df.columns)
    )


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    groups = df.groupBy(*key)
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation.
        deduplicated_df = groups.agg(
            *(agg_func(column, order_by[0]).alias(column) for column in value_columns)
        )
    else:
        selected_row = agg_func(struct(*value_columns), struct(*order_by))
        deduplicated_df = groups.agg(selected_row.alias("_row")).select(*key, "_row.*")
    return deduplicated_df.select(*df.columns)
