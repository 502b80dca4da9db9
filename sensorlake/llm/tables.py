"""Input normalisation and join helpers shared by all corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
)

from sensorlake.operators.joins import salted_join
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.session import checkpoint_and_count

# Spark's broadcast threshold is low because it relies on size estimates. These lookups are counted
# first, and broadcasting one avoids shuffling full document texts.
BROADCAST_CONFIG_KEY = "spark.sensorlake.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and read it back with a suitable partition count."""
    return checkpoint_and_count(df)[0]


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the size is within the session's broadcast threshold for counted lookups."""
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sized: bool = False,
) -> DataFrame:
    """Inner, left, semi or anti join ``df`` to a lookup table of numeric and text columns.

    The lookup is computed once and measured. It is broadcast if it fits; otherwise both sides are
    shuffled and hot keys are salted. If ``sized``, its ``count`` column gives the number of rows
    per key in ``df``, which avoids counting them again.
    """
    lookup, row_count = checkpoint_and_count(lookup)
    size_in_bytes = 8 * len(lookup.columns) * row_count
    if text_columns := [
        name for name, dtype in lookup.dtypes if dtype in ("string", "binary")
    ]:
        size_in_bytes += sum(
            filter(
                None,
                lookup.agg(*(F.sum(octet_length(c)) for c in text_columns)).first(),
            )
        )
    if can_broadcast(df.sparkSession, size_in_bytes):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how, sizes=lookup if sized else None)


def join_by_id(
    df: DataFrame, results: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join numeric results, one row per id, to a DataFrame of any schema. Assumes no id skew."""
    results, row_count = checkpoint_and_count(results)
    if can_broadcast(df.sparkSession, 8 * len(results.columns) * row_count):
        results = broadcast(results)
    result_columns = (
        []
        if how in ("semi", "anti")
        else [c for c in results.columns if c != id_column]
    )
    df = df.drop(*result_columns).alias("rows")
    join_condition = col(f"rows.{id_column}") == col(f"results.{id_column}")
    return df.join(results.alias("results"), join_condition, how).select(
        "rows.*", *result_columns
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest ``content_column`` per id.

    Only the ids are shuffled, unless there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids = df.groupBy(id_column).count().filter("count > 1").select(id_column)
    if not duplicate_ids.count():
        return df
    duplicate_rows = join_by_id(df, duplicate_ids, id_column, "semi").select(
        struct("*").alias("row")
    )
    order_by = [col("row")[content_column].desc_nulls_last(), to_json("row")]
    deduplicated = top_n_per_group(
        duplicate_rows, [f"row.{id_column}"], order_by, 1
    ).select("row.*")
    return join_by_id(df, duplicate_ids, id_column, "anti").union(deduplicated)


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and apply ``deduplicate_by_id``; a null text becomes empty."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")
