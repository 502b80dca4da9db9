"""Weighted rendezvous hashing (Thaler and Ravishankar 1998), using only DataFrame operations.

Each shard is scored by hashing the record's key with the shard id, and the highest score wins.
Scores are independent, so adding, removing or reweighting a shard moves records only to or from it.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from sensorlake.operators.joins import hashable_columns

# Each shard is split into slices for slot numbering. This is the approximate slice count across
# all shards, which bounds the size of the offsets table.
NUM_SLICES = 1 << 16

ShardSpec = int | Mapping[int, float]


def rendezvous_shard(key: Column | str, shards: ShardSpec) -> Column:
    """Return a key's shard, given a count of equal shards or a mapping from shard id to weight.

    Keys are hashed as strings, so 7 maps to the same shard regardless of its type. Null is treated
    as a regular key.
    """
    weights = _resolve_shard_weights(shards)
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform_hash = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2**52
        return struct((weight / -log(uniform_hash)).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    ).shard


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based pseudorandom position within the shard.

    All rows and columns are kept, but existing ``shard`` and ``slot`` columns are replaced. Rows
    with the same key, including null, share a shard. The ``tie_break`` columns (by default all
    non-map columns) determine their order and spread a hot key's rows across tasks; rows that also
    tie on those get adjacent slots. If keys are nearly unique, pass an empty sequence to skip
    hashing these columns. Empty input returns no rows.
    """
    tie_break_cols = hashable_columns(df) if tie_break is None else tie_break
    sort_key = xxhash64(lit("slot"), col(key).cast("string"), *tie_break_cols)
    sharded_df = df.select(
        struct(df["*"]).alias("row"),
        rendezvous_shard(key, shards).alias("shard"),
        pmod(
            sort_key, lit(NUM_SLICES // len(_resolve_shard_weights(shards)) + 1)
        ).alias("slice"),
        sort_key.alias("order"),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    slice_sizes = sharded_df.groupBy("shard", "slice").count()
    offsets = slice_sizes.select(
        "shard", "slice", (running_total - col("count")).alias("offset")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order")
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return (
        sharded_df.withColumn("within", row_number)
        .join(broadcast(offsets), ["shard", "slice"])
        .select(
            *passthrough_cols,
            "shard",
            (col("offset") + col("within") - 1).alias("slot"),
        )
    )


def find_moved_records(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``old_shard`` and ``new_shard``."""
    shard_cols = {
        "old_shard": rendezvous_shard(key, old_shards),
        "new_shard": rendezvous_shard(key, new_shards),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new table, partitioned by shard and sorted by slot."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _resolve_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    return {shard: float(weight) for shard, weight in weights.items()}
