"""Generate unique, deterministic surrogate ids without a global counter or sort."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number, shiftright, xxhash64

ROWS_PER_BUCKET = 50_000

_SMALLEST, _LARGEST = -(2**63), 2**63 - 1
_BLOCK_BITS = 48


def find_unused_id_range(df: DataFrame) -> range:
    """Return a large contiguous range of bigints not used in the ``id`` column.

    This is the range above the maximum id or, if that is too small, the widest gap between blocks
    of used ids. There are 65,536 blocks, which bounds the rows collected to the driver.
    """
    blocks = df.groupBy(shiftright("id", _BLOCK_BITS)).agg(F.min("id"), F.max("id"))
    used_ranges = sorted((min_id, max_id) for _, min_id, max_id in blocks.collect())
    upper_range = range(
        max(used_ranges[-1][1], 0) + 1 if used_ranges else 1, _LARGEST + 1
    )
    if upper_range.stop - upper_range.start >= 2**_BLOCK_BITS:
        return upper_range
    starts = [_SMALLEST, *(max_id + 1 for _, max_id in used_ranges)]
    stops = [*(min_id for min_id, _ in used_ranges), _LARGEST + 1]
    return max(map(range, starts, stops), key=lambda gap: gap.stop - gap.start)


def reserve_ids(unused_ids: range, row_count: int) -> tuple[range, range]:
    """Reserve ids for ``row_count`` rows and return the reserved and remaining ranges.

    The reservation includes 10% headroom, well above the variation in bucket sizes.
    """
    boundary = unused_ids.start + row_count + row_count // 10
    if boundary > unused_ids.stop:
        raise OverflowError(
            f"no stretch of unused ids is long enough for {row_count} rows"
        )
    return range(unused_ids.start, boundary), range(boundary, unused_ids.stop)


def with_ids(df: DataFrame, key: Sequence[str], ids: range) -> DataFrame:
    """Add a unique ``id`` from a range reserved by ``reserve_ids``. Rows must be unique by ``key``.

    Rows are hashed into buckets and numbered by key within each, with ids interleaved across
    buckets. The result depends only on the set of keys, so a retried task assigns the same ids.
    """
    num_buckets = max(1, ceil(len(ids) / ROWS_PER_BUCKET))
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return df.withColumn("_offset", row_index * num_buckets + bucket).selectExpr(
        f"IF(_offset < {len(ids)}, _offset + bigint('{min(ids.start, _LARGEST)}'),"
        " raise_error('more rows than ids were set aside for')) AS id",
        *df.columns,
    )
