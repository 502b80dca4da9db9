"""Find text regions with enough duplicate tokens to contain a repeated passage.

Every token in the corpus is hash-partitioned into a bucket, and the duplicates found there are
repartitioned by document. One row per token would be larger than the texts themselves, so tokens
are shuffled in compressed packets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from sensorlake.llm.compact_windows import find_covered_intervals
from sensorlake.llm.stretches import find_candidate_spans
from sensorlake.llm.words import (
    sizes_to_bounds,
    chunks,
    mix64,
    ngram_hashes,
    concat_ranges,
    word_hashes,
)

# Bytes of input text per token bucket, and bytes of text that a task partitions at a time.
BUCKET_BYTES = 1 << 24
SHUFFLE_CHUNK_BYTES = 1 << 23

_PACKET_SCHEMA = "bucket long, count long, packet binary"
_TOKEN_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<u4"), ("key", "<u4")])
# Sentinel key for tokens that are already known to be duplicates.
_KNOWN = 0


def find_shared_regions(
    texts: DataFrame, ngram: int, min_length: int, threshold: float
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` (exclusive) of disjoint regions of word n-grams.

    The regions cover every span of at least ``min_length`` tokens that starts and ends with tokens
    duplicated in the corpus, and whose fraction of such tokens is at least ``threshold``. Hash
    collisions can only widen the regions.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BUCKET_BYTES + 1,
    )

    def find_duplicates(packets: pa.Table) -> pa.Table:
        tokens = _decode_packets(packets)
        (order, equals_next), is_duplicate = (
            _sort_and_flag_duplicates(tokens["key"]),
            tokens["key"] == _KNOWN,
        )
        is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = (
            True
        )
        hits = tokens.compress(is_duplicate)
        hits["key"] = _KNOWN
        return pa.table(
            _encode_packets(
                hits, _hash_to_bucket(mix64(hits["doc_id"].astype(np.uint64)), buckets)
            )
        )

    def extract_regions(packets: pa.Table) -> pa.Table:
        hits = _decode_packets(packets)
        return _build_regions(
            hits["doc_id"], hits["place"].astype(np.int64), min_length, threshold
        )

    tokens = texts.mapInArrow(
        partial(_partition_tokens, ngram=ngram, buckets=buckets), _PACKET_SCHEMA
    )
    hits = (
        tokens.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _PACKET_SCHEMA)
    )
    return hits.groupBy("bucket").applyInArrow(
        extract_regions, "doc_id long, start long, end long"
    )


def _partition_tokens(
    batches: Iterator[pa.RecordBatch], ngram: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, SHUFFLE_CHUNK_BYTES):
        assignments = (
            _assign_token_buckets(batch, ngram, buckets) for batch in chunks([chunk])
        )
        yield _encode_packets(*map(np.concatenate, zip(*assignments)))


def _assign_token_buckets(
    texts: pa.RecordBatch, ngram: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens and their buckets.

    To avoid skew, only a token's first two occurrences in the batch are bucketed by its hash. The
    rest are marked as known duplicates and bucketed by document.
    """
    hashes = ngram_hashes(word_hashes(texts["text"]), ngram)
    tokens = np.empty(len(hashes.values), _TOKEN_DTYPE)
    sizes = hashes.sizes()
    partition_keys = hashes.values
    tokens["doc_id"] = np.repeat(texts["doc_id"].to_numpy(), sizes)
    tokens["place"], tokens["key"] = (
        concat_ranges(np.zeros_like(sizes), sizes),
        hashes.values,
    )
    order, equals_next = _sort_and_flag_duplicates(hashes.values)
    duplicate_idx = order[2:][equals_next[1:] & equals_next[:-1]]
    tokens["key"][duplicate_idx], partition_keys[duplicate_idx] = _KNOWN, mix64(
        tokens["doc_id"][duplicate_idx].view(np.uint64)
    )
    return tokens, _hash_to_bucket(partition_keys, buckets)


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def _sort_and_flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes' sort order by their low 32 bits, and a mask of those equal to the next."""
    packed = np.empty((len(hashes), 2), "<u4")
    packed[:, 0], packed[:, 1] = np.arange(len(hashes), dtype=np.uint32), hashes
    packed.view("<u8").ravel().sort()
    hashes = hashes[packed[:, 0]]
    return packed[:, 0], hashes[1:] == hashes[:-1]


def _encode_packets(tokens: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Encode one packet per bucket. Delta encoding and byte shuffling improve compression."""
    order = np.argsort(bucket_ids, kind="stable")
    counts = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(counts)
    bounds = sizes_to_bounds(counts[non_empty])
    codec = pa.Codec("zstd")
    packets = []
    for start, end in zip(bounds, bounds[1:]):
        chunk = tokens.take(order[start:end])
        for column in chunk["doc_id"], chunk["place"]:
            column[1:] -= column[:-1]
        byte_planes = chunk.view(np.uint8).reshape(len(chunk), -1).T
        packets.append(codec.compress(byte_planes.copy(), asbytes=True))
    return pa.record_batch(
        {
            "bucket": non_empty,
            "count": counts[non_empty],
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _decode_packets(packets: pa.Table) -> np.ndarray:
    bounds = sizes_to_bounds(packets["count"].to_numpy())
    codec = pa.Codec("zstd")
    tokens = np.empty(bounds[-1], _TOKEN_DTYPE)
    for chunk, packet in zip(np.split(tokens, bounds[1:-1]), packets["packet"]):
        byte_planes = np.frombuffer(
            codec.decompress(packet.as_buffer(), chunk.nbytes), np.uint8
        )
        chunk.view(np.uint8).reshape(len(chunk), -1)[:] = byte_planes.reshape(
            -1, len(chunk)
        ).T
        for column in chunk["doc_id"], chunk["place"]:
            column[:] = column.cumsum(dtype=column.dtype)
    return tokens


def _build_regions(
    doc_ids: np.ndarray, positions: np.ndarray, min_length: int, threshold: float
) -> pa.Table:
    """Build regions from duplicate token positions. Other tokens are unique and count as misses."""
    unique_ids = np.unique(doc_ids)
    stride = positions.max() + 2
    hits = unique_ids.searchsorted(doc_ids) * stride + positions
    starts, ends = find_covered_intervals(hits, hits + 1, 1)
    sizes = ends - starts
    misses = starts % stride - sizes_to_bounds(sizes)[:-1]
    spans = find_candidate_spans(
        starts // stride, starts, misses, misses, min_length, threshold, sizes
    )
    starts, ends = find_covered_intervals(*spans[1:], 1)
    return pa.table(
        {
            "doc_id": unique_ids[starts // stride],
            "start": starts % stride,
            "end": ends % stride,
        }
    )
