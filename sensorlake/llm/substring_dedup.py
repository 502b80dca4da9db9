"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

A token is a word n-gram. For each of several hash functions, a Cartesian tree groups a document's
passages, of any length, into compact windows that share a min-hash. Identical windows are matched
only to their first occurrence, so the match count is linear in the number of copies, not quadratic.

The remaining windows are grouped by anchor, the first document with their min-hash, so that two
documents are compared once however many min-hashes they share. A document's windows in a group are
merged and clipped to the regions where enough tokens also occur elsewhere. Each resulting excerpt
is paired with all earlier ones in its group, in tiles of bounded size, and verified against them
until none of its unmatched tokens could be part of a duplicate. Whole texts are compared first,
which resolves most near duplicates before their smaller windows are checked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from sensorlake.llm.compact_windows import (
    Intervals,
    build_cartesian_tree_nodes,
    find_covered_intervals,
)
from sensorlake.llm.shared_regions import find_shared_regions
from sensorlake.llm.stretches import (
    EPSILON,
    find_coverable_intervals,
    find_candidate_intervals,
    find_candidate_spans,
    find_candidate_sources,
    find_similar_spans,
)
from sensorlake.llm.tables import (
    get_document_texts,
    size_aware_join,
    materialise,
    can_broadcast,
)
from sensorlake.llm.words import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    chunks,
    mix64,
    ngram_hashes,
    concat_ranges,
    make_span_hasher,
    split_words,
    text_bytes,
    word_hashes,
)
from sensorlake.session import checkpoint, checkpoint_and_count

# An anchor's excerpts are hashed into blocks of about this many tokens; a tile is a pair of blocks.
BLOCK_TOKENS = 1 << 19
TOKENS_PER_BATCH = 1 << 16
TOKENS_PER_TASK = 1 << 19

# These only select between two exact candidate pruning strategies: common runs or distinct tokens.
MANY_RUNS = 1 << 12
CELLS_PER_BATCH = 1 << 20

_WORD_BITS = 33


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria for duplicate passages, and recall settings for near duplicates.

    A span of at least ``words`` words duplicates a source span if both begin and end with the same
    ``ngram``-word tokens, and both the Jaccard similarity of their tokens and the ratio of their
    lengths are at least ``threshold``. Spans are compared if any of their ``hashes`` min-hashes
    match, so a pair with similarity ``s`` is missed with probability ``(1 - s) ** hashes``.
    """

    words: int = 50
    ngram: int = 5
    threshold: float = 0.8
    hashes: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.ngram < self.words and self.hashes > 0):
            raise ValueError(
                "a passage needs more words than a token, and at least one hash"
            )

    @property
    def width(self) -> int:
        """Minimum passage length, in tokens."""
        return self.words - self.ngram + 1

    @property
    def source_width(self) -> int:
        """Minimum length of a source span that a passage can match, in tokens."""
        return min(max(math.ceil(self.threshold * self.width - EPSILON), 1), self.width)


def find_duplicate_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the maximal spans of each document that duplicate text in documents with smaller ids.

    Returns ``doc_id``, ``start_word``, ``end_word`` (zero-based, end exclusive) and ``source_id``,
    the smallest id among the span's sources. Words are split on whitespace, with A to Z
    lowercased. Duplicates within one document are ignored, and null, empty and short texts produce
    no rows. Rows with a null id are dropped, duplicate ids keep only their greatest text, and
    other columns are ignored.
    """
    texts = get_document_texts(docs)
    match_params = matching.ngram, matching.source_width, matching.threshold
    regions = materialise(
        _collect_structs_by_doc(
            find_shared_regions(texts, *match_params), "regions", "start", "end"
        )
    )
    texts = _join_doc_lists(texts, regions, reused=True)
    schema = (
        "min_hash long, content long, doc_id long, start long, size long, whole boolean"
    )
    windows = materialise(
        texts.mapInArrow(partial(_generate_compact_windows, matching=matching), schema)
    )
    distinct_windows = materialise(
        windows.groupBy("min_hash", "content", "size").agg(
            F.min("doc_id").alias("doc_id"),
            min_by("start", "doc_id").alias("start"),
            F.max("whole").alias("whole"),
            count("*").alias("count"),
        )
    )
    first_occurrences = distinct_windows.filter("count > 1").selectExpr(
        "content", "doc_id AS source", "count"
    )
    exact_duplicates = size_aware_join(
        windows, first_occurrences, ["content"], sized=True
    ).filter("source < doc_id")
    found = exact_duplicates.selectExpr(
        "doc_id", "start", "start + size AS end", "source"
    )
    for candidate_windows in (distinct_windows.filter("whole"), distinct_windows):
        found = materialise(
            _merge_overlapping_spans(found, ["doc_id"], F.min("source").alias("source"))
        )
        candidates = _find_candidate_excerpts(
            candidate_windows.drop("count"), regions, found, matching
        )
        found = found.unionByName(
            _verify_candidates(candidates, found, texts.drop("regions"), matching)
        )
    spans = found.withColumn("end", col("end") + matching.ngram - 1)
    passages = _merge_overlapping_spans(
        spans, ["doc_id"], F.min("source").alias("source_id")
    )
    return passages.withColumnsRenamed({"start": "start_word", "end": "end_word"})


def remove_duplicate_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages``, with their trailing whitespace.

    Returns per ``doc_id`` the remaining ``text`` (empty for null), ``removed_words``, the
    ``passages`` and their ``source_ids``. A text without duplicates is unchanged.
    """
    passages, passage_count = checkpoint_and_count(
        find_duplicate_passages(docs, matching)
    )
    sorted_passages = sort_array(
        collect_list(struct("start_word", "end_word", "source_id"))
    )
    passages_by_doc = passages.groupBy("doc_id").agg(sorted_passages.alias("passages"))
    if can_broadcast(docs.sparkSession, 8 * len(passages.columns) * passage_count):
        passages_by_doc = broadcast(passages_by_doc)
    annotated = get_document_texts(docs).join(passages_by_doc, "doc_id", "left")
    deduplicated = annotated.mapInArrow(_remove_spans, annotated.schema)
    return deduplicated.withColumn(
        "passages", coalesce("passages", array())
    ).selectExpr(
        "doc_id",
        "text",
        "aggregate(passages, 0L, (words, p) -> words + p.end_word - p.start_word) AS removed_words",
        "passages",
        "array_sort(array_distinct(passages.source_id)) AS source_ids",
    )


def _tokenize(texts: pa.Array, matching: MatchConfig) -> RaggedArray:
    return ngram_hashes(word_hashes(texts), matching.ngram)


def _build_cartesian_trees(
    tokens: RaggedArray, matching: MatchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bounds, min-hashes and text indices of the tree nodes for each hash function.

    Only the head of a chain of equal minima is included, since it contains the others.
    """
    for _ in range(matching.hashes):
        tokens = RaggedArray(mix64(tokens.values + GOLDEN_RATIO_64), tokens.bounds)
        left, centre, right = build_cartesian_tree_nodes(tokens, matching.width)
        doc_idx = np.searchsorted(tokens.bounds, centre, "right") - 1
        is_head = (left == tokens.bounds[doc_idx]) | (
            tokens.values[left - 1] != tokens.values[centre]
        )
        yield left[is_head], right[is_head], tokens.values[centre[is_head]].view(
            np.int64
        ), doc_idx[is_head]


def _generate_compact_windows(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield unclipped compact windows that overlap ``regions`` enough, with a ``content`` hash."""
    for chunk in chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        tokens = _tokenize(chunk["text"], matching)
        hash_span = make_span_hasher(tokens.values)
        shared_cumsum = sizes_to_bounds(
            _build_span_mask(chunk["regions"], tokens.bounds)
        )
        for nodes in _build_cartesian_trees(tokens, matching):
            has_min_overlap = (
                shared_cumsum[nodes[1]] - shared_cumsum[nodes[0]]
                >= matching.source_width
            )
            left, right, min_hash, doc_idx = (
                values[has_min_overlap] for values in nodes
            )
            yield pa.record_batch(
                {
                    "min_hash": min_hash,
                    "content": hash_span(left, right).view(np.int64) + min_hash,
                    "doc_id": doc_ids[doc_idx],
                    "start": left - tokens.bounds[doc_idx],
                    "size": right - left,
                    "whole": right - left == tokens.sizes()[doc_idx],
                }
            )


def _collect_structs_by_doc(df: DataFrame, name: str, *fields: str) -> DataFrame:
    return df.groupBy("doc_id").agg(collect_list(struct(*fields)).alias(name))


def _join_doc_lists(
    texts: DataFrame, doc_lists: DataFrame, reused: bool = False
) -> DataFrame:
    """Join texts to materialised per-document lists. If ``reused``, checkpoint a shuffle join."""
    value_count = sum(
        coalesce(array_size(field.name), lit(0)) * len(field.dataType.elementType)
        for field in doc_lists.drop("doc_id").schema
    )
    if can_broadcast(
        texts.sparkSession, 12 * (doc_lists.agg(F.sum(value_count + 4)).first()[0] or 0)
    ):
        return texts.join(broadcast(doc_lists), "doc_id")
    joined = texts.join(doc_lists.hint("shuffle_hash"), "doc_id")
    return checkpoint(joined) if reused else joined


def _find_candidate_excerpts(
    windows: DataFrame, regions: DataFrame, found: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the excerpts to compare, with the number of ``blocks`` for their ``anchor``.

    An excerpt already fully covered by ``found`` is needed only as a source for later ones.
    """
    hash_stats = windows.groupBy("min_hash").agg(
        F.min("doc_id").alias("anchor"),
        F.max("doc_id").alias("last"),
        count("*").alias("count"),
    )
    shared_hashes = hash_stats.filter("anchor < last").drop("last")
    spans = size_aware_join(
        windows.drop("content"), shared_hashes, ["min_hash"], sized=True
    ).selectExpr("doc_id", "anchor", "start", "start + size AS end")
    overlap = "struct(greatest(start, r.start) AS start, least(end, r.end) AS end)"
    has_min_width = f"r.end - r.start >= {matching.source_width}"
    overlaps = (
        f"inline(filter(transform(regions, r -> {overlap}), r -> {has_min_width}))"
    )
    is_unresolved = (
        "exists(spans, s -> s.start <= start AND end <= s.end) IS NOT TRUE AS open"
    )
    excerpts = materialise(
        _merge_overlapping_spans(spans.repartition("doc_id"), ["doc_id", "anchor"])
        .join(regions, "doc_id")
        .join(_collect_structs_by_doc(found, "spans", "start", "end"), "doc_id", "left")
        .selectExpr("doc_id", "anchor", "spans", overlaps)
        .selectExpr("doc_id", "anchor", "start", "end - start AS size", is_unresolved)
    )
    anchor_stats = excerpts.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max(when(col("open"), col("doc_id"))).alias("last"),
        ceil(F.sum("size") / BLOCK_TOKENS).alias("blocks"),
        count("*").alias("count"),
    )
    anchor_stats = anchor_stats.filter("first < last").drop("first")
    return size_aware_join(excerpts, anchor_stats, ["anchor"], sized=True).filter(
        "doc_id <= last"
    )


def _excerpt(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield excerpts with their hashed ``words`` and a ``settled`` mask of matched tokens."""
    for chunk in chunks(batches):
        words, bounds = word_hashes(chunk["text"])
        is_matched = _build_span_mask(chunk["spans"], bounds)
        excerpts, doc_idx = _flatten_lists(chunk["excerpts"])
        start, size = _columns_to_numpy(excerpts, "start", "size")
        offsets = bounds[doc_idx] + start
        yield pa.record_batch(
            {
                "anchor": excerpts["anchor"],
                "blocks": excerpts["blocks"],
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": start,
                "words": _to_binary_slices(
                    words.astype(np.uint32), offsets, size + matching.ngram - 1
                ),
                "settled": _to_binary_slices(is_matched, offsets, size),
            }
        )


def _build_span_mask(span_lists: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by each text's spans, given the texts' ``bounds``."""
    spans, doc_idx = _flatten_lists(span_lists)
    start, end = _columns_to_numpy(spans, "start", "end")
    mask = np.zeros(bounds[-1], bool)
    mask[concat_ranges(bounds[doc_idx] + start, end - start)] = True
    return mask


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Flatten lists of structs into a record batch, with each row's parent list index."""
    parent_idx = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return pa.RecordBatch.from_struct_array(lists.flatten()), parent_idx


def _to_binary_slices(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    slices = (values[start:end].tobytes() for start, end in zip(starts, starts + sizes))
    return pa.array(slices, pa.binary())


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _verify_candidates(
    candidates: DataFrame, found: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the token spans that duplicate a ``source``, beyond those already in ``found``.

    Each excerpt is replicated to one tile per block of its anchor. Within a tile, ``offers`` is the
    side on which it is indexed as a source, and ``seeks`` is the side it probes for its sources.
    """
    excerpts_by_doc = _collect_structs_by_doc(
        candidates, "excerpts", "anchor", "blocks", "start", "size"
    )
    doc_lists = materialise(
        excerpts_by_doc.join(
            _collect_structs_by_doc(found, "spans", "start", "end"), "doc_id", "left"
        )
    )
    token_count = (
        doc_lists.selectExpr("inline(excerpts)")
        .selectExpr("sum(size * blocks)")
        .first()[0]
        or 0
    )
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        token_count // TOKENS_PER_TASK,
    )
    schema = "anchor long, blocks long, doc_id long, start long, words binary, settled binary"
    excerpts = _join_doc_lists(texts, doc_lists).mapInArrow(
        partial(_excerpt, matching=matching), schema
    )
    tiled_excerpts = excerpts.selectExpr(
        "*",
        "pmod(xxhash64(doc_id, words), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other",
    ).selectExpr(
        "doc_id",
        "start",
        "words",
        "settled",
        "xxhash64(anchor, least(block, other), greatest(block, other)) AS tile",
        "block < other AS offers",
        "block > other AS seeks",
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batch in _rebatch_by_tile(batches):
            if spans := list(_TileIndex(tile_batch, matching).repeats()):
                yield pa.record_batch(
                    list(np.array(spans).T), ["doc_id", "start", "end", "source"]
                )

    sorted_excerpts = tiled_excerpts.repartition(
        num_partitions, "tile"
    ).sortWithinPartitions("tile", "offers", "doc_id")
    return sorted_excerpts.mapInArrow(
        verify_partition, "doc_id long, start long, end long, source long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``tile`` into small batches without splitting any tile."""
    pending = []
    for batch in filter(len, batches):
        chunk_ids = text_bytes(batch["settled"]).bounds[:-1] // TOKENS_PER_BATCH
        tiles, offset = batch["tile"].to_numpy(), 0
        last_rows = np.flatnonzero(np.diff(chunk_ids, append=-1))
        for boundary in filter(None, np.unique(tiles.searchsorted(tiles[last_rows]))):
            yield pa.concat_batches([*pending, batch.slice(offset, boundary - offset)])
            pending, offset = [], boundary
        pending.append(batch.slice(offset))
    if pending:
        yield pa.concat_batches(pending)


class _TileIndex:
    """An inverted index from tokens to excerpts, over a batch of complete tiles."""

    def __init__(self, excerpts: pa.RecordBatch, matching: MatchConfig):
        self.matching = matching
        self.rule = (matching.width, matching.threshold)
        self.ids, self.starts, tile = _columns_to_numpy(
            excerpts, "doc_id", "start", "tile"
        )
        data, bounds = text_bytes(excerpts["words"])
        self.words = data.view(np.uint32)
        words = RaggedArray(mix64(self.words.astype(np.uint64)), bounds // 4)
        self.tokens = ngram_hashes(words, matching.ngram)
        self.settled = text_bytes(excerpts["settled"]).values.view(bool)
        self.owner = self.tokens.owners()

        tile = 2 * tile.searchsorted(tile)
        build_side, probe_side = (
            tile + np.asarray(excerpts[side]) for side in ("offers", "seeks")
        )
        self.rivals = build_side.searchsorted([probe_side, probe_side + 1]).T
        keys = self.tokens.values.view(np.int64) + build_side[self.owner]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        self.holders = self.owner[order]
        self.is_new = np.ones(len(keys), bool)
        self.is_new[order[1:]] = (keys[1:] != keys[:-1]) | (np.diff(self.holders) != 0)
        probe_keys = keys + (probe_side - build_side)[self.holders]
        self.first, self.last = np.empty((2, len(keys)), np.int64)
        self.first[order] = keys.searchsorted(probe_keys)
        self.last[order] = keys.searchsorted(probe_keys, "right")
        self.keys, self.order, self.new_before = (
            keys,
            order,
            sizes_to_bounds(self.is_new),
        )

    def repeats(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc_id, start, end, source)`` for duplicate spans covering unmatched tokens."""
        values, bounds = self.tokens
        for left, right in zip(*self._possible()):
            unmatched = ~self.settled[left:right]
            row = self.owner[left]
            if not unmatched.any():
                continue
            query_tokens = values[left:right]
            offset = self.starts[row] + left - bounds[row]
            for query_start, query_end, source_start, source_end in self._candidates(
                slice(left, right), unmatched
            ):
                source_id = self.ids[self.owner[source_start]]
                pair = (
                    query_tokens[query_start:query_end],
                    values[source_start:source_end],
                )
                for span in find_similar_spans(
                    *pair, *self.rule, unmatched[query_start:query_end]
                ):
                    start = query_start + span[0]
                    end = query_start + span[1]
                    unmatched[start:end] = False
                    yield self.ids[row], offset + start, offset + end, source_id

    def _possible(self) -> Intervals:
        """Return the intervals that could match the union of all candidate sources' tokens."""
        earliest_ids = self.ids[self.holders.take(self.first, mode="clip")]
        seen_earlier = (self.first < self.last) & (earliest_ids < self.ids[self.owner])
        misses = np.cumsum(self.is_new & ~seen_earlier)[seen_earlier]
        hits = self.owner[seen_earlier], np.flatnonzero(seen_earlier)
        _, starts, ends = find_candidate_spans(*hits, misses, misses, *self.rule)
        # Don't merge intervals that are only adjacent: they may belong to different excerpts.
        starts, inclusive_ends = find_covered_intervals(starts, ends - 1, 1)
        return starts, inclusive_ends + 1

    def _candidates(self, own: slice, unmatched: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all candidate pairs that may cover an ``unmatched`` token, earliest source first.

        A pair is a query start and end within ``own``, and a source start and end within the tiles.
        """
        row, (values, bounds) = self.owner[own.start], self.tokens
        start_row, end_row = self.rivals[row]
        source_bounds = bounds[
            start_row : start_row
            + self.ids[start_row:end_row].searchsorted(self.ids[row])
            + 1
        ]
        runs = self._common_runs(own) if len(source_bounds) > 2 else []
        endpoint_count = sum(counts.sum() for _, counts in runs)
        # With many runs, trying the earliest source first often avoids scanning all the others.
        if not runs or endpoint_count > MANY_RUNS:
            yield np.array([0, len(unmatched), *source_bounds[:2]])
            source_bounds = source_bounds[1:]
        if not runs or not unmatched.any():
            return
        distinct_count = (
            len(np.unique(values[own]))
            if endpoint_count > MANY_RUNS
            else len(unmatched)
        )
        if (
            2 * distinct_count < len(unmatched)
            and distinct_count * len(unmatched) <= CELLS_PER_BATCH
        ):
            pairs = self._holding_enough(own, source_bounds[0], source_bounds[-1])
        elif endpoint_count <= len(values):
            pairs = self._narrowed(own, runs, source_bounds[0], source_bounds[-1])
        else:
            pairs = np.stack(
                np.broadcast_arrays(
                    0, len(unmatched), source_bounds[:-1], source_bounds[1:]
                ),
                axis=1,
            )

        batch_size, unmatched_count = 1, 0
        while len(pairs):
            unmatched_cumsum = sizes_to_bounds(unmatched)
            pairs = pairs[unmatched_cumsum[pairs[:, 1]] > unmatched_cumsum[pairs[:, 0]]]
            batch_size = (
                1
                if unmatched_cumsum[-1] != unmatched_count
                else min(8 * batch_size, BLOCK_TOKENS // len(unmatched) + 1)
            )
            batch = pairs[:batch_size]
            pairs = pairs[batch_size:]
            unmatched_count = unmatched_cumsum[-1]
            if len(batch) < 2:
                yield from batch
                continue
            sizes = batch[:, 3] - batch[:, 2]
            positions = concat_ranges(batch[:, 2], sizes)
            source_tokens = RaggedArray(values[positions], sizes_to_bounds(sizes))
            for pair_idx in find_candidate_sources(
                values[own],
                unmatched,
                source_tokens,
                self.is_new[positions],
                *self.rule,
            ):
                if unmatched[slice(*batch[pair_idx, :2])].any():
                    yield batch[pair_idx]

    @cached_property
    def _holdings(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token and excerpt: the first index entry, and the minimum span cardinality from it.

        Cardinality is the number of distinct tokens in a minimum-length source span. An occurrence
        of a token counts only towards the spans that start after its previous occurrence.
        """
        positions = np.arange(len(self.order))
        is_new = self.is_new[self.order]
        prev_positions = np.where(is_new, -1, np.roll(self.order, 1))
        earliest_starts = (
            np.maximum(prev_positions, self.order - self.matching.source_width) + 1
        )
        cardinality = (
            np.bincount(earliest_starts, minlength=len(positions)).cumsum() - positions
        )
        return positions[is_new], np.minimum.reduceat(
            cardinality[self.order], positions[is_new]
        )

    def _holding_enough(
        self, own: slice, source_start: int, source_end: int
    ) -> np.ndarray:
        """Return the candidate pairs in the source range that share enough distinct tokens."""
        (values, bounds), (entries, cardinality) = self.tokens, self._holdings
        tokens, first_idx, encoded_query = np.unique(
            values[own], return_index=True, return_inverse=True
        )
        starts, ends = entries.searchsorted(
            [self.first[own][first_idx], self.last[own][first_idx]]
        )
        hits = concat_ranges(starts, ends - starts)
        token_idx = np.repeat(np.arange(len(first_idx)), ends - starts)
        rows, row_idx = np.unique(self.holders[entries[hits]], return_inverse=True)
        meets_threshold = (
            np.bincount(row_idx)[row_idx] + 2 * EPSILON
            >= self.matching.threshold * cardinality[hits]
        )
        in_range = (source_start <= bounds[rows]) & (bounds[rows] < source_end)
        is_candidate = in_range & (np.bincount(row_idx, meets_threshold) > 0)
        if not is_candidate.any():
            return np.empty((0, 4), np.int64)

        has_token = np.zeros((len(rows), len(tokens)), bool)
        digests = np.zeros(len(rows), np.uint64)
        has_token[row_idx, token_idx] = True
        np.add.at(digests, row_idx, tokens[token_idx])
        _, representatives, group_idx = np.unique(
            digests[is_candidate], return_index=True, return_inverse=True
        )
        intervals = list(
            find_coverable_intervals(
                encoded_query, has_token[is_candidate][representatives], *self.rule
            )
        )
        counts = np.array([len(starts) for starts, _ in intervals])
        rows = rows[is_candidate].repeat(counts[group_idx])
        interval_idx = concat_ranges(
            sizes_to_bounds(counts)[group_idx], counts[group_idx]
        )
        return np.stack(
            [*np.hstack(intervals)[:, interval_idx], bounds[rows], bounds[rows + 1]],
            axis=1,
        )

    @cached_property
    def _neighbours(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The words before and after each token, each with the index sorted by token and word.

        Word ids start at 2. Boundaries use the sentinel 0 in the index and 1 in probes, so that
        two boundaries never compare equal.
        """
        (values, bounds), ngram = self.tokens, self.matching.ngram
        word_positions = np.arange(len(values)) + (ngram - 1) * self.owner
        indexes = []
        ranks = self.keys.searchsorted(self.keys) << _WORD_BITS
        for shift, boundaries in (-1, bounds[:-1]), (ngram, bounds[1:] - 1):
            words = (
                self.words.take(word_positions + shift, mode="clip").astype(np.int64)
                + 2
            )
            words[boundaries] = 0
            keys = ranks + words[self.order]
            order = np.argsort(keys)
            indexes.append((words, keys[order], self.order[order]))
        return indexes

    def _common_runs(self, own: slice) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find the starts and the ends of shared token runs, each as two index ranges per token."""
        entry_starts = self.first[own]
        entry_ends = self.last[own]
        runs = []
        for (words, keys, _), boundary in zip(self._neighbours, (0, -1)):
            probe_keys = (entry_starts << _WORD_BITS) + words[own]
            probe_keys[boundary] = (entry_starts[boundary] << _WORD_BITS) + 1
            equal_range = np.minimum(
                keys.searchsorted([probe_keys, probe_keys + 1]), entry_ends
            )
            starts, ends = (
                np.stack([entry_starts, *equal_range, entry_ends], axis=1)
                .reshape(-1, 2)
                .T
            )
            runs.append((starts, ends - starts))
        return runs

    def _narrowed(
        self,
        own: slice,
        runs: list[tuple[np.ndarray, np.ndarray]],
        source_start: int,
        source_end: int,
    ) -> np.ndarray:
        """Return the pairs in the source range whose shared runs are clustered on both sides."""
        query_endpoints, source_endpoints = [], []
        for (starts, counts), (*_, index), is_end in zip(
            runs, self._neighbours, (0, 1)
        ):
            positions = index[concat_ranges(starts, counts)]
            in_range = (source_start <= positions) & (positions < source_end)
            positions = positions[in_range]
            query_endpoints.append(
                np.repeat(np.arange(len(counts)) // 2, counts)[in_range] + is_end
            )
            source_endpoints.append(
                self.owner[positions] * len(self.new_before) + positions + is_end
            )
        width, threshold = self.rule
        source_intervals = find_candidate_intervals(
            *source_endpoints, self.new_before, self.matching.source_width, threshold
        )

        new_cumsum = self.new_before[own.start : own.stop + 1]
        endpoints = []
        source_bounds = np.stack(
            [source_intervals[0], source_intervals[1] + 1], axis=1
        ).ravel()
        for positions, source_positions in zip(query_endpoints, source_endpoints):
            interval_idx, is_inside = np.divmod(
                source_bounds.searchsorted(source_positions, "right"), 2
            )
            endpoints.append(
                (interval_idx * len(new_cumsum) + positions)[is_inside > 0]
            )
        query_intervals = find_candidate_intervals(
            *endpoints, new_cumsum, width, threshold
        )
        interval_idx, query_intervals = np.divmod(query_intervals, len(new_cumsum))
        return np.concatenate(
            [
                query_intervals,
                np.array(source_intervals)[:, interval_idx[0]] % len(self.new_before),
            ]
        ).T


def _merge_overlapping_spans(
    spans: DataFrame, key: list[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping spans per key. Each key must belong to a single document."""
    window_spec = Window.partitionBy(*key).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") >= prev_max_end)
        .withColumn("stretch", count_if("opens").over(window_spec))
        .groupBy(*key, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("stretch")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts = text_bytes(chunk["text"])
        word_starts = np.append(split_words(texts)[0], len(texts.values))
        first_word_idx = np.searchsorted(word_starts, texts.bounds)
        cleaned_texts = []
        for doc_idx, passages in enumerate(chunk["passages"].to_pylist()):
            start, end = texts.bounds[doc_idx : doc_idx + 2]
            word_bounds = (
                passage[field]
                for passage in passages or ()
                for field in ("start_word", "end_word")
            )
            doc_word_starts = word_starts[first_word_idx[doc_idx] :]
            byte_bounds = [
                start,
                *(min(doc_word_starts[word_idx], end) for word_idx in word_bounds),
                end,
            ]
            cleaned_texts.append(
                b"".join(
                    texts.values[a:b]
                    for a, b in zip(byte_bounds[::2], byte_bounds[1::2])
                )
            )
        yield chunk.set_column(1, "text", pa.array(cleaned_texts, chunk["text"].type))
