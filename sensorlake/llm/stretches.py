"""Verify which token spans of a window are near-duplicates of spans in other windows.

The bounds here are only used for pruning: they never reject a span that would pass verification.
All intervals are half-open (end exclusive).
"""

from collections.abc import Iterator

import numpy as np

from sensorlake.llm.compact_windows import Intervals, find_covered_intervals
from sensorlake.llm.words import RaggedArray, sizes_to_bounds, mix64, concat_ranges

# Tolerance so that floating-point error doesn't reject a similarity equal to the threshold.
EPSILON = 1e-6

# Bounding the span length for a start position costs one matrix cell per distinct token, so it is
# only worthwhile after enough attempts. Each attempt adds this many cells to the budget.
CELLS_PER_ATTEMPT = 1 << 14


def find_similar_spans(
    query: np.ndarray,
    source: np.ndarray,
    min_length: int,
    threshold: float,
    search_mask: np.ndarray | bool = True,
) -> Iterator[tuple[int, int]]:
    """Yield intervals covering all ``query`` spans that are near-duplicates of a ``source`` span.

    Spans must have at least ``min_length`` tokens. Adding a token to both sides never lowers their
    Jaccard similarity, so it is enough to check spans from the start of one matching run to the end
    of another. Among the starts in the region covered so far, the one with the furthest possible
    end is checked first. Tokens outside ``search_mask`` count as already covered.
    """
    if len(query) >= min_length and np.array_equal(query, source):
        yield 0, len(query)
        return
    vocab, token_ids = np.unique(np.concatenate([query, source]), return_inverse=True)
    query, source = token_ids[: len(query)], token_ids[len(query) :]
    query_prev = find_previous_occurrences(query)
    source_prev = find_previous_occurrences(source)
    ends, source_ends = _find_run_starts(query[::-1], source[::-1])
    ends = len(query) - ends
    source_ends = len(source) - source_ends
    starts, source_starts = _find_run_starts(query, source)

    in_query, in_source = (
        np.bincount(side, minlength=len(vocab)) > 0 for side in (query, source)
    )
    shared = in_source[query]
    source_only = ~in_query[source] & (source_prev < 0)
    scores = (1 - threshold) * sizes_to_bounds(shared) - threshold * sizes_to_bounds(
        ~shared & (query_prev < 0)
    )
    penalties = threshold * sizes_to_bounds(source_only)
    start_scores = scores[starts] - penalties[source_starts] - EPSILON
    end_scores = scores[ends] - penalties[source_ends]
    max_ends = np.append(ends, 0)[
        np.maximum.accumulate(end_scores).searchsorted(start_scores)
    ]
    max_lengths = (len(source) - source_starts + EPSILON) / max(threshold, EPSILON**2)
    max_ends = np.minimum(max_ends, starts + max_lengths).astype(np.int64)
    next_uncovered = np.append(
        np.where(search_mask, np.arange(len(query)), len(query)), len(query)
    )
    next_uncovered = np.minimum.accumulate(next_uncovered[::-1])[::-1]
    min_ends = np.maximum(starts + min_length, next_uncovered[starts] + 1)
    covered_end = next_uncovered[0]
    pending = np.flatnonzero(max_ends >= min_ends)
    attempts = 0
    bounds_tightened = False
    while len(pending := pending[max_ends[pending] > covered_end]):
        if not bounds_tightened and 8 < len(
            pending
        ) < attempts * CELLS_PER_ATTEMPT / len(vocab):
            for batch in np.array_split(pending, attempts // 8 + 1):
                sides = (query, starts[batch]), (source, source_starts[batch])
                distances = (
                    _next_occurrence_distances(*side, len(vocab)) for side in sides
                )
                limits = max_ends[batch] - starts[batch]
                max_ends[batch] = starts[batch] + _max_span_lengths(
                    *distances, limits, threshold
                )
            pending = pending[max_ends[pending] >= min_ends[pending]]
            bounds_tightened = True
            continue
        attempts += 1
        run = pending[np.argmax(max_ends[pending] * (starts[pending] <= covered_end))]
        start, source_start, max_ends[run] = starts[run], source_starts[run], 0
        is_candidate = (end_scores >= start_scores[run]) & (
            ends >= max(covered_end + 1, min_ends[run])
        )
        sizes = np.array(
            [ends[is_candidate] - start, source_ends[is_candidate] - source_start]
        )
        query_sizes, source_sizes = sizes[
            :, sizes.min(axis=0) + EPSILON >= threshold * sizes.max(axis=0)
        ]
        if not len(query_sizes):
            continue
        query_first_pos = np.flatnonzero(
            query_prev[start:][: query_sizes.max()] < start
        )
        source_first_pos = np.flatnonzero(
            source_prev[source_start:][: source_sizes.max()] < source_start
        )
        source_pos_by_token = np.full(len(vocab), -1)
        source_pos_by_token[source[source_start + source_first_pos]] = source_first_pos
        source_pos = source_pos_by_token[query[start + query_first_pos]]
        query_pos = query_first_pos[source_pos >= 0]
        source_pos = source_pos[source_pos >= 0]
        set_size_sums = query_first_pos.searchsorted(
            query_sizes
        ) + source_first_pos.searchsorted(source_sizes)
        min_overlap = set_size_sums * threshold / (1 + threshold) - EPSILON
        shared = query_pos.searchsorted(query_sizes)
        max_overlap = np.minimum(shared, np.sort(source_pos).searchsorted(source_sizes))
        for i in np.flatnonzero(max_overlap >= min_overlap):
            if (
                np.count_nonzero(source_pos[: shared[i]] < source_sizes[i])
                >= min_overlap[i]
            ):
                covered_end = next_uncovered[start + query_sizes[i]]
                yield start, start + query_sizes[i]
                break


def find_candidate_sources(
    query: np.ndarray,
    search_mask: np.ndarray,
    sources: RaggedArray,
    is_first: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[int]:
    """Yield the indices of ``sources`` that may match a span with a token still in ``search_mask``.

    ``is_first`` marks the first occurrence of each token within each source.
    """
    vocab, first_pos, query_token_ids = np.unique(
        query, return_index=True, return_inverse=True
    )
    source_token_ids = np.minimum(vocab.searchsorted(sources.values), len(vocab) - 1)
    in_query = vocab[source_token_ids] == sources.values
    source_misses = np.cumsum(is_first & ~in_query)[in_query]
    flat_indices = sources.owners()[in_query] * len(vocab) + source_token_ids[in_query]
    shape = (-1, len(vocab))
    min_misses, max_misses = np.full((2, len(sources.sizes()) * len(vocab)), -1)
    min_misses[flat_indices[is_first[in_query]]] = source_misses[is_first[in_query]]
    np.maximum.at(max_misses, flat_indices, source_misses)

    in_source = (max_misses >= 0).reshape(shape)[:, query_token_ids]
    query_misses = np.cumsum(
        ~in_source & (first_pos[query_token_ids] == np.arange(len(query))), axis=1
    )[in_source]
    rows, positions = np.nonzero(in_source)
    flat_indices = rows * len(vocab) + query_token_ids[positions]
    rows, starts, ends = find_candidate_spans(
        rows,
        positions,
        query_misses + max_misses[flat_indices],
        query_misses + min_misses[flat_indices],
        min_length,
        threshold,
    )
    while len(rows):
        prefix_sums = sizes_to_bounds(search_mask)
        overlaps_mask = prefix_sums[ends] > prefix_sums[starts]
        if not overlaps_mask.any():
            return
        source_index = rows[overlaps_mask.argmax()]
        yield source_index
        rows, starts, ends = (
            values[overlaps_mask & (rows > source_index)]
            for values in (rows, starts, ends)
        )


def find_candidate_spans(
    rows: np.ndarray,
    positions: np.ndarray,
    max_misses: np.ndarray,
    min_misses: np.ndarray,
    min_length: int,
    threshold: float,
    run_lengths: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and furthest end of spans whose hit ratio may meet ``threshold``.

    Hits are given as runs of ``run_lengths``, sorted by ``rows`` and ``positions``, with upper and
    lower bounds on the number of misses before each run.
    """
    scale = 1 << 16
    cumulative_hits = sizes_to_bounds(np.full(len(rows), run_lengths))
    penalty = int(threshold * scale)
    scores = (scale - penalty) * cumulative_hits[:-1]
    scores -= rows * scale * (cumulative_hits[-1] + max_misses.max(initial=0) + 1)
    start_scores = scores - penalty * max_misses
    end_scores = scores + (scale - penalty) * run_lengths - penalty * min_misses
    suffix_max = np.maximum.accumulate(end_scores[::-1])
    ends = (positions + run_lengths)[
        len(rows) - 1 - suffix_max.searchsorted(start_scores)
    ]
    long_enough = ends - positions >= min_length
    return rows[long_enough], positions[long_enough], ends[long_enough]


def find_candidate_intervals(
    starts: np.ndarray,
    ends: np.ndarray,
    distinct_before: np.ndarray,
    min_length: int,
    threshold: float,
) -> Intervals:
    """Return the maximal intervals where matching runs are dense enough to form a candidate span.

    ``distinct_before`` counts the first occurrences of tokens before each position. Runs that must
    not be merged are offset by multiples of its length.
    """
    starts, ends = find_covered_intervals(starts, ends, 1)
    (rows, positions), run_lengths = (
        np.divmod(starts, len(distinct_before)),
        ends - starts,
    )
    misses = (
        distinct_before[positions]
        - sizes_to_bounds(
            distinct_before[positions + run_lengths] - distinct_before[positions]
        )[:-1]
    )
    return find_covered_intervals(
        *find_candidate_spans(
            rows, starts, misses, misses, min_length, threshold, run_lengths
        )[1:],
        1,
    )


def find_coverable_intervals(
    token_ids: np.ndarray,
    source_token_masks: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[Intervals]:
    """Yield the candidate near-duplicate intervals for each source.

    Each row of ``source_token_masks`` marks the token ids present in one source. Unlike the bounds
    above, this counts each token only once per span, which is needed to prune repetitive text.
    """
    positions = np.arange(len(token_ids))
    vocab_size = source_token_masks.shape[1]
    distances = _next_occurrence_distances(token_ids, positions, vocab_size)
    order = np.argsort(distances)
    counts = np.arange(1, vocab_size + 1)
    limits = np.full((len(token_ids), vocab_size + 1), len(token_ids))
    limits[:, :-1] = np.minimum(
        np.take_along_axis(distances, order, 1).T + positions, len(token_ids)
    ).T
    order[limits[:, :-1] == len(token_ids)] = vocab_size
    hash_weights = mix64(counts.astype(np.uint64)).view(np.int64)
    _, first_pos, order_ids = np.unique(
        order @ hash_weights, return_index=True, return_inverse=True
    )
    unique_orders = order[first_pos]
    min_overlap = threshold * counts - 2 * EPSILON
    for in_source in np.pad(source_token_masks, [(0, 0), (0, 1)]):
        max_distinct = (
            counts * (in_source[unique_orders].cumsum(axis=1) >= min_overlap)
        ).max(axis=1)
        starts = positions[in_source[token_ids]]
        ends = (
            starts[
                starts.searchsorted(limits[starts, max_distinct[order_ids[starts]]]) - 1
            ]
            + 1
        )
        long_enough = ends - starts >= min_length
        yield (
            find_covered_intervals(starts[long_enough], ends[long_enough], 1)
            if long_enough.any()
            else (starts[long_enough], ends[long_enough])
        )


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    prev_indices = np.full(len(values), -1)
    is_repeat = values[order[1:]] == values[order[:-1]]
    prev_indices[order[1:][is_repeat]] = order[:-1][is_repeat]
    return prev_indices


def _next_occurrence_distances(
    token_ids: np.ndarray, starts: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the distance from each start to the next occurrence of each token id.

    Tokens that don't occur again get a very large distance.
    """
    token_offsets = np.arange(vocab_size + 1) << 32
    sorted_keys = np.append(
        np.sort(token_offsets[token_ids] + np.arange(len(token_ids))), token_offsets[-1]
    )
    starts, inverse = np.unique(starts, return_inverse=True)
    search_keys = token_offsets[:-1, None] + starts
    return (sorted_keys[sorted_keys.searchsorted(search_keys)] - search_keys).T[inverse]


def _max_span_lengths(
    query_distances: np.ndarray,
    source_distances: np.ndarray,
    limits: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return an upper bound on the span length for each start, tight even for repetitive text.

    The distances come from ``_next_occurrence_distances``. A span must be long enough to contain a
    given number of shared tokens, yet short enough not to contain more unshared tokens than that
    overlap allows.
    """
    threshold = max(threshold, EPSILON**2)
    vocab_size = query_distances.shape[1]
    min_lengths = np.sort(
        np.maximum(query_distances + 1, threshold * (source_distances + 1) - EPSILON)
    )
    max_lengths = np.sort(
        np.minimum(query_distances, (source_distances + EPSILON) / threshold)
    )
    max_lengths = np.minimum(
        np.column_stack([max_lengths, limits]), limits[:, None]
    ).astype(np.int64)
    max_union_sizes = np.minimum(
        (np.arange(vocab_size) + 1 + 2 * EPSILON) / threshold, vocab_size
    )
    max_lengths = max_lengths[:, max_union_sizes.astype(np.int64)]
    return np.max(max_lengths * (min_lengths <= max_lengths), axis=1)


def _find_run_starts(
    query: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and source positions where matching runs start, sorted by query position.

    A run starts where the token ids are equal and the preceding ones are not.
    """
    base = len(query) + len(source) + 2
    query_keys = query * base
    source_keys = source * base
    query_keys[1:] += query[:-1] + 2
    source_keys[1:] += source[:-1] + 2
    source_keys[0] += 1
    order = np.argsort(source_keys)
    key_bounds = np.stack(
        [query * base, query_keys, query_keys + 1, (query + 1) * base], axis=1
    )
    lo, hi = source_keys[order].searchsorted(key_bounds).reshape(-1, 2).T
    return (
        np.repeat(np.arange(len(lo)) // 2, hi - lo),
        order[concat_ranges(lo, hi - lo)],
    )
