"""Cartesian trees over hashed tokens, and interval operations on their nodes.

Every token span that contains a node's ``centre`` and lies within the node's subtree has that
token as its min-hash. A single node, or compact window, therefore represents all those spans (Peng,
Wang and Deng, SIGMOD 2023). All intervals are half-open: [start, end).
"""

import numpy as np

from sensorlake.llm.words import RaggedArray, sizes_to_bounds, concat_ranges

Intervals = tuple[np.ndarray, np.ndarray]


def build_cartesian_tree_nodes(hashes: RaggedArray, min_width: int) -> np.ndarray:
    """Return ``left``, ``centre`` and ``right`` rows for nodes of at least ``min_width`` tokens.

    The trees for all texts are built together, level by level. Tied minima form a chain of right
    children, which is processed in one step to limit the iteration count on repetitive text.
    """
    levels = [np.empty((3, 0), np.int64)]
    candidates = _find_candidate_minima(hashes.values, min_width)
    left = hashes.bounds[:-1]
    right = hashes.bounds[1:]
    while (is_wide_enough := right - left >= min_width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        start_idx, end_idx = np.searchsorted(candidates, [left, right])
        sizes = end_idx - start_idx
        positions = candidates[concat_ranges(start_idx, sizes)]
        offsets = sizes_to_bounds(sizes)[:-1]
        values = hashes.values[positions]
        min_indices = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets), sizes)
        )
        centre = positions[min_indices]
        parent = np.searchsorted(offsets, min_indices, "right") - 1

        is_chain_head = np.diff(parent, prepend=-1) > 0
        node_left = np.where(is_chain_head, left[parent], np.roll(centre, 1) + 1)
        levels.append(np.stack([node_left, centre, right[parent]]))
        left = np.concatenate([node_left, centre[np.roll(is_chain_head, -1)] + 1])
        right = np.concatenate([centre, right])
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, nodes[2] - nodes[0] >= min_width]


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> Intervals:
    """Return the sorted maximal intervals covered by at least ``min_depth`` input intervals."""
    starts = np.sort(starts)[min_depth - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def find_overlapping_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of overlapping intervals.

    Windows from the same hash function never overlap, so the pair count is less than the number
    of windows times the number of hash functions.
    """
    order = np.argsort(starts)
    next_indices = np.arange(1, len(starts) + 1)
    counts = np.searchsorted(starts[order], ends[order]) - next_indices
    return np.repeat(order, counts), order[concat_ranges(next_indices, counts)]


def _find_candidate_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return candidate positions for the minimum of any window of ``width`` consecutive values.

    Each window fully covers a block of half that width: the position's own or an adjacent one.
    """
    block_size = (width + 1) // 2
    block_minima = np.pad(
        np.minimum.reduceat(values, np.arange(0, len(values), block_size)), 1
    )
    thresholds = np.maximum.reduce(
        [block_minima[:-2], block_minima[1:-1], block_minima[2:]]
    )
    return np.flatnonzero(values <= np.repeat(thresholds, block_size)[: len(values)])
