"""Vectorised tokenisation and hashing of text within a task, directly on Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Spark regex that matches the same words as ``split_words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Flattened lists, one per text: text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def sums(self) -> np.ndarray:
        """Sum each list independently of the other lists."""
        non_empty = self.sizes() > 0
        totals = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(non_empty), totals.dtype)
        result[non_empty] = totals
        return result


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        chunk_ids = text_bytes(batch["text"]).bounds[:-1] // chunk_bytes
        bounds = [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text. The texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def lower_case(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(texts.values + is_upper * np.uint8(32), texts.bounds)


def split_words(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the start and end byte offsets of each word."""
    data = texts.values
    in_word = np.concatenate(
        [[False], (data != 32) & (data - np.uint8(9) > 4), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each word after lowercasing ASCII letters."""
    lowercased = lower_case(text_bytes(texts))
    starts, ends = split_words(lowercased)
    block_counts = (ends - starts + 7) >> 3
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    padding_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    block_hashes = mix64(
        mix64(sliding_uint64(lowercased.values)[block_offsets] << padding_bits)
        + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    return RaggedArray(
        RaggedArray(block_hashes, sizes_to_bounds(block_counts)).sums(),
        np.searchsorted(starts, lowercased.bounds),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ngram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Hash every word n-gram. A non-empty text with fewer than ``n`` words yields one n-gram."""
    sizes = words.sizes()
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(sizes))
    length = len(words.values) + (n - 1) * len(sizes)
    padded = np.zeros(length + n, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    hashes = np.zeros(length, np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + length]
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    return RaggedArray(
        mix64(hashes[concat_ranges(starts, counts)]), sizes_to_bounds(counts)
    )


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps span starts and ends to polynomial hashes in O(1) per span."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), base)) for base in (GOLDEN_RATIO_64, inverse)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )
