"""Vectorised extraction of language-agnostic, document-level surface features."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from sensorlake.llm.words import (
    RaggedArray,
    ngram_hashes,
    split_words,
    text_bytes,
    word_hashes,
)

# The fraction of the text in each byte class is a feature. Every punctuation mark has its own
# class, and class 0 holds the control characters.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    *(mark.encode() for mark in punctuation),
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)

# Lower bounds of the word length bins, in bytes.
_WORD_LENGTHS = (1, 2, 3, 4, 6, 9, 13, 20, 40)

_REPEATED_NGRAMS = (1, 2, 3, 5, 10)

# Exponential decay scales of the short-text features, in words.
_SHORT_TEXT_THRESHOLDS = (4, 16, 64, 256)

NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + len(_WORD_LENGTHS)
    + len(_REPEATED_NGRAMS)
    + len(_SHORT_TEXT_THRESHOLDS)
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text of byte class, word length, repetition and short-text features.

    All values are in [0, 1]. Class fractions are square-root transformed so that rare and common
    classes have similar variance.
    """
    data = text_bytes(texts)
    words = word_hashes(texts)
    starts, ends = split_words(data)
    length_bins = RaggedArray(
        np.searchsorted(_WORD_LENGTHS, ends - starts, "right") - 1, words.bounds
    )
    byte_classes = RaggedArray(_CLASS_OF_BYTE[data.values], data.bounds)
    return np.column_stack(
        [
            np.sqrt(_class_fractions(byte_classes, len(_BYTE_CLASSES) + 1)),
            np.sqrt(_class_fractions(length_bins, len(_WORD_LENGTHS))),
            *(
                _duplicate_ngram_fraction(ngram_hashes(words, n))
                for n in _REPEATED_NGRAMS
            ),
            *(np.exp(-words.sizes() / scale) for scale in _SHORT_TEXT_THRESHOLDS),
        ]
    )


def _class_fractions(classes: RaggedArray, num_classes: int) -> np.ndarray:
    sizes = classes.sizes()
    counts = np.bincount(
        classes.owners() * num_classes + classes.values,
        minlength=len(sizes) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]


def _duplicate_ngram_fraction(ngrams: RaggedArray) -> np.ndarray:
    """Return each text's duplicate n-gram fraction. A key's low bits hold the text index."""
    sizes = ngrams.sizes()
    index_bits = len(sizes).bit_length()
    keys = np.sort(
        ngrams.values >> index_bits << index_bits | ngrams.owners().astype(np.uint64)
    )
    duplicate_text_idx = keys[1:][keys[1:] == keys[:-1]] & np.uint64(
        (1 << index_bits) - 1
    )
    return np.bincount(
        duplicate_text_idx.astype(np.int64), minlength=len(sizes)
    ) / np.maximum(sizes, 1)
