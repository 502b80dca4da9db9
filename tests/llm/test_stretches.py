"""Test span verification and candidate pruning against a brute-force search of all span pairs."""

import random
from itertools import combinations, product

import numpy as np
import pytest

from sensorlake.llm.stretches import (
    find_previous_occurrences,
    find_candidate_sources,
    find_similar_spans,
)
from sensorlake.llm.words import RaggedArray, sizes_to_bounds


def brute_force_repeats(query, source, min_length, threshold):
    matches = [
        (i, j)
        for i, j in product(range(len(query)), range(len(source)))
        if query[i] == source[j]
    ]
    duplicate_positions = set()
    for (start, source_start), (end, source_end) in combinations(matches, 2):
        query_span = query[start : end + 1]
        source_span = source[source_start : source_end + 1]
        shorter, longer = sorted([len(query_span), len(source_span)])
        if len(query_span) >= min_length and shorter / longer >= threshold:
            if (
                len(set(query_span) & set(source_span))
                / len({*query_span, *source_span})
                >= threshold
            ):
                duplicate_positions.update(range(start, end + 1))
    return duplicate_positions


def edited_pairs():
    rng = random.Random(0)
    for vocab_size in [2, 4, 12, 1000] * 50:
        original = rng.choices(range(vocab_size), k=24)
        edited = list(original)
        for pos in rng.sample(range(20), rng.randint(0, 6)):
            edited[pos : pos + rng.randint(0, 2)] = rng.choices(
                range(30), k=rng.randint(0, 2)
            )
        yield original, edited
        yield edited, original


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1])
def test_similar_spans_of_all_lengths_match_brute_force(threshold):
    for query, source in edited_pairs():
        spans = find_similar_spans(np.array(query), np.array(source), 10, threshold)
        actual = {pos for span in spans for pos in range(*span)}
        assert actual == brute_force_repeats(query, source, 10, threshold)


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1])
def test_candidate_pruning_has_no_false_negatives(threshold):
    for pair in edited_pairs():
        query, source = map(np.array, pair)
        source_copies = RaggedArray(
            np.tile(source, 2), sizes_to_bounds([len(source)] * 2)
        )
        is_first_occurrence = np.tile(find_previous_occurrences(source) < 0, 2)
        for start, end in find_similar_spans(query, source, 10, threshold):
            for pos in start, end - 1:
                target_mask = np.arange(len(query)) == pos
                assert list(
                    find_candidate_sources(
                        query,
                        target_mask,
                        source_copies,
                        is_first_occurrence,
                        10,
                        threshold,
                    )
                ) == [0, 1]


def test_repeated_token_is_covered_by_few_long_spans():
    query = np.zeros(2000, int)
    source = np.array([*[0] * 200, *[1, 2, 3] * 300])
    spans = list(find_similar_spans(query, source, 46, 0.8))
    assert {pos for span in spans for pos in range(*span)} == set(range(2000))
    assert len(spans) < 20
