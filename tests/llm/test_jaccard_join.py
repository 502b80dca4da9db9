"""Tests comparing the Jaccard join with a brute-force pairwise implementation."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlake.llm import jaccard_join as module
from sensorlake.llm.jaccard_join import (
    Banding,
    assured_similarity,
    choose_banding,
    jaccard_join,
)
from tests.llm.corpus import (
    collect_by_id,
    replace_words,
    make_df,
    make_text,
    with_clashing_columns,
    words,
)


def brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    classes = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            classes.update(
                dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
            )
    return {doc_id: (min(classes[doc_id]), link_counts[doc_id]) for doc_id in shingles}


def collect_classes(result_df):
    return {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_id(result_df).items()
    }


def make_near_duplicate_corpus():
    """Build a corpus for near-duplicate detection.

    It contains exact duplicates, a cluster with pairs above and below the similarity threshold,
    a transitive chain of matches and edge case texts.
    """
    base_text = make_text(140, 1)
    long_text = make_text(30_000, 2)
    chain_words = words(300, 3)
    texts = [make_text(60, seed) for seed in range(10, 30)]
    texts += [base_text] * 5 + [base_text.upper(), base_text.replace(" ", "\n ")]
    texts += [replace_words(base_text, i, i * 7 % 140) for i in range(0, 140, 3)]
    texts += [
        " ".join(chain_words[i : i + 100])
        for i in (80, 16, 48, 0, 64, 32, 8, 72, 24, 56, 40)
    ]
    texts += [
        long_text,
        replace_words(long_text, *range(0, 30_000, 200)),
        long_text[:60_000] + make_text(20_000, 4),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "One",
        "one two",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    return [(i * 37 % 101 - 50, text) for i, text in enumerate(texts)]


def test_classes_and_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    docs_df = with_clashing_columns(
        make_df(spark, [*rows, rows[22], (None, rows[22][1])])
    )
    assert collect_classes(jaccard_join(docs_df)) == brute_force(rows)


def test_links_are_counted_once_with_small_blocks_and_shuffle_joins(
    spark, no_broadcasts
):
    rows = make_near_duplicate_corpus()
    assert collect_classes(
        jaccard_join(make_df(spark, rows), block_ngrams=6000)
    ) == brute_force(rows)


def test_classes_match_brute_force_without_link_counting(spark):
    rows = make_near_duplicate_corpus()
    classes_df = jaccard_join(
        make_df(spark, rows), count_links=False, block_ngrams=4000
    )
    assert dict(classes_df.collect()) == {
        doc_id: class_id for doc_id, (class_id, _) in brute_force(rows).items()
    }


@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=3, max_size=3))
def test_assured_similarity_is_jaccard_lower_bound_for_any_centre(sets):
    a, b, _ = sets
    *pair, centre = (np.array(list(values)) for values in sets)
    assert len(a & b) / len(a | b) >= min(
        assured_similarity(shingles, centre) for shingles in pair
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, count_links
):
    base_text = make_text(200, 1)
    single_edit_texts = [replace_words(base_text, i) for i in range(200)]
    multi_edit_texts = [
        replace_words(base_text, i, i + 50, i + 100, i + 150) for i in range(0, 50, 10)
    ]
    rows = list(
        enumerate([*single_edit_texts, single_edit_texts[0], *multi_edit_texts])
    )
    original_compare = module._compare
    compared_row_counts = []

    def compare_spy(tiles, **kwargs):
        compared_row_counts.append(tiles.count())
        return original_compare(tiles, **kwargs)

    monkeypatch.setattr(module, "_compare", compare_spy)
    result_df = jaccard_join(
        make_df(spark, rows), count_links=count_links, block_ngrams=10_000
    )
    expected = {
        (doc_id, *values)[: len(result_df.columns)]
        for doc_id, values in brute_force(rows).items()
    }
    assert set(map(tuple, result_df.collect())) == expected
    assert sum(compared_row_counts) < 4 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.5, 0.9), (0.8, 0.999), (0.95, 0.99), (1, 0.999)]
)
def test_banding_meets_recall_target_with_fewest_bands(threshold, recall):
    bands, rows_per_band = banding = choose_banding(threshold, recall)
    assert bands * rows_per_band <= 256
    assert (
        Banding(bands - 1, rows_per_band).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError):
        choose_banding(0.01, 0.999, most_hashes=16)
