"""Test compact windows against their definition and substring deduplication against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import substring_dedup
from sensorlake.llm.compact_windows import (
    build_cartesian_tree_nodes,
    find_covered_intervals,
    find_overlapping_pairs,
)
from sensorlake.llm.shared_regions import find_shared_regions
from sensorlake.llm.substring_dedup import (
    MatchConfig,
    remove_duplicate_passages,
    find_duplicate_passages,
)
from sensorlake.llm.words import RaggedArray, sizes_to_bounds
from tests.llm.corpus import (
    collect_by_id,
    replace_words,
    make_df,
    make_text,
    with_clashing_columns,
    words,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 5)
)
def test_each_long_span_maps_to_single_node_at_leftmost_minimum(texts, min_length):
    hashes = RaggedArray(
        np.array(sum(texts, []), np.uint64),
        sizes_to_bounds([len(text) for text in texts]),
    )
    nodes = build_cartesian_tree_nodes(hashes, min_length).T.tolist()
    for doc_start, doc_end in zip(hashes.bounds, hashes.bounds[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + min_length, doc_end + 1):
                centres = [
                    centre
                    for left, centre, right in nodes
                    if left <= start <= centre < end <= right
                ]
                assert centres == [start + hashes.values[start:end].argmin()]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)), max_size=10),
    st.integers(1, 4),
)
def test_finds_points_covered_by_enough_intervals(intervals, min_depth):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    actual = [
        point
        for span in zip(*find_covered_intervals(starts, starts + sizes, min_depth))
        for point in range(*span)
    ]
    assert actual == [
        p
        for p in range(40)
        if ((starts <= p) & (p < starts + sizes)).sum() >= min_depth
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)), max_size=10))
def test_each_overlapping_pair_is_returned_once(intervals):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    ends = starts + sizes
    pairs = combinations(range(len(starts)), 2)
    expected = [[a, b] for a, b in pairs if starts[a] < ends[b] and starts[b] < ends[a]]
    assert sorted(map(sorted, zip(*find_overlapping_pairs(starts, ends)))) == expected


def exact_repeats(rows, length):
    seen, duplicate_positions = set(), set()
    for doc_id, text in sorted(rows):
        tokens = text.split()
        passages = [
            tuple(tokens[pos : pos + length]) for pos in range(len(tokens) - length + 1)
        ]
        duplicate_positions |= {
            (doc_id, pos + n)
            for pos, p in enumerate(passages)
            if p in seen
            for n in range(length)
        }
        seen.update(passages)
    return duplicate_positions


def similar_repeats(rows, min_length):
    """Return the (doc_id, position) of every word in a near-duplicate span.

    A span qualifies if it has at least ``min_length`` words and a Jaccard similarity of
    at least 0.8 to a span in an earlier document.
    """
    inverted_index = defaultdict(list)
    ngrams_by_doc = {}
    duplicate_positions = set()
    for doc_id, text in sorted(rows):
        tokens = text.encode().lower().split()
        ngrams = ngrams_by_doc[doc_id] = [
            tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)
        ]
        starts = []
        ends = defaultdict(list)
        covered_end = 0
        for pos, ngram in enumerate(ngrams):
            for source_id, source_pos in inverted_index.get(ngram, ()):
                source_ngrams = ngrams_by_doc[source_id]
                if not (
                    pos
                    and source_pos
                    and ngrams[pos - 1] == source_ngrams[source_pos - 1]
                ):
                    starts.append((pos, source_id, source_pos))
                if (
                    pos + 1 == len(ngrams)
                    or [ngrams[pos + 1]]
                    != source_ngrams[source_pos + 1 : source_pos + 2]
                ):
                    ends[source_id].append((pos + 1, source_pos + 1))
        for start, source_id, source_start in starts:
            for end, source_end in reversed(ends[source_id]):
                if end <= covered_end or end - start < min_length - 4:
                    break
                query_span = ngrams[start:end]
                source_span = ngrams_by_doc[source_id][source_start:source_end]
                shorter, longer = sorted([len(query_span), len(source_span)])
                if (
                    min(
                        shorter / longer,
                        len(set(query_span) & set(source_span))
                        / len({*query_span, *source_span}),
                    )
                    >= 0.8
                ):
                    duplicate_positions.update(
                        (doc_id, pos) for pos in range(start, end + 4)
                    )
                    covered_end = end
        for pos, ngram in enumerate(ngrams):
            inverted_index[ngram].append((doc_id, pos))
    return duplicate_positions


def test_finds_all_exact_duplicates_made_of_frequent_fragments(spark, no_broadcasts):
    rng = random.Random(0)
    fragments = [make_text(9, seed) for seed in range(6)]
    rows = [(doc_id, " ".join(rng.choices(fragments, k=8))) for doc_id in range(60)]
    rows += [(60, "again " * 500), (61, "and " + "again " * 300)]
    duplicates = find_duplicate_passages(
        make_df(spark, rows), MatchConfig(words=30, threshold=1)
    ).collect()
    removed = {
        (row.doc_id, pos)
        for row in duplicates
        for pos in range(row.start_word, row.end_word)
    }
    assert exact_repeats(rows, 30) <= removed <= exact_repeats(rows, 5)
    assert len(removed) < 1.1 * len(exact_repeats(rows, 30))


def test_finds_passage_whose_tokens_all_occur_earlier_in_source(spark):
    passage = words(60, 1)
    fragments = [
        f"{' '.join(passage[pos : pos + 10])} {make_text(50, 100 + pos)}"
        for pos in range(0, 55, 5)
    ]
    rows = [(1, " ".join([*fragments, *passage])), (2, " ".join(passage))]
    assert list(
        map(tuple, find_duplicate_passages(make_df(spark, rows)).collect())
    ) == [(2, 0, 60, 1)]


def test_finds_near_duplicates_whose_tokens_all_occur_in_earlier_documents(spark):
    rows = []
    for i in range(20):
        passage = words(90, i)
        for pos in range(0, 90, 5):
            seed = 100 * (i + 1) + pos
            fragment = [
                *words(40, seed),
                *passage[pos : pos + 10],
                *words(40, seed + 1),
            ]
            rows.append((seed, " ".join(fragment)))
        rows.append((5000 + i, " ".join(passage)))
        rows.append((6000 + i, replace_words(" ".join(passage), 45)))
    duplicates = find_duplicate_passages(make_df(spark, rows)).collect()
    assert {(row.doc_id, row.source_id) for row in duplicates} == {
        (6000 + i, 5000 + i) for i in range(20)
    }
    assert sum(row.end_word - row.start_word for row in duplicates) >= 0.95 * 20 * 90


@pytest.mark.parametrize("block_tokens", [1 << 19, 60])
def test_finds_source_despite_earlier_less_similar_variant(
    spark, monkeypatch, block_tokens
):
    monkeypatch.setattr(substring_dedup, "BLOCK_TOKENS", block_tokens)
    rows = []
    for i in range(20):
        edits = [(), (20, 21, 22), (20, 21, 22, 35)]
        rows += [
            (3 * i + n, replace_words(make_text(60, i), *positions))
            for n, positions in enumerate(edits)
        ]
    duplicates = sorted(
        map(tuple, find_duplicate_passages(make_df(spark, rows)).collect())
    )
    assert duplicates == [(3 * i + 2, 0, 60, 3 * i + 1) for i in range(20)]


def test_finds_long_duplicate_when_no_fifty_word_window_meets_threshold(spark):
    cases = [
        (80, (39, 40)),
        (200, (20, 21, 22, 170, 175)),
        (58, (28, 29)),
        (57, (28, 29)),
    ]
    rows = []
    for i, (length, edits) in enumerate(cases):
        passage = make_text(length, i)
        rows += [(i, passage), (10 + i, replace_words(passage, *edits))]
    duplicates = sorted(
        map(tuple, find_duplicate_passages(make_df(spark, rows)).collect())
    )
    assert duplicates == [(10, 0, 80, 0), (11, 0, 200, 1), (12, 0, 58, 2)]


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passage = make_text(120, 1)
    long_text = make_text(40_000, 2)
    shortened = " ".join(word for pos, word in enumerate(passage.split()) if pos != 40)
    texts = {
        1: f"{make_text(30, 3)} {passage} {make_text(30, 4)}",
        2: f"Héllo,\n\nworld  {passage.upper()}\tthe end\n",
        3: f"before {replace_words(passage, 40, 90)} after",
        4: f"first {shortened} last",
        5: f"{make_text(60, 5)} {' '.join(words(120, 1)[:49])} {make_text(60, 6)}",
        6: f"{make_text(60, 7)} {' '.join(words(120, 1)[60:110])}",
        7: f"{make_text(70, 8)} {make_text(70, 8)}",
        8: long_text,
        9: long_text,
        10: None,
        11: "",
        12: "short",
        13: "short",
    }
    docs_df = with_clashing_columns(
        make_df(spark, [*texts.items(), (1, texts[1]), (None, passage)])
    )
    result = collect_by_id(remove_duplicate_passages(docs_df))
    expected_changes = {
        2: "Héllo,\n\nworld  the end\n",
        3: "before after",
        4: "first last",
        6: f"{make_text(60, 7)} ",
        9: "",
        10: "",
    }
    assert {
        doc_id: row.text for doc_id, row in result.items()
    } == texts | expected_changes
    assert [tuple(span) for span in result[2].passages] == [(2, 122, 1)]
    assert (result[9].removed_words, result[9].source_ids, result[8].source_ids) == (
        40_000,
        [8],
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_df(spark, [])).collect() == []


def test_shared_regions_include_passages_but_exclude_short_boilerplate(spark):
    boilerplate = make_text(12, 0)
    passage = make_text(100, 1)
    rows = [
        (doc_id, f"{boilerplate} {make_text(200, doc_id)}") for doc_id in range(10, 40)
    ]
    rows += [
        (-(2**63), passage),
        (2**63 - 1, f"{make_text(70_000, 2)} {replace_words(passage, 50)}"),
        (0, ""),
    ]
    regions = sorted(
        map(tuple, find_shared_regions(make_df(spark, rows), 5, 37, 0.8).collect())
    )
    assert regions == [(-(2**63), 0, 96), (2**63 - 1, 70_000, 70_096)]


def test_shuffles_only_shared_words_without_per_window_copies(spark, monkeypatch):
    shuffled_tokens = spark.sparkContext.accumulator(0)
    original_excerpt = substring_dedup._excerpt

    def count_excerpt_tokens(batches, matching):
        for batch in original_excerpt(batches, matching):
            shuffled_tokens.add(sum(map(len, batch["settled"].to_pylist())))
            yield batch

    monkeypatch.setattr(substring_dedup, "_excerpt", count_excerpt_tokens)
    boilerplate = make_text(20, 0)
    passage = make_text(2000, 1)
    rows = [
        (doc_id, f"{boilerplate} {make_text(200, doc_id)}") for doc_id in range(10, 60)
    ]
    rows += [(1, passage), (2, replace_words(passage, *range(50, 2000, 100)))]
    assert list(
        map(tuple, find_duplicate_passages(make_df(spark, rows)).collect())
    ) == [(2, 0, 2000, 1)]
    assert 0 < shuffled_tokens.value <= 2 * 2000


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("many_runs", [0, 1 << 30])
def test_tile_index_finds_all_duplicates_in_repetitive_texts(
    monkeypatch, many_runs, seed
):
    monkeypatch.setattr(substring_dedup, "MANY_RUNS", many_runs)
    rng = random.Random(seed)
    lines = [
        rng.choices(range(1000), k=rng.choice([1, 2, 7, 15, 40]))
        for _ in range(4 + seed)
    ]
    texts = [
        [
            word
            for line in rng.choices(lines, k=7)
            for word in line * rng.choice([1, 1, 1, 12])
        ]
        for _ in range(8)
    ]
    texts = [(text * 5)[:120] for text in texts]
    excerpts = pa.record_batch(
        {
            "doc_id": range(8),
            "words": [np.array(text, np.uint32).tobytes() for text in texts],
            "settled": [bytes(len(text) - 4) for text in texts],
            **dict.fromkeys(["start", "tile"], [0] * 8),
            **dict.fromkeys(["offers", "seeks"], [False] * 8),
        }
    )
    spans = substring_dedup._TileIndex(excerpts, MatchConfig(words=25)).repeats()
    removed = {
        (doc_id, pos)
        for doc_id, start, end, _ in spans
        for pos in range(start, end + 4)
    }
    rows = [(doc_id, " ".join(map(str, text))) for doc_id, text in enumerate(texts)]
    assert removed == similar_repeats(rows, 25)
