"""Tests comparing phrase search on the positional index with a brute-force scan."""

import random
import re

from sensorlake.llm.decontamination import (
    build_index,
    measure_contamination,
    find_phrases,
)
from tests.llm.corpus import collect_by_id, make_df, make_text, with_clashing_columns

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[i : i + window]), set()).add(
                item_id
            )
    expected = {}
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + window, len(tokens)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(tokens[start:end])):
                    matched_positions.update(range(start, end))
                    matched_ids |= item_ids
        expected[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(matched_ids - {None}),
        )
    return expected


def summary(result_df):
    return {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_id(result_df).items()
    }


def test_contamination_matches_brute_force(spark):
    item_text = make_text(25, 1)
    items = [
        (1, item_text),
        (1, item_text),
        (10, item_text[20:]),
        (2, "École, 2 😀x"),
        (None, "no id"),
        (3, "?!"),
        (4, None),
    ]
    texts = [
        item_text.upper(),
        item_text.replace(" ", "_\n"),
        " ".join(item_text.split()[:9]),
        f"{make_text(30_000, 2)} {item_text}",
    ]
    texts += [
        "ÉCOLE 2 😀X",
        "école 2 😀x",
        "has no id",
        None,
        "",
        "...",
        item_text.upper(),
    ]
    docs = list(enumerate(texts))
    docs_df = with_clashing_columns(make_df(spark, [*docs, docs[0], (None, item_text)]))
    result_df = measure_contamination(docs_df, make_df(spark, items, BENCHMARK_SCHEMA))
    assert summary(result_df) == brute_force(docs, items, 10)


def test_finds_phrases_of_only_frequent_terms_with_shuffle_joins(spark, no_broadcasts):
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for n in range(40)]
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randrange(3, 9)))) for n in range(6)
    ]
    items.append((9, "a a a a"))
    result_df = measure_contamination(
        make_df(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA), window=5
    )
    assert summary(result_df) == brute_force(docs, items, 5)


def test_stored_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = [
        "the red fox ran",
        "so the old red fox ran",
        "the big old red fox ran",
        "ran the red",
        "the red ran",
    ]
    build_index(make_df(spark, enumerate(texts)), str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    phrases_df = make_df(
        spark,
        [(1, ["the", "red", "fox", "ran"]), (2, ["so"])],
        "phrase int, terms array<string>",
    )
    assert sorted(map(tuple, find_phrases(index_df, phrases_df).collect())) == [
        (1, 0, 0, 4),
        (2, 1, 0, 1),
    ]
    proximity_df = find_phrases(index_df, phrases_df, slop=1)
    assert sorted(map(tuple, proximity_df.collect())) == [
        (1, 0, 0, 4),
        (1, 1, 1, 6),
        (2, 1, 0, 1),
    ]


def test_empty_tables(spark):
    result_df = measure_contamination(
        make_df(spark, [(1, "a b")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert summary(result_df) == {1: (2, 0, [])}
    assert (
        measure_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
