"""Test the quality ranker on held-out texts and the quantile cutoff against a sorted list."""

import random

import pytest

from sensorlake.llm import quality_ranking
from sensorlake.llm.quality_ranking import (
    fit_to_labels,
    fit_to_preferences,
    classify_quality,
    score_quality,
)
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    make_text,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(doc_id):
    """Generate a synthetic text. Every fourth ID gets one of three low-quality variants."""
    tokens = words(40 + doc_id % 90, doc_id)
    junk_variants = (
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:6] * 15),
    )
    return " ".join(tokens) if doc_id % 4 else junk_variants[doc_id % 3]


CORPUS = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(240)]


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(160)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_to_labels(
        make_df(spark, CORPUS), make_df(spark, labels, LABELS_SCHEMA), most_labels=120
    )


def test_rejects_held_out_junk_and_keeps_prose(spark, ranker):
    classified = collect_by_id(classify_quality(make_df(spark, CORPUS[160:]), ranker))
    assert all(
        row.kept == (row.score >= 0.3) == (doc_id % 4 > 0)
        for doc_id, row in classified.items()
    )


def test_model_fit_on_preferences_ranks_held_out_texts(spark):
    pairs = [(n + 1 + n % 3, n) for n in range(0, 160, 4)] + [
        (1, 999),
        (None, 4),
        (5, 5),
    ]
    model = fit_to_preferences(
        make_df(spark, CORPUS), make_df(spark, pairs, "winner long, loser long")
    )
    ranked = sorted(
        score_quality(make_df(spark, CORPUS[160:]), model).collect(),
        key=lambda row: row.strength,
    )
    assert [row.doc_id % 4 > 0 for row in ranked] == [False] * 20 + [True] * 60


@pytest.mark.parametrize("quantile", [0, 0.13, 0.5, 0.97, 1])
def test_cutoff_is_exact_quantile_and_keeps_ties(spark, ranker, monkeypatch, quantile):
    monkeypatch.setattr(quality_ranking, "QUANTILE_ERROR", 0.05)
    texts = random.Random(1).choices([text for _, text in CORPUS], k=300)
    classified = classify_quality(
        make_df(spark, enumerate(texts)), ranker, quantile
    ).collect()
    cutoff = [*sorted(row.strength for row in classified), float("inf")][
        round(quantile * 300)
    ]
    assert all(row.kept == (row.strength >= cutoff) for row in classified)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, ranker):
    text_with_junk_suffix = make_text(5000, 1) + " " + " | ".join(words(30_000, 2))
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_junk_suffix),
        (4, make_text(90, 3)),
        (4, make_text(90, 3)),
        (None, "x"),
    ]
    scores = collect_by_id(
        score_quality(with_clashing_columns(make_df(spark, rows)), ranker)
    )
    assert sorted(scores) == [1, 2, 3, 4]
    assert (
        0 <= scores[1].score == scores[2].score <= 1
        and scores[3].score < 0.3 < scores[4].score
    )


def test_model_without_training_data_rejects_nothing(spark):
    untrained_model = fit_to_labels(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert {
        row[1:]
        for row in classify_quality(
            make_df(spark, CORPUS[:8]), untrained_model
        ).collect()
    } == {(0, 0.5, True)}
    assert classify_quality(make_df(spark, []), untrained_model).collect() == []
