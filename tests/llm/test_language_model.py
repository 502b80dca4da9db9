"""Tests for the byte model's normalisation and held-out loss, and the word model's exact scores."""

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.context_mixing import (
    ORDER,
    compute_gram_costs,
    text_grams,
    init_mixer,
)
from sensorlake.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import collect_by_id, make_df, make_text, with_clashing_columns

TRAINING_DOCS = list(
    enumerate([*(make_text(300, n) for n in range(60)), None, "", "The THE thé\u00a0x"])
)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_df(spark, [*TRAINING_DOCS, TRAINING_DOCS[0], (None, "no id")])
    return train_language_model(with_clashing_columns(docs_df))


@settings(deadline=None)
@given(st.lists(st.text("aB é\x00", max_size=9), max_size=5))
def test_byte_ngrams_do_not_cross_document_boundaries(texts):
    padded = [b"\xff" * ORDER + text.encode().lower() + b"\xff" for text in texts]
    expected = [
        text[i : i + ORDER + 1] for text in padded for i in range(len(text) - ORDER)
    ]
    ngrams = text_grams(pa.array(texts, pa.string()))
    assert [
        ngram.to_bytes(ORDER + 1, "little") for ngram in ngrams.values.tolist()
    ] == expected
    assert ngrams.sizes().tolist() == [len(text) - ORDER for text in padded]


@pytest.mark.parametrize("context", [b"a ba", b"\xff\xff\xff\xff", b"#?!z"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert (
        2 ** -compute_gram_costs(ngrams, model.table, model.mixer)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_uniform_weights_on_held_out_text(model):
    ngrams = text_grams(pa.array([make_text(3000, 999)])).values
    trained_loss, uniform_loss = (
        compute_gram_costs(ngrams, model.table, mixer).mean()
        for mixer in (model.mixer, init_mixer())
    )
    assert trained_loss < uniform_loss < 3.5


def test_score_texts_computes_byte_and_word_scores(spark, model):
    texts = [
        make_text(300, 999),
        make_text(300, 999)[::-1],
        "x7#Q@ zz$ " * 50,
        None,
        "",
        "THE thé\u00a0x",
        make_text(50_000, 5),
    ]
    rows = [*enumerate(texts), (7, texts[0].upper())]
    docs_df = with_clashing_columns(make_df(spark, [*rows, rows[0]]))
    scores = collect_by_id(score_texts(docs_df, model, common_words=500))
    assert (
        scores[0].bits_per_byte < 3 < scores[1].bits_per_byte < scores[2].bits_per_byte
    )
    assert scores[3].score == scores[4].score < 0
    assert scores[7].score == pytest.approx(scores[0].score)

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    vocab_counts = Counter(
        token for _, text in TRAINING_DOCS for token in tokenize(text)
    )
    assert model.tokens == vocab_counts.total()
    for doc_id, text in rows:
        token_counts = [vocab_counts[token] for token in tokenize(text)]
        base_score = sum(
            log10((count + 1) / (vocab_counts.total() + len(vocab_counts) + 1))
            for count in token_counts
        )
        assert scores[doc_id][1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score, rel=1e-10),
        )


def test_model_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        make_df(spark, TRAINING_DOCS[::-1]).repartition(5)
    )
    assert np.array_equal(retrained_model.table, model.table)
    assert np.array_equal(retrained_model.mixer.weights, model.mixer.weights)


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_model = train_language_model(make_df(spark, []))
    row = score_texts(make_df(spark, [(1, "a b")]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(make_df(spark, []), empty_model).collect() == []
