"""Test the array helpers against pure Python equivalents on arbitrary texts."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.tables import deduplicate_by_id
from sensorlake.llm.words import chunks, ngram_hashes, word_hashes
from tests.llm.corpus import make_df

TEXTS = st.lists(st.text("aAbé\x00\x1f \t\n\u00a0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    expected = []
    for text in texts:
        words = text.encode().lower().split()
        expected.append(
            [
                tuple(words[pos : pos + n])
                for pos in range(max(len(words) - n + 1, bool(words)))
            ]
        )
    hashes = ngram_hashes(word_hashes(pa.array(["before", *texts])[1:]), n)
    assert hashes.sizes().tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len(np.unique(hashes.values))
    )


@settings(deadline=None)
@given(TEXTS)
def test_chunks_preserve_all_rows_in_order(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text for chunk in chunks([batch], 16) for text in chunk["text"].to_pylist()
    ] == texts


def test_deduplicate_by_id_keeps_row_with_max_content(spark):
    rows = [
        (1, None, "x"),
        (1, "b", "z"),
        (1, "b", "y"),
        (1, "a", "w"),
        (2, None, None),
        (None, "c", "v"),
    ]
    deduplicated_df = deduplicate_by_id(
        make_df(spark, rows, "id long, text string, other string"), "id", "text"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "b", "y"),
        (2, None, None),
    ]
