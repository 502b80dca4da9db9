"""End-to-end pipeline tests on a corpus with one test case per stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import replace_words, make_df, make_text, with_clashing_columns
from tests.llm.test_quality_ranking import CORPUS

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, folder, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_all_stages_with_broadcasts_disabled(spark, tmp_path, no_broadcasts):
    benchmark_text = make_text(12, 900)
    original_text = make_text(120, 901)
    clean_rows = [
        (300, original_text, "a"),
        (300, original_text, "a"),
        (301, make_text(20_000, 902), "b"),
        (302, make_text(90, 903), None),
    ]
    rows_to_drop = [
        (310, original_text, "a"),
        (311, replace_words(original_text, 60), "b"),
        (312, f"{make_text(80, 904)} {benchmark_text}", "b"),
        (None, make_text(90, 905), "b"),
    ]
    rows = [
        *((doc_id, text, "a") for doc_id, text in CORPUS[:80]),
        *clean_rows,
        *rows_to_drop,
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    folder = write_corpus(
        spark,
        tmp_path,
        docs_df,
        [(n, int(n % 4 > 0)) for n in range(60)],
        [(1, benchmark_text)],
    )

    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [*docs_df.columns, "shard", "slot"]
    output_rows = result_df.collect()
    doc_counts = Counter(row.doc_id for row in output_rows)
    assert (
        set(doc_counts) == {*(n for n in range(80) if n % 4), 300, 301, 302}
        and doc_counts[302] == 3
    )
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)


def test_null_and_empty_texts_pass_filters_with_empty_corpus(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, make_df(spark, [], DOCUMENTS_SCHEMA), [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
    rows = [(1, None, None), (2, "", None), (3, "", None), (4, "word", None)]
    for _, stage in corpus_pipeline.STAGES:
        output_rows = stage(
            spark, make_df(spark, rows, DOCUMENTS_SCHEMA), folder
        ).collect()
        assert sorted(row[:3] for row in output_rows) == rows
