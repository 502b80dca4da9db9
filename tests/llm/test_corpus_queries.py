"""Tests for the built-in corpus queries on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorlake.llm import queries, statements
from tests.llm.corpus import collect_by_id
from tests.llm.test_jaccard_join import brute_force, collect_classes
from tests.llm.test_substring_dedup import exact_repeats, similar_repeats
from tests.support import (
    assert_same_rows,
    data_dir,
    physical_plan,
    recorded_plans,
    collect_rows,
)


@pytest.fixture
def folder():
    return data_dir("sf0.01")


def read_input_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, statements.ARCHIVED_PAGES),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
    ],
    ids=["archive", "contamination"],
)
def test_results_match_reference_sql(spark, query, statement):
    folder = data_dir("sf0.001")
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = query(spark, folder)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.document_shards]
)
def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, query):
    with recorded_plans() as plans:
        plans.append(physical_plan(query(spark, data_dir("sf0.001"))))
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
        if node in "".join(plans)
    ]


def test_nearest_embeddings_meet_recall_target(spark, folder):
    ids, vectors = map(
        np.array, zip(*read_input_rows(folder, "embeddings", "vec_id", "embedding"))
    )
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    expected = {
        (query_id, neighbour_id)
        for query_id, query_scores in zip(ids, scores)
        if query_id % 20 == 0
        for neighbour_id in ids[np.argsort(-query_scores)[:20]]
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_source_mix_applies_cyclic_weights(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in rows})
    ]
    assert np.array(targets) / targets[0] == pytest.approx(
        np.resize([1, 2, 3], len(targets))
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )


def test_near_duplicate_classes_match_brute_force(spark):
    folder = data_dir("sf0.001")
    expected = brute_force(read_input_rows(folder, "documents", "doc_id", "text"))
    assert collect_classes(queries.near_duplicate_classes(spark, folder)) == expected


def test_adding_shard_moves_rows_only_to_new_shard(spark, folder):
    shards = collect_by_id(queries.document_shards(spark, folder))
    for doc_id, text in read_input_rows(folder, "documents", "doc_id", "text"):
        assert shards[doc_id][1:3] == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        assert shards[doc_id].grown_shard in (shards[doc_id].shard, 16)


def test_quality_scores_predict_held_out_labels(spark, folder):
    scores = collect_by_id(queries.quality_scores(spark, folder))
    labels = read_input_rows(folder, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, scores[doc_id].predicted)
        for doc_id, label in labels
        if scores[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 2 * confusion_matrix[0, 1]
    )
    assert all(row.kept == row.predicted for row in scores.values())


def test_urls_without_matching_rule_are_blocked_only_for_spam_hosts(spark, folder):
    for row in queries.url_verdicts(spark, folder).where("rule IS NULL").collect():
        assert (row.verdict == "block") == ("casino" in row.host or "pills" in row.host)


def test_removes_duplicate_passages_and_preserves_unique_text(spark, folder):
    docs = read_input_rows(folder, "documents", "doc_id", "text")
    rows = queries.deduplicated_passages(spark, folder).collect()
    removed_positions = {
        (row.doc_id, position)
        for row in rows
        for start, end, _ in row.passages
        for position in range(start, end)
    }
    near_duplicate_positions = similar_repeats(docs, 50)
    assert exact_repeats(docs, 50) < removed_positions <= near_duplicate_positions
    assert len(removed_positions) >= 0.99 * len(near_duplicate_positions)


def test_language_model_generalises_to_held_out_documents(spark, folder):
    scores_df = queries.language_model_scores(spark, folder)
    bits_per_byte = dict(scores_df.groupBy("held_out").avg("bits_per_byte").collect())
    assert bits_per_byte[False] < bits_per_byte[True] < 2.6
