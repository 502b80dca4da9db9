"""Tests comparing tree-based nearest neighbour search with brute-force search."""

import numpy as np
import pytest

from sensorlake.llm.nearest_neighbours import build_index, calibrate_visits, search
from tests.llm.corpus import make_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def vectors():
    """Generate clustered vectors with varying norms. A third of them are identical."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 12))
    embeddings = centroids[rng.integers(30, size=3000)] + rng.normal(0, 0.3, (3000, 12))
    embeddings *= rng.uniform(0.5, 2, (3000, 1))
    embeddings[::3] = embeddings[0]
    return embeddings


@pytest.fixture(scope="module")
def rows(spark, vectors):
    return make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)


@pytest.fixture(scope="module")
def index(rows):
    return build_index(rows, branching=4, leaf_size=40, sample_values=12 * 1000)


def brute_force(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def test_calibration_meets_recall_target_with_subset_of_leaves(vectors, rows, index):
    queries_df = rows.filter("vec_id % 20 = 0")
    visits = calibrate_visits(index, queries_df, k=10, recall=0.95, sample_size=60)
    low_recall_visits = calibrate_visits(index, queries_df, k=10, recall=0.5)
    assert low_recall_visits < visits < np.count_nonzero(index.layout.sizes) / 3
    retrieved_pairs = {
        (row.query_id, row.vec_id)
        for row in search(index, queries_df, 10, visits=visits).collect()
    }
    recall = np.mean(
        [
            (query_id, vec_id) in retrieved_pairs
            for query_id, _, vec_id, _ in brute_force(vectors, 10)
        ]
    )
    assert recall >= 0.93


def test_exhaustive_search_is_exact_regardless_of_sharding(
    vectors, rows, index, no_broadcasts
):
    result_df = search(
        index,
        rows.filter("vec_id % 20 = 0"),
        10,
        visits=3000,
        shard_vectors=400,
        lane_queries=60,
    )
    assert sorted(map(tuple, result_df.collect())) == list(brute_force(vectors, 10))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = with_clashing_columns(
        make_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
            VECTORS_SCHEMA,
        )
    )
    result_df = search(
        build_index(rows), rows.filter("vec_id = 1 OR vec_id >= 10"), k=20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(make_df(spark, rows, VECTORS_SCHEMA))
    assert (
        search(index, make_df(spark, [(1, [1.0])], VECTORS_SCHEMA), k=3).collect() == []
    )
