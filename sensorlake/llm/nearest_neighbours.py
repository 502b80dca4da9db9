"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. A sample of queries
is searched exactly, and the number of leaves to probe is increased until their recall reaches the
target. Adjacent leaves are packed into shards of bounded size, and each query is routed once to
every shard containing leaves that it probes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.kmeans_tree import KMeansTree, fit_tree
from sensorlake.llm.tables import size_aware_join, deduplicate_by_id
from sensorlake.llm.words import sizes_to_bounds
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.session import checkpoint

VECTORS_PER_SHARD = 8192
QUERIES_PER_PARTITION = 2048
QUERIES_PER_BATCH = 256
MIN_SAMPLES_PER_LEAF = 8

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)


class IndexLayout(NamedTuple):
    """The tree and its per-leaf vector counts. The sample size bounds the size of both."""

    tree: KMeansTree
    sizes: np.ndarray

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over the non-empty leaves in best-bin-first order."""
        return (leaf for leaf in self.tree.best_bins_first(query) if self.sizes[leaf])


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``vectors`` of a single ``dimension``, each assigned to a ``leaf`` of the layout."""

    vectors: DataFrame
    layout: IndexLayout
    dimension: int


def build_index(
    df: DataFrame,
    branching: int = 16,
    leaf_size: int = 512,
    sample_values: int = 1 << 23,
) -> VectorIndex:
    """Index ``(vec_id, embedding)``, with a tree fitted on at most ``sample_values`` components.

    Vectors are excluded if they are null, all zero, contain a null or non-finite component, or
    differ from the most common dimension. Rows with a null id are dropped, duplicate ids keep their
    greatest vector, and other columns are ignored.
    """
    vectors = _filter_valid_vectors(df)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.where(F.size("embedding") == dimension)

    sample = (
        _to_matrix(_sample_by_hash(vectors, sample_values // dimension + 1))
        if count
        else np.ones((1, 1))
    )
    samples_per_leaf = max(
        leaf_size * len(sample) / max(count, 1), MIN_SAMPLES_PER_LEAF
    )
    tree = fit_tree(sample, branching, samples_per_leaf)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "leaf", pa.array(tree.leaves_of(_to_matrix(batch)))
            )

    indexed_df = checkpoint(
        vectors.mapInArrow(assign_leaves, _extend_schema(vectors, "leaf int"))
    )
    sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return VectorIndex(indexed_df, IndexLayout(tree, sizes), dimension)


def calibrate_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> int:
    """Return the minimum leaves to probe per query for a query sample to reach the target recall.

    The sample's recall must exceed the target by two standard errors.
    """
    sample = _sample_by_hash(
        _filter_valid_vectors(queries).where(F.size("embedding") == index.dimension),
        sample_size,
    )
    if not len(sample):
        return 1
    broadcast_sample = index.vectors.sparkSession.sparkContext.broadcast(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _compute_top_k(
                broadcast_sample.value, pa.table(batch), k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.vectors.mapInArrow(scan, from_arrow_schema(_RESULT_SCHEMA)), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    layout, neighbour_leaf_ranks = index.layout, []
    for query_id, vector in zip(sample["vec_id"].to_numpy(), _to_matrix(sample)):
        if len(neighbour_leaves := leaves[query_ids == query_id]):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(layout.leaves(vector), 1)
            }
            neighbour_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in neighbour_leaves])
            )
    for visits in sorted(
        {int(rank) for ranks in neighbour_leaf_ranks for rank in ranks}
    ):
        recalls = np.array([np.mean(ranks <= visits) for ranks in neighbour_leaf_ranks])
        if recalls.mean() - 2 * recalls.std() / sqrt(len(recalls)) >= recall:
            return visits
    return len(layout.sizes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    visits: int | None = None,
    shard_vectors: int = VECTORS_PER_SHARD,
    lane_queries: int = QUERIES_PER_PARTITION,
) -> DataFrame:
    """Find the approximate top ``k`` for each query ``(vec_id, embedding)``, excluding itself.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision; ties go to the smaller id. ``visits``, the number of leaves to probe, is
    calibrated to ``recall`` unless given, and is exceeded if needed to get ``k`` candidates.
    Queries are filtered like the vectors in ``build_index``. An empty index returns no rows.
    """
    visits = visits or calibrate_visits(index, queries, k, recall)
    num_vectors = max(int(index.layout.sizes.sum()), 1)
    shard_size = ceil(num_vectors / ceil(num_vectors / shard_vectors))
    queries = _filter_valid_vectors(queries).where(
        F.size("embedding") == index.dimension
    )
    probes = _route_queries(queries, index.layout, k, visits, shard_size)

    # Salt hot shards to limit skew: replicate their vectors per lane and split up their queries.
    lane_counts = probes.groupBy("shard").agg(F.count("*").alias("count"))
    lane_counts = lane_counts.withColumn("lanes", F.ceil(col("count") / lane_queries))
    salted_queries = size_aware_join(probes, lane_counts, ["shard"], sized=True)
    salted_queries = salted_queries.withColumn(
        "lane", pmod(xxhash64("vec_id"), "lanes")
    )
    replicas = size_aware_join(_shard_index(index, shard_size), lane_counts, ["shard"])
    replicas = replicas.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))

    def scan(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _scan_shard(queries, vectors, k)

    cogrouped = salted_queries.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    candidates = cogrouped.applyInArrow(scan, from_arrow_schema(_RESULT_SCHEMA))
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    vectors = df.select(col("vec_id").cast("long"), "embedding")
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return deduplicate_by_id(vectors, "vec_id", "embedding").where(is_valid)


def _sample_by_hash(vectors: DataFrame, size: int) -> pa.Table:
    """Collect the rows with the lowest hashes. Prefiltering avoids sending ``size`` rows per task."""
    uniform_hash = shiftrightunsigned(xxhash64("vec_id"), 11) / 2**53
    candidates = vectors.where(
        uniform_hash <= (2 * size + 64) / max(vectors.count(), 1)
    )
    return candidates.orderBy(uniform_hash, "vec_id").limit(size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(float).reshape(len(rows), -1)


def _extend_schema(df: DataFrame, fields: str) -> str:
    return ", ".join([*(f"{name} {dtype}" for name, dtype in df.dtypes), fields])


def _shard_index(index: VectorIndex, shard_size: int) -> DataFrame:
    """Range-partition the vectors into shards in leaf order. A large leaf spans multiple shards."""
    spark = index.vectors.sparkSession
    sizes = index.layout.sizes
    offsets = {
        "leaf": np.arange(len(sizes)),
        "start": sizes_to_bounds(sizes)[:-1],
        "size": sizes,
    }
    joined_df = index.vectors.join(
        broadcast(spark.createDataFrame(pa.table(offsets))), "leaf"
    )
    shard_expr = f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_size} AS shard"
    return joined_df.selectExpr(*index.vectors.columns, shard_expr)


def _route_queries(
    queries: DataFrame, layout: IndexLayout, k: int, visits: int, shard_size: int
) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``leaves`` to probe in that shard."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = sizes_to_bounds(layout.sizes).tolist()

        def plan_probes(query: np.ndarray) -> dict[int, list[int]]:
            leaves_by_shard = defaultdict(list)
            num_candidates = 0
            for rank, leaf in enumerate(layout.leaves(query), 1):
                start, end = bounds[leaf : leaf + 2]
                for shard in range(start // shard_size, ceil(end / shard_size)):
                    leaves_by_shard[shard].append(leaf)
                num_candidates += end - start
                if rank >= visits and num_candidates > k:
                    break
            return leaves_by_shard

        for batch in batches:
            for offset in range(0, len(batch), QUERIES_PER_BATCH):
                chunk = batch.slice(offset, QUERIES_PER_BATCH)
                plans = [plan_probes(query) for query in _to_matrix(chunk)]
                query_idx = np.repeat(
                    np.arange(len(chunk)), [len(plan) for plan in plans]
                )
                shards = pa.array(chain(*plans), pa.int64())
                leaves = pa.array(chain(*map(dict.values, plans)), pa.list_(pa.int64()))
                yield chunk.take(query_idx).append_column(
                    "shard", shards
                ).append_column("leaves", leaves)

    return checkpoint(
        queries.mapInArrow(
            route, _extend_schema(queries, "shard long, leaves array<long>")
        )
    )


def _scan_shard(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors from the leaves that it probes."""
    probes = queries["leaves"].combine_chunks()
    query_idx = probes.value_parent_indices().to_numpy()
    probed_leaves = probes.flatten().to_numpy()
    leaves = vectors["leaf"].to_numpy()
    leaf_results = (
        _compute_top_k(
            queries.take(query_idx[probed_leaves == leaf]),
            vectors.filter(leaves == leaf),
            k,
        )
        for leaf in np.intersect1d(probed_leaves, leaves)
    )
    return _select_top_k_arrow(list(leaf_results), k)


def _compute_top_k(queries: pa.Table, indexed: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` indexed vectors by inner product.

    Rounding in a matrix product varies by position, so it is only used to select candidates. These
    are rescored by summing in component order, so that identical vectors tie exactly.
    """
    ids = indexed["vec_id"].to_numpy()
    leaves = indexed["leaf"].to_numpy()
    vectors = _to_matrix(indexed)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    kth = -min(k, len(ids))
    results = []
    for offset in range(0, len(queries), QUERIES_PER_BATCH):
        chunk = queries.slice(offset, QUERIES_PER_BATCH)
        query_ids = chunk["vec_id"].to_numpy()
        query_vectors = _to_matrix(chunk)
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
        rounding_error = 1e-12 * max_norm * np.linalg.norm(query_vectors, axis=1)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - rounding_error
        query_idx, vector_idx = np.nonzero(
            is_not_self & (approx_scores >= threshold[:, None])
        )

        scores = np.zeros(len(vector_idx))
        for query_components, vector_components in zip(query_vectors.T, vectors.T):
            scores += query_components[query_idx] * vector_components[vector_idx]
        candidates = pa.table(
            [query_ids[query_idx], ids[vector_idx], leaves[vector_idx], scores],
            schema=_RESULT_SCHEMA,
        )
        results.append(_select_top_k_arrow([candidates], k))
    return pa.concat_tables(results)


def _select_top_k_arrow(candidates: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = pa.concat_tables([_RESULT_SCHEMA.empty_table(), *candidates]).sort_by(
        sort_keys
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
