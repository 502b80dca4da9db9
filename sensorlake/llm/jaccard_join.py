"""A Jaccard self-join on word n-grams by MinHash banding (Broder 1997; Indyk and Motwani 1998).

Documents whose signatures match in all rows of any band are candidates, and every candidate pair is
verified on its full n-gram sets. Pairs are never materialised as rows: exact duplicates are
collapsed first, the remaining candidates are partitioned into blocks of bounded size, and each pair
of blocks is compared with one matrix product.

Even that would be quadratic in a large cluster of near duplicates. An extra pass therefore finds
groups (the ``team`` column) of documents whose links, or membership of the same class, can be
proven without comparing every pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from sensorlake.llm.tables import (
    get_document_texts,
    join_by_id,
    size_aware_join,
    materialise,
    deduplicate_by_id,
)
from sensorlake.llm.words import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    chunks,
    mix64,
    ngram_hashes,
    word_hashes,
)
from sensorlake.operators.components import connected_components
from sensorlake.operators.ranking import top_n_per_group
from sensorlake.session import checkpoint

BLOCK_NGRAMS = 1 << 18

# Fixed overhead per document, in n-grams. It also bounds the number of documents in a block.
TEXT_WEIGHT = 1 << 10

# A cluster (documents with the same ``home``) is large if it spans more blocks than this.
LARGE_CLUSTER_BLOCKS = 4
NO_GROUP = 0

# Sample size for the majority vote on a large cluster's centre. A poor centre increases the
# runtime but doesn't affect the result.
VOTERS = 7

PRODUCT_COLUMNS = 1 << 12


class Banding(NamedTuple):
    """The layout of a MinHash signature: the number of bands and of rows per band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, most_hashes: int = 256) -> Banding:
    """Choose the longest bands that reach ``recall`` at ``threshold``, to limit false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(most_hashes, 0, -1):
        if Banding(most_hashes // rows, rows).recall(threshold) >= recall:
            miss_prob = 1 - threshold**rows
            return Banding(
                ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1, rows
            )
    raise ValueError(
        f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}"
    )


def assured_similarity(grams: np.ndarray, centre: np.ndarray) -> float:
    """Return a lower bound on a set's similarity to any set whose own bound is at least as high.

    The intersection of two sets contains at least the centre elements that neither is missing, and
    their union at most the centre plus the extra elements of each. That ratio lies between the
    ratios obtained by counting either set's missing and extra elements twice.
    """
    n_shared = len(np.intersect1d(grams, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(grams) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra)


def jaccard_join(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    count_links: bool = True,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Link the documents whose n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per ``doc_id`` with ``class_id``, the smallest id in its connected component,
    and ``n_links``, the number of other documents it is linked to. There are no false positives. A
    pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability.

    Text is tokenised on whitespace, with A to Z lowercased. A text of fewer than ``ngram`` words is
    one n-gram, and one that is null or has no words has no links. Rows with a null id are dropped,
    duplicate ids keep only their greatest text, and other columns are ignored.

    Exact duplicates take linear time, as do near duplicates that are close enough to their
    cluster's centre to all be linked. Other candidates are compared in tasks of about
    ``block_ngrams`` n-grams per side. Disabling ``count_links`` gives the same classes, but skips
    comparisons between documents of a large cluster that are already known to share a class.
    """
    texts = get_document_texts(docs)
    minhash = partial(
        _compute_signatures, ngram=ngram, banding=choose_banding(threshold, recall)
    )
    schema = "doc_id long, sum_a long, sum_b long, ngrams long, buckets array<long>"
    signatures = _with_canonical_docs(checkpoint(texts.mapInArrow(minhash, schema)))

    candidates = _candidates(signatures.filter("doc_id = original"))
    blocked_docs = _assign_blocks(
        candidates.withColumn("team", lit(NO_GROUP)), block_ngrams
    )
    compare = partial(_compare, texts=texts, ngram=ngram, threshold=threshold)
    large_clusters = blocked_docs.filter(col("parts") > LARGE_CLUSTER_BLOCKS)
    if large_clusters.isEmpty():
        matches = compare(_expand_to_tiles(blocked_docs))
    else:
        if count_links:
            groups = _find_cliques(large_clusters, texts, ngram, threshold)
        else:
            groups = _find_connected_to_anchor(large_clusters, blocked_docs, compare)
        other_matches = compare(
            _expand_to_tiles(
                _assign_blocks(_assign_groups(candidates, groups), block_ngrams)
            )
        )
        matches = groups.unionByName(other_matches)

    classes = size_aware_join(
        signatures, _merge_duplicate_classes(matches), ["original"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, original) AS class_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return classes if count_links else classes.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` class, with all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    classes = jaccard_join(docs, count_links=False, **options)
    duplicate_ids = classes.filter("doc_id != class_id").select("doc_id")
    return join_by_id(docs, duplicate_ids, "doc_id", "anti")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], ngram: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Compute each document's band hashes and two checksums that fingerprint its n-grams."""
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    multipliers = mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
    for chunk in chunks(batches):
        grams = ngram_hashes(word_hashes(chunk["text"]), ngram)
        has_ngrams = grams.sizes() > 0
        starts, hashes32 = (
            grams.bounds[:-1][has_ngrams],
            grams.values.astype(np.uint32) | 1,
        )
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in multipliers]
        )
        buckets = seeds[: banding.bands, None]
        for row in minhashes.reshape(banding.rows, banding.bands, len(starts)):
            buckets = mix64(buckets * GOLDEN_RATIO_64 + row)
        ids = chunk["doc_id"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": ids,
                "sum_a": np.where(has_ngrams, grams.sums().view(np.int64), ids),
                "sum_b": RaggedArray(mix64(grams.values), grams.bounds)
                .sums()
                .view(np.int64),
                "ngrams": grams.sizes(),
                "buckets": pa.ListArray.from_arrays(
                    sizes_to_bounds(has_ngrams * banding.bands),
                    buckets.T.ravel().view(np.int64),
                ),
            }
        )


def _with_canonical_docs(signatures: DataFrame) -> DataFrame:
    """Add the smallest id (``original``) and count (``copies``) of documents with equal n-grams."""
    fingerprint = ["sum_a", "sum_b"]
    groups = signatures.groupBy(*fingerprint).agg(
        F.min("doc_id").alias("original"), count("*").alias("count")
    )
    joined = size_aware_join(
        signatures, groups.filter("count > 1"), fingerprint, "left", sized=True
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(original, doc_id) AS original",
        "coalesce(count, 1) AS copies",
        "ngrams",
        "buckets",
    )


def _candidates(canonical_docs: DataFrame) -> DataFrame:
    """Return the documents that share ``buckets`` with other documents.

    ``home`` is the anchor of a document's cluster: the smallest id in any of its shared buckets.
    """
    entries = canonical_docs.select(
        "doc_id", "copies", "ngrams", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )
    collisions = size_aware_join(
        entries, buckets.filter("count > 1"), ["bucket"], sized=True
    )
    return materialise(
        collisions.groupBy("doc_id", "copies", "ngrams").agg(
            F.min("first").alias("home"),
            sort_array(collect_list("bucket")).alias("buckets"),
        )
    )


def _assign_blocks(candidates: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign a ``block`` per ``home`` and ``team``, hash-partitioning any that are too large."""
    keys = ["home", "team"]
    n_parts = F.ceil(F.sum(col("ngrams") + TEXT_WEIGHT) / block_ngrams).alias("parts")
    sizes = candidates.groupBy(*keys).agg(n_parts, count("*").alias("count"))
    joined = size_aware_join(
        candidates, sizes.filter("parts > 1"), keys, "left", sized=True
    )
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    return joined.withColumn("block", xxhash64(*keys, salt))


def _expand_to_tiles(blocked_docs: DataFrame) -> DataFrame:
    """Replicate each document per ``other`` block it shares a bucket with, outside its group."""
    bucket_blocks = materialise(
        blocked_docs.select(
            explode("buckets").alias("bucket"), "team", "block"
        ).distinct()
    )
    other_blocks = bucket_blocks.toDF("bucket", "other_team", "other")
    block_group_pairs = size_aware_join(
        bucket_blocks, other_blocks.drop("other").distinct(), ["bucket"]
    )
    block_group_pairs = block_group_pairs.filter(
        f"team = {NO_GROUP} OR team != other_team"
    )
    block_pairs = (
        size_aware_join(block_group_pairs, other_blocks, ["bucket", "other_team"])
        .groupBy("block", "other")
        .agg(collect_list("bucket").alias("common"))
    )
    return blocked_docs.join(block_pairs, "block").filter(
        arrays_overlap("buckets", "common")
    )


def _assign_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``team``: the hash of the group's ``root``, or ``NO_GROUP`` for ungrouped documents."""
    group_ids = groups.selectExpr("original AS doc_id", "xxhash64(root) AS team")
    return join_by_id(candidates, group_ids, "doc_id", "left").fillna(NO_GROUP, "team")


def _find_connected_to_anchor(
    large_clusters: DataFrame,
    blocked_docs: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the documents connected to their cluster's anchor by links within their own block."""
    anchor_blocks = large_clusters.selectExpr("home AS doc_id", "block").distinct()
    anchors = anchor_blocks.join(blocked_docs.drop("block"), "doc_id")
    with_anchors = large_clusters.filter("doc_id != home").unionByName(anchors)
    matches = compare(with_anchors.withColumn("other", col("block")))
    expected_roots = large_clusters.selectExpr("doc_id AS original", "home AS root")
    connected = expected_roots.join(matches, expected_roots.columns, "semi")
    return materialise(connected.withColumn("links", lit(None).cast("long")))


def _find_cliques(
    large_clusters: DataFrame, texts: DataFrame, ngram: int, threshold: float
) -> DataFrame:
    """Find the clique of documents near each cluster's centre and count its internal ``links``."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        sample_grams = np.concatenate(
            _build_ngram_sets(sample["text"].combine_chunks(), ngram)
        )
        grams, doc_counts = np.unique(sample_grams, return_counts=True)
        centre = grams[2 * doc_counts > len(sample)]
        return pa.table({"home": sample["home"][:1], "centre": [centre.tobytes()]})

    def filter_near_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            centres = (
                np.frombuffer(centre, np.uint64)
                for centre in chunk["centre"].to_pylist()
            )
            lower_bounds = map(
                assured_similarity, _build_ngram_sets(chunk["text"], ngram), centres
            )
            is_close = [similarity >= threshold for similarity in lower_bounds]
            yield chunk.select(["doc_id", "home", "copies"]).filter(is_close)

    large_clusters = materialise(large_clusters.select("doc_id", "home", "copies"))
    sample = top_n_per_group(large_clusters, ["home"], [xxhash64("doc_id")], VOTERS)
    sample_by_cluster = join_by_id(texts, sample, "doc_id", "inner").groupBy("home")
    centres = sample_by_cluster.applyInArrow(compute_centre, "home long, centre binary")
    with_centres = size_aware_join(
        join_by_id(texts, large_clusters, "doc_id", "inner"), centres, ["home"]
    )
    members = materialise(
        with_centres.mapInArrow(
            filter_near_centre, "doc_id long, home long, copies long"
        )
    )
    cliques = members.groupBy("home").agg(
        F.min("doc_id").alias("root"),
        F.sum("copies").alias("size"),
        count("*").alias("count"),
    )
    return size_aware_join(members, cliques, ["home"], sized=True).selectExpr(
        "doc_id AS original", "root", "size - copies AS links"
    )


def _build_ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    grams = ngram_hashes(word_hashes(texts), ngram)
    return [
        np.unique(doc_grams) for doc_grams in np.split(grams.values, grams.bounds[1:-1])
    ]


def _compare(
    tiles: DataFrame, texts: DataFrame, ngram: int, threshold: float
) -> DataFrame:
    """Verify the candidate pairs in each tile, i.e. each pair of ``block`` and ``other``."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, ngram, threshold)

    tile_keys = "least(block, other) AS low", "greatest(block, other) AS high"
    tiles = materialise(
        tiles.selectExpr("doc_id", "copies", "buckets", "block", *tile_keys)
    )
    candidate_texts = join_by_id(
        texts, tiles.select("doc_id").distinct(), "doc_id", "semi"
    )
    return materialise(
        tiles.join(candidate_texts, "doc_id")
        # Tile sizes are skewed, and range partitioning balances them better than hash partitioning.
        .repartitionByRange("low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify, "original long, root long, links long")
    )


def _verify_tile(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Return each linked document's link count and smallest reachable id within a tile."""
    ids = tile["doc_id"].to_numpy()
    block = tile["block"].to_numpy()
    buckets = tile["buckets"].combine_chunks()
    bands = RaggedArray(
        buckets.flatten().to_numpy(),
        sizes_to_bounds(buckets.value_lengths().to_numpy()),
    )
    overlaps = _intersection_sizes(
        ngram_hashes(word_hashes(tile["text"].combine_chunks()), ngram)
    )
    sizes = overlaps.diagonal()

    adjacency = (_intersection_sizes(bands) > 0) & (
        overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    )
    np.fill_diagonal(adjacency, False)
    if tile["low"][0] != tile["high"][0]:
        adjacency &= block[:, None] != block

    root = ids
    while (
        (next_root := np.where(adjacency, root, root[:, None]).min(axis=1)) != root
    ).any():
        root = next_root
    links = adjacency @ tile["copies"].to_numpy()
    return pa.table({"original": ids, "root": root, "links": links}).filter(links > 0)


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return pairwise set intersection sizes, with each list's distinct count on the diagonal."""
    n_sets = len(sets.bounds) - 1
    value_ids = np.unique(sets.values, return_inverse=True)[1]
    entries = np.sort(value_ids * n_sets + sets.owners())
    value_ids, set_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(value_ids) > 1
    col_ids = (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]]
    set_ids = set_ids[is_shared[value_ids]]
    overlaps = np.zeros((n_sets, n_sets))
    n_cols = is_shared.sum()
    for start in range(0, n_cols, PRODUCT_COLUMNS):
        chunk = slice(*np.searchsorted(col_ids, [start, start + PRODUCT_COLUMNS]))
        incidence = np.zeros((n_sets, min(PRODUCT_COLUMNS, n_cols - start)), np.float32)
        incidence[set_ids[chunk], col_ids[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _merge_duplicate_classes(found: DataFrame) -> DataFrame:
    """Sum link counts across tiles and merge each document's per-tile roots into one class."""
    totals = materialise(
        found.groupBy("original").agg(
            F.min("root").alias("node"), F.sum("links").alias("links")
        )
    )
    edges = join_by_id(found, totals, "original", "inner").selectExpr(
        "root AS a", "node AS b"
    )
    components = materialise(connected_components(edges.filter("a != b").distinct()))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    node_classes = size_aware_join(components, class_ids, ["component"]).select(
        "node", "class_id"
    )
    return size_aware_join(totals, node_classes, ["node"], "left").selectExpr(
        "original", "coalesce(class_id, node) AS class_id", "links"
    )
