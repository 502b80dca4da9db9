"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2009)."""

import heapq
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# K-means needn't converge: an approximate partition is enough, and calibration compensates for it.
LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """A tree stored in breadth-first order; node ``i`` has children ``first[i]:first[i + 1]``.

    ``reach`` estimates the maximum offset of a node's vectors from its centroid in any direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    first: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.first[node : node + 2]
            if start == end:
                leaves[rows] = node
            else:
                nearest = _find_nearest_centroids(
                    vectors[rows], self.centres[start:end]
                )
                stack += [
                    (start + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, using a priority queue ordered by estimated maximum inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.first[node]
            end = self.first[node + 1]
            if start == end:
                yield node
                continue
            scores = (
                self.centres[start:end] @ query + query_norm * self.reach[start:end]
            )
            for entry in zip((-scores).tolist(), range(start, end)):
                heapq.heappush(queue, entry)


def fit_tree(sample: np.ndarray, branching: int, leaf_size: float) -> KMeansTree:
    """Fit a k-means tree whose leaves hold at most ``leaf_size`` vectors or only identical ones."""
    rng = np.random.default_rng(0)
    centroids, radii, child_offsets = [], [], [1]
    queue = deque([sample])
    while queue:
        vectors = queue.popleft()
        centroids.append(vectors.mean(axis=0))
        # Approximate the expected maximum of len(vectors) Gaussian samples.
        radii.append(np.sqrt(vectors.var(axis=0).mean() * 2 * np.log(len(vectors))))
        clusters = _k_means(
            vectors, min(branching, int(np.ceil(len(vectors) / leaf_size))), rng
        )
        children = clusters if len(clusters) > 1 else []
        queue.extend(children)
        child_offsets.append(child_offsets[-1] + len(children))
    return KMeansTree(np.array(centroids), np.array(radii), np.array(child_offsets))


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    distinct_rows = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )[1]
    clusters = [vectors[[row]] for row in rng.permutation(distinct_rows)[:k]]
    for _ in range(LLOYD_ITERATIONS if len(clusters) > 1 else 1):
        labels = _find_nearest_centroids(
            vectors, np.array([cluster.mean(axis=0) for cluster in clusters])
        )
        clusters = [vectors[labels == label] for label in np.unique(labels)]
    return clusters


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
