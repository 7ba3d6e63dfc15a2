"""A hierarchical k-means tree with best-bin-first traversal, based on Muja and Lowe (2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
# Branches are ranked by centroid score plus this many standard deviations, because a branch's best leaf
# scores higher than its mean.
_SPREAD_WEIGHT = 1.0


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run k-means and return the vectors in each of up to ``num_clusters`` non-empty clusters."""
    centroids = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(vectors, centroids)
        clusters = [
            vectors[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """The centroid, spread (RMS per-axis standard deviation) and children of each node. Node 0 is the root."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample's distinct vectors up to ``branching`` ways until each leaf has at most ``leaf_size``."""
        rng, node_vectors, children = (
            np.random.default_rng(0),
            [np.unique(sample, axis=0)],
            [],
        )
        while len(children) < len(node_vectors):
            vectors = node_vectors[len(children)]
            num_clusters = min(branching, math.ceil(len(vectors) / leaf_size))
            clusters = (
                _run_kmeans(vectors, num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(node_vectors), len(node_vectors) + len(clusters)))
            node_vectors += clusters
        spreads = [
            math.sqrt(vectors.var(axis=0).mean()) if child_ids else 0.0
            for vectors, child_ids in zip(node_vectors, children)
        ]
        return cls(
            np.array([vectors.mean(axis=0) for vectors in node_vectors]),
            np.array(spreads),
            children,
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = _nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, expanding the branch with the highest estimated inner product."""
        spread_scale = _SPREAD_WEIGHT * np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            node = heapq.heappop(heap)[1]
            if not (child_ids := self.children[node]):
                yield node
                continue
            rows = slice(child_ids.start, child_ids.stop)
            for branch in zip(
                (
                    -(self.centres[rows] @ query) - spread_scale * self.spreads[rows]
                ).tolist(),
                child_ids,
            ):
                heapq.heappush(heap, branch)
