"""A hierarchical k-means tree for inner-product search, with best-bin-first traversal.

Based on Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration",
VISAPP 2009. An extra dimension maps all vectors onto a sphere, where maximizing the inner product
is equivalent to minimizing the distance (Bachrach et al., RecSys 2014).
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree rooted at node 0.

    Node ``i`` has centroid ``centres[i]`` and child nodes ``children[i]``.
    """

    centres: np.ndarray
    children: list[range]
    radius: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        branching: int,
        leaf_rows: int,
        seed: int,
    ) -> "KMeansTree":
        """Recursively cluster the distinct sample vectors down to ``leaf_rows`` per leaf.

        No vector's norm may exceed ``radius``.
        """
        rng = np.random.default_rng(seed)
        queue = deque([np.unique(_project_to_unit_sphere(sample, radius), axis=0)])
        centroids, children = [queue[0].mean(axis=0)], []
        while queue:
            points = queue.popleft()
            clusters = _run_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_rows)), rng
            )
            children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centroids), children, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = _project_to_unit_sphere(vectors, self.radius)
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, row_indices = stack.pop()
            if not (children := self.children[node]):
                leaves[row_indices] = node
                continue
            labels = _nearest_centroids(
                points[row_indices], self.centres[children.start : children.stop]
            )
            stack += [
                (children[label], row_indices[labels == label])
                for label in np.unique(labels)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the nearest unvisited node."""
        # The tree size is bounded by the sample size, and a single product over all centroids is
        # cheaper than one per node.
        point = np.append(query / np.linalg.norm(query), 0)
        distances = (
            self._squared_lengths - 2 * np.einsum("ij,j", self.centres, point)
        ).tolist()
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not (children := self.children[node]):
                yield node
            for child in children:
                heapq.heappush(heap, (distances[child], child))

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return (self.centres * self.centres).sum(axis=1)


def _project_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _run_kmeans(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``max_clusters`` clusters by Lloyd's algorithm, or none if no split is found."""
    if max_clusters < 2:
        return []
    centroids = points[rng.choice(len(points), max_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )
