"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector is quantised with a separate codebook, and the two codes identify a cell of the product grid.
So k * k cells need only 2k centroids, and a vector's nearest cells can be found from two sorted lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np

KMEANS_STEPS = 12
ROWS_PER_STEP = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector. Codes `i` and `j` map to cell `i * k + j`.

    Nearby centroids have nearby codes, so a block of the grid corresponds to a region of the vector space.
    """

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, rng: np.random.Generator) -> Self:
        """Run k-means on each half of a sample of at least `k` unit vectors."""
        subvectors = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_sort_by_locality(_k_means(half, k, rng)) for half in subvectors))

    @property
    def n_cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.first) * len(self.second)

    @property
    def cell_type(self) -> str:
        """The smallest dtype that can hold every cell id."""
        return np.min_scalar_type(self.n_cells - 1).str

    def regions(self, cells: np.ndarray, blocks_per_side: np.ndarray) -> np.ndarray:
        """Return each cell's block id when both grid axes are partitioned into `blocks_per_side` ranges."""
        k = len(self.second)
        n_blocks = blocks_per_side.astype(np.int64)
        return cells // k * n_blocks // k * n_blocks + cells % k * n_blocks // k

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, nearest first, using a vectorised multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and the next cell is
        the nearest one on the frontier.
        """
        subvectors = np.split(vectors, [self.first.shape[1]], axis=1)
        distances = [
            _centroid_distances(half, codebook)
            for half, codebook in zip(subvectors, (self.first, self.second))
        ]
        row_codes, column_codes = (
            np.argsort(dist, axis=1, kind="stable") for dist in distances
        )
        row_distances, column_distances = (np.sort(dist, axis=1) for dist in distances)
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        vector_indices = np.arange(len(vectors))
        n_visited = np.zeros(row_codes.shape, np.int64)
        frontier = row_distances + column_distances[:, :1]
        for step in range(self.n_cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[vector_indices, row]
            yield row_codes[vector_indices, row] * len(self.second) + column_codes[
                vector_indices, column
            ]
            n_visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest cells for each vector. The first is the cell it is indexed in."""
        batches = np.array_split(vectors, len(vectors) // ROWS_PER_STEP + 1)
        return np.concatenate(
            [
                np.column_stack(list(islice(self.traverse(batch), n_probes)))
                for batch in batches
            ]
        )

    def probes_needed(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the probe count that reaches `recall`. A `left`-`right` pair is found once either probes the other's cell."""
        left_cells = next(self.traverse(left))
        right_cells = next(self.traverse(right))
        is_found = np.zeros(len(left), bool)
        for n_probes, (left_probe, right_probe) in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            is_found |= (left_probe == right_cells) | (right_probe == left_cells)
            if is_found.sum() >= recall * len(is_found):
                return n_probes
        return self.n_cells


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite non-zero vectors to unit length, in double precision and without overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, k, replace=False)
    batches = np.array_split(points, len(points) // ROWS_PER_STEP + 1)
    for _ in range(KMEANS_STEPS):
        assignments = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=k)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _sort_by_locality(points: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting them along their first principal component."""
    if len(points) < 3 or not points.shape[1]:
        return points
    principal_axis = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[
        2
    ][0]
    halves = np.array_split(
        points[np.argsort(points @ principal_axis, kind="stable")], 2
    )
    return np.concatenate([_sort_by_locality(half) for half in halves])
