"""Product quantizer and cell traversal order for an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_PASSES = 10
_ROW_BATCH_SIZE = 2048


class Codebooks(NamedTuple):
    """Centroids for the ``first`` and ``second`` halves of unit vectors. A cell pairs one centroid from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, centroids: int) -> "Codebooks":
        """Split each vector into two halves and run k-means on each half independently."""
        return cls(
            *(
                _kmeans(subvectors, centroids)
                for subvectors in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_codes, second_codes = map(
            _find_nearest_centroids, np.array_split(unit_vectors, 2, axis=1), self
        )
        return first_codes * len(self.second) + second_codes

    def distances(self, unit_vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of a vector to that half's centroids."""
        return [
            ((codebook - subvector) ** 2).sum(axis=1)
            for codebook, subvector in zip(self, np.array_split(unit_vector, 2))
        ]

    def traverse(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells by ascending total distance. The heap holds only the frontier of the sorted grid."""
        distances = self.distances(unit_vector)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:n_clusters]
    for _ in range(_KMEANS_PASSES):
        labels = _find_nearest_centroids(unique_points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, unique_points)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
