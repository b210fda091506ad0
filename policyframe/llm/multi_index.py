"""Inverted multi-index (Babenko and Lempitsky, 2012), with one codebook for each half of a vector.

A cell is a pair of centroids, with the id ``first * side + second``. The squared distance from a vector to a cell is
the sum of the squared distances of its two halves, so ``2 * side`` comparisons rank all ``side ** 2`` cells.
"""

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_PASSES = 12
_CALIBRATION_PAIRS = 4000
_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index of two codebooks with the same number of centroids."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, side: int) -> "MultiIndex":
        """Train the codebooks by running k-means separately on each half of the unit vectors in ``sample``."""
        half_dim = sample.shape[1] // 2
        rng = np.random.default_rng(0)
        return cls(
            _kmeans(sample[:, :half_dim], side, rng),
            _kmeans(sample[:, half_dim:], side, rng),
        )

    @property
    def side(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.first)

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cells by ascending distance, or all cells if there are fewer."""
        k = min(k, self.side**2)
        return np.concatenate(
            [
                self._traverse(batch, k)
                for batch in _split_into_batches(vectors, self.side)
            ]
        )

    def probes_for_recall(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` for neighbors at the similarity threshold.

        Synthetic neighbors are made by rotating sample vectors to a cosine similarity of exactly ``threshold``. The
        rotations follow differences between sample vectors, since real neighbors differ in the directions in which
        the data vary.
        """
        rng = np.random.default_rng(0)
        queries, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
        ]
        directions = sample_a - sample_b + rng.normal(scale=1e-3, size=queries.shape)
        directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
        )
        neighbor_cells = self.nearest_cells(
            threshold * queries + math.sqrt(1 - threshold**2) * directions, 1
        )

        n_probes = 16
        while True:
            cumulative_hits = np.cumsum(
                (self.nearest_cells(queries, n_probes) == neighbor_cells).sum(axis=0)
            )
            if cumulative_hits[-1] >= recall * _CALIBRATION_PAIRS:
                return (
                    int(np.searchsorted(cumulative_hits, recall * _CALIBRATION_PAIRS))
                    + 1
                )
            n_probes *= 4

    def _traverse(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Find the ``k`` nearest cells with the multi-sequence algorithm, vectorized over the batch.

        With both codebooks sorted by distance, each grid row is scanned in ascending order. The frontier holds the
        next unvisited cell of every row, so its minimum is the nearest remaining cell.
        """
        half_dim = self.first.shape[1]
        vector_idx = np.arange(len(vectors))
        rows, row_distances = _top_k_nearest(
            _distances(vectors[:, :half_dim], self.first), k
        )
        columns, column_distances = _top_k_nearest(
            _distances(vectors[:, half_dim:], self.second), k
        )
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros(rows.shape, np.int64)
        cells = np.empty((len(vectors), k), np.int64)
        for step in range(k):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * self.side + columns[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, column + 1]
            )
        return cells


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_KMEANS_PASSES):
        labels = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points, k)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus each point's squared norm, which does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _top_k_nearest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1)[:, :k]
    return order, np.take_along_axis(distances, order, axis=1)


def _split_into_batches(points: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(points, 1 + len(points) * n_centroids // _DISTANCES_PER_BATCH)
