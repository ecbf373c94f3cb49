"""The in-memory part of a vector index: balanced centroids and a neighbour graph for search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_ITERATIONS = 6
_NEIGHBOURS_PER_CENTROID = 16
# Minimum number of nearest visited centroids that a search expands.
_BEAM_WIDTH = 16
# Number of distances held in memory at once.
_BLOCK_CELLS = 1 << 18


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return the centroids of equal-sized clusters, ordered so that nearby ones are adjacent.

    Uses bisecting k-means, moving each split boundary to balance the cluster sizes.
    """
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    left_clusters = num_clusters // 2
    split_at = len(points) * left_clusters // num_clusters
    direction = np.random.default_rng(seed).normal(size=points.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_at]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, left_clusters, 2 * seed + 1),
            fit_balanced_centroids(right, num_clusters - left_clusters, 2 * seed + 2),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of ``centroids`` with adjacency lists ``links``; queries return a mask per point."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build a k-NN graph, with skip links at offsets 1, 2, 4, ... to keep it connected."""
        num_centroids = len(centroids)
        neighbours = [
            np.argsort(_pairwise_distances(block, centroids), axis=1)[
                :, : _NEIGHBOURS_PER_CENTROID + 1
            ].copy()
            for block in split_into_blocks(centroids, num_centroids)
        ]
        skip_links = (
            np.arange(num_centroids)[:, None]
            + (1 << np.arange(num_centroids.bit_length()))
        ) % num_centroids
        return cls(centroids, np.hstack([np.vstack(neighbours), skip_links]))

    def assign(self, points: np.ndarray, ratio: float, most: int) -> np.ndarray:
        """Select up to ``most`` nearest centroids within ``ratio`` times the minimum distance."""
        distances = _pairwise_distances(points, self.centroids)
        most = min(most, len(self.centroids))
        is_top_k = np.zeros(distances.shape, bool)
        np.put_along_axis(
            is_top_k, np.argpartition(distances, most - 1)[:, :most], True, axis=1
        )
        return is_top_k & _within_distance_ratio(distances, ratio)

    def search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Find the centroids within ``ratio`` times the minimum distance, using beam search.

        The search is vectorised over all points. It expands every visited centroid that is within
        the ratio or in the beam, until none of those has unvisited neighbours.
        """
        num_centroids = len(self.centroids)
        distances = np.full((len(points), num_centroids), np.inf)
        visited, expanded, frontier = np.zeros((3, *distances.shape), bool)
        frontier[:, :: -(-num_centroids // _BEAM_WIDTH)] = True
        while frontier.any():
            rows, columns = np.nonzero(frontier)
            distances[rows, columns] = self._paired_distances(points, rows, columns)
            visited |= frontier
            beam_cutoff = np.partition(distances, min(_BEAM_WIDTH, num_centroids) - 1)[
                :, min(_BEAM_WIDTH, num_centroids) - 1, None
            ]
            to_expand = (
                visited
                & ~expanded
                & (
                    _within_distance_ratio(distances, ratio)
                    | (distances <= beam_cutoff)
                )
            )
            expanded |= to_expand
            rows, columns = np.nonzero(to_expand)
            frontier[rows[:, None], self.links[columns]] = True
            frontier &= ~visited
        return visited & _within_distance_ratio(distances, ratio)

    def _paired_distances(
        self,
        points: np.ndarray,
        point_indices: np.ndarray,
        centroid_indices: np.ndarray,
    ) -> np.ndarray:
        blocks = split_into_blocks(
            np.stack([point_indices, centroid_indices], axis=1), points.shape[1]
        )
        diffs = (points[block[:, 0]] - self.centroids[block[:, 1]] for block in blocks)
        return np.sqrt(
            np.concatenate([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
        )


def split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into memory-bounded blocks, given ``cells_per_row`` working values per row."""
    block_size = max(_BLOCK_CELLS // cells_per_row, 1)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.sqrt(np.maximum(squared_norms - 2 * points @ centroids.T, 0))


def _within_distance_ratio(distances: np.ndarray, ratio: float) -> np.ndarray:
    return distances <= ratio * (distances.min(axis=1, keepdims=True) + 1e-12)
