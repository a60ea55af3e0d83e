"""In-memory part of the vector index: balanced spherical clustering and a nearest-neighbour graph of centroids."""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 16
_SPLIT_ROUNDS = 8

# Maximum number of similarity matrix elements held in memory at once.
_MAX_MATRIX_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of unit-length `centroids`. Each also links to the next one to ensure connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Partition unit-length `points` into equal-sized clusters and build the graph of their centroids."""
        centroids = normalise_rows(
            np.array(
                _fit_balanced_centroids(points, num_clusters, np.random.default_rng(0))
            )
        )
        links = []
        for batch in _split_row_batches(num_clusters, num_clusters):
            similarity = centroids[batch] @ centroids.T
            rows = np.arange(len(batch))
            similarity[rows, batch], similarity[rows, (batch + 1) % num_clusters] = (
                -np.inf,
                np.inf,
            )
            links.append(
                _largest(similarity, max(min(_GRAPH_DEGREE, num_clusters - 1), 1))
            )
        return cls(centroids, np.concatenate(links))

    def assign(
        self, points: np.ndarray, replicas: int, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest clusters, sorted by distance, and a mask of those it is assigned to.

        Boundary points are replicated to clusters within `1 + slack` times the nearest distance. A cluster is skipped
        if it is closer to an already assigned cluster than to the point, since a search would read both anyway.
        """
        k = min(replicas, len(self.centroids))
        batches = _split_row_batches(len(points), len(self.centroids))
        nearest = np.concatenate(
            [_largest(points[batch] @ self.centroids.T, k) for batch in batches]
        )
        distances = self._distances(points, nearest)
        is_assigned = distances <= (1 + slack) * distances[:, :1]
        for rank in range(1, k):
            centroid_distances = self._distances(
                self.centroids[nearest[:, rank]], nearest[:, :rank]
            )
            is_assigned[:, rank] &= ~(
                is_assigned[:, :rank] & (centroid_distances < distances[:, rank, None])
            ).any(axis=1)
        return nearest, is_assigned

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find `beam` clusters per point by best-first search. Return their ids and distances, nearest first."""
        batches = _split_row_batches(
            len(points), max(len(self.centroids), _GRAPH_DEGREE * points.shape[1])
        )
        cluster_ids, distances = zip(
            *(
                self._walk(points[batch], min(beam, len(self.centroids)))
                for batch in batches
            )
        )
        return np.concatenate(cluster_ids), np.concatenate(distances)

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        entry_ids = np.arange(beam) * len(self.centroids) // beam
        candidates = np.tile(entry_ids, (len(points), 1))
        distances = _chord_distance(points @ self.centroids[entry_ids].T)
        seen = np.zeros((len(points), len(self.centroids)), bool)
        seen[:, entry_ids] = True
        is_open = np.full(candidates.shape, beam < len(self.centroids))
        while is_open.any():
            best = np.where(is_open, distances, np.inf).argmin(axis=1, keepdims=True)
            is_open[rows, best] = False
            neighbours = self.links[candidates[rows, best].ravel()]
            is_new, seen[rows, neighbours] = ~seen[rows, neighbours], True
            candidates = np.hstack([candidates, neighbours])
            is_open = np.hstack([is_open, is_new])
            distances = np.hstack(
                [
                    distances,
                    np.where(is_new, self._distances(points, neighbours), np.inf),
                ]
            )
            top_k = np.argpartition(distances, beam - 1, axis=1)[:, :beam]
            candidates = candidates[rows, top_k]
            is_open = is_open[rows, top_k]
            distances = distances[rows, top_k]
        order = np.argsort(distances, axis=1, kind="stable")
        return candidates[rows, order], distances[rows, order]

    def _distances(self, points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        return _chord_distance(
            np.einsum("pd,pcd->pc", points, self.centroids[cluster_ids])
        )


def normalise_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _chord_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances, clamped above 0 so that ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * similarity, np.finfo(float).eps))


def _split_row_batches(num_rows: int, width: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows), min(-(-num_rows * width // _MAX_MATRIX_ELEMENTS), num_rows)
    )


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the top `k` values in each row, largest first."""
    columns = np.argpartition(-values, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(values, columns, axis=1), axis=1)
    return np.take_along_axis(columns, order, axis=1)


def _fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Fit centroids by bisecting k-means, sizing each side of a split in proportion to its number of clusters."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    left_clusters = num_clusters // 2
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argsort(points @ direction)],
            [len(points) * left_clusters // num_clusters],
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(left, left_clusters, rng) + _fit_balanced_centroids(
        right, num_clusters - left_clusters, rng
    )
