"""Matrix operations on one bounded block of points. These run inside tasks, and Spark aggregates the results."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

# Squared distances below this are floating-point error, so the two points are treated as identical.
SAME_POINT_TOLERANCE = 1e-12

_CHUNK_CELLS = 1 << 17
_MIN_CHUNK_POINTS = 256


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance from each center (row) to each point (column)."""
    return np.maximum(_relative_distances(points, centers) + squared_norms(points), 0.0)


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Duplicate centers resolve to the lowest index."""
    distances = _relative_distances(points, centers)
    is_duplicate = np.tril((centers[:, None] == centers).all(axis=2), -1).any(axis=1)
    distances[is_duplicate] = np.inf
    return distances.argmin(axis=0)


def residuals(
    points: np.ndarray, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to its assigned center."""
    offsets = centers.take(labels, axis=0)
    offsets -= points
    return squared_norms(offsets)


def distances_to_nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its nearest center, working in chunks to handle many centers."""
    coeffs = -2 * centers.T
    norms = squared_norms(centers)
    labels = [
        (points[chunk] @ coeffs + norms).argmin(axis=1)
        for chunk in _chunk_slices(len(points), len(centers))
    ]
    return residuals(points, centers, np.concatenate(labels))


def compute_cluster_stats(
    points: np.ndarray, models: Sequence[np.ndarray], values: np.ndarray
) -> list[np.ndarray]:
    """Return the point count, sum of squared norms and sum of ``values`` rows for each cluster of each model.

    All models are stacked, so that one matrix multiplication computes the distances and a second computes the sums.
    """
    order = sorted(range(len(models)), key=lambda i: len(models[i]))
    sizes = [len(models[i]) for i in order]
    centers = np.vstack([models[i] for i in order])
    coeffs = np.column_stack([squared_norms(centers), -2 * centers])
    stats = np.zeros((len(centers), 2 + values.shape[1]))
    for chunk in _chunk_slices(len(points), len(centers) + values.shape[1]):
        ones = np.ones(len(points[chunk]))
        membership = _one_hot_nearest(
            coeffs @ np.column_stack([ones, points[chunk]]).T, Counter(sizes)
        )
        stats += membership @ np.column_stack(
            [ones, squared_norms(points[chunk]), values[chunk]]
        )
    stats = np.split(stats, np.cumsum(sizes)[:-1])
    return [stats[i] for i in np.argsort(order)]


def sizes_and_means(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and means of the non-empty clusters in one model's cluster statistics."""
    non_empty = stats[stats[:, 0] > 0]
    return non_empty[:, 0].astype(np.int64), non_empty[:, 2:] / non_empty[:, :1]


def membership_matrix(labels: np.ndarray, k: int) -> np.ndarray:
    """Return a one-hot matrix with a row per cluster and a column per point. Multiplying by it sums per cluster."""
    matrix = np.zeros((k, len(labels)))
    matrix[labels, np.arange(len(labels))] = 1.0
    return matrix


def distance_sums(
    left: np.ndarray,
    right: np.ndarray,
    left_members: np.ndarray,
    right_members: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each point on either side, sum the distances to the other side's points by cluster.

    Distances are computed in chunks that fit the CPU cache, without materializing the full distance matrix.
    """
    left_norms = squared_norms(left)[:, None]
    left_terms = np.hstack([left, left_norms, np.ones_like(left_norms)])
    right_terms = np.vstack([-2 * right.T, np.ones(len(right)), squared_norms(right)])
    left_sums = np.empty((len(left), len(right_members)))
    right_sums = np.zeros((len(left_members), len(right)))
    chunk_size = max(16, _CHUNK_CELLS // max(1, len(right)))
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances = left_terms[chunk] @ right_terms
        # Duplicate points must have a distance of exactly zero, and the square root would amplify rounding error.
        distances[distances <= left_norms[chunk] * 1e-14] = 0.0
        np.sqrt(distances, out=distances)
        left_sums[chunk] = distances @ right_members.T
        right_sums += left_members[:, chunk] @ distances
    return left_sums, right_sums.T


def _chunk_slices(n_points: int, cells_per_point: int) -> Iterator[slice]:
    chunk_size = max(_MIN_CHUNK_POINTS, _CHUNK_CELLS // cells_per_point)
    return (
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    )


def _one_hot_nearest(distances: np.ndarray, n_models_by_size: Counter) -> np.ndarray:
    """One-hot encode each point's nearest center per stacked model, in place. Ties resolve to the lowest index."""
    start = 0
    for size, n_models in n_models_by_size.items():
        stack = distances[start : start + n_models * size].reshape(n_models, size, -1)
        is_nearest = stack == stack.min(axis=1, keepdims=True)
        if np.count_nonzero(is_nearest) > n_models * distances.shape[1]:
            is_nearest = (
                is_nearest.argmax(axis=1, keepdims=True) == np.arange(size)[:, None]
            )
        stack[:] = is_nearest
        start += n_models * size
    return distances


def _relative_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is sufficient for ranking centers."""
    distances = (-2 * centers) @ points.T
    distances += squared_norms(centers)[:, None]
    return distances
