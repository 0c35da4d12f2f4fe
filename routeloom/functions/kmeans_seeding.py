"""K-means initialization in a few passes for any k, using oversampling (k-means||, Bahmani et al., 2012).

Each pass samples many rows, weighted by squared distance to the nearest existing candidate. A final pass weights each
candidate by the number of rows nearest to it. Each trial then runs k-means++ on these candidates instead of all rows.
Randomness is derived from a hash of each row's id, so the result is independent of partitioning.
"""

from dataclasses import dataclass

import numpy as np

from routeloom.functions import geometry

N_SAMPLING_ROUNDS = 5
MIN_SAMPLE_SIZE = 256

# Number of candidates evaluated for each center, as in greedy k-means++.
N_LOCAL_TRIALS = 4

# Relative tolerance for floating-point differences caused by summation order.
COST_TOLERANCE = 1e-11

# The maximum sample size, and a map from each serialized point to its priority (the lowest values are kept).
WeightedSample = tuple[int, dict[bytes, float]]


@dataclass
class CandidatePool:
    """Candidate centers shared by trials on the same columns. After weighting, each is its assigned rows' mean."""

    draw_size: int
    seed: int
    draws_left: int = N_SAMPLING_ROUNDS
    points: np.ndarray | None = None
    weights: np.ndarray | None = None

    def draw(self, points: np.ndarray, hashes: np.ndarray) -> WeightedSample:
        return sample_weighted_points(
            points, hashes, self.points, (self.seed, self.draws_left), self.draw_size
        )

    def add(self, sample: WeightedSample) -> None:
        """Add the sampled points. A partial sample ends sampling, since every distinct row is then a candidate."""
        new_points = get_sampled_points(sample)
        self.points = np.vstack(
            new_points if self.points is None else [self.points, *new_points]
        )
        self.draws_left = (
            self.draws_left - 1 if len(new_points) == self.draw_size else 0
        )

    def weigh(self, stats: np.ndarray) -> None:
        self.weights, self.points = geometry.sizes_and_means(stats)

    def choose_centers(self, k: int, seed: tuple[int, ...]) -> np.ndarray:
        """Cluster the candidates and return ``k`` centers, or fewer if there are not enough distinct candidates."""
        rng = np.random.default_rng(seed)
        chosen = []
        costs = np.full(len(self.points), np.inf)
        weights = self.weights
        while len(chosen) < k and weights.any():
            indices = rng.choice(
                len(weights), N_LOCAL_TRIALS if chosen else 1, p=weights / weights.sum()
            )
            new_costs = np.minimum(
                costs,
                [geometry.squared_norms(self.points - self.points[i]) for i in indices],
            )
            best = argmin_with_tolerance(new_costs @ self.weights)
            chosen.append(indices[best])
            costs = new_costs[best]
            weights = self.weights * np.where(
                costs > geometry.SAME_POINT_TOLERANCE, costs, 0.0
            )
        return self._settled(self.points[chosen])

    def _settled(self, centers: np.ndarray) -> np.ndarray:
        """Run Lloyd's algorithm on the candidates. This needs no data scan and saves many full-dataset iterations."""
        cost = np.inf
        while True:
            distances = geometry.squared_distances(self.points, centers)
            prev_cost = cost
            cost = distances.min(axis=0) @ self.weights
            member_weights = (
                geometry.membership_matrix(distances.argmin(axis=0), len(centers))
                * self.weights
            )
            if cost >= prev_cost or not member_weights.any(axis=1).all():
                return centers
            centers = (
                member_weights @ self.points / member_weights.sum(axis=1, keepdims=True)
            )


def get_sample_size(k: int) -> int:
    """Return the number of points to sample per round.

    It is the same for all typical ``k``, so a sweep needs only one pool and each ``k`` is independent of the others.
    """
    return max(MIN_SAMPLE_SIZE, 1 << (2 * k - 1).bit_length())


def sample_weighted_points(
    points: np.ndarray,
    hashes: np.ndarray,
    centers: np.ndarray | None,
    seed: tuple[int, ...],
    sample_size: int,
) -> WeightedSample:
    """Select distinct points by weighted reservoir sampling, which does not require the total weight.

    Each row gets an exponentially distributed priority, and the lowest values are kept. The rate is the row's squared
    distance to the nearest center, or 1 if ``centers`` is None. Rows that coincide with a center are never sampled.
    """
    weights = (
        np.ones(len(points))
        if centers is None
        else geometry.distances_to_nearest(points, centers)
    )
    indices = np.flatnonzero(weights > geometry.SAME_POINT_TOLERANCE)
    salt = np.random.SeedSequence(seed).generate_state(1, np.uint64)
    priorities = -np.log(_hash_to_uniform(hashes[indices] ^ salt)) / weights[indices]
    reservoir = {}
    for i in priorities.argsort():
        reservoir.setdefault(points[indices[i]].tobytes(), float(priorities[i]))
        if len(reservoir) == sample_size:
            break
    return sample_size, reservoir


def merge_races(one: WeightedSample, other: WeightedSample) -> WeightedSample:
    priorities = one[1] | {
        point: min(priority, one[1].get(point, priority))
        for point, priority in other[1].items()
    }
    return one[0], dict(
        sorted(priorities.items(), key=lambda entry: entry[::-1])[: one[0]]
    )


def get_sampled_points(sample: WeightedSample) -> list[np.ndarray]:
    return [np.frombuffer(point) for point in sample[1]]


def argmin_with_tolerance(costs: np.ndarray) -> int:
    """Return the index of the first cost within floating-point tolerance of the minimum."""
    return int((costs <= costs.min() * (1 + COST_TOLERANCE) + COST_TOLERANCE).argmax())


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Map each 64-bit key to a uniform value in the open interval (0, 1), using the SplitMix64 mixing function."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return ((keys >> 12) + 0.5) / 2**52
