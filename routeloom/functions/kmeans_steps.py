"""Map-reduce steps for running many k-means trials, so that Spark can distribute each step over any number of blocks.

In each step, ``observe`` computes partial aggregates per block, ``combine`` merges them in any order, and ``advance``
updates the sweep's state. Results are independent of partitioning and of which trials run together.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa

from routeloom.functions import geometry
from routeloom.functions.kmeans_seeding import (
    COST_TOLERANCE,
    CandidatePool,
    WeightedSample,
    get_sample_size,
    argmin_with_tolerance,
    merge_races,
    sample_weighted_points,
    get_sampled_points,
)

# The aggregates for one step, keyed by (step type, pool key or trial index).
Observation = dict[tuple[str, object], object]


@dataclass
class KMeansTrial:
    """A single k-means run with ``k`` clusters, using the feature indices in ``columns``, or all features if None.

    Centers are initialized from a candidate pool, then updated to their cluster means until assignments converge.
    Empty clusters are reseeded. Finally, clusters are sorted by their smallest row id.
    """

    k: int
    columns: list[int] | None
    seed: tuple[int, ...]
    step: Literal["seed", "move", "refill", "order", "finished"] = "seed"
    n_refills: int = 0
    cost_at_refill: float = np.inf
    centers: np.ndarray | None = None
    means: np.ndarray | None = None
    sizes: np.ndarray | None = None
    cost: float = np.inf

    @property
    def pool_key(self) -> tuple:
        return (
            get_sample_size(self.k),
            self.seed[0],
            self.columns and tuple(self.columns),
        )

    def view(self, points: np.ndarray) -> np.ndarray:
        """Select the features of ``points`` used to compute distances. ``means`` retains all features."""
        return points if self.columns is None else points[:, self.columns]

    def start(self, pool: CandidatePool) -> None:
        self.centers, self.step = pool.choose_centers(self.k, self.seed), "move"

    def move(self, stats: np.ndarray) -> None:
        prev_centers, (self.sizes, self.means) = self.centers, geometry.sizes_and_means(
            stats
        )
        self.centers = self.view(self.means)
        self.cost = max(
            0.0,
            float(
                stats[:, 1].sum() - self.sizes @ geometry.squared_norms(self.centers)
            ),
        )
        if len(self.centers) < len(prev_centers):
            # Reseed only while the cost improves: rows that differ only by rounding error never form separate clusters.
            self.step = "refill" if self.cost < self.cost_at_refill else "move"
            self.cost_at_refill = self.cost
        elif np.allclose(self.centers, prev_centers, COST_TOLERANCE, COST_TOLERANCE):
            self.step = "order"

    def draw(self, points: np.ndarray, hashes: np.ndarray) -> WeightedSample:
        seed = (*self.seed, self.n_refills + 1)
        return sample_weighted_points(
            self.view(points), hashes, self.centers, seed, self.k - len(self.centers)
        )

    def refill(self, sample: WeightedSample) -> None:
        self.centers, self.step = (
            np.vstack([self.centers, *get_sampled_points(sample)]),
            "move",
        )
        self.n_refills += 1

    def first_ids(self, points: np.ndarray, ids: pa.Array) -> list[tuple]:
        """Return each cluster's first id in a block, as a sort key that orders empty clusters last."""
        members = (
            geometry.nearest_center(self.view(points), self.centers)
            == np.arange(len(self.centers))[:, None]
        )
        return [
            (0, ids[mask.argmax()].as_py()) if mask.any() else (1,) for mask in members
        ]

    def order(self, first_ids: list[tuple]) -> None:
        order = sorted(range(len(first_ids)), key=first_ids.__getitem__)
        self.centers, self.means, self.sizes = (
            self.centers[order],
            self.means[order],
            self.sizes[order],
        )
        self.step = "finished"


class Sweep:
    """A batch of trials run in lockstep. Trials on the same columns share a candidate pool and matrix products."""

    def __init__(
        self,
        trials: Sequence[KMeansTrial],
        pools: dict[tuple, CandidatePool] | None = None,
    ):
        self.trials = trials
        self._pools = pools or {
            trial.pool_key: CandidatePool(*trial.pool_key[:2])
            for _, trial in self._at("seed")
        }

    @property
    def is_finished(self) -> bool:
        return all(trial.step == "finished" for trial in self.trials)

    def observe(
        self, points: np.ndarray, ids: pa.Array, hashes: np.ndarray
    ) -> Observation:
        """Compute the current step's partial aggregates for one block. Rows must be sorted by id."""
        partials = {
            ("refill", i): trial.draw(points, hashes) for i, trial in self._at("refill")
        }
        partials |= {
            ("order", i): trial.first_ids(points, ids) for i, trial in self._at("order")
        }
        for key, indices in self._grouped("seed").items():
            pool = self._pools[key]
            features = self.trials[indices[0]].view(points)
            if pool.draws_left:
                partials["draw", key] = pool.draw(features, hashes)
            else:
                [partials["weigh", key]] = geometry.compute_cluster_stats(
                    features, [pool.points], features
                )
        for indices in self._grouped("move").values():
            features = self.trials[indices[0]].view(points)
            centers = [self.trials[i].centers for i in indices]
            trial_stats = geometry.compute_cluster_stats(features, centers, points)
            partials |= {
                ("move", i): stats
                for i, stats in zip(indices, trial_stats, strict=True)
            }
        return partials

    def advance(self, aggregates: Observation) -> None:
        """Advance the pools and trials by one step, using the merged aggregates of all blocks."""
        pool_handlers = {"draw": CandidatePool.add, "weigh": CandidatePool.weigh}
        trial_handlers = {
            "move": KMeansTrial.move,
            "refill": KMeansTrial.refill,
            "order": KMeansTrial.order,
        }
        for (step, key), value in aggregates.items():
            if step in pool_handlers:
                pool_handlers[step](self._pools[key], value)
            else:
                trial_handlers[step](self.trials[key], value)
        for key, indices in self._grouped("seed").items():
            if self._pools[key].weights is not None:
                pool = self._pools.pop(key)
                for i in indices:
                    self.trials[i].start(pool)

    def dump(self) -> bytes:
        """Serialize the state as plain values, so that it can be unpickled without this package installed."""
        return pickle.dumps(
            (
                list(map(vars, self.trials)),
                {key: vars(pool) for key, pool in self._pools.items()},
            )
        )

    @classmethod
    def load(cls, serialized: bytes) -> "Sweep":
        trials, pools = pickle.loads(serialized)
        return cls(
            [KMeansTrial(**fields) for fields in trials],
            {key: CandidatePool(**fields) for key, fields in pools.items()},
        )

    def _at(self, step: str) -> Iterator[tuple[int, KMeansTrial]]:
        return ((i, trial) for i, trial in enumerate(self.trials) if trial.step == step)

    def _grouped(self, step: str) -> dict[tuple, list[int]]:
        indices_by_pool = {}
        for i, trial in self._at(step):
            indices_by_pool.setdefault(trial.pool_key, []).append(i)
        return indices_by_pool


def combine(one: Observation, other: Observation) -> Observation:
    """Merge a sweep's partial aggregates from two sets of blocks."""
    reducers = {
        "draw": merge_races,
        "refill": merge_races,
        "weigh": np.add,
        "move": np.add,
        "order": _elementwise_min,
    }
    return {key: reducers[key[0]](value, other[key]) for key, value in one.items()}


def select_best_trial(trials: Sequence[KMeansTrial]) -> KMeansTrial:
    return trials[argmin_with_tolerance(np.array([trial.cost for trial in trials]))]


def _elementwise_min(ones: list[tuple], others: list[tuple]) -> list[tuple]:
    return list(map(min, ones, others))
