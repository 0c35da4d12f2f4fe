"""Fit cluster models to routes, and choose the number of clusters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from routeloom.execution import create_small_df
from routeloom.functions import geometry
from routeloom.functions.kmeans_steps import KMeansTrial
from routeloom.operators.blocks import (
    sum_over_batches,
    vectors_to_matrix,
    pack_population,
)
from routeloom.operators.features import ROUTE_FEATURES, FeatureSet, Scaler, fit_scaler
from routeloom.operators.kmeans import (
    DEFAULT_OPTIONS,
    KMeansOptions,
    fit_population,
    refine_centers,
)
from routeloom.operators.model import ClusterModel
from routeloom.schemas import DOUBLE, FLAG, INT, LONG, build_schema

CANDIDATE_KS = range(2, 18)
DEFAULT_K = 3
MAX_REFINE_ITERATIONS = 300


@dataclass(frozen=True)
class TrainingResult:
    """Models fitted to one set of routes, keyed by the requested cluster count."""

    scaler: Scaler
    n_routes: int
    fits: Mapping[int, KMeansTrial]

    def model(self, k: int) -> ClusterModel:
        """Return the model for ``k``. It has fewer clusters if there were fewer than ``k`` distinct routes."""
        if not self.n_routes:
            return ClusterModel(self.scaler, np.empty((0, len(self.scaler.features))))
        fit = self.fits[k]
        return ClusterModel(self.scaler, fit.centers, fit.sizes, fit.cost)

    def label(self, routes: DataFrame, k: int) -> DataFrame:
        """Label the training routes and add their squared distance to the cluster center, which is the cluster mean."""
        return self.model(k).label(routes)

    def costs(self, ks: Sequence[int] = CANDIDATE_KS) -> dict[int, float]:
        """Return the within-cluster sum of squares for each ``k`` in ``ks`` whose fit has exactly ``k`` clusters."""
        return {
            k: fit.cost
            for k, fit in sorted(self.fits.items())
            if k in ks and len(fit.centers) == k
        }

    def elbow_curve(
        self, spark: SparkSession, ks: Sequence[int] = CANDIDATE_KS
    ) -> DataFrame:
        """Return the data for an elbow plot, with the knee flagged."""
        costs = self.costs(ks)
        knee = find_knee(costs)
        rows = [
            (k, self.n_routes, _total_scatter(self.fits[min(costs)]), cost, k == knee)
            for k, cost in costs.items()
        ]
        return create_small_df(
            spark,
            rows,
            build_schema(
                k=INT, n_routes=LONG, total_ss=DOUBLE, wcss=DOUBLE, is_knee=FLAG
            ),
        )


def train(
    routes: DataFrame,
    id_column: str,
    ks: Sequence[int],
    options: KMeansOptions = DEFAULT_OPTIONS,
    features: FeatureSet = ROUTE_FEATURES,
) -> TrainingResult:
    """Fit a scaler on the complete routes, then fit k-means for each of ``ks``. Ids must be unique."""
    scaler, n_routes = fit_scaler(routes, features)
    if not n_routes:
        return TrainingResult(scaler, 0, {})
    blocks = pack_population(
        scaler.with_vector(routes), id_column, n_routes, options.block_rows
    )
    with blocks.held():
        return TrainingResult(
            scaler,
            n_routes,
            {fit.k: fit for fit in fit_population(blocks, ks, options)},
        )


def refine_model(
    routes: DataFrame,
    id_column: str,
    model: ClusterModel,
    options: KMeansOptions = DEFAULT_OPTIONS,
    max_iterations: int = MAX_REFINE_ITERATIONS,
) -> tuple[ClusterModel, int]:
    """Refit a model with a warm start from its centers and scaler, so that cluster numbers stay stable.

    Returns the new model and the number of iterations run.
    """
    blocks = pack_population(
        model.scaler.with_vector(routes),
        id_column,
        max(1, routes.count()),
        options.block_rows,
    )
    with blocks.held():
        centers, sizes, n_iterations = refine_centers(
            blocks, model.centers, max_iterations
        )
    return ClusterModel(model.scaler, centers, sizes), n_iterations


def score_models(
    routes: DataFrame, models: Mapping[int, ClusterModel]
) -> dict[int, float]:
    """Compute each model's sum of squared distances from the complete routes to their nearest center, in one pass."""
    if not models:
        return {}
    scalers = {model.scaler for model in models.values()}
    identity_scaler = Scaler.identity(
        sorted({name for scaler in scalers for name in scaler.columns}),
        sorted({code for scaler in scalers for code in scaler.carriers}),
    )
    features = identity_scaler.features

    def compute_costs(batch: pa.RecordBatch) -> np.ndarray:
        raw = vectors_to_matrix(batch["raw_vector"])
        points = {
            scaler: (
                raw[:, [features.index(name) for name in scaler.features]]
                - scaler.means
            )
            / scaler.scales
            for scaler in scalers
        }
        distances = (
            geometry.squared_distances(points[model.scaler], model.centers)
            for model in models.values()
        )
        return np.array(
            [model_distances.min(axis=0).sum() for model_distances in distances]
        )

    totals = sum_over_batches(
        identity_scaler.with_vector(routes).select("raw_vector"),
        compute_costs,
        (len(models),),
    )
    return dict(zip(models, totals.tolist(), strict=True))


def choose_k(costs: Mapping[int, float]) -> int:
    """Return the cluster count at the knee of a cost curve, or ``DEFAULT_K`` if there is no knee."""
    return find_knee(costs) or DEFAULT_K


def find_knee(costs: Mapping[int, float]) -> int | None:
    """Find the knee of a decreasing cost curve, if any, using the Kneedle method (Satopaa et al., 2011).

    With both axes normalized to [0, 1], the knee is the first local maximum of the curve's gap below the
    diagonal after which the gap drops by more than one step before the next local maximum.
    """
    ks = sorted(costs)
    x = np.array(ks)
    y = np.array([costs[k] for k in ks])
    if len(ks) < 3 or not np.ptp(y):
        return None
    gap = 1 - (y - y.min()) / np.ptp(y) - (x - x.min()) / np.ptp(x)
    last_index = len(ks) - 1
    peak_index = None
    for i in range(1, last_index + 1):
        if i < last_index and gap[i] >= max(gap[i - 1], gap[i + 1]):
            peak_index = i
        elif peak_index is not None and gap[i] < gap[peak_index] - 1 / last_index:
            return ks[peak_index]
    return None


def _total_scatter(fit: KMeansTrial) -> float:
    """Return the total sum of squares about the overall mean, which is the origin for scaled features."""
    return float(fit.cost + fit.sizes @ geometry.squared_norms(fit.centers))
