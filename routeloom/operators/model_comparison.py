"""Cluster routes with alternative algorithms and measure their agreement with k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from routeloom.execution import cached, run_concurrently, create_small_df, task_count
from routeloom.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions
from routeloom.operators.training import DEFAULT_K, train
from routeloom.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)

# MLlib's bisecting k-means has no convergence criterion and runs this many iterations for every split.
BISECTING_ITERATIONS = 50

# The mixture has converged when an iteration improves the mean log-likelihood per route by less than this.
MIXTURE_TOLERANCE = 1e-6
MAX_MIXTURE_ITERATIONS = 10_000

# The last proportion in each set is collinear with the others and would make the mixture's covariance singular.
_REDUNDANT_SHARE_COLUMNS = ("prop_mixed", "prop_multistop")

_RESULT_SCHEMA = build_schema(
    model=TEXT,
    n_clusters=INT,
    n_routes=LONG,
    smallest_cluster=LONG,
    wcss=DOUBLE,
    adjusted_rand=DOUBLE,
    mutual_information=DOUBLE,
    is_converged=FLAG,
)


def compare_models(
    routes: DataFrame,
    id_column: str,
    k: int = DEFAULT_K,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fit k-means, bisecting k-means and a Gaussian mixture on complete routes, and return one row per model.

    ``wcss`` is the within-cluster sum of squares in the shared scaled feature space. The adjusted Rand index and
    normalized mutual information measure agreement with k-means: 1 is identical, 0 unrelated.
    Binary indicators are excluded from the mixture because its components would collapse on them. If the routes
    cannot form two clusters, only the k-means row is returned. ``is_converged`` indicates whether a fit met its
    convergence criterion, and is null for bisecting k-means, which has none.
    """
    spark = routes.sparkSession
    training = train(routes, id_column, [k], options)
    model = training.model(k)
    n_features = len(training.scaler.features)
    if not training.n_routes:
        return create_small_df(spark, [], _RESULT_SCHEMA)

    # MLlib's initialization depends on partitioning, so partition and sort by id for reproducible results.
    n_tasks = task_count(spark, training.n_routes)
    sorted_routes = routes.repartition(n_tasks, id_column).sortWithinPartitions(
        id_column
    )
    vectors = training.scaler.with_vector(model.label(sorted_routes)).select(
        F.col("cluster_no").alias("kmeans"), "vector"
    )
    with cached(vectors):
        labelled = vectors.withColumns(_model_inputs())
        converged = {"kmeans": True}
        if model.n_clusters > 1:
            params = {"k": model.n_clusters, "seed": options.seed}
            bisecting = BisectingKMeans(
                featuresCol="features", predictionCol="bisecting_kmeans", **params
            )
            mixture = GaussianMixture(
                featuresCol="continuous", predictionCol="gaussian_mixture", **params
            )
            bisecting.setMaxIter(BISECTING_ITERATIONS)
            mixture.setMaxIter(MAX_MIXTURE_ITERATIONS).setTol(
                MIXTURE_TOLERANCE * training.n_routes
            )
            bisecting_model, mixture_model = run_concurrently(
                spark, lambda: bisecting.fit(labelled), lambda: mixture.fit(labelled)
            )
            labelled = mixture_model.transform(bisecting_model.transform(labelled))
            converged["bisecting_kmeans"] = None
            converged["gaussian_mixture"] = (
                mixture_model.summary.numIter < MAX_MIXTURE_ITERATIONS
            )
        cells = _cross_tabulate(labelled, list(converged), n_features)
    return create_small_df(
        spark,
        [
            (*_summarize_model(name, cells), is_converged)
            for name, is_converged in converged.items()
        ],
        _RESULT_SCHEMA,
    )


def adjusted_rand_index(table: np.ndarray) -> float:
    """Compute the adjusted Rand index of two clusterings from their contingency table (Hubert and Arabie, 1985)."""
    joint_pairs, row_pairs, column_pairs, total_pairs = (
        np.sum(counts * (counts - 1) / 2)
        for counts in (table, table.sum(axis=1), table.sum(axis=0), table.sum())
    )
    if joint_pairs == row_pairs == column_pairs:
        return 1.0
    expected = row_pairs * column_pairs / total_pairs
    return float((joint_pairs - expected) / ((row_pairs + column_pairs) / 2 - expected))


def normalized_mutual_information(table: np.ndarray) -> float:
    """Compute the mutual information of two clusterings, normalized by the mean of their entropies."""
    joint_entropy, row_entropy, column_entropy = (
        _entropy(counts) for counts in (table, table.sum(axis=1), table.sum(axis=0))
    )
    return (
        2 - 2 * joint_entropy / (row_entropy + column_entropy) if joint_entropy else 1.0
    )


def _model_inputs() -> dict[str, Column]:
    # MLlib bisects a cluster by perturbing its center in proportion to its norm, which fails at the origin.
    # Appending a constant feature shifts the scaled vectors off the origin without changing distances.
    shifted_vector = F.array_append("vector", 1.0)
    continuous = F.array(
        *[
            F.get("vector", i)
            for i, name in enumerate(NUMERIC_FEATURES)
            if name not in _REDUNDANT_SHARE_COLUMNS
        ]
    )
    return {
        "features": array_to_vector(shifted_vector),
        "continuous": array_to_vector(continuous),
    }


def _cross_tabulate(
    labelled: DataFrame, label_columns: Sequence[str], n_features: int
) -> list[Row]:
    """Collect the route count, mean vector and sum of squared deviations per label combination (at most k^3 rows)."""
    mean = ", ".join(f"avg(vector[{i}])" for i in range(n_features))
    variance = " + ".join(f"var_pop(vector[{i}])" for i in range(n_features))
    statistics = [
        "count(*) AS size",
        f"array({mean}) AS mean",
        f"count(*) * ({variance}) AS scatter",
    ]
    return labelled.groupBy(*label_columns).agg(*map(F.expr, statistics)).collect()


def _summarize_model(name: str, cells: Sequence[Row]) -> tuple:
    clusters = sorted({cell[name] for cell in cells})
    table = np.zeros((len(clusters), 1 + max(cell.kmeans for cell in cells)))
    sums = np.zeros((len(clusters), len(cells[0].mean)))
    for cell in cells:
        table[clusters.index(cell[name]), cell.kmeans] += cell.size
        sums[clusters.index(cell[name])] += cell.size * np.array(cell.mean)
    sizes = table.sum(axis=1)
    means = dict(zip(clusters, sums / sizes[:, None], strict=True))
    wcss = sum(
        cell.scatter + cell.size * np.square(cell.mean - means[cell[name]]).sum()
        for cell in cells
    )
    agreement = adjusted_rand_index(table), normalized_mutual_information(table)
    return name, len(clusters), int(sizes.sum()), int(sizes.min()), wcss, *agreement


def _entropy(counts: np.ndarray) -> float:
    probabilities = counts[counts > 0] / counts.sum()
    return float(-(probabilities * np.log(probabilities)).sum())
