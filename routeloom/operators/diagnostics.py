"""Diagnostics for interpreting clustering results. ``labelled`` is the output of :meth:`ClusterModel.label`."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.execution import create_small_df
from routeloom.functions.logic import first_match, quoted
from routeloom.operators.blocks import sum_over_batches, vectors_to_matrix
from routeloom.operators.features import (
    Scaler,
    fit_scaler,
    fit_scalers,
    indicator_column,
    is_complete,
    explode_scalers,
    sql_number,
    with_carrier_indicators,
)
from routeloom.operators.model import ClusterModel
from routeloom.operators.routes import route_features
from routeloom.schemas import (
    REPORTED_PERIOD_COLUMNS,
    DOUBLE,
    INT,
    LONG,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)


def summarize_clusters(labelled: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the route count, unscaled feature means and share of routes led by each carrier per non-empty cluster."""
    features = map(quoted, [*scaler.columns, *map(indicator_column, scaler.carriers)])
    encoded_routes = with_carrier_indicators(
        labelled.filter(is_complete(scaler.columns)), scaler.carriers
    )
    mean_exprs = [F.expr(f"avg({name}) AS {name}") for name in features]
    return encoded_routes.groupBy("cluster_no").agg(
        F.count("*").alias("n_routes"), *mean_exprs
    )


def profile_clusters(labelled: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the unscaled cluster mean and overall mean for each non-empty cluster and model feature."""
    sizes, means = _compute_cluster_means(labelled, model)
    overall_means = sizes @ means / max(1, sizes.sum())
    rows = [
        (
            cluster,
            feature,
            sizes[cluster],
            means[cluster, feature_idx],
            overall_means[feature_idx],
        )
        for cluster in np.flatnonzero(sizes)
        for feature_idx, feature in enumerate(model.scaler.features)
    ]
    schema = build_schema(
        cluster_no=INT,
        feature=TEXT,
        n_routes=LONG,
        cluster_mean=DOUBLE,
        overall_mean=DOUBLE,
    )
    return create_small_df(labelled.sparkSession, rows, schema)


def compute_intercluster_distances(
    labelled: DataFrame, model: ClusterModel
) -> DataFrame:
    """Return the sizes of each cluster pair and the distances between their model centers and between their means."""
    sizes, means = _compute_cluster_means(labelled, model)
    rows = []
    for a, b in combinations(range(model.n_clusters), 2):
        center_distance = np.linalg.norm(model.centers[a] - model.centers[b])
        centroid_distance = (
            np.linalg.norm((means[a] - means[b]) / model.scaler.scales)
            if sizes[a] and sizes[b]
            else None
        )
        rows.append((a, b, sizes[a], sizes[b], center_distance, centroid_distance))
    schema = build_schema(
        cluster_a=INT,
        cluster_b=INT,
        n_routes_a=LONG,
        n_routes_b=LONG,
        center_distance=DOUBLE,
        centroid_distance=DOUBLE,
    )
    return create_small_df(labelled.sparkSession, rows, schema)


def cluster_map(labelled: DataFrame, model: ClusterModel) -> DataFrame:
    """Project each non-empty cluster onto the first two principal components and report its size and spread.

    Each component's sign is chosen to make its largest loading positive, so results are comparable across runs.
    """
    scaler = model.scaler
    mean, covariance = _compute_mean_and_covariance(labelled, scaler)
    coordinates = {"pc2": F.lit(0.0)}
    for name, axis in zip(
        ("pc1", "pc2"), np.linalg.eigh(covariance).eigenvectors.T[::-1]
    ):
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        terms = [
            f"{column} * {sql_number(loading)}"
            for column, loading in zip(scaler.scaled_columns, axis)
        ]
        coordinates[name] = F.expr(f"{' + '.join(terms)} - {sql_number(mean @ axis)}")
    return (
        scaler.with_scaled_columns(labelled.filter(is_complete(scaler.columns)))
        .withColumns(coordinates)
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("n_routes"),
            F.avg("pc1").alias("pc1"),
            F.avg("pc2").alias("pc2"),
            F.sqrt(F.var_pop("pc1") + F.var_pop("pc2")).alias("spread"),
        )
    )


def find_cluster_extremes(
    labelled: DataFrame, id_column: str, n_routes: int = 10
) -> DataFrame:
    """Return the ``n_routes`` routes nearest to (``typical``) and farthest from (``unusual``) each cluster's center.

    Spark applies the top-N limit per task before the shuffle, so a large cluster is never sorted in a single task.
    """
    distance = F.col("sq_distance")
    sort_key = F.when(F.col("side") == "typical", distance).otherwise(-distance)
    return (
        labelled.filter(is_complete())
        .withColumn("side", F.explode(F.lit(["typical", "unusual"])))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("cluster_no", "side").orderBy(sort_key, id_column)
            ),
        )
        .filter(F.col("place") <= n_routes)
    )


def count_cluster_transitions(itineraries: DataFrame, model: ClusterModel) -> DataFrame:
    """Count route transitions between the clusters of ``model`` across consecutive quarters."""
    quarterly_routes = route_features(
        itineraries, ["od_ndir", *REPORTED_PERIOD_COLUMNS]
    ).filter(is_complete())
    quarter_idx = F.col("survey_year").cast("bigint") * 4 + F.col("survey_quarter")
    prev_quarter_window = (
        Window.partitionBy("od_ndir").orderBy(quarter_idx).rangeBetween(-1, -1)
    )
    return (
        model.label(quarterly_routes)
        .withColumn(
            "clusters_before", F.collect_list("cluster_no").over(prev_quarter_window)
        )
        .withColumn("from_cluster", F.explode("clusters_before"))
        .groupBy(
            *REPORTED_PERIOD_COLUMNS,
            "from_cluster",
            F.col("cluster_no").alias("to_cluster"),
        )
        .agg(F.count("*").alias("n_routes"), F.sum("n_tickets").alias("n_tickets"))
    )


def feature_drift(routes: DataFrame, model: ClusterModel) -> DataFrame:
    """Compare feature means over complete routes with the model's training means to detect when to refit.

    ``shift`` is measured in the model's standard deviations. ``status`` is ``new`` for a carrier unknown to the
    model, ``gone`` for a feature no longer present in any route, and ``known`` otherwise.
    """
    scaler = model.scaler
    schema = build_schema(feature=TEXT, model_mean=DOUBLE, model_scale=DOUBLE)
    baseline = create_small_df(
        routes.sparkSession,
        zip(scaler.features, scaler.means, scaler.scales, strict=True),
        schema,
    )
    status = first_match(
        {"new": F.isnull("model_mean"), "gone": F.isnull("feature_mean")}, "known"
    )
    current_mean = F.coalesce("feature_mean", F.lit(0.0))
    return baseline.join(
        explode_scalers(fit_scalers(routes)), "feature", "full"
    ).select(
        "feature",
        status.alias("status"),
        "model_mean",
        current_mean.alias("current_mean"),
        ((current_mean - F.col("model_mean")) / F.col("model_scale")).alias("shift"),
    )


def feature_correlations(routes: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each numeric feature pair over complete routes, or null if either is constant."""
    scaler, n_routes = fit_scaler(routes)
    _, covariance = _compute_mean_and_covariance(routes, scaler)
    stddevs = np.sqrt(covariance.diagonal())
    rows = []
    for feature_a, feature_b in combinations(sorted(NUMERIC_FEATURES), 2):
        a = scaler.features.index(feature_a)
        b = scaler.features.index(feature_b)
        scale = stddevs[a] * stddevs[b]
        rows.append(
            (
                feature_a,
                feature_b,
                n_routes,
                np.clip(covariance[a, b] / scale, -1, 1) if scale else None,
            )
        )
    schema = build_schema(
        feature_a=TEXT, feature_b=TEXT, n_routes=LONG, correlation=DOUBLE
    )
    return create_small_df(routes.sparkSession, rows, schema)


def _compute_cluster_means(
    labelled: DataFrame, model: ClusterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and unscaled mean vector of each cluster, with zeros for empty clusters."""
    scaler = model.scaler
    columns = [*scaler.columns, *map(indicator_column, scaler.carriers)]
    sizes = np.zeros(model.n_clusters, np.int64)
    means = np.zeros((model.n_clusters, len(columns)))
    for cluster in summarize_clusters(labelled, scaler).collect():
        sizes[cluster.cluster_no], means[cluster.cluster_no] = cluster.n_routes, [
            cluster[name] for name in columns
        ]
    return sizes, means


def _compute_mean_and_covariance(
    routes: DataFrame, scaler: Scaler
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of the scaled vectors in a single pass."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        points = np.column_stack(
            [np.ones(batch.num_rows), vectors_to_matrix(batch["vector"])]
        )
        return points.T @ points

    size = 1 + len(scaler.features)
    gram_matrix = sum_over_batches(
        scaler.with_vector(routes).select("vector"), compute_gram_matrix, (size, size)
    )
    moments = gram_matrix / max(1.0, gram_matrix[0, 0])
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)
