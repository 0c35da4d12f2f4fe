"""Queries that score routes with saved models and evaluate the clusters. ``k`` selects the model."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import run_concurrently, create_small_df
from routeloom.operators import diagnostics, silhouette, traffic, training
from routeloom.operators.model import ClusterModel
from routeloom.plans.aggregation import save_labelled_tickets
from routeloom.plans.clustering import export_clusters
from routeloom.schemas import DOUBLE, FLAG, INT, NUMERIC_FEATURES, build_schema
from routeloom.sources.models import model_from_table, models_from_table
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_table


def assign_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Assign route profiles to clusters using a saved model, without retraining."""
    labelled, _ = _label_profiles(spark, data_dir, k)
    return labelled.select(
        "profile_id", "run_id", "od_ndir", "cluster_no", "sq_distance"
    )


def cluster_summary(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the per-cluster and overall means of each unscaled feature."""
    return diagnostics.profile_clusters(*_label_profiles(spark, data_dir, k))


def export_cluster_results(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (3, 5),
    output_dir: str | None = None,
) -> DataFrame:
    """Export labelled routes and summaries to CSV for each k in ``ks``, and return the combined summaries."""
    profiles = read_table(spark, data_dir, "route_profiles")
    layout = resolve_output_layout(spark, output_dir)

    def export_for_k(k: int) -> DataFrame:
        summary = export_clusters(
            profiles, _load_saved_model(spark, data_dir, k), layout
        )
        return summary.select(
            F.lit(k).alias("k"), "cluster_no", "n_routes", *NUMERIC_FEATURES
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export_for_k, k) for k in ks]),
    )


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the route profiles and select k at the elbow of the cost curve."""
    models = models_from_table(read_table(spark, data_dir, "saved_models"))
    costs = training.score_models(read_table(spark, data_dir, "route_profiles"), models)
    knee_k = training.find_knee(costs)
    chosen_k = training.choose_k(costs)
    rows = [(k, cost, k == knee_k, chosen_k) for k, cost in costs.items()]
    return create_small_df(
        spark, rows, build_schema(k=INT, wcss=DOUBLE, is_knee=FLAG, chosen_k=INT)
    )


def silhouette_samples(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute the exact silhouette score of each route within its run."""
    labelled, model = _label_profiles(spark, data_dir, k)
    return silhouette.silhouette_samples(
        model.scaler.with_vector(labelled), "profile_id", k, by="run_id"
    )


def silhouette_summary(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Summarize silhouette scores per cluster and per run."""
    return silhouette.silhouette_summary(
        silhouette_samples(spark, data_dir, k), by="run_id"
    )


def approx_silhouette(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Estimate the silhouette score over the route profiles of all runs combined."""
    labelled, model = _label_profiles(spark, data_dir, k)
    return silhouette.estimate_silhouette(
        model.scaler.with_vector(labelled), "profile_id", k
    )


def intercluster_distance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return pairwise distances between clusters, along with the cluster sizes."""
    return diagnostics.compute_intercluster_distances(
        *_label_profiles(spark, data_dir, k)
    )


def cluster_map_2d(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Project each cluster onto the first two principal components, and report its size and spread."""
    return diagnostics.cluster_map(*_label_profiles(spark, data_dir, k))


def cluster_extremes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each cluster, return the ten routes closest to its center and the ten farthest from it."""
    labelled, _ = _label_profiles(spark, data_dir, k)
    extremes = diagnostics.find_cluster_extremes(labelled, "profile_id")
    return extremes.select(
        "cluster_no",
        "side",
        "place",
        "profile_id",
        "od_ndir",
        "top_carrier",
        "sq_distance",
    )


def cluster_migration(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Count route transitions between clusters from one quarter to the next."""
    return diagnostics.count_cluster_transitions(
        read_table(spark, data_dir, "itineraries"),
        _load_saved_model(spark, data_dir, k),
    )


def cluster_carrier_traffic(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Save each ticket with its route's cluster label, and summarize traffic and fares by carrier and cluster."""
    itineraries = read_table(spark, data_dir, "itineraries")
    model = _load_saved_model(spark, data_dir, k)
    return traffic.summarize_carrier_traffic(
        save_labelled_tickets(
            itineraries, model, resolve_output_layout(spark, output_dir)
        )
    )


def feature_drift(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Measure feature drift between the route profiles and a saved model's training data."""
    return diagnostics.feature_drift(
        read_table(spark, data_dir, "route_profiles"),
        _load_saved_model(spark, data_dir, k),
    )


def _load_saved_model(spark: SparkSession, data_dir: str, k: int) -> ClusterModel:
    return model_from_table(read_table(spark, data_dir, "saved_models"), k)


def _label_profiles(
    spark: SparkSession, data_dir: str, k: int
) -> tuple[DataFrame, ClusterModel]:
    model = _load_saved_model(spark, data_dir, k)
    return model.label(read_table(spark, data_dir, "route_profiles")), model
