"""Queries that fit clustering models to routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import cached, run_concurrently
from routeloom.operators import training
from routeloom.operators.filters import ALL_TICKETS, TicketFilter
from routeloom.operators.model_comparison import compare_models
from routeloom.operators.routes import route_features
from routeloom.plans import aggregation, clustering, workflows
from routeloom.queries.studies import ONE_WAY_HUB_TRAFFIC
from routeloom.sources.models import model_from_table, build_model_table
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_raw_tables, read_table

# Features that describe a route's carrier concentration, nonstop share, fare level and distance.
MARKET_FEATURES = ("share_top_carrier", "prop_nonstop", "fare_per_mile", "distance")


def model_route_study(
    spark: SparkSession,
    data_dir: str,
    ticket_filter: TicketFilter = ONE_WAY_HUB_TRAFFIC,
    k: int | None = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Filter prepared tickets, cluster their routes, save the model and diagnostics, and return the labelled routes."""
    itineraries = read_table(spark, data_dir, "itineraries")
    return workflows.model_route_study(
        itineraries, resolve_output_layout(spark, output_dir).root, ticket_filter, k
    ).labelled


def study_cluster_summary(
    spark: SparkSession,
    data_dir: str,
    ticket_filter: TicketFilter = ALL_TICKETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a study with k selected by the elbow method, and return each cluster's size and feature means."""
    itineraries = read_table(spark, data_dir, "itineraries")
    layout = resolve_output_layout(spark, output_dir)
    return workflows.model_route_study(
        itineraries, layout.root, ticket_filter, diagnostics=False
    ).summary


def cluster_route_table(
    spark: SparkSession,
    data_dir: str,
    selected_features: Sequence[str] = MARKET_FEATURES,
    k: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the route table to CSV and cluster the file twice: on all features and on ``selected_features``."""
    layout = resolve_output_layout(spark, output_dir)
    with cached(route_features(read_table(spark, data_dir, "itineraries"))) as routes:
        aggregation.export_routes(routes, layout)

    def cluster_on_features(
        feature_set: str, features: Sequence[str] | None
    ) -> DataFrame:
        table_path = layout.stage(aggregation.ROUTE_CSV)
        results_dir = f"{layout.root}/feature_sets/{feature_set}"
        result = workflows.cluster_route_csv(
            spark, table_path, results_dir, features, k
        )
        return result.labelled.select(
            F.lit(feature_set).alias("feature_set"),
            "od_ndir",
            F.lit(len(result.model.scaler.features)).alias("n_features"),
            F.isnotnull("cluster_no").alias("is_used"),
            "cluster_no",
            "sq_distance",
        )

    all_features_df, selected_features_df = run_concurrently(
        spark,
        lambda: cluster_on_features("all", None),
        lambda: cluster_on_features("chosen", selected_features),
    )
    return all_features_df.union(selected_features_df)


def raw_to_route_clusters(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw tickets and coupons to labelled routes, reusing completed stages in ``output_dir``."""
    tickets, coupons = read_raw_tables(spark, data_dir)
    return workflows.raw_to_route_clusters(
        tickets, coupons, resolve_output_layout(spark, output_dir).root, k
    )


def cluster_routes(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Cluster all route profiles together, save the labels, summary and model, and return the labels."""
    profiles = read_table(spark, data_dir, "route_profiles")
    labelled = clustering.cluster_routes(
        profiles, "profile_id", resolve_output_layout(spark, output_dir), k
    ).labelled
    return labelled.dropna(subset="cluster_no").select(
        "profile_id", "run_id", "od_ndir", "cluster_no", "sq_distance"
    )


def cluster_routes_auto_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all route profiles with k selected by the elbow method, and return the labels."""
    profiles = read_table(spark, data_dir, "route_profiles")
    result = clustering.cluster_routes(
        profiles, "profile_id", resolve_output_layout(spark, output_dir)
    )
    chosen_k = F.lit(result.k).alias("chosen_k")
    return result.labelled.dropna(subset="cluster_no").select(
        "profile_id", chosen_k, "cluster_no", "sq_distance"
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each candidate k and return the costs for the elbow plot."""
    profiles = read_table(spark, data_dir, "route_profiles")
    return training.train(profiles, "profile_id", training.CANDIDATE_KS).elbow_curve(
        spark
    )


def fit_route_model(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Fit a model to all route profiles, save it with its scaler, and return the reloaded model as a table."""
    profiles = read_table(spark, data_dir, "route_profiles")
    model = clustering.fit_and_store_model(
        profiles, "profile_id", resolve_output_layout(spark, output_dir), k
    )
    return build_model_table(spark, model).drop(
        "k", "feature_no", "is_indicator", "cost"
    )


def refine_saved_model(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Refit a saved model on the current routes, warm-starting from its centers, and return the updated centers."""
    saved_model = model_from_table(read_table(spark, data_dir, "saved_models"), k)
    model, n_iterations = training.refine_model(
        read_table(spark, data_dir, "route_profiles"), "profile_id", saved_model
    )
    centers = build_model_table(spark, model).select(
        "cluster_no", "feature", "center", "n_routes"
    )
    return centers.withColumn("n_rounds", F.lit(n_iterations))


def cluster_each_run(
    spark: SparkSession, data_dir: str, k: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Cluster each run's route profiles independently, save one model per run, and return the labels."""
    profiles = read_table(spark, data_dir, "route_profiles")
    labelled = clustering.cluster_groups(
        profiles, "run_id", "profile_id", resolve_output_layout(spark, output_dir), k
    )
    return labelled.select("profile_id", "run_id", "cluster_no", "sq_distance")


def cluster_each_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter, aggregate and cluster all studies in one batch, using each study's own k."""
    studies = read_table(spark, data_dir, "studies")
    layout = resolve_output_layout(spark, output_dir)
    routes = aggregation.save_study_routes(
        read_table(spark, data_dir, "itineraries"), studies, layout
    )
    labelled = clustering.cluster_studies(routes, studies, layout)
    return labelled.select(
        "study_id", "od_ndir", "n_tickets", "k", "cluster_no", "sq_distance"
    )


def compare_cluster_models(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster the route profiles with alternative algorithms and compare their assignments with k-means."""
    return compare_models(
        read_table(spark, data_dir, "route_profiles"), "profile_id", k
    )
