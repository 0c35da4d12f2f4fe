"""Cluster route tables and save labels, summaries, models and diagnostics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import checkpoint, collect_bounded, run_concurrently
from routeloom.operators.blocks import pack_groups
from routeloom.operators.checks import require
from routeloom.operators.diagnostics import (
    cluster_map,
    compute_intercluster_distances,
    summarize_clusters,
)
from routeloom.operators.features import (
    ROUTE_FEATURES,
    FeatureSet,
    Scaler,
    check_vectors,
    explode_feature_values,
    fit_scaler,
    fit_scalers,
    incomplete_routes,
    is_complete,
    scale_groups,
)
from routeloom.operators.filters import MAX_STUDIES
from routeloom.operators.kmeans import (
    DEFAULT_OPTIONS,
    KMeansOptions,
    fit_groups,
    label_groups,
)
from routeloom.operators.model import ClusterModel
from routeloom.operators.silhouette import silhouette_samples, silhouette_summary
from routeloom.operators.training import CANDIDATE_KS, DEFAULT_K, choose_k, train
from routeloom.sources.models import build_group_model_table, load_model, save_model
from routeloom.sources.stages import (
    mark_finished,
    write_csv_stage,
    write_report,
    write_stage,
)
from routeloom.sources.storage import OutputLayout

LABELLED_ROUTES = "labelled_routes"


@dataclass(frozen=True)
class ClusteringResult:
    """The saved outputs of a clustering run. ``labelled`` contains every route, with null labels for incomplete ones."""

    k: int
    model: ClusterModel
    labelled: DataFrame
    summary: DataFrame


def cluster_routes(
    routes: DataFrame,
    id_column: str,
    layout: OutputLayout,
    k: int | None = None,
    diagnostics: bool = False,
    options: KMeansOptions = DEFAULT_OPTIONS,
    features: FeatureSet = ROUTE_FEATURES,
) -> ClusteringResult:
    """Group routes into ``k`` clusters, choosing ``k`` by the elbow method if it is not given.

    Saves the labelled routes, their summary and the model under that ``k``, and reports incomplete routes.
    ``diagnostics`` adds the cost curve, silhouettes, center distances and a two-dimensional map.
    """
    spark = routes.sparkSession
    candidate_ks = CANDIDATE_KS if diagnostics or k is None else ()
    ks = sorted({*candidate_ks, DEFAULT_K if k is None else k})
    training, _ = run_concurrently(
        spark,
        lambda: train(routes, id_column, ks, options, features),
        lambda: _report_incomplete(routes, [id_column], layout, features),
    )
    k = choose_k(training.costs()) if k is None else k
    model = training.model(k)
    labelled = write_stage(training.label(routes, k), layout.result(LABELLED_ROUTES, k))

    def save_summary() -> DataFrame:
        summary = write_stage(
            summarize_clusters(labelled, model.scaler),
            layout.result("cluster_summary", k),
        )
        require(
            _check_summary(summary, model.n_clusters, training.n_routes),
            "every route in one summarised cluster",
        )
        return summary

    actions = [
        save_summary,
        lambda: save_model(spark, model, layout.result("model", k)),
        lambda: _require_complete_vectors(labelled, model.scaler, training.n_routes),
    ]
    if candidate_ks:
        actions.append(
            lambda: write_stage(
                training.elbow_curve(spark).coalesce(1), layout.result("elbow_curve")
            )
        )
    if diagnostics:
        actions += _build_diagnostic_writers(
            labelled, id_column, model, lambda name: layout.result(name, k)
        )
    summary, *_ = run_concurrently(spark, *actions)
    mark_finished(spark, layout.result(LABELLED_ROUTES, k))
    return ClusteringResult(k, model, labelled, summary)


def fit_and_store_model(
    routes: DataFrame,
    id_column: str,
    layout: OutputLayout,
    k: int,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> ClusterModel:
    """Fit and save a model, and return the reloaded copy after verifying that it assigns the same labels."""
    spark = routes.sparkSession
    path = layout.result("model", k)
    fitted = train(routes, id_column, [k], options).model(k)
    save_model(spark, fitted, path)
    loaded = load_model(spark, path)
    expected = (
        fitted.label(routes)
        .withColumnRenamed("cluster_no", "expected")
        .drop("sq_distance")
    )
    n_changed = F.count_if(~F.equal_null("cluster_no", "expected"))
    report = loaded.label(expected).agg(
        n_changed.alias("n_changed"), (n_changed == 0).alias("passed")
    )
    require(report, "the same labels from the saved model")
    return loaded


def standardize_routes(
    routes: DataFrame, id_column: str, layout: OutputLayout
) -> DataFrame:
    """Return the validated feature matrix with one row per route and feature, and report the excluded routes."""
    scaler, n_routes = fit_scaler(routes)
    run_concurrently(
        routes.sparkSession,
        lambda: _report_incomplete(routes, [id_column], layout),
        lambda: _require_complete_vectors(routes, scaler, n_routes),
    )
    return explode_feature_values(scaler.with_vector(routes), scaler, id_column)


def cluster_groups(
    routes: DataFrame,
    by: str,
    id_column: str,
    layout: OutputLayout,
    k: int | Callable[[Column], Column] = DEFAULT_K,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Cluster each group of routes independently, with its own indicators and scaling, in a single job.

    ``by`` is an integer column, and ``k`` a cluster count or a function mapping that column to one. Labels and models
    are saved with ``by`` as a column. Returns the labels, whose ``k`` column is the group's actual cluster count.
    """
    scalers = checkpoint(fit_scalers(routes, [by]))
    n_routes = scalers.agg(F.sum("n_routes")).first()[0] or 0
    blocks = pack_groups(
        scale_groups(routes, scalers, by), by, id_column, n_routes, options.block_rows
    )
    with blocks.held():
        fits = fit_groups(
            blocks, k(F.col("group")) if callable(k) else F.lit(k), options
        )
        labels = label_groups(blocks, fits).withColumnsRenamed(
            {"group": by, "id": id_column}
        )
        saved_labels, *_ = run_concurrently(
            routes.sparkSession,
            lambda: write_stage(labels, layout.result(f"labels_by_{by}")),
            lambda: _save_group_models(
                build_group_model_table(fits, scalers, by), by, layout
            ),
            lambda: _report_incomplete(routes, [by, id_column], layout),
        )
    return saved_labels


def cluster_studies(
    routes: DataFrame,
    studies: DataFrame,
    layout: OutputLayout,
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Cluster each study's routes with its own cluster count, and report studies with no complete routes."""
    studies_with_k = studies.filter(F.col("n_clusters") > 0).select(
        "study_id", "n_clusters"
    )
    map_args = [
        F.lit(value)
        for study in collect_bounded(studies_with_k, MAX_STUDIES, "studies")
        for value in study
    ]

    def get_cluster_count(study_id: Column) -> Column:
        return F.coalesce(
            F.try_element_at(F.create_map(*map_args).cast("map<bigint,int>"), study_id),
            F.lit(DEFAULT_K),
        )

    empty_studies = studies.join(
        routes.filter(is_complete()).select("study_id").distinct(),
        "study_id",
        "left_anti",
    )
    labels, _ = run_concurrently(
        routes.sparkSession,
        lambda: cluster_groups(
            routes, "study_id", "od_ndir", layout, get_cluster_count, options
        ),
        lambda: write_report(empty_studies, layout.report("studies_without_routes")),
    )
    return write_stage(
        routes.join(labels, ["study_id", "od_ndir"]),
        layout.result(f"{LABELLED_ROUTES}_by_study_id"),
    )


def export_clusters(
    routes: DataFrame, model: ClusterModel, layout: OutputLayout
) -> DataFrame:
    """Export the labelled complete routes and the cluster summary as CSV, and return the summary.

    Each cluster count has its own output directories, so re-exporting one does not overwrite the others.
    """
    k = model.n_clusters
    labelled = model.label(routes.filter(is_complete()))
    summary = summarize_clusters(labelled, model.scaler)
    saved_summary, _ = run_concurrently(
        routes.sparkSession,
        lambda: write_csv_stage(summary, layout.result("cluster_summary_csv", k)),
        lambda: write_csv_stage(labelled, layout.result(f"{LABELLED_ROUTES}_csv", k)),
    )
    return saved_summary


def _save_group_models(models: DataFrame, by: str, layout: OutputLayout) -> None:
    saved_models = write_stage(models, layout.result(f"model_by_{by}"))
    summary = saved_models.select(
        by, "cluster_no", "feature", "n_routes", "cluster_mean"
    )
    write_stage(summary, layout.result(f"cluster_summary_by_{by}"))


def _report_incomplete(
    routes: DataFrame,
    id_columns: Sequence[str],
    layout: OutputLayout,
    features: FeatureSet = ROUTE_FEATURES,
) -> None:
    write_report(
        incomplete_routes(routes, id_columns, features.columns),
        layout.report("incomplete_routes"),
    )


def _require_complete_vectors(routes: DataFrame, scaler: Scaler, n_routes: int) -> None:
    require(
        check_vectors(scaler.with_vector(routes), scaler, n_routes),
        "scaling to keep every route and feature",
    )


def _check_summary(summary: DataFrame, n_clusters: int, n_routes: int) -> DataFrame:
    totals = summary.agg(
        F.count("*").alias("n_clusters"),
        F.coalesce(F.sum("n_routes"), F.lit(0)).alias("n_routes"),
    )
    return totals.withColumn(
        "passed", (F.col("n_clusters") == n_clusters) & (F.col("n_routes") == n_routes)
    )


def _build_diagnostic_writers(
    labelled: DataFrame,
    id_column: str,
    model: ClusterModel,
    get_path: Callable[[str], str],
) -> list[Callable[[], object]]:
    def save_silhouettes() -> None:
        scores = silhouette_samples(
            model.scaler.with_vector(labelled), id_column, max(1, model.n_clusters)
        )
        write_stage(
            silhouette_summary(write_stage(scores, get_path("silhouettes"))),
            get_path("silhouette_summary"),
        )

    return [
        save_silhouettes,
        lambda: write_stage(
            compute_intercluster_distances(labelled, model).coalesce(1),
            get_path("center_distances"),
        ),
        lambda: write_stage(cluster_map(labelled, model), get_path("cluster_map")),
    ]
