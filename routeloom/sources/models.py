"""Persist cluster models as tables with one row per model, cluster and feature.

Each model is stored with its feature order and scaling parameters, so it is self-contained for inference
and can be queried from any SQL tool.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import collect_bounded, create_small_df
from routeloom.operators.features import CARRIER_PREFIX, Scaler
from routeloom.operators.model import ClusterModel
from routeloom.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LONG,
    NUMERIC_FEATURES,
    TABLE_SCHEMAS,
    build_schema,
)
from routeloom.sources.stages import read_stage, write_stage

MODEL_SCHEMA = build_schema(
    TABLE_SCHEMAS["saved_models"],
    feature_no=INT,
    is_indicator=FLAG,
    n_routes=LONG,
    cost=DOUBLE,
)
MAX_MODEL_ROWS = 1_000_000


def build_model_table(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Serialize ``model`` to a DataFrame with one row per cluster and feature."""
    k, scaler = model.n_clusters, model.scaler
    sizes = [None] * k if model.sizes is None else model.sizes.tolist()
    rows = [
        (
            k,
            cluster,
            feature,
            center[i],
            mean,
            scale,
            i,
            i >= scaler.n_columns,
            sizes[cluster],
            model.cost,
        )
        for cluster, center in enumerate(model.centers.tolist())
        for i, (feature, mean, scale) in enumerate(
            zip(scaler.features, scaler.means, scaler.scales, strict=True)
        )
    ]
    return create_small_df(spark, rows, MODEL_SCHEMA)


def build_group_model_table(
    fits_df: DataFrame, scalers_df: DataFrame, group_column: str
) -> DataFrame:
    """Serialize one model per group. Each group's rows can be loaded as a standalone model.

    The result also serves as the cluster summary: ``cluster_mean`` is the feature's unscaled mean in the cluster.
    """
    clusters_df = fits_df.selectExpr(
        f"`group` AS {group_column}",
        "size(centers) AS k",
        "cost",
        "posexplode(arrays_zip(centers, sizes)) AS (cluster_no, fit)",
    )
    return (
        clusters_df.join(scalers_df.select(group_column, "scaling"), group_column)
        .selectExpr("*", "posexplode(scaling) AS (feature_no, entry)")
        .selectExpr(
            "*", "entry.*", "fit.centers[feature_no] AS center", "fit.sizes AS n_routes"
        )
        .withColumn("is_indicator", F.col("feature_no") >= len(NUMERIC_FEATURES))
        .selectExpr(
            group_column,
            *MODEL_SCHEMA.names,
            "center * feature_scale + feature_mean AS cluster_mean",
        )
    )


def save_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    write_stage(build_model_table(spark, model).coalesce(1), path)


def load_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model written by :func:`save_model`."""
    return _model_from_rows(
        collect_bounded(
            read_stage(spark, path, MODEL_SCHEMA), MAX_MODEL_ROWS, "model rows"
        )
    )


def models_from_table(models_df: DataFrame) -> dict[int, ClusterModel]:
    """Load all models in a table, keyed by ``k``."""
    rows_by_k = defaultdict(list)
    for row in collect_bounded(models_df, MAX_MODEL_ROWS, "model rows"):
        rows_by_k[row.k].append(row)
    return {k: _model_from_rows(rows_by_k[k]) for k in sorted(rows_by_k)}


def model_from_table(models_df: DataFrame, k: int) -> ClusterModel:
    """Load the model with ``k`` clusters from a table of models."""
    models = models_from_table(models_df.filter(F.col("k") == k))
    if k not in models:
        raise LookupError(f"no saved model has {k} clusters")
    return models[k]


def _scaler_from_rows(rows: Sequence[Row]) -> Scaler:
    """Deserialize the scaler from model rows.

    Tables without ``is_indicator`` contain only the standard features, so order and type are inferred from the names.
    """
    row_by_feature = {row.feature: row for row in rows}
    if rows and rows[0].asDict().get("is_indicator") is not None:
        features = sorted(
            row_by_feature, key=lambda name: row_by_feature[name].feature_no
        )
        numeric_columns = [
            name for name in features if not row_by_feature[name].is_indicator
        ]
    else:
        numeric_columns = [name for name in NUMERIC_FEATURES if name in row_by_feature]
        features = numeric_columns + sorted(
            name for name in row_by_feature if name.startswith(CARRIER_PREFIX)
        )
    if unknown_features := row_by_feature.keys() - set(features):
        raise ValueError(
            f"the model has features that routes lack: {sorted(unknown_features)}"
        )
    scaling = (
        tuple(row_by_feature[name][stat] for name in features)
        for stat in ("feature_mean", "feature_scale")
    )
    return Scaler(tuple(features), *scaling, len(numeric_columns))


def _model_from_rows(rows: Sequence[Row]) -> ClusterModel:
    scaler = _scaler_from_rows(rows)
    features = scaler.features
    row_by_key = {(row.cluster_no, row.feature): row for row in rows}
    clusters = range(len({row.cluster_no for row in rows}))
    centers = np.array(
        [
            [row_by_key[cluster, name].center for name in features]
            for cluster in clusters
        ]
    )
    if not rows or rows[0].asDict().get("n_routes") is None:
        return ClusterModel(scaler, centers)
    sizes = np.array(
        [row_by_key[cluster, features[0]].n_routes for cluster in clusters]
    )
    return ClusterModel(scaler, centers, sizes, rows[0].cost)
