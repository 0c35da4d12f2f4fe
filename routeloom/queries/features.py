"""Feature engineering queries for route clustering."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import diagnostics, features
from routeloom.operators.feature_selection import select_features
from routeloom.plans import clustering
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_table


def carrier_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the top carrier, using a separate vocabulary for each run."""
    return features.build_carrier_indicators(
        read_table(spark, data_dir, "route_profiles"), "profile_id", "run_id"
    )


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, mean and scale of each model feature per run."""
    return features.explode_scalers(
        features.fit_scalers(read_table(spark, data_dir, "route_profiles"), ["run_id"])
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the standardized feature matrix over all route profiles, and report those missing a numeric feature."""
    profiles = read_table(spark, data_dir, "route_profiles")
    return clustering.standardize_routes(
        profiles, "profile_id", resolve_output_layout(spark, output_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features, which clustering would double-count."""
    return diagnostics.feature_correlations(
        read_table(spark, data_dir, "route_profiles")
    )


def select_route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the feature subsets with the best cluster separation, and return the best subset of each size."""
    return select_features(read_table(spark, data_dir, "route_profiles"), "profile_id")
