"""Route-level queries over prepared tickets."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import route_reports, routes
from routeloom.plans import aggregation
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_table


def route_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each route's features: cabin mix, stop mix, top carrier, fare and averages."""
    return aggregation.save_routes(
        read_table(spark, data_dir, "itineraries"),
        resolve_output_layout(spark, output_dir),
    )


def route_features_by_least_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route features using each route's least frequent carrier instead of its top carrier."""
    return routes.route_features(
        read_table(spark, data_dir, "itineraries"), rule="least"
    )


def route_indicator_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each route's numeric features and one-hot encoded top carrier to CSV for downstream tools."""
    itineraries = read_table(spark, data_dir, "itineraries")
    layout = resolve_output_layout(spark, output_dir)
    return aggregation.export_routes(
        aggregation.save_routes(itineraries, layout).drop("n_tickets"), layout
    )


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct routes with their quarter and direction coverage."""
    return route_reports.distinct_routes(read_table(spark, data_dir, "itineraries"))


def route_carrier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ticket count, share and rank per route."""
    return routes.compute_carrier_shares(read_table(spark, data_dir, "itineraries"))


def route_top_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's most and least frequent carriers with their shares."""
    return routes.find_leading_carriers(read_table(spark, data_dir, "itineraries"))


def state_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route features at the state-pair level."""
    return route_reports.state_pair_features(read_table(spark, data_dir, "itineraries"))


def route_quarter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's quarterly traffic, fare and top carrier year over year."""
    return route_reports.quarter_trends(read_table(spark, data_dir, "itineraries"))


def fares_by_stops_and_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare-per-mile quartiles by carrier, stop class and cabin."""
    return route_reports.fares_by_stops_and_cabin(
        read_table(spark, data_dir, "itineraries")
    )


def route_fare_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether each ticket's fare per mile is an outlier for its route, and save the bounds and flags."""
    return aggregation.save_flagged_fares(
        read_table(spark, data_dir, "itineraries"),
        resolve_output_layout(spark, output_dir),
    )


def approx_route_median_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median fare per mile in a single pass."""
    return route_reports.approx_median_fares(read_table(spark, data_dir, "itineraries"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct route and itinerary counts, per quarter and overall, to size a study cheaply."""
    return route_reports.approx_distinct_counts(
        read_table(spark, data_dir, "itineraries")
    )
