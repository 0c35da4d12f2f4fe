"""Pipeline entry points. Each quarter is ingested once and can be reused across modelling runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import cached, run_concurrently, create_small_df
from routeloom.functions.periods import in_periods
from routeloom.functions.tickets import DEFAULT_LIMITS, FareLimits
from routeloom.operators.features import FeatureSet
from routeloom.operators.filters import ALL_TICKETS, TicketFilter
from routeloom.operators.kmeans import DEFAULT_OPTIONS, KMeansOptions
from routeloom.operators.routes import CarrierRule
from routeloom.plans import aggregation, clustering, landing, preparation
from routeloom.schemas import (
    DOUBLE,
    INT,
    ROUTE_FEATURES_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from routeloom.sources.archives import ARCHIVE_NAME_PATTERN, read_archive_files
from routeloom.sources.csv_files import list_files, read_lines
from routeloom.sources.stages import get_completion_time, read_feature_csv, read_stage
from routeloom.sources.storage import OutputLayout

log = logging.getLogger(__name__)

# An extracted file's name must contain either "ticket" or "coupon", but not both.
CSV_NAMES = {
    "ticket": r"(?i)^(?!.*coupon).*ticket.*\.csv$",
    "coupon": r"(?i)^(?!.*ticket).*coupon.*\.csv$",
}


def ingest_folder(
    spark: SparkSession,
    input_dir: str,
    year: int,
    quarter: int,
    output_dir: str,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run :func:`ingest_quarter` on the zip files under ``input_dir``, and report files with unrecognized names."""
    landing.report_unknown_files(
        spark, input_dir, ARCHIVE_NAME_PATTERN, OutputLayout(output_dir)
    )
    return ingest_quarter(
        read_archive_files(spark, input_dir), year, quarter, output_dir, limits
    )


def ingest_quarter(
    archives: DataFrame,
    year: int,
    quarter: int,
    output_dir: str,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Ingest one quarter's archives into the raw tables and prepared stages, and return its prepared tickets.

    Corrupt archives, archives containing another period and invalid lines are quarantined. A rerun overwrites
    only this quarter. If the quarter has no archives, stored data is unchanged and the result is empty.
    """
    spark = archives.sparkSession
    layout = OutputLayout(output_dir)
    periods = [(year, quarter)]
    if archives.filter(in_periods(periods)).isEmpty():
        log.warning(
            "there is no archive of %s Q%s, so nothing is replaced", year, quarter
        )
        return create_small_df(spark, [], TABLE_SCHEMAS["itineraries"])
    landing.extract_archives(archives, layout, periods)
    tickets = landing.read_raw_table(spark, layout, "ticket")
    coupons = landing.read_raw_table(spark, layout, "coupon")
    return preparation.prepare_quarters(tickets, coupons, layout, periods, limits)


def prepare_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    limits: FareLimits = DEFAULT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`prepare_csv_lines` on the ticket and coupon files under ``input_dir`` that match ``CSV_NAMES``.

    Other files are reported. If ticket or coupon files are missing, the job fails before overwriting any stage.
    """
    landing.report_unknown_files(
        spark, input_dir, "|".join(CSV_NAMES.values()), OutputLayout(output_dir)
    )
    for kind, pattern in CSV_NAMES.items():
        if (
            list_files(spark, input_dir)
            .filter(F.col("file_name").rlike(pattern))
            .isEmpty()
        ):
            raise FileNotFoundError(f"{input_dir} holds no {kind} CSV file")
    ticket_lines, coupon_lines = (
        read_lines(spark, input_dir, CSV_NAMES[kind]) for kind in ("ticket", "coupon")
    )
    return prepare_csv_lines(ticket_lines, coupon_lines, output_dir, limits)


def prepare_csv_lines(
    ticket_lines: DataFrame,
    coupon_lines: DataFrame,
    output_dir: str,
    limits: FareLimits = DEFAULT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Build the pooled ticket and coupon stages from the lines of extracted CSV files, and return both.

    Invalid lines are quarantined and unknown break markers reported. Rows are joined across all files and quarters.
    """
    spark = ticket_lines.sparkSession
    layout = OutputLayout(output_dir)
    tickets, coupons = run_concurrently(
        spark,
        lambda: landing.load_csv_lines(ticket_lines, "ticket", layout),
        lambda: landing.load_csv_lines(coupon_lines, "coupon", layout),
    )
    prepared_tickets, _ = run_concurrently(
        spark,
        lambda: preparation.save_prepared_tickets(tickets, coupons, layout, limits),
        lambda: preparation.report_invalid_breaks(coupons, layout),
    )
    return prepared_tickets, preparation.save_prepared_coupons(
        coupons, prepared_tickets, layout
    )


def model_route_study(
    itineraries: DataFrame,
    output_dir: str,
    ticket_filter: TicketFilter = ALL_TICKETS,
    k: int | None = None,
    carrier_rule: CarrierRule = "most",
    options: KMeansOptions = DEFAULT_OPTIONS,
    diagnostics: bool = True,
) -> clustering.ClusteringResult:
    """Filter prepared tickets, aggregate by route, cluster the routes, and save the results, model and diagnostics.

    If ``k`` is omitted, the number of clusters is chosen by the elbow method.
    """
    layout = OutputLayout(output_dir)
    routes = aggregation.filter_and_aggregate(
        itineraries, ticket_filter, layout, carrier_rule
    )
    return clustering.cluster_routes(routes, "od_ndir", layout, k, diagnostics, options)


def cluster_route_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    features: Sequence[str] | None = None,
    k: int | None = None,
    id_column: str = "od_ndir",
    options: KMeansOptions = DEFAULT_OPTIONS,
) -> clustering.ClusteringResult:
    """Cluster a saved CSV table with one row per ID, and save the labels, summary and model.

    If ``features`` is omitted, all columns are used except the ID and any labels from a previous clustering run.
    """
    routes = read_feature_csv(spark, path, id_column)
    feature_set = FeatureSet.of_table(routes, id_column, features)
    with cached(routes):
        return clustering.cluster_routes(
            routes,
            id_column,
            OutputLayout(output_dir),
            k,
            options=options,
            features=feature_set,
        )


def raw_to_route_clusters(
    tickets: DataFrame, coupons: DataFrame, output_dir: str, k: int
) -> DataFrame:
    """Run the pipeline from raw tickets and legs to labelled routes, resuming an interrupted run.

    A stage is reused if it is complete and no older than its upstream stage. Use a new
    ``output_dir`` for new input.
    """
    spark = tickets.sparkSession
    layout = OutputLayout(output_dir)
    ticket_path = layout.stage(preparation.POOLED_TICKET_STAGE)
    route_path = layout.stage(aggregation.ROUTE_STAGE)
    label_path = layout.result(clustering.LABELLED_ROUTES, k)

    def is_up_to_date(path: str, upstream_path: str) -> bool:
        return get_completion_time(spark, path) >= get_completion_time(
            spark, upstream_path
        )

    if not get_completion_time(spark, ticket_path):
        preparation.save_prepared_tickets(tickets, coupons, layout)
    prepared_tickets = preparation.read_pooled_tickets(spark, layout)

    def refresh_coupons() -> None:
        if not is_up_to_date(
            layout.stage(preparation.POOLED_COUPON_STAGE), ticket_path
        ):
            preparation.report_invalid_breaks(coupons, layout)
            preparation.save_prepared_coupons(coupons, prepared_tickets, layout)

    def refresh_clusters() -> None:
        if not is_up_to_date(route_path, ticket_path):
            aggregation.save_routes(prepared_tickets, layout)
        if not is_up_to_date(label_path, route_path):
            clustering.cluster_routes(
                aggregation.read_routes(spark, layout), "od_ndir", layout, k
            )

    run_concurrently(spark, refresh_clusters, refresh_coupons)
    return read_stage(
        spark,
        label_path,
        build_schema(ROUTE_FEATURES_SCHEMA, cluster_no=INT, sq_distance=DOUBLE),
    )
