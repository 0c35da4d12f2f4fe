"""Filter prepared tickets, aggregate them into the route table, and join route labels and fare fences back to them."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.execution import cached, run_concurrently
from routeloom.operators.checks import check_route_keys, check_route_table, require
from routeloom.operators.fare_outliers import (
    DEFAULT_RULE,
    VERDICT_COLUMN,
    FenceRule,
    fare_fences,
    flag_fare_outliers,
)
from routeloom.operators.features import get_top_carrier_codes, with_carrier_indicators
from routeloom.operators.filters import (
    Selections,
    TicketFilter,
    filter_itineraries,
    load_study_filters,
)
from routeloom.operators.model import ClusterModel
from routeloom.operators.routes import (
    CarrierRule,
    build_ticket_digest,
    features_from_digest,
    compute_study_route_features,
)
from routeloom.operators.traffic import label_tickets
from routeloom.schemas import ROUTE_FEATURES_SCHEMA
from routeloom.sources.stages import (
    mark_finished,
    read_stage,
    staging,
    write_csv_stage,
    write_report,
    write_stage,
)
from routeloom.sources.storage import OutputLayout

FILTERED_STAGE = "filtered_tickets"
ROUTE_STAGE = "routes"
ROUTE_CSV = "route_features_csv"
LABELLED_TICKETS = "labelled_tickets"
FENCE_STAGE = "fare_fences"
FLAGGED_STAGE = "judged_tickets"


def save_filtered_tickets(
    itineraries: DataFrame, options: TicketFilter, layout: OutputLayout
) -> DataFrame:
    """Overwrite the filtered stage with the tickets that match ``options``, and return it."""
    return write_stage(
        filter_itineraries(itineraries, options), layout.stage(FILTERED_STAGE)
    )


def save_flagged_fares(
    itineraries: DataFrame, layout: OutputLayout, rule: FenceRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite the per-route fare fences and the tickets with their outlier flags, and return those tickets.

    The output is partitioned by verdict, so that reading the few outliers does not scan the other tickets.
    """
    with staging(itineraries.sparkSession) as stage:
        fences = write_stage(
            fare_fences(itineraries, rule, stage), layout.stage(FENCE_STAGE)
        )
    return write_stage(
        flag_fare_outliers(itineraries, fences),
        layout.stage(FLAGGED_STAGE),
        [VERDICT_COLUMN],
    )


def save_routes(
    itineraries: DataFrame, layout: OutputLayout, rule: CarrierRule = "most"
) -> DataFrame:
    """Overwrite, validate and return the route table, and report routes that fail data quality checks.

    The saved table also has a 0/1 indicator column for each top carrier.
    """
    spark = itineraries.sparkSession
    path = layout.stage(ROUTE_STAGE)
    with staging(spark) as stage:
        digest = build_ticket_digest(itineraries, stage=stage)
        ticket_totals = digest.filter("n_tickets IS NOT NULL")
        with cached(features_from_digest(digest, rule=rule)) as routes:
            carriers = get_top_carrier_codes(routes)
            run_concurrently(
                spark,
                lambda: write_stage(with_carrier_indicators(routes, carriers), path),
                lambda: write_report(
                    check_route_table(routes), layout.report("doubtful_routes")
                ),
                lambda: require(
                    check_route_keys(ticket_totals, routes),
                    "one row per distinct route",
                ),
            )
    mark_finished(spark, path)
    return read_routes(spark, layout)


def read_routes(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Read the saved route table without its indicator columns, which can be derived from ``top_carrier``."""
    return read_stage(spark, layout.stage(ROUTE_STAGE), ROUTE_FEATURES_SCHEMA)


def export_routes(routes: DataFrame, layout: OutputLayout) -> DataFrame:
    """Export routes as CSV with the top carrier one-hot encoded, and return them as read back from storage."""
    features = with_carrier_indicators(routes, get_top_carrier_codes(routes)).drop(
        "top_carrier"
    )
    return write_csv_stage(features, layout.stage(ROUTE_CSV))


def filter_and_aggregate(
    itineraries: DataFrame,
    options: TicketFilter,
    layout: OutputLayout,
    rule: CarrierRule = "most",
) -> DataFrame:
    """Overwrite the filtered stage and the route table built from it, and return the routes."""
    return save_routes(
        save_filtered_tickets(itineraries, options, layout), layout, rule
    )


def save_study_routes(
    itineraries: DataFrame,
    studies: DataFrame,
    layout: OutputLayout,
    rule: CarrierRule = "most",
) -> DataFrame:
    """Build the route tables of all studies in one job, save them partitioned by ``study_id``, and return them."""
    with staging(itineraries.sparkSession) as stage:
        routes = compute_study_route_features(
            itineraries, Selections(load_study_filters(studies)), rule, stage
        )
        return write_stage(
            routes.hint("rebalance", "study_id"),
            layout.stage("study_routes"),
            ["study_id"],
        )


def save_labelled_tickets(
    itineraries: DataFrame, model: ClusterModel, layout: OutputLayout
) -> DataFrame:
    """Label the tickets' routes with ``model``, then save and return every ticket with its route's cluster."""
    with staging(itineraries.sparkSession) as stage:
        routes = model.label(
            features_from_digest(build_ticket_digest(itineraries, stage=stage))
        )
        labelled = label_tickets(
            itineraries, stage(routes.select("od_ndir", "cluster_no"))
        )
        return write_stage(labelled, layout.result(LABELLED_TICKETS, model.n_clusters))
