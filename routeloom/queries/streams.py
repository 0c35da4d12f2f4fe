"""Run the streaming jobs by replaying stored tables until all available data is processed.

Each call writes to a new scratch directory. For a long-running job, pass a monitored directory and your own
output layout to the functions in :mod:`routeloom.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from routeloom.execution import run_concurrently
from routeloom.plans.landing import summarize_landing
from routeloom.sources.models import model_from_table
from routeloom.sources.storage import OutputLayout, new_scratch_path
from routeloom.sources.tables import read_table
from routeloom.streaming import arrivals, routes
from routeloom.streaming.running import replay_table


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of archives and return a summary of accepted and landed data per kind and quarter."""
    layout = OutputLayout(new_scratch_path(spark))
    arrivals.start_archive_ingest(
        replay_table(spark, data_dir, "survey_archives"), layout
    ).awaitTermination()
    return summarize_landing(spark, layout)


def stream_screen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen a ticket stream, dropping duplicates however late they arrive, and return the valid tickets."""
    layout = OutputLayout(new_scratch_path(spark))
    arrivals.start_ticket_screening(
        replay_table(spark, data_dir, "tickets"), layout
    ).awaitTermination()
    return arrivals.read_screened_tickets(spark, layout)


def stream_prepare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the prepared ticket table from separate ticket and coupon streams, and return it."""
    layout = OutputLayout(new_scratch_path(spark))
    tickets, coupons = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "tickets"),
        lambda: replay_table(spark, data_dir, "coupons"),
    )
    arrivals.start_ticket_preparation(tickets, coupons, layout).awaitTermination()
    return arrivals.open_live_ticket_table(spark, layout).read()


def stream_delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed coupons with period mismatches, invalid trip breaks or null fare classes per day and carrier."""
    layout = OutputLayout(new_scratch_path(spark))
    arrivals.start_delivery_checks(
        replay_table(spark, data_dir, "coupons"), layout
    ).awaitTermination()
    return arrivals.open_delivery_check_table(spark, layout).read()


def stream_route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each route's proportions, top carrier and averages from a stream of prepared tickets."""
    layout = OutputLayout(new_scratch_path(spark))
    routes.start_route_features(
        replay_table(spark, data_dir, "itineraries"), layout
    ).awaitTermination()
    return routes.open_live_route_table(spark, layout).read()


def stream_assign_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Score a stream of route profiles with a saved model and return cluster sizes and fit metrics per run."""
    layout = OutputLayout(new_scratch_path(spark))
    model = model_from_table(read_table(spark, data_dir, "saved_models"), k)
    routes.start_cluster_assignment(
        replay_table(spark, data_dir, "route_profiles"), model, layout
    ).awaitTermination()
    return routes.summarize_assignments(routes.read_assigned_profiles(spark, layout))
