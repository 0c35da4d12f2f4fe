"""Incremental table updates for late-arriving rows, corrections and new quarters."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.functions.periods import in_periods
from routeloom.plans import updates
from routeloom.schemas import REPORTED_PERIOD_COLUMNS
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import list_periods, read_raw_tables, read_table


def merge_late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late tickets and coupons into the prepared tickets and return the outcome per affected itinerary."""
    return updates.merge_late_rows(
        *read_raw_tables(spark, data_dir), resolve_output_layout(spark, output_dir)
    )


def upsert_ticket_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each quarterly delivery into the current ticket table and return the latest version of each ticket."""
    tickets = read_table(spark, data_dir, "tickets")
    layout = resolve_output_layout(spark, output_dir)
    for period in list_periods(tickets):
        updates.upsert_tickets(tickets.filter(in_periods([period])), layout)
    return updates.current_ticket_table(spark, layout).read().drop("received_at")


def merge_quarter_into_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest quarter into the route table, backfilling earlier quarters first if the table is missing."""
    itineraries = read_table(spark, data_dir, "itineraries")
    layout = resolve_output_layout(spark, output_dir)
    is_latest = in_periods(
        list_periods(itineraries, REPORTED_PERIOD_COLUMNS)[-1:], REPORTED_PERIOD_COLUMNS
    )
    table = updates.route_table(spark, layout)
    if not table.exists():
        updates.merge_quarters_into_routes(itineraries.filter(~is_latest), layout)
    updates.merge_quarters_into_routes(itineraries.filter(is_latest), layout)
    return updates.describe_route_changes(table.read(), itineraries.filter(is_latest))
