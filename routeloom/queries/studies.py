"""Apply analyst-defined filters to prepared tickets. The defaults illustrate each filter type."""

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import filters
from routeloom.operators.filters import TicketFilter
from routeloom.plans import aggregation
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_table

ONE_WAY_HUB_TRAFFIC = TicketFilter.from_text(
    state="XC", airport="QAX,JBQ,XCQ", carrier="K0,V0,R0", round_trip=False
)
MEDIUM_ROUND_TRIPS = TicketFilter.from_text(
    state="XC,XN,XI", round_trip=True, distance_min=800, distance_max=2500
)
PATTERN_SEARCH = TicketFilter.from_text(state="X[A-N]", airport="^J|QAX", carrier="K")


def filter_itineraries(
    spark: SparkSession,
    data_dir: str,
    selection: TicketFilter = ONE_WAY_HUB_TRAFFIC,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the prepared tickets that match ``selection``."""
    itineraries = read_table(spark, data_dir, "itineraries")
    return aggregation.save_filtered_tickets(
        itineraries, selection, resolve_output_layout(spark, output_dir)
    )


def filter_and_aggregate(
    spark: SparkSession,
    data_dir: str,
    selection: TicketFilter = MEDIUM_ROUND_TRIPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the prepared tickets that match ``selection`` and their route aggregates, and return the aggregates."""
    itineraries = read_table(spark, data_dir, "itineraries")
    return aggregation.filter_and_aggregate(
        itineraries, selection, resolve_output_layout(spark, output_dir)
    )


def filter_by_pattern(
    spark: SparkSession, data_dir: str, selection: TicketFilter = PATTERN_SEARCH
) -> DataFrame:
    """Filter the prepared tickets with regular expressions on state pair, route and carrier."""
    filtered = filters.filter_itineraries(
        read_table(spark, data_dir, "itineraries"), selection
    )
    return filtered.select(
        "itin_id",
        "od_ndir",
        "state_ndir",
        "rp_carrier",
        "round_trip",
        "itin_fare",
        "distance",
    )


def study_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets and routes that match each study's filters in a single scan."""
    itineraries = read_table(spark, data_dir, "itineraries")
    studies = read_table(spark, data_dir, "studies")
    return filters.summarize_study_scopes(itineraries, studies)


def study_route_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the route table of every study in one job."""
    itineraries = read_table(spark, data_dir, "itineraries")
    studies = read_table(spark, data_dir, "studies")
    return aggregation.save_study_routes(
        itineraries, studies, resolve_output_layout(spark, output_dir)
    )
