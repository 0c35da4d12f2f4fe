"""Queries that clean raw tickets and legs into prepared itineraries and report on each cleaning rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import run_concurrently
from routeloom.operators import audits, itineraries, screening
from routeloom.plans import preparation
from routeloom.sources.stages import write_stage
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_raw_tables, read_table


def prepare_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw tickets, rebuild their itineraries, and save one row of features for each."""
    (tickets, coupons), layout = read_raw_tables(
        spark, data_dir
    ), resolve_output_layout(spark, output_dir)
    saved, _ = run_concurrently(
        spark,
        lambda: preparation.save_prepared_tickets(tickets, coupons, layout),
        lambda: preparation.report_invalid_breaks(coupons, layout),
    )
    return saved


def prepare_coupons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the legs of valid itineraries with a normalized break flag, leg keys and ticketing-carrier distance."""
    (tickets, coupons), layout = read_raw_tables(
        spark, data_dir
    ), resolve_output_layout(spark, output_dir)
    saved, _ = run_concurrently(
        spark,
        lambda: preparation.save_prepared_coupons(
            coupons, itineraries.get_valid_itinerary_ids(tickets, coupons), layout
        ),
        lambda: preparation.report_invalid_breaks(coupons, layout),
    )
    return saved


def backfill_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare every ingested quarter that is unfinished, and summarize the stored data per quarter."""
    return preparation.backfill_quarters(
        *read_raw_tables(spark, data_dir), resolve_output_layout(spark, output_dir)
    )


def dedup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticket rows, keeping conflicting versions of the same itinerary."""
    return screening.dedup_tickets(read_table(spark, data_dir, "tickets"))


def screen_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening result for each distinct ticket: ``kept``, or the rule that rejects it."""
    screened = screening.add_screening_verdict(read_table(spark, data_dir, "tickets"))
    return screened.select(
        "itin_id", "round_trip", "rp_carrier", "itin_fare", "verdict"
    )


def drop_missing_fare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop itineraries with a missing fare class on any leg, and count the rows of each remaining itinerary."""
    filtered_tables = itineraries.drop_missing_fare_class(
        *read_raw_tables(spark, data_dir)
    )
    return audits.count_rows_per_itinerary(*filtered_tables).drop("leg_distance")


def itinerary_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the origin and destination of each distinct ticket from its legs, before any screening."""
    tickets, coupons = read_raw_tables(spark, data_dir)
    trips = screening.dedup_tickets(tickets).select(
        "itin_id", "round_trip", F.col("origin").alias("ticket_origin")
    )
    trips_with_endpoints = itineraries.attach_endpoints(trips, coupons)
    return trips_with_endpoints.select(
        *trips.columns, "origin", "origin_state", "dest", "dest_state"
    )


def break_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each itinerary's trip break count against its declared trip type."""
    return audits.check_break_consistency(*read_raw_tables(spark, data_dir))


def break_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itineraries dropped by the trip break rule, and those with no ticket left after screening."""
    return audits.break_mismatch_count(*read_raw_tables(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets remaining after each cleaning step per carrier, to detect bias."""
    return audits.compute_cleaning_funnel(*read_raw_tables(spark, data_dir))


def fare_limit_sensitivity(
    spark: SparkSession,
    data_dir: str,
    floors: Sequence[int] = (0, 10, 25, 50),
    caps: Sequence[int] = (1000, 2500, 5000),
) -> DataFrame:
    """Compare retained ticket counts, mean fare and median fare per mile across fare outlier thresholds."""
    return screening.fare_limit_sensitivity(
        read_table(spark, data_dir, "tickets"), floors, caps
    )


def sample_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a 10% sample of tickets and legs, and return the row counts of each sampled itinerary."""
    tickets, coupons = map(
        itineraries.sample_itineraries, read_raw_tables(spark, data_dir)
    )
    layout = resolve_output_layout(spark, output_dir)
    saved = run_concurrently(
        spark,
        lambda: write_stage(tickets, layout.raw("sampled_tickets")),
        lambda: write_stage(coupons, layout.raw("sampled_coupons")),
    )
    return audits.count_rows_per_itinerary(*saved)
