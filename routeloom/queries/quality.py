"""Data-quality reports. Pass a report to :func:`routeloom.operators.checks.require` to abort the job on failure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.operators import audits, checks
from routeloom.operators.training import CANDIDATE_KS
from routeloom.schemas import COUPON_SCHEMA, TICKET_SCHEMA
from routeloom.sources.tables import read_raw_tables, read_table


def check_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the survey period of each raw ticket and coupon matches that of its source file."""
    return _union_with_table_name(
        *map(checks.check_period, read_raw_tables(spark, data_dir))
    )


def check_break_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw trip break markers and flag those that cannot be normalized to 0 or 1."""
    return checks.check_break_domain(read_table(spark, data_dir, "coupons"))


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each raw column read by the cleaning stage."""
    tickets, coupons = read_raw_tables(spark, data_dir)
    return _union_with_table_name(
        checks.check_missing_values(tickets, TICKET_SCHEMA.names),
        checks.check_missing_values(coupons, COUPON_SCHEMA.names),
    )


def check_ticket_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate itinerary IDs, distinguishing exact duplicates from conflicting versions."""
    return checks.check_ticket_key(read_table(spark, data_dir, "tickets"))


def check_cabin_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per quarter that each prepared ticket has exactly one cabin flag."""
    return checks.check_cabin_partition(read_table(spark, data_dir, "itineraries"))


def check_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes whose features would be incomplete or inconsistent."""
    return checks.check_route_coverage(read_table(spark, data_dir, "itineraries"))


def check_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's route profiles for clustering and for the sweep over candidate k values."""
    return checks.check_route_profiles(
        read_table(spark, data_dir, "route_profiles"), max(CANDIDATE_KS)
    )


def reconcile_tickets_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itineraries with inconsistent or unmatched ticket and coupon records."""
    return audits.reconcile(*read_raw_tables(spark, data_dir))


def _union_with_table_name(
    ticket_report: DataFrame, coupon_report: DataFrame
) -> DataFrame:
    tagged_ticket_report = ticket_report.select(
        F.lit("tickets").alias("table_name"), "*"
    )
    return tagged_ticket_report.union(coupon_report.select(F.lit("coupons"), "*"))
