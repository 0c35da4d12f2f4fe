"""Queries that ingest downloaded files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.execution import enable_skew_split
from routeloom.plans import landing, workflows
from routeloom.schemas import CSV_SCHEMAS, PREPARED_TICKET_SCHEMA
from routeloom.sources.csv_files import bad_lines, parse_files
from routeloom.sources.stages import write_csv_stage, write_stage
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import read_table


def ingest_quarter(
    spark: SparkSession,
    data_dir: str,
    year: int = 2019,
    quarter: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest one quarter's archives into raw tables and prepared stages, and return the prepared tickets."""
    archives = read_table(spark, data_dir, "survey_archives")
    prepared = workflows.ingest_quarter(
        archives, year, quarter, resolve_output_layout(spark, output_dir).root
    )
    return prepared.select(*PREPARED_TICKET_SCHEMA.names)


def extract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract valid archives, quarantine the rest, and return each archive's status and line counts."""
    return landing.extract_archives(
        read_table(spark, data_dir, "survey_archives"),
        resolve_output_layout(spark, output_dir),
    )


def prepare_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both prepared stages from extracted CSV files, and return the tickets with their saved leg counts."""
    lines = [
        read_table(spark, data_dir, name) for name in ("ticket_lines", "coupon_lines")
    ]
    tickets, coupons = workflows.prepare_csv_lines(
        *lines, resolve_output_layout(spark, output_dir).root
    )
    return tickets.join(
        enable_skew_split(coupons.groupBy("itin_id").agg(F.count("*").alias("n_legs"))),
        "itin_id",
    )


def read_ticket_csv(
    spark: SparkSession,
    data_dir: str,
    columns: StructType = CSV_SCHEMAS["ticket"],
    output_dir: str | None = None,
) -> DataFrame:
    """Read ``columns`` from the raw ticket files, regardless of column layout. Malformed lines are quarantined."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return landing.load_csv_lines(
        lines, "ticket", resolve_output_layout(spark, output_dir), columns
    )


def read_coupon_csv(
    spark: SparkSession,
    data_dir: str,
    columns: StructType = CSV_SCHEMAS["coupon"],
    output_dir: str | None = None,
) -> DataFrame:
    """Read ``columns`` from the raw coupon files, regardless of column layout. Malformed lines are quarantined."""
    lines = read_table(spark, data_dir, "coupon_lines")
    return landing.load_csv_lines(
        lines, "coupon", resolve_output_layout(spark, output_dir), columns
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each raw CSV line that fails to load, with its rejection reason, so none is dropped silently."""

    def get_rejected_lines(kind: str) -> DataFrame:
        parsed = parse_files(
            read_table(spark, data_dir, f"{kind}_lines"), CSV_SCHEMAS[kind]
        )
        return bad_lines(parsed).select(F.lit(kind).alias("kind"), "*")

    path = resolve_output_layout(spark, output_dir).quarantine("csv_lines")
    return write_stage(
        get_rejected_lines("ticket").union(get_rejected_lines("coupon")), path
    )


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the prepared tickets to CSV and read them back with their original schema."""
    path = resolve_output_layout(spark, output_dir).stage("prepared_tickets_csv")
    return write_csv_stage(read_table(spark, data_dir, "itineraries"), path)
