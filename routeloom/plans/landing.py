"""Ingest downloaded archives and CSV files into the raw ticket and coupon tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.execution import broadcast_if_small, run_concurrently
from routeloom.functions.periods import Period, in_periods
from routeloom.schemas import CSV_SCHEMAS, FILE_PERIOD_COLUMNS, INT, build_schema
from routeloom.sources.archives import (
    ARCHIVE_COLUMNS,
    ARCHIVE_STATUS_SCHEMA,
    validate_archives,
    unpack_archives,
)
from routeloom.sources.csv_files import list_files, load_lines
from routeloom.sources.stages import read_stage, replace_periods, staging, write_report
from routeloom.sources.storage import OutputLayout
from routeloom.sources.tables import list_periods

MAX_BROADCAST_ARCHIVES = 200_000


def extract_archives(
    archives: DataFrame, layout: OutputLayout, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Ingest the archives for ``periods`` (all quarters by default) and return their validation statuses.

    Each quarter that has archives is fully overwritten in every table, so reruns are idempotent. Other quarters
    are left unchanged.
    """
    periods = list_periods(
        archives if periods is None else archives.filter(in_periods(periods))
    )
    write = partial(replace_periods, periods=periods, columns=FILE_PERIOD_COLUMNS)
    land_archives(archives.filter(in_periods(periods)), layout, write)
    return read_archive_statuses(archives.sparkSession, layout).filter(
        in_periods(periods)
    )


def land_archives(
    archives: DataFrame, layout: OutputLayout, write: Callable[[DataFrame, str], object]
) -> None:
    """Parse each archive once, validate it, and call ``write`` with each output table and its path.

    Valid lines from accepted archives go to the raw tables and invalid lines are quarantined. A rejected
    archive is quarantined in full, with its status. Parsed lines are staged in a temporary table during
    validation, and each step reads only the columns it needs from that table.
    """
    with staging(archives.sparkSession) as stage:
        lines = stage(unpack_archives(archives))
        statuses = stage(validate_archives(lines))
        rejected = statuses.filter(F.col("status") != "ok").select(
            "archive_name", "status"
        )
        rejected = broadcast_if_small(rejected, MAX_BROADCAST_ARCHIVES)
        accepted = lines.filter("is_data").join(rejected, "archive_name", "left_anti")
        valid = accepted.filter(F.isnull("reason"))
        invalid = accepted.filter(F.isnotnull("reason"))
        outputs = {
            layout.raw(f"{kind}s"): valid.filter(F.col("kind") == kind).select(
                *schema.names, *FILE_PERIOD_COLUMNS
            )
            for kind, schema in CSV_SCHEMAS.items()
        }
        outputs |= {
            layout.report("archive_verdicts"): statuses,
            layout.quarantine("archives"): archives.join(rejected, "archive_name"),
            layout.quarantine("archive_lines"): invalid.select(
                *ARCHIVE_COLUMNS, "line_no", "reason", "line_text"
            ),
        }
        run_concurrently(
            archives.sparkSession,
            *[partial(write, df, path) for path, df in outputs.items()],
        )


def load_csv_lines(
    lines: DataFrame, kind: str, layout: OutputLayout, columns: StructType | None = None
) -> DataFrame:
    """Parse ``ticket`` or ``coupon`` CSV lines into typed rows, quarantining invalid lines by ``kind``."""
    return load_lines(
        lines, columns or CSV_SCHEMAS[kind], layout.quarantine(f"{kind}_csv")
    )


def report_unknown_files(
    spark: SparkSession, input_dir: str, name_pattern: str, layout: OutputLayout
) -> None:
    """Report the files under ``input_dir`` that are skipped because their names do not match ``name_pattern``.

    Parquet files are excluded: if the output directory is inside ``input_dir``, they are the pipeline's own
    tables, including this report.
    """
    file_name = F.col("file_name")
    unknown = list_files(spark, input_dir).filter(
        ~file_name.rlike(name_pattern) & ~file_name.endswith(".parquet")
    )
    write_report(unknown, layout.report("unknown_files"))


def read_raw_table(spark: SparkSession, layout: OutputLayout, kind: str) -> DataFrame:
    """Read the raw table for ``kind``, either ``ticket`` or ``coupon``."""
    schema = build_schema(CSV_SCHEMAS[kind], file_year=INT, file_quarter=INT)
    return read_stage(spark, layout.raw(f"{kind}s"), schema)


def read_archive_statuses(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Read the validation status and line counts of every ingested archive."""
    return read_stage(spark, layout.report("archive_verdicts"), ARCHIVE_STATUS_SCHEMA)


def summarize_landing(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Return accepted and rejected archive counts and raw table totals per kind and quarter."""
    keys = ["kind", *FILE_PERIOD_COLUMNS]
    is_accepted = F.col("status") == "ok"
    archive_counts = (
        read_archive_statuses(spark, layout)
        .groupBy(*keys)
        .agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_rejected"),
        )
    )
    tickets, coupons = (
        read_raw_table(spark, layout, kind).select(
            F.lit(kind).alias("kind"), *FILE_PERIOD_COLUMNS, "itin_id", "distance"
        )
        for kind in CSV_SCHEMAS
    )
    raw_totals = (
        tickets.union(coupons)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("itin_id").alias("n_itineraries"),
            F.sum("distance").alias("total_distance"),
        )
    )
    return archive_counts.join(raw_totals, keys, "left").fillna(0)
