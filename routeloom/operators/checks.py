"""Data-quality checks.

Each check returns a report that either has a ``passed`` column or contains one row per violation.
Pass either kind to :func:`require` to stop a job when the check fails.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import enable_skew_split
from routeloom.functions.legs import normalize_break_marker
from routeloom.functions.logic import add_up, all_matches, any_of, concat_matches
from routeloom.functions.periods import (
    has_period,
    is_early,
    is_late,
    has_period_mismatch,
)
from routeloom.functions.tickets import cabin_flag_count
from routeloom.operators.screening import dedup_tickets
from routeloom.schemas import (
    CABIN_FLAGS,
    REPORTED_PERIOD_COLUMNS,
    FILE_PERIOD_COLUMNS,
    NUMERIC_FEATURES,
    TICKET_SCHEMA,
)

# Exclusive lower and upper bounds, in percent, for the sum of a route's cabin shares.
CABIN_SUM_PERCENT = (99, 101)

_MAX_FAILURES_SHOWN = 5


class DataQualityError(ValueError):
    """Raised when a required data-quality check fails."""


def require(report: DataFrame, description: str) -> DataFrame:
    """Return ``report`` if the check passed. Otherwise raise :class:`DataQualityError` with sample failures."""
    failures = report.filter(~F.col("passed")) if "passed" in report.columns else report
    if examples := failures.take(_MAX_FAILURES_SHOWN):
        raise DataQualityError(
            f"expected {description}, but found {[row.asDict() for row in examples]}"
        )
    return report


def check_period(rows: DataFrame) -> DataFrame:
    """For each file quarter, count the ingested rows whose reported quarter is missing, earlier or later."""
    return rows.groupBy(*FILE_PERIOD_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_period()).alias("n_missing"),
        F.count_if(is_late()).alias("n_earlier"),
        F.count_if(is_early()).alias("n_later"),
        F.bool_and(~has_period_mismatch()).alias("passed"),
    )


def check_break_domain(coupons: DataFrame) -> DataFrame:
    """List the distinct raw break markers and check that each normalizes to 0 or 1."""
    return (
        coupons.groupBy("trip_break")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("itin_id").alias("n_itineraries"),
        )
        .withColumn("cleaned", normalize_break_marker())
        .withColumn("passed", F.isnotnull("cleaned"))
    )


def invalid_breaks(coupons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the break markers that do not normalize to 0 or 1. Cleaning treats them as no break."""
    return (
        coupons.filter(normalize_break_marker().isNull())
        .groupBy("trip_break", *by)
        .agg(F.count("*").alias("n_rows"))
    )


def check_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null values and affected itineraries for each of ``columns``."""
    null_conditions = {name: F.isnull(name) for name in columns}
    null_counts = (
        rows.filter(any_of(null_conditions.values()))
        .select(
            "itin_id",
            F.explode(F.split(concat_matches(null_conditions), ",")).alias(
                "column_name"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_null"),
            F.count_distinct("itin_id").alias("n_itineraries"),
        )
    )
    row_count = rows.agg(F.count("*").alias("n_rows"))
    return (
        row_count.select(F.explode(F.lit(list(columns))).alias("column_name"), "n_rows")
        .join(null_counts, "column_name", "left")
        .fillna(0)
        .withColumn("passed", F.col("n_null") == 0)
    )


def check_ticket_key(tickets: DataFrame) -> DataFrame:
    """Find duplicate ``itin_id`` keys and list the columns with conflicting values."""
    duplicate_ids = (
        tickets.groupBy("itin_id").count().filter(F.col("count") > 1).select("itin_id")
    )
    n_versions = F.count("*")
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, n_versions - 1)
        for name in TICKET_SCHEMA.names[1:]
    }
    return (
        dedup_tickets(
            enable_skew_split(
                tickets.join(enable_skew_split(duplicate_ids), "itin_id", "left_semi")
            )
        )
        .groupBy("itin_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            n_versions.alias("n_versions"),
            concat_matches(conflict_conditions).alias("differing"),
        )
    )


def check_cabin_partition(
    itineraries: DataFrame, by: Sequence[str] = REPORTED_PERIOD_COLUMNS
) -> DataFrame:
    """Check that each prepared ticket has exactly one cabin flag."""
    n_flags = F.col("flags")
    return (
        itineraries.withColumn("flags", cabin_flag_count())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(n_flags).alias("n_flags"),
            F.count_if(n_flags == 0).alias("n_no_flag"),
            F.count_if(n_flags > 1).alias("n_many_flags"),
            (F.count_if(n_flags != 1) == 0).alias("passed"),
        )
    )


def is_invalid_ticket() -> Column:
    """Return whether a prepared ticket has a null trip type or does not have exactly one cabin flag."""
    return F.isnull("round_trip") | (cabin_flag_count() != 1)


def check_prepared_tickets(itineraries: DataFrame) -> DataFrame:
    """Find prepared tickets without a trip type or without exactly one cabin flag."""
    invalid_tickets = itineraries.filter(is_invalid_ticket())
    return invalid_tickets.select(
        "itin_id", "round_trip", cabin_flag_count().alias("n_cabin_flags")
    )


def check_route_coverage(itineraries: DataFrame) -> DataFrame:
    """Find routes whose tickets would produce incomplete or inconsistent features."""
    required_columns = {
        "no_carrier": "rp_carrier",
        "no_fare": "fare_per_mile",
        "no_distance": "distance",
        "no_on_line": "on_line",
        "no_tk_op_share": "tk_op_share",
    }
    n_tickets = F.count("*")
    percent_sum = F.sum(cabin_flag_count()) * 100
    lower_bound, upper_bound = CABIN_SUM_PERCENT
    problems = {
        problem: F.count(column) == 0 for problem, column in required_columns.items()
    }
    problems["cabin_sum"] = (percent_sum <= n_tickets * lower_bound) | (
        percent_sum >= n_tickets * upper_bound
    )
    return (
        itineraries.filter(F.isnotnull("od_ndir"))
        .groupBy("od_ndir")
        .agg(all_matches(problems).alias("problems"), n_tickets.alias("n_tickets"))
        .select("od_ndir", F.explode("problems").alias("problem"), "n_tickets")
    )


def check_route_keys(itineraries: DataFrame, routes: DataFrame) -> DataFrame:
    """Find route keys that are missing or duplicated in ``routes``, or have no matching ticket.

    Only ``od_ndir`` is read, so pre-aggregated tickets can also be passed as ``itineraries``.
    """
    ticket_keys = itineraries.filter(F.isnotnull("od_ndir")).select(
        "od_ndir", F.lit(True).alias("is_ticket")
    )
    return (
        ticket_keys.unionByName(
            routes.select("od_ndir", F.lit(False).alias("is_ticket"))
        )
        .groupBy("od_ndir")
        .agg(
            F.count_if("is_ticket").alias("n_tickets"),
            F.count_if(~F.col("is_ticket")).alias("n_route_rows"),
        )
        .filter((F.col("n_route_rows") != 1) | (F.col("n_tickets") == 0))
    )


def check_route_table(routes: DataFrame) -> DataFrame:
    """Find routes with a null top carrier or an invalid sum of cabin shares."""
    problems = {
        "no_carrier": F.isnull("top_carrier"),
        "cabin_sum": _has_invalid_cabin_sum(),
    }
    invalid_routes = routes.filter(any_of(problems.values()))
    return invalid_routes.select(
        "od_ndir", F.explode(all_matches(problems)).alias("problem"), "n_tickets"
    )


def check_route_profiles(profiles: DataFrame, largest_k: int) -> DataFrame:
    """Check that each saved route table has complete features, valid cabin shares and enough routes for ``largest_k``."""
    n_routes = F.count("*")
    n_incomplete = F.count_if(any_of(map(F.isnull, NUMERIC_FEATURES)))
    n_bad_cabin_sum = F.count_if(_has_invalid_cabin_sum())
    return profiles.groupBy("run_id").agg(
        n_routes.alias("n_routes"),
        n_incomplete.alias("n_incomplete"),
        n_bad_cabin_sum.alias("n_bad_cabin_sum"),
        concat_matches(
            {name: F.count(name) < n_routes for name in NUMERIC_FEATURES}
        ).alias("null_measures"),
        (n_routes - n_incomplete >= largest_k).alias("can_sweep"),
        (n_incomplete + n_bad_cabin_sum == 0).alias("passed"),
    )


def daily_delivery_counts(coupons: DataFrame) -> DataFrame:
    """Count ingested legs and data-quality violations per day and reporting carrier. Supports streaming input."""
    return coupons.groupBy(
        F.to_date("received_at").alias("received_day"), "rp_carrier"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_period_mismatch()).alias("n_off_period"),
        F.count_if(normalize_break_marker().isNull()).alias("n_bad_break"),
        F.count_if(F.isnull("fare_class")).alias("n_no_fare_class"),
    )


def _has_invalid_cabin_sum() -> Column:
    total = add_up(F.col(f"prop_{cabin}") for cabin in CABIN_FLAGS)
    lower_bound, upper_bound = CABIN_SUM_PERCENT
    return total.isNull() | (total <= lower_bound / 100) | (total >= upper_bound / 100)
