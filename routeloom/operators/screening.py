"""Operators on raw tickets: deduplication, version resolution, screening and fare limit sensitivity analysis."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.execution import checkpoint, create_small_df
from routeloom.functions.logic import first_match
from routeloom.functions.tickets import (
    DEFAULT_LIMITS,
    FareLimits,
    is_regular_fare,
    passes_screening,
    screening_status,
)
from routeloom.operators.quantiles import exact_quantiles
from routeloom.schemas import (
    DOUBLE,
    FILE_PERIOD_COLUMNS,
    INT,
    TICKET_SCHEMA,
    build_schema,
)

# The three flags that screening filters on are constant afterwards, so they are dropped.
SCREENED_COLUMNS = tuple(
    name
    for name in TICKET_SCHEMA.names
    if name not in ("dollar_cred", "itin_geo_type", "bulk_fare")
)


def dedup_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate identical ticket rows and count them in ``n_copies``. Conflicting versions are all kept."""
    return tickets.groupBy(*TICKET_SCHEMA.names).agg(F.count("*").alias("n_copies"))


def add_screening_verdict(
    tickets: DataFrame, limits: FareLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Deduplicate tickets and add their screening status as a ``verdict`` column."""
    return dedup_tickets(tickets).withColumn("verdict", screening_status(limits))


def screen_tickets(
    tickets: DataFrame,
    limits: FareLimits = DEFAULT_LIMITS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the deduplicated tickets that pass screening. Supports batch and streaming input.

    The ``extra_keys`` columns are added to the deduplication key and kept in the output.
    """
    # Streaming state compares keys bitwise. Adding zero normalizes -0.0 to 0.0, matching batch behavior.
    normalized_doubles = {
        field.name: F.col(field.name) + 0.0
        for field in TICKET_SCHEMA
        if field.dataType == DOUBLE
    }
    valid_tickets = tickets.filter(passes_screening(limits)).withColumns(
        normalized_doubles
    )
    return valid_tickets.select(*extra_keys, *SCREENED_COLUMNS).dropDuplicates()


def latest_versions(tickets: DataFrame) -> DataFrame:
    """Return the most recently received row for each itinerary, without mixing fields across versions.

    Ties are broken by the greatest values and then by the latest file, so the result is independent of input order.
    """
    order_columns = ["received_at", *TICKET_SCHEMA.names[1:], *FILE_PERIOD_COLUMNS]
    return (
        tickets.groupBy("itin_id")
        .agg(F.max(F.struct(*order_columns)).alias("latest"))
        .select("itin_id", "latest.*")
    )


def fare_limit_sensitivity(
    tickets: DataFrame, floors: Sequence[int], caps: Sequence[int]
) -> DataFrame:
    """For every one-way floor and cap, compute the number of retained tickets and their mean and median fares.

    The round-trip floor is twice the one-way floor. A ticket that passes a limit passes every looser
    one, so tickets are pre-aggregated by the tightest limits they pass. Only those aggregates are
    replicated per floor and cap combination.
    """
    limit_keys = ["fare_floor", "fare_cap"]
    floors, caps = sorted(set(floors)), sorted(set(caps))
    tightest_floor = first_match(
        {
            floor: FareLimits(floor, 2 * floor).above_floor()
            for floor in reversed(floors)
        }
    )
    tightest_cap = first_match(
        {cap: FareLimits(one_way_cap=cap).below_cap() for cap in caps}
    )
    groups = checkpoint(
        tickets.filter(is_regular_fare())
        .select(*SCREENED_COLUMNS)
        .distinct()
        .groupBy(
            tightest_floor.alias("tightest_floor"),
            tightest_cap.alias("tightest_cap"),
            "fare_per_mile",
        )
        .agg(F.count("*").alias("n_tickets"), F.sum("itin_fare").alias("total_fare"))
    )
    within_limits = (
        groups.withColumn("fare_floor", F.explode(F.lit(floors)))
        .withColumn("fare_cap", F.explode(F.lit(caps)))
        .filter(
            (F.col("fare_floor") <= F.col("tightest_floor"))
            & (F.col("fare_cap") >= F.col("tightest_cap"))
        )
    )
    totals = within_limits.groupBy(*limit_keys).agg(
        F.sum("n_tickets").alias("n_kept"),
        (F.sum("total_fare") / F.sum("n_tickets")).alias("mean_fare"),
    )
    medians = exact_quantiles(
        within_limits,
        limit_keys,
        "fare_per_mile",
        {"median_fare_per_mile": 0.5},
        weight="n_tickets",
    )
    limit_grid = create_small_df(
        tickets.sparkSession,
        product(floors, caps),
        build_schema(fare_floor=INT, fare_cap=INT),
    )
    return (
        limit_grid.join(totals, limit_keys, "left")
        .join(medians, limit_keys, "left")
        .fillna({"n_kept": 0})
    )
