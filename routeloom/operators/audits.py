"""Audit reports on the records retained and dropped during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import enable_skew_split
from routeloom.functions.legs import is_first_leg
from routeloom.functions.logic import all_matches, any_of
from routeloom.functions.tickets import (
    DEFAULT_LIMITS,
    FareLimits,
    is_regular_fare,
    passes_screening,
)
from routeloom.operators.itineraries import (
    is_complete_trip,
    count_destinations,
    summarize_legs,
)
from routeloom.operators.screening import dedup_tickets

# Maximum allowed difference, in miles, between a ticket's distance and the sum of its leg distances.
DISTANCE_TOLERANCE = 0.5


def count_rows_per_itinerary(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return ticket and coupon row counts and total leg distance for each ``itin_id`` in either table."""
    combined = tickets.select("itin_id", F.lit(True).alias("is_ticket")).unionByName(
        coupons.select("itin_id", F.lit(False).alias("is_ticket"), "distance"),
        allowMissingColumns=True,
    )
    return combined.groupBy("itin_id").agg(
        F.count_if("is_ticket").alias("n_ticket_rows"),
        F.count_if(~F.col("is_ticket")).alias("n_coupon_rows"),
        F.sum("distance").alias("leg_distance"),
    )


def check_break_consistency(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Count legs and trip breaks per itinerary and validate them against each declared trip type."""
    declared_types = tickets.select("itin_id", "round_trip").distinct()
    is_consistent = F.coalesce(
        F.col("round_trip") == F.col("implied_type"), F.lit(False)
    )
    return declared_types.join(summarize_legs(coupons), "itin_id").select(
        "itin_id", "round_trip", "n_legs", "n_breaks", is_consistent.alias("consistent")
    )


def break_mismatch_count(
    tickets: DataFrame, coupons: DataFrame, limits: FareLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row counting kept, ticketless and mismatched itineraries among those with complete fare classes."""
    screened = (
        tickets.filter(passes_screening(limits))
        .groupBy("itin_id")
        .agg(
            F.min("round_trip").alias("lowest_type"),
            F.max("round_trip").alias("highest_type"),
        )
    )
    itineraries = (
        summarize_legs(coupons)
        .filter(~F.col("lacks_fare_class"))
        .join(screened, "itin_id", "left")
    )
    n_kept = F.count_if(
        is_complete_trip()
        & F.col("implied_type").isin(F.col("lowest_type"), F.col("highest_type"))
    )
    n_dropped = F.count("*") - n_kept
    n_no_ticket = F.count_if(F.isnull("lowest_type"))
    return itineraries.agg(
        F.count("*").alias("n_itineraries"),
        n_kept.alias("n_kept"),
        n_dropped.alias("n_dropped"),
        n_no_ticket.alias("n_no_ticket"),
        (n_dropped - n_no_ticket).alias("n_mismatch"),
    )


def compute_cleaning_funnel(
    tickets: DataFrame, coupons: DataFrame, limits: FareLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows remaining after each cleaning step per reporting carrier, scanning each table once."""
    passes_quality = is_regular_fare()
    passes_floor = passes_quality & limits.above_floor()
    passes_cap = passes_floor & limits.below_cap()
    passes_fare_class = passes_cap & ~F.col("lacks_fare_class").eqNullSafe(True)
    passes_trip_type = passes_fare_class & (
        F.col("round_trip") == F.col("implied_type")
    )
    n_endpoint_pairs = F.col("n_first_legs") * count_destinations("round_trip")

    def count_endpoint_pairs(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n_endpoint_pairs)), F.lit(0))

    return (
        dedup_tickets(tickets)
        .join(enable_skew_split(summarize_legs(coupons)), "itin_id", "left")
        .groupBy("rp_carrier")
        .agg(
            F.sum("n_copies").alias("n_raw"),
            F.count("*").alias("n_distinct"),
            F.count_if(passes_quality).alias("n_quality"),
            F.count_if(passes_floor).alias("n_floor"),
            F.count_if(passes_cap).alias("n_cap"),
            F.count_if(passes_fare_class).alias("n_fare_class"),
            count_endpoint_pairs(passes_fare_class).alias("n_endpoints"),
            count_endpoint_pairs(passes_trip_type).alias("n_prepared"),
        )
    )


def reconcile(tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """Return ``itin_id, problem`` rows for itineraries with mismatched or missing tickets or legs.

    A mismatched pair of values exists if and only if the min and max of both sides are not all equal.
    Each side is therefore aggregated to min/max first, avoiding a row-level join between tickets and legs.
    """
    ticket_stats = tickets.groupBy("itin_id").agg(
        *_min_max_aggs("n_coupons"),
        *_min_max_aggs("distance"),
        *_min_max_aggs("origin"),
        F.lit(True).alias("has_ticket"),
    )
    leg_stats = _aggregate_leg_stats(coupons)
    n_legs = F.col("n_legs")
    in_sequence = (F.col("n_numbers") == n_legs) & (F.col("last_number") == n_legs)
    max_distance_diff = F.greatest(
        F.col("max_distance") - F.col("flown"), F.col("flown") - F.col("min_distance")
    )
    problems = {
        "no_ticket": F.isnull("has_ticket"),
        "no_coupons": n_legs.isNull(),
        "sequence": n_legs.isNotNull() & ~in_sequence.eqNullSafe(True),
        "leg_count": (F.col("min_n_coupons") != n_legs)
        | (F.col("max_n_coupons") != n_legs),
        "distance": max_distance_diff > DISTANCE_TOLERANCE,
        "origin": (F.col("min_origin") != F.col("max_start"))
        | (F.col("max_origin") != F.col("min_start")),
    }
    invalid_itineraries = ticket_stats.join(leg_stats, "itin_id", "full").filter(
        any_of(problems.values())
    )
    return invalid_itineraries.select(
        "itin_id", F.explode(all_matches(problems)).alias("problem")
    )


def _aggregate_leg_stats(coupons: DataFrame) -> DataFrame:
    """Aggregate each itinerary's leg count, distance, min/max origin and count of distinct positive sequence numbers.

    Sequence numbers up to 64 are tracked in a bitmask, so only the rare higher values need a distinct count.
    """
    seq_num = F.col("seq_num")
    high_seq_counts = (
        coupons.filter(seq_num > 64)
        .groupBy("itin_id")
        .agg(F.count_distinct(seq_num).alias("n_high"))
    )
    return (
        coupons.withColumn("start", F.when(is_first_leg(), F.col("origin")))
        .groupBy("itin_id")
        .agg(
            F.count("*").alias("n_legs"),
            F.sum("distance").alias("flown"),
            F.bit_or(
                F.when(seq_num.between(1, 64), F.expr("shiftleft(1L, seq_num - 1)"))
            ).alias("low_numbers"),
            F.max(seq_num).alias("last_number"),
            *_min_max_aggs("start"),
        )
        .join(high_seq_counts, "itin_id", "left")
        .withColumn(
            "n_numbers", F.bit_count("low_numbers") + F.coalesce("n_high", F.lit(0))
        )
    )


def _min_max_aggs(name: str) -> tuple[Column, Column]:
    return F.min(name).alias(f"min_{name}"), F.max(name).alias(f"max_{name}")
