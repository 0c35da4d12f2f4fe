"""Network reports derived from flight legs: segments, hubs, operating partners and directional markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small, enable_skew_split
from routeloom.functions.keys import undirected_pair
from routeloom.functions.legs import (
    CABIN_CLASSES,
    in_cabin,
    is_break,
    is_operated_by_ticketing_carrier,
    own_distance,
)
from routeloom.functions.logic import all_not_null
from routeloom.schemas import COUPON_SCHEMA

UNKNOWN_AIRPORT = "?"

# Maximum legs per itinerary that one task sorts. Sequence numbers have 31 bits, so the chunk count is even smaller.
LEGS_PER_CHUNK = 2**16

# Far more legs than a real trip has, and well below Spark's 1000-row threshold for pre-shuffle window group limits.
MAX_SHORT_ITINERARY_LEGS = 100

MAX_BROADCAST_LONG = 100_000


def segment_traffic(coupons: DataFrame) -> DataFrame:
    """Aggregate traffic per directed airport pair, including the distance share operated by the ticketing carrier."""
    segment_keys = ["origin", "dest"]
    legs = coupons.filter(all_not_null(*segment_keys))
    traffic = legs.groupBy(*segment_keys).agg(
        F.count("*").alias("n_legs"),
        F.count_distinct("op_carrier").alias("n_operators"),
        _sum_or_zero(F.col("distance")).alias("total_distance"),
        _sum_or_zero(own_distance()).alias("own_distance"),
    )
    # Aggregate separately, because two distinct counts in one aggregation would triple the shuffled rows.
    itinerary_counts = legs.groupBy(*segment_keys).agg(
        F.count_distinct("itin_id").alias("n_itineraries")
    )
    undirected_window = Window.partitionBy(
        F.least(*segment_keys), F.greatest(*segment_keys)
    )
    return traffic.join(itinerary_counts, segment_keys).select(
        *segment_keys,
        undirected_pair(*segment_keys).alias("flt_ndir"),
        "n_legs",
        "n_itineraries",
        "n_operators",
        F.sum("n_legs").over(undirected_window).alias("n_both_ways"),
        "total_distance",
        F.try_divide("own_distance", "total_distance").alias("own_share"),
    )


def connecting_airports(coupons: DataFrame) -> DataFrame:
    """Count each airport's arrivals by whether they end a journey, connect onward, or have no next leg."""
    position = F.col("seq_num").cast("bigint")
    ends_journey = is_break()
    # An arrival and the following departure share a grouping key, which avoids a self-join.
    # Arrivals that end a journey need no matching departure and share one group per airport.
    arrival = F.struct(
        F.when(~ends_journey, F.col("itin_id")),
        F.when(~ends_journey, position),
        "dest",
        ends_journey,
    )
    departure = F.struct("itin_id", position - 1, "origin", F.lit(None))
    stop_schema = (
        "struct<itin_id: bigint, position: bigint, airport: string, ends: boolean>"
    )
    stops = (
        _dedup_legs(coupons)
        .select(
            F.inline(F.array(arrival.cast(stop_schema), departure.cast(stop_schema)))
        )
        .filter(F.isnotnull("airport"))
        .groupBy("itin_id", "position", "airport")
        .agg(
            F.count("ends").alias("n_arrivals"),
            F.count_if("ends").alias("n_ending"),
            F.bool_or(F.isnull("ends") & F.isnotnull("position")).alias("continues"),
        )
    )
    n_non_ending = F.col("n_arrivals") - F.col("n_ending")
    return (
        stops.filter(F.col("n_arrivals") > 0)
        .groupBy("airport")
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            F.sum("n_ending").alias("n_ending"),
            F.sum(F.when(F.col("continues"), n_non_ending).otherwise(0)).alias(
                "n_connecting"
            ),
            F.sum(F.when(F.col("continues"), 0).otherwise(n_non_ending)).alias(
                "n_unlinked"
            ),
        )
        .withColumn("connect_share", F.col("n_connecting") / F.col("n_arrivals"))
    )


def operating_partners(coupons: DataFrame) -> DataFrame:
    """Aggregate distance and leg counts by cabin for each pair of ticketing and operating carriers."""
    ticketed_distance = F.sum("total_distance").over(Window.partitionBy("tk_carrier"))
    return (
        coupons.groupBy("tk_carrier", "op_carrier")
        .agg(
            is_operated_by_ticketing_carrier().alias("is_own"),
            F.count("*").alias("n_legs"),
            *[
                F.count_if(in_cabin(cabin)).alias(f"n_{cabin}")
                for cabin in CABIN_CLASSES
            ],
            _sum_or_zero(F.col("distance")).alias("total_distance"),
        )
        .withColumn("distance_share", F.try_divide("total_distance", ticketed_distance))
    )


def directional_markets(
    coupons: DataFrame, stretch_legs: int = LEGS_PER_CHUNK
) -> DataFrame:
    """Split each itinerary at its trip breaks into directional markets with their airport paths.

    Itineraries are dropped unless their legs are numbered 1 to n without duplicates, as their order is undefined.
    Short itineraries are validated and split in one shuffle by id. Long ones are validated by aggregation and sorted
    in chunks of ``stretch_legs``, so no single task receives all legs of a skewed id.
    """
    coupons = coupons.filter(F.isnotnull("itin_id"))
    max_legs = min(MAX_SHORT_ITINERARY_LEGS, stretch_legs)
    short_itinerary_legs = _get_short_itinerary_legs(coupons, max_legs).withColumn(
        "breaks_before", _count_prior_breaks("itin_id")
    )
    long_itinerary_legs = _count_prior_breaks_chunked(
        _get_long_itinerary_legs(coupons, max_legs), stretch_legs
    )
    return _aggregate_markets(short_itinerary_legs).union(
        _aggregate_markets(long_itinerary_legs)
    )


def _get_short_itinerary_legs(coupons: DataFrame, max_legs: int) -> DataFrame:
    """Return the legs of itineraries with sequence numbers 1 to n, where n is at most ``max_legs``."""
    itinerary_window = Window.partitionBy("itin_id").orderBy("seq_num")
    row_num = F.col("place")
    # One extra leg is enough to reject an id, so each task can drop the remaining rows of a skewed id before the shuffle.
    legs = (
        _select_market_legs(coupons)
        .withColumn("place", F.row_number().over(itinerary_window))
        .filter(row_num <= max_legs + 1)
    )
    is_valid = row_num.eqNullSafe(F.col("seq_num")) & (row_num <= max_legs)
    all_valid = F.bool_and(is_valid).over(
        itinerary_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        legs.withColumn("is_numbered", all_valid)
        .filter("is_numbered")
        .drop("place", "is_numbered")
    )


def _get_long_itinerary_legs(coupons: DataFrame, max_legs: int) -> DataFrame:
    """Return the legs of itineraries with sequence numbers 1 to n, where n exceeds ``max_legs``."""
    # This predicate is pushed down to the Parquet scan, which skips row groups with no matching legs.
    candidates = (
        coupons.filter(F.col("seq_num") > max_legs).select("itin_id").distinct()
    )
    legs = _select_market_legs(
        coupons.join(
            broadcast_if_small(candidates, MAX_BROADCAST_LONG), "itin_id", "left_semi"
        )
    )
    n_legs = F.count("*")
    is_sequential = (
        (F.count_distinct("seq_num") == n_legs)
        & (F.min("seq_num") == 1)
        & (F.max("seq_num") == n_legs)
    )
    valid_ids = (
        legs.groupBy("itin_id")
        .agg(is_sequential.alias("is_numbered"))
        .filter("is_numbered")
    )
    return enable_skew_split(
        legs.join(enable_skew_split(valid_ids), "itin_id", "left_semi")
    )


def _select_market_legs(coupons: DataFrame) -> DataFrame:
    return _dedup_legs(coupons).select(
        "itin_id", "seq_num", "origin", "dest", "distance", is_break().alias("ends")
    )


def _count_prior_breaks(*keys: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("seq_num")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.count_if("ends").over(running_window) - F.col("ends").cast("int")


def _count_prior_breaks_chunked(legs: DataFrame, stretch_legs: int) -> DataFrame:
    """Add ``breaks_before``: the number of prior breaks in a leg's chunk plus those in all preceding chunks."""
    chunk_keys = ["itin_id", "stretch"]
    # A nullable join key would push a not-null filter into the scan and prevent its reuse for the other legs.
    legs = legs.withColumn(
        "stretch", F.expr(f"coalesce(seq_num div {stretch_legs}, 0)")
    )
    break_counts = legs.groupBy(*chunk_keys).agg(F.count_if("ends").alias("n_breaks"))
    chunk_offset = F.sum("n_breaks").over(
        Window.partitionBy("itin_id").orderBy("stretch")
    ) - F.col("n_breaks")
    joined = legs.join(
        break_counts.select(*chunk_keys, chunk_offset.alias("earlier")), chunk_keys
    )
    return joined.withColumn(
        "breaks_before", F.col("earlier") + _count_prior_breaks(*chunk_keys)
    )


def _aggregate_markets(legs: DataFrame) -> DataFrame:
    markets = legs.groupBy(
        "itin_id", (F.col("breaks_before") + 1).cast("int").alias("market_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("seq_num", "origin", "dest"))).alias(
            "legs"
        ),
        F.sum("distance").alias("distance"),
        F.bool_or("ends").alias("ends_at_break"),
    )
    origin = F.element_at("legs", 1)["origin"]
    return markets.select(
        "itin_id",
        "market_no",
        origin.alias("origin"),
        F.element_at("legs", -1)["dest"].alias("dest"),
        F.size("legs").cast("bigint").alias("n_legs"),
        F.array_join(
            F.concat(F.array(origin), F.col("legs.dest")), "-", UNKNOWN_AIRPORT
        ).alias("airport_path"),
        "distance",
        "ends_at_break",
    )


def _dedup_legs(coupons: DataFrame) -> DataFrame:
    return coupons.select(*COUPON_SCHEMA.names).distinct()


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))
