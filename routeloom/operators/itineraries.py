"""Reconstruct itineraries from tickets and their legs.

Legs are summarized by a single hash aggregate with a small numeric buffer, so they are never sorted. Endpoints are
packed into integers to fit that buffer. A severely malformed itinerary can have more endpoints than the buffer holds.
Only itineraries with unresolved endpoints are joined back to their legs, and every join allows Spark to split
skewed ids.

Where a function takes ``extra_keys``, those columns are additional join keys between tickets and legs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small, enable_skew_split
from routeloom.functions.keys import directed_pair, route_keys, undirected_pair
from routeloom.functions.legs import (
    CABIN_CLASSES,
    destination_trip_type,
    in_cabin,
    is_break,
    is_first_leg,
    own_distance,
)
from routeloom.functions.logic import first_match
from routeloom.functions.places import TOO_LONG_SENTINEL, pack_place, unpack_place
from routeloom.functions.tickets import DEFAULT_LIMITS, FareLimits, passes_screening
from routeloom.operators.screening import screen_tickets
from routeloom.schemas import CABIN_FLAGS, COUPON_SCHEMA, PREPARED_TICKET_SCHEMA
from routeloom.sources.stages import Stage, write_with_metrics, staged

MAX_BROADCAST_FAULTY = 4_000_000

# An endpoint that occurs more often than this is expanded by a join, which Spark can distribute across tasks.
MAX_COPIES_IN_PLACE = 16

# An itinerary's cabins are aggregated into a bitmask, with an extra bit for any unrecognized fare class.
_CABIN_BITS = {cabin: 1 << i for i, cabin in enumerate(CABIN_CLASSES)}
_UNLISTED_CABIN_BIT = 1 << len(CABIN_CLASSES)

_ENDPOINT_COLUMNS = (
    "seq_num",
    "n_coupons",
    "trip_break",
    "origin",
    "origin_state",
    "dest",
    "dest_state",
)


def summarize_legs(coupons: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate legs to one row per itinerary with the statistics that the cleaning rules need.

    ``implied_type`` is the trip type inferred from the trip breaks: one means one-way (0) and two mean
    round trip (1). ``first_places``, ``last_places`` and ``turning_places`` summarize the packed origins of first legs
    and the packed destinations of last and turnaround legs. Spark prunes the columns that the caller does not use.
    """
    n_breaks = F.count_if(is_break())
    cabin_bit = first_match(
        {bit: in_cabin(cabin) for cabin, bit in _CABIN_BITS.items()},
        _UNLISTED_CABIN_BIT,
    )
    dest_trip_type = destination_trip_type()
    dest_location = pack_place("dest", "dest_state")
    locations = {
        "first_places": F.when(is_first_leg(), pack_place("origin", "origin_state")),
        "last_places": F.when(dest_trip_type == 0, dest_location),
        "turning_places": F.when(dest_trip_type == 1, dest_location),
    }
    legs = coupons.withColumns(locations)
    return legs.groupBy("itin_id", *extra_keys).agg(
        F.count("*").alias("n_legs"),
        n_breaks.alias("n_breaks"),
        F.when(n_breaks == 1, 0).when(n_breaks == 2, 1).alias("implied_type"),
        F.bool_or(F.isnull("fare_class")).alias("lacks_fare_class"),
        F.bit_or(cabin_bit).alias("cabin_bits"),
        F.coalesce(F.sum(own_distance()), F.lit(0.0)).alias("own_distance"),
        F.count_if(is_first_leg()).alias("n_first_legs"),
        F.count_if(dest_trip_type == 0).alias("n_last_legs"),
        F.count_if(dest_trip_type == 1).alias("n_turning_legs"),
        *[_aggregate_locations(name).alias(name) for name in locations],
    )


def count_destinations(type_column: str) -> Column:
    """Return a leg summary's number of destination legs for the trip type in ``type_column``."""
    return F.when(F.col(type_column) == 0, F.col("n_last_legs")).when(
        F.col(type_column) == 1, F.col("n_turning_legs")
    )


def is_complete_trip() -> Column:
    """Return whether a leg summary describes a complete trip of its implied type."""
    return (
        ~F.col("lacks_fare_class")
        & (F.col("n_first_legs") > 0)
        & (count_destinations("implied_type") > 0)
    )


def attach_endpoints(
    trips: DataFrame, coupons: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join origin and destination, with their states, to rows that have ``itin_id`` and ``round_trip``.

    Rows without a matching leg are dropped. Multiple matches produce one row per combination.
    """
    join_keys = ["itin_id", *extra_keys]
    origins = coupons.filter(is_first_leg()).select(
        *join_keys, "origin", "origin_state"
    )
    destinations = coupons.select(
        *join_keys, destination_trip_type().alias("round_trip"), "dest", "dest_state"
    )
    with_destinations = trips.join(
        destinations.filter(F.isnotnull("round_trip")), [*join_keys, "round_trip"]
    )
    return enable_skew_split(with_destinations).join(origins, join_keys)


def reconstruct_trips(coupons: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Reconstruct complete trips from legs, with one numerically encoded row per origin-destination combination.

    If the leg summary cannot resolve a trip's endpoints, it gets one row with null ``origin_place`` and ``dest_place``.
    """
    origins = F.col("first_places")
    n_origins = F.col("n_first_legs")
    dests = F.when(F.col("implied_type") == 0, F.col("last_places")).otherwise(
        F.col("turning_places")
    )
    n_dests = count_destinations("implied_type")
    is_resolved = F.col("is_listed")
    pair_index = F.col("pair")
    return (
        summarize_legs(coupons, extra_keys)
        .filter(is_complete_trip())
        .withColumn(
            "is_listed",
            _has_all_locations(origins, n_origins) & _has_all_locations(dests, n_dests),
        )
        .withColumn(
            "pair",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_resolved, n_origins * n_dests - 1).otherwise(0)
                )
            ),
        )
        .select(
            "itin_id",
            *extra_keys,
            F.col("implied_type").alias("round_trip"),
            "cabin_bits",
            "own_distance",
            F.when(
                is_resolved,
                _get_leg_location(origins, n_origins, F.floor(pair_index / n_dests)),
            ).alias("origin_place"),
            F.when(
                is_resolved, _get_leg_location(dests, n_dests, pair_index % n_dests)
            ).alias("dest_place"),
        )
    )


def prepare_tickets(
    tickets: DataFrame,
    coupons: DataFrame,
    limits: FareLimits = DEFAULT_LIMITS,
    extra_keys: Sequence[str] = (),
    stage: Stage = staged,
    only: DataFrame | None = None,
    besides: Column | None = None,
) -> DataFrame:
    """Clean raw tickets and add route keys, own-operated share and cabin flags.

    A ticket is kept if it passes screening, all its legs have a fare class, its breaks match its trip type, and its
    legs identify an origin and a destination. It produces one row per origin-destination combination.
    The legs are eagerly aggregated into a narrow trips table, which ``stage`` materializes and the result reads from.
    ``only`` restricts the result to its ``itin_id`` values. It is joined to the trips, which are already partitioned
    by that id. If its ids are unique, ``besides`` can supply a predicate for including additional ids.
    """
    reconstructed = reconstruct_trips(coupons, extra_keys)
    if only is not None and besides is None:
        reconstructed = reconstructed.join(only, "itin_id", "left_semi")
    elif only is not None:
        flagged = reconstructed.join(
            only.select("itin_id", F.lit(True).alias("is_named")), "itin_id", "left"
        )
        reconstructed = flagged.filter(F.col("is_named") | besides).drop("is_named")
    trips, metrics = write_with_metrics(
        stage, reconstructed, n_unlisted=F.count_if(F.isnull("origin_place"))
    )
    locations = unpack_place("origin_place", "origin", "origin_state") | unpack_place(
        "dest_place", "dest", "dest_state"
    )
    itineraries = _join_tickets_to_trips(
        tickets, trips.filter(F.isnotnull("origin_place")), limits, extra_keys
    ).withColumns(locations)
    if metrics.n_unlisted:
        join_keys = ["itin_id", *extra_keys]
        unresolved = trips.filter(F.isnull("origin_place"))

        def semi_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
            ids = broadcast_if_small(
                lookup.select(*join_keys).distinct(),
                MAX_BROADCAST_FAULTY,
                metrics.n_unlisted,
            )
            return enable_skew_split(rows.join(ids, join_keys, "left_semi"))

        fallback_tickets = stage(
            _join_tickets_to_trips(
                semi_join(tickets, unresolved), unresolved, limits, extra_keys
            )
        )
        fallback_legs = stage(
            semi_join(coupons, fallback_tickets).select(*join_keys, *_ENDPOINT_COLUMNS)
        )
        itineraries = itineraries.unionByName(
            attach_endpoints(fallback_tickets, fallback_legs, extra_keys)
        )
    features = (
        route_keys()
        | _cabin_flags()
        | {"tk_op_share": F.try_divide("own_distance", "distance")}
    )
    return itineraries.withColumns(features).select(
        *PREPARED_TICKET_SCHEMA.names, *extra_keys
    )


def get_valid_itinerary_ids(
    tickets: DataFrame, coupons: DataFrame, limits: FareLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the distinct ids that :func:`prepare_tickets` keeps, without building the full rows."""
    screened = tickets.filter(passes_screening(limits)).select(
        "itin_id", F.col("round_trip").alias("implied_type")
    )
    complete_trips = summarize_legs(coupons).filter(is_complete_trip())
    return complete_trips.join(screened.distinct(), ["itin_id", "implied_type"]).select(
        "itin_id"
    )


def prepare_coupons(
    coupons: DataFrame, valid_itineraries: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the legs of ``valid_itineraries`` with a 0/1 break flag, leg keys and own-operated distance."""
    join_keys = ["itin_id", *extra_keys]
    return (
        coupons.join(
            enable_skew_split(valid_itineraries.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .withColumn("trip_break", is_break().cast("int"))
        .select(
            *COUPON_SCHEMA.names,
            directed_pair("origin", "dest").alias("flt_dir"),
            undirected_pair("origin", "dest").alias("flt_ndir"),
            own_distance().alias("tk_op_distance"),
            *extra_keys,
        )
    )


def drop_missing_fare_class(
    tickets: DataFrame, coupons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove from both tables every itinerary that has a leg with a null fare class."""
    invalid_ids = enable_skew_split(
        coupons.filter(F.isnull("fare_class")).select("itin_id").distinct()
    )
    return tickets.join(invalid_ids, "itin_id", "left_anti"), coupons.join(
        invalid_ids, "itin_id", "left_anti"
    )


def sample_itineraries(rows: DataFrame, last_digit: int = 0) -> DataFrame:
    """Take a 10% sample by the last digit of ``itin_id``, which keeps tickets and their legs together."""
    return rows.filter(F.abs(F.col("itin_id") % 10) == last_digit)


def _aggregate_locations(column: str) -> Column:
    """Aggregate packed locations to their min, max and XOR. The XOR allows a third location to be recovered."""
    return F.struct(
        F.min(column).alias("least"),
        F.max(column).alias("greatest"),
        F.bit_xor(column).alias("mixed"),
    )


def _has_all_locations(locations: Column, n_legs: Column) -> Column:
    can_expand_duplicates = (locations["least"] == locations["greatest"]) & (
        n_legs <= MAX_COPIES_IN_PLACE
    )
    return (locations["greatest"] != TOO_LONG_SENTINEL) & (
        (n_legs <= 3) | can_expand_duplicates
    )


def _get_leg_location(locations: Column, n_legs: Column, leg_index: Column) -> Column:
    least = locations["least"]
    greatest = locations["greatest"]
    third = locations["mixed"].bitwiseXOR(least).bitwiseXOR(greatest)
    return (
        F.when(leg_index == 0, least)
        .when((leg_index == 2) & (n_legs == 3), third)
        .otherwise(greatest)
    )


def _join_tickets_to_trips(
    tickets: DataFrame, trips: DataFrame, limits: FareLimits, extra_keys: Sequence[str]
) -> DataFrame:
    return (
        screen_tickets(tickets, limits, extra_keys)
        .drop("origin")
        .join(trips, ["itin_id", *extra_keys, "round_trip"])
    )


def _cabin_flags() -> dict[str, Column]:
    cabin_mask = F.col("cabin_bits")
    single_cabin_flags = {
        CABIN_FLAGS[cabin]: cabin_mask == bit for cabin, bit in _CABIN_BITS.items()
    }
    return single_cabin_flags | {
        CABIN_FLAGS["mixed"]: ~cabin_mask.isin(*_CABIN_BITS.values())
    }
