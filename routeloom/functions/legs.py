"""Column expressions for coupon-level business rules. A coupon is one flight leg."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw trip_break values indicating whether a leg ends a direction of travel.
BREAK_MARKERS = ("X", "1")
NO_BREAK_MARKER = "0"

# The fare classes that make up each cabin.
CABIN_CLASSES = {
    "coach": ("X", "Y"),
    "first": ("F", "G"),
    "business": ("C", "D"),
    "unknown": ("U",),
}


def is_break() -> Column:
    """Check whether the leg ends a direction of travel. Never null."""
    return F.coalesce(F.col("trip_break").isin(*BREAK_MARKERS), F.lit(False))


def normalize_break_marker() -> Column:
    """Normalize the break marker to 1 or 0. Missing markers become 0, and unrecognized markers become null."""
    marker = F.col("trip_break")
    return F.when(is_break(), 1).when(marker.isNull() | (marker == NO_BREAK_MARKER), 0)


def is_first_leg() -> Column:
    """Check whether this is the first leg of the trip."""
    return F.col("seq_num") == 1


def destination_trip_type() -> Column:
    """Return the trip type for which this leg reaches the destination, or null for a connecting leg.

    The destination is at the last leg for a one-way trip (0), and at any other break for a round trip (1).
    """
    is_last = F.col("seq_num") == F.col("n_coupons")
    return F.when(is_last, 0).when(~is_last & is_break(), 1)


def in_cabin(cabin: str) -> Column:
    """Check whether the leg's fare class belongs to ``cabin``."""
    return F.col("fare_class").isin(*CABIN_CLASSES[cabin])


def is_operated_by_ticketing_carrier() -> Column:
    """Check whether the ticketing carrier is also the operating carrier. Null carriers never match."""
    return F.coalesce(F.col("tk_carrier") == F.col("op_carrier"), F.lit(False))


def own_distance() -> Column:
    """Return the leg's miles if operated by its ticketing carrier, otherwise 0. Null if the distance is unknown."""
    distance = F.col("distance")
    return F.when(is_operated_by_ticketing_carrier(), distance).when(
        distance.isNotNull(), 0.0
    )
