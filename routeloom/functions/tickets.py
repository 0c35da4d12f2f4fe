"""Ticket-level rules for fare screening and for stop and cabin classification."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.logic import add_up, first_match
from routeloom.schemas import CABIN_FLAGS

MAINLAND = 2
STOP_CLASSES = ("nonstop", "onestop", "multistop")


def is_one_way() -> Column:
    return F.col("round_trip") == 0


def is_round_trip() -> Column:
    return F.col("round_trip") == 1


@dataclass(frozen=True)
class FareLimits:
    """Fare thresholds in dollars. A fare at or beyond a threshold is an outlier. Round trips have no cap."""

    one_way_floor: float = 25
    round_trip_floor: float = 50
    one_way_cap: float = 2500

    def above_floor(self) -> Column:
        fare = F.col("itin_fare")
        return (is_one_way() & (fare > self.one_way_floor)) | (
            is_round_trip() & (fare > self.round_trip_floor)
        )

    def below_cap(self) -> Column:
        return is_round_trip() | (F.col("itin_fare") < self.one_way_cap)


DEFAULT_LIMITS = FareLimits()


def is_regular_fare() -> Column:
    """Return whether the ticket has a credible, non-bulk fare for a mainland trip."""
    return (
        (F.col("dollar_cred") == 1)
        & (F.col("itin_geo_type") == MAINLAND)
        & (F.col("bulk_fare") == 0)
    )


def passes_screening(limits: FareLimits = DEFAULT_LIMITS) -> Column:
    """Return whether the ticket passes screening. Uses simple comparisons to allow Parquet predicate pushdown."""
    return is_regular_fare() & limits.above_floor() & limits.below_cap()


def screening_status(limits: FareLimits = DEFAULT_LIMITS) -> Column:
    """Return the first screening rule the ticket fails, or ``kept`` if it passes all of them."""
    failures = {
        "not_credible": ~F.col("dollar_cred").eqNullSafe(1),
        "geography": ~F.col("itin_geo_type").eqNullSafe(MAINLAND),
        "bulk": ~F.col("bulk_fare").eqNullSafe(0),
        "trip_type": ~(is_one_way() | is_round_trip()).eqNullSafe(True),
        "no_fare": F.col("itin_fare").isNull(),
        "below_floor": ~limits.above_floor(),
        "above_cap": ~limits.below_cap(),
    }
    return first_match(failures, "kept")


def stop_classes() -> dict[str, Column]:
    """Return a predicate for each stop class. A round trip's leg count covers both directions."""
    directions = F.when(is_one_way(), 1).when(is_round_trip(), 2)
    legs = F.col("n_coupons")
    is_multistop = legs > directions * 2
    return {
        "nonstop": legs == directions,
        "onestop": (legs > directions) & ~is_multistop,
        "multistop": is_multistop,
    }


def cabin_name() -> Column:
    """Return the cabin for a prepared ticket's first true flag, or ``none`` if no flag is set."""
    return first_match(
        {cabin: F.col(flag) for cabin, flag in CABIN_FLAGS.items()}, "none"
    )


def cabin_flag_count() -> Column:
    """Count the cabin flags set on a prepared ticket. A valid ticket has exactly one."""
    return add_up(F.col(flag).cast("int") for flag in CABIN_FLAGS.values())
