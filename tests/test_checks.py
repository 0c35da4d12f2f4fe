"""Each data quality check passes on valid rows and fails the job on a deliberately corrupted row."""

from functools import partial

import pytest

from routeloom.operators import checks
from routeloom.operators.checks import DataQualityError, require
from tests.building import frame, make_itinerary, leg, make_profile, ticket
from tests.comparing import values

CASES = {
    "another quarter": (
        checks.check_period,
        "tickets",
        ticket(1),
        ticket(2, survey_quarter=2),
    ),
    "no year": (checks.check_period, "coupons", leg(1), leg(2, survey_year=None)),
    "junk break": (
        checks.check_break_domain,
        "coupons",
        leg(1),
        leg(2, trip_break="Q"),
    ),
    "padded break": (
        checks.invalid_breaks,
        "coupons",
        leg(1, trip_break=None),
        leg(2, trip_break="X "),
    ),
    "no trip type": (
        partial(checks.check_missing_values, columns=["round_trip"]),
        "tickets",
        ticket(1, origin=None),
        ticket(2, round_trip=None),
    ),
    "repeated id": (
        checks.check_ticket_key,
        "tickets",
        ticket(1),
        ticket(1, itin_fare=99.0),
    ),
    "two cabins": (
        checks.check_cabin_partition,
        "itineraries",
        make_itinerary(1),
        make_itinerary(2, first_only=True),
    ),
    "no cabin": (
        checks.check_prepared_tickets,
        "itineraries",
        make_itinerary(1),
        make_itinerary(2, coach_only=False),
    ),
    "no carrier": (
        checks.check_route_coverage,
        "itineraries",
        make_itinerary(1),
        make_itinerary(2, "A-B", rp_carrier=None),
    ),
    "cabin shares": (
        partial(checks.check_route_profiles, largest_k=2),
        "route_profiles",
        make_profile(1),
        make_profile(2, prop_first=0.02),
    ),
}


@pytest.mark.parametrize(
    ("check", "table", "sound", "corrupted"), CASES.values(), ids=CASES
)
def test_check_fails_only_on_corrupted_row(spark, check, table, sound, corrupted):
    require(check(frame(spark, table, [sound])), "sound rows")
    with pytest.raises(DataQualityError, match="expected sound rows"):
        require(check(frame(spark, table, [sound, corrupted])), "sound rows")


def test_detects_missing_duplicate_and_unexpected_routes(spark):
    tickets_df = frame(
        spark,
        "itineraries",
        [make_itinerary(1, route) for route in ("sound", "missing", "doubled", None)],
    )
    routes_df = frame(
        spark,
        "itineraries",
        [
            make_itinerary(1, route)
            for route in ("sound", "doubled", "doubled", "invented")
        ],
    )
    assert values(checks.check_route_keys(tickets_df, routes_df), "od_ndir") == [
        "doubled",
        "invented",
        "missing",
    ]
