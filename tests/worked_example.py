"""Eighteen synthetic itineraries covering each cleaning rule and fare limit. The first seven pass all filters."""

from tests.building import leg, ticket

_STATE_BY_AIRPORT = {
    "BOS": "MA",
    "LAX": "CA",
    "ORD": "IL",
    "DEN": "CO",
    "DCA": "VA",
    "EWR": "NJ",
    "SEA": "WA",
    "SFO": "CA",
}


def _make_legs(
    itin_id: int, path: str, trip_breaks: str, fare_classes: str, *overrides: dict
) -> list[dict]:
    """Build legs along ``path``. ``trip_breaks`` and ``fare_classes`` hold one character per leg; "." means null."""
    airports, legs = path.split(), []
    for index, (origin, dest) in enumerate(zip(airports, airports[1:])):
        endpoints = {
            "origin": origin,
            "origin_state": _STATE_BY_AIRPORT[origin],
            "dest": dest,
            "dest_state": _STATE_BY_AIRPORT[dest],
        }
        codes = {
            "trip_break": trip_breaks[index].strip(".") or None,
            "fare_class": fare_classes[index].strip(".") or None,
        }
        legs.append(
            leg(
                itin_id,
                seq_num=index + 1,
                n_coupons=len(trip_breaks),
                **endpoints,
                **codes
            )
        )
    return [
        row | override
        for row, override in zip(legs, overrides or [{}] * len(legs), strict=True)
    ]


_DUPLICATE_TICKET = ticket(
    6,
    n_coupons=3,
    round_trip=1,
    on_line=0,
    fare_per_mile=0.5,
    rp_carrier="UA",
    distance=400.0,
)

TICKETS = [
    ticket(1, fare_per_mile=0.1, rp_carrier="AA", distance=2600.0),
    ticket(
        2,
        n_coupons=2,
        round_trip=1,
        fare_per_mile=0.2,
        rp_carrier="AA",
        distance=5200.0,
    ),
    ticket(
        3, n_coupons=2, on_line=0, fare_per_mile=0.3, rp_carrier="UA", distance=2700.0
    ),
    ticket(4, n_coupons=3, fare_per_mile=0.8, rp_carrier="AA", distance=2700.0),
    ticket(
        5,
        n_coupons=2,
        round_trip=1,
        fare_per_mile=7.5,
        rp_carrier="DL",
        itin_fare=3000.0,
        distance=400.0,
    ),
    _DUPLICATE_TICKET,
    _DUPLICATE_TICKET,
    ticket(7),
    ticket(8, itin_fare=25.0),
    ticket(9, n_coupons=2, round_trip=1, itin_fare=50.0),
    ticket(10, itin_fare=2500.0),
    ticket(11, dollar_cred=0),
    ticket(12, itin_geo_type=1),
    ticket(13, bulk_fare=1),
    ticket(14, n_coupons=2, round_trip=1),
    ticket(15, n_coupons=2),
    ticket(16, n_coupons=3, round_trip=1),
    ticket(17),
]

_NULL_CARRIER_OVERRIDES = {"distance": 120.0, "tk_carrier": None, "op_carrier": None}

COUPONS = [
    *_make_legs(1, "BOS LAX", "X", "X", {"distance": 2600.0}),
    *_make_legs(2, "LAX BOS LAX", "XX", "FG", *[{"distance": 2600.0}] * 2),
    *_make_legs(
        3,
        "BOS ORD LAX",
        ".X",
        "YC",
        {"distance": 900.0, "op_carrier": "OO"},
        {"distance": 1800.0},
    ),
    *_make_legs(4, "BOS ORD DEN LAX", "..X", "CDC", *[{"distance": 900.0}] * 3),
    *_make_legs(5, "DCA EWR DCA", "XX", "UU", *[{"distance": 200.0}] * 2),
    *_make_legs(
        6,
        "EWR DCA BOS EWR",
        "X.X",
        "XYX",
        {"distance": 200.0},
        _NULL_CARRIER_OVERRIDES,
        {"distance": 80.0},
    ),
    leg(7, fare_class="Z"),
    *[leg(itin_id) for itin_id in (8, 10, 11, 12, 13, 18)],
    *_make_legs(9, "SEA SFO SEA", "XX", "XX"),
    *_make_legs(14, "SEA SFO SEA", "XX", "X."),
    *_make_legs(15, "SEA SFO LAX", "XX", "XX"),
    *_make_legs(16, "SEA SFO LAX SEA", "XXX", "XXX"),
]
