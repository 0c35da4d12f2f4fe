from itertools import product

import pytest
from pyspark.sql import functions as F

from routeloom.execution import create_small_df
from routeloom.functions.places import TOO_LONG_SENTINEL, pack_place, unpack_place
from routeloom.functions.tickets import FareLimits, cabin_name
from routeloom.operators.checks import DataQualityError
from routeloom.operators.filters import TicketFilter, filter_itineraries
from routeloom.operators.itineraries import (
    get_valid_itinerary_ids,
    prepare_coupons,
    prepare_tickets,
)
from routeloom.operators.routes import route_features
from routeloom.operators.screening import add_screening_verdict
from routeloom.plans import preparation
from routeloom.schemas import TEXT, build_schema
from routeloom.sources.stages import is_finished
from tests import worked_example
from tests.building import frame, make_itinerary, leg, ticket
from tests.comparing import assert_same_rows, collect_dicts, values


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark, "tickets", worked_example.TICKETS), frame(
        spark, "coupons", worked_example.COUPONS
    )


@pytest.fixture(scope="module")
def prepared(spark, raw):
    return frame(spark, "itineraries", collect_dicts(prepare_tickets(*raw)))


def test_each_screening_rule_rejects_expected_tickets(raw):
    rejected_df = (
        add_screening_verdict(raw[0])
        .filter("verdict != 'kept'")
        .select("itin_id", "verdict")
    )
    expected = {
        8: "below_floor",
        9: "below_floor",
        10: "above_cap",
        11: "not_credible",
        12: "geography",
        13: "bulk",
    }
    assert_same_rows(rejected_df.collect(), expected.items())


def test_valid_tickets_get_route_cabin_and_self_operated_share(prepared):
    actual_df = prepared.select(
        "itin_id",
        "origin",
        "dest",
        "od_ndir",
        "state_ndir",
        "tk_op_share",
        cabin_name(),
    )
    expected = [
        (1, "BOS", "LAX", "BOS-LAX", "CA-MA", 1.0, "coach"),
        (2, "LAX", "BOS", "BOS-LAX", "CA-MA", 1.0, "first"),
        (3, "BOS", "LAX", "BOS-LAX", "CA-MA", 2 / 3, "mixed"),
        (4, "BOS", "LAX", "BOS-LAX", "CA-MA", 1.0, "business"),
        (5, "DCA", "EWR", "DCA-EWR", "NJ-VA", 1.0, "unknown"),
        (6, "EWR", "DCA", "DCA-EWR", "NJ-VA", 0.7, "coach"),
        (7, "SEA", "SFO", "SEA-SFO", "CA-WA", 1.0, "mixed"),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_keeps_only_legs_of_valid_itineraries(raw):
    legs_df = prepare_coupons(raw[1], get_valid_itinerary_ids(*raw))
    assert values(legs_df, "itin_id") == [1, 2, 2, 3, 3, 4, 4, 4, 5, 5, 6, 6, 6, 7]
    round_trip_df = legs_df.filter(F.col("itin_id") == 2).select(
        "flt_dir", "flt_ndir", "trip_break"
    )
    assert_same_rows(
        round_trip_df.collect(), [("LAX-BOS", "BOS-LAX", 1), ("BOS-LAX", "BOS-LAX", 1)]
    )


def test_fare_limits_are_configurable(raw):
    lenient_df = prepare_tickets(
        *raw, FareLimits(one_way_floor=0, round_trip_floor=0, one_way_cap=9999)
    )
    assert values(lenient_df, "itin_id") == list(range(1, 11))


def test_conflicting_tickets_and_ambiguous_endpoints_produce_cross_product(spark):
    tickets = [ticket(1, round_trip=1, itin_fare=fare) for fare in (100.0, 200.0)]
    coupons = [
        leg(1, n_coupons=3, dest="AAA"),
        leg(1, n_coupons=3, seq_num=2, dest=None),
    ]
    actual_df = prepare_tickets(
        frame(spark, "tickets", tickets), frame(spark, "coupons", coupons)
    )
    expected = [(fare, route) for fare in (100.0, 200.0) for route in ("AAA-SEA", None)]
    assert_same_rows(actual_df.select("itin_fare", "od_ndir").collect(), expected)


def test_pack_place_round_trips_code_pairs_up_to_seven_bytes(spark):
    codes = [
        None,
        "",
        " ",
        "\x00",
        "\x00A\x00",
        "NA",
        "QAX",
        "Å\x7f",
        "🛫",
        "ÿÿÿ\x7f",
        "too long",
    ]
    pairs_df = create_small_df(
        spark, product(codes, codes), build_schema(airport=TEXT, state=TEXT)
    )
    packed_df = pairs_df.withColumn("place", pack_place("airport", "state"))
    for row in packed_df.withColumns(
        unpack_place("place", "airport_again", "state_again")
    ).collect():
        is_packable = len(f"{row.airport or ''}{row.state or ''}".encode()) <= 7
        assert (
            row[3:] == row[:2] and row.place < TOO_LONG_SENTINEL
            if is_packable
            else row.place == TOO_LONG_SENTINEL
        )


def test_resolves_all_endpoints_from_summary_or_leg_lookup(spark):
    origins = {
        1: ["AAA", "BBB", "CCC"],
        2: ["a whole name"],
        3: ["AAA"] * 17,
        4: ["AAA"] * 3,
        5: ["", None],
    }
    destinations = {
        1: ["XXX"],
        2: ["XXX"],
        3: ["XXX", "YYY"],
        4: ["XXX", "YYY"],
        5: ["XXX", "XXX", "YYY"],
    }
    origins[6], destinations[6] = ["AAA"], ["XXX", "XXX", "YYY", "ZZZ"]
    coupons = [
        leg(itin_id, origin=code, n_coupons=2, trip_break=None)
        for itin_id in origins
        for code in origins[itin_id]
    ]
    for itin_id, codes in destinations.items():
        coupons += [
            leg(itin_id, dest=code, seq_num=2, n_coupons=2, trip_break="X0"[i > 0])
            for i, code in enumerate(codes)
        ]
    actual_df = prepare_tickets(
        frame(spark, "tickets", list(map(ticket, origins))),
        frame(spark, "coupons", coupons),
    )
    expected = [
        (itin_id, *endpoints)
        for itin_id in origins
        for endpoints in product(origins[itin_id], destinations[itin_id])
    ]
    assert_same_rows(actual_df.select("itin_id", "origin", "dest").collect(), expected)


def test_invalid_ticket_fails_validation_on_write(spark, raw, layout, monkeypatch):
    # Corrupted on purpose: the cleaning step never assigns two cabins to a ticket.
    invalid_df = frame(
        spark, "itineraries", [make_itinerary(1), make_itinerary(2, first_only=True)]
    )
    monkeypatch.setattr(
        preparation, "prepare_tickets", lambda *args, **kwargs: invalid_df
    )
    with pytest.raises(DataQualityError, match="'itin_id': 2"):
        preparation.save_prepared_tickets(*raw, layout)
    assert not is_finished(spark, layout.stage(preparation.POOLED_TICKET_STAGE))


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        (TicketFilter(), [1, 2, 3, 4, 5, 6, 7]),
        (TicketFilter(state="CA"), [1, 2, 3, 4, 7]),
        (TicketFilter(airport=["EWR", "SEA"]), [5, 6, 7]),
        (TicketFilter(airport="ORD"), []),
        (TicketFilter(airport=[]), []),
        (TicketFilter(carrier="A"), [1, 2, 3, 4, 6, 7]),
        (TicketFilter(carrier=["A"]), []),
        (TicketFilter(carrier="^A"), [1, 2, 4, 7]),
        (TicketFilter(distance_min=700, distance_max=2700), [1]),
        (TicketFilter(round_trip=False), [1, 3, 4, 7]),
        (TicketFilter.from_text(state="", airport="BOS,EWR", carrier="UA, DL"), [3, 6]),
    ],
)
def test_filter_options(prepared, options, kept):
    assert values(filter_itineraries(prepared, options), "itin_id") == kept


def test_route_features(prepared):
    expected = [
        (
            "BOS-LAX",
            4,
            "AA",
            0.25,
            0.25,
            0.25,
            0,
            0.25,
            0.75,
            0.5,
            0.25,
            0.25,
            0.25,
            3300,
            0.25,
            0.75,
            11 / 12,
        ),
        ("DCA-EWR", 2, "DL", 0.5, 0, 0, 0.5, 0, 0.5, 0.5, 0.5, 0, 4, 400, 1, 0.5, 0.85),
        ("SEA-SFO", 1, "AS", 0, 0, 0, 0, 1, 1, 1, 0, 0, 0.2, 700, 0, 1, 1),
    ]
    assert_same_rows(route_features(prepared).collect(), expected)


def test_least_rule_selects_least_frequent_carrier(prepared):
    top_carriers_df = route_features(prepared, rule="least").select(
        "top_carrier", "share_top_carrier"
    )
    assert_same_rows(
        top_carriers_df.collect(), [("UA", 0.25), ("DL", 0.5), ("AS", 1.0)]
    )
    with pytest.raises(ValueError, match="carrier rule"):
        route_features(prepared, rule="first")
