"""Report tests on small synthetic datasets with manually calculated expected results."""

import numpy as np
import pytest

from routeloom.operators import (
    audits,
    diagnostics,
    network,
    route_reports,
    routes,
    screening,
    silhouette,
    traffic,
)
from routeloom.operators.features import Scaler
from routeloom.operators.model import ClusterModel
from routeloom.plans.aggregation import save_labelled_tickets
from routeloom.queries import cleaning
from routeloom.schemas import TABLE_SCHEMAS
from tests.building import (
    frame,
    make_itinerary,
    leg,
    make_profile,
    ticket,
    write_tables,
)
from tests.comparing import assert_same_rows, values

# A round trip via Denver, a one-way trip whose second leg is missing, and a duplicated leg.
SAMPLE_LEGS = [
    leg(
        1,
        seq_num=1,
        origin="SEA",
        dest="DEN",
        trip_break=None,
        distance=1000.0,
        op_carrier="QX",
    ),
    leg(1, seq_num=2, origin="DEN", dest="BOS", distance=1700.0, fare_class="F"),
    leg(1, seq_num=3, origin="BOS", dest="SEA", distance=2500.0),
    leg(2, origin="SEA", dest="DEN", trip_break=None, distance=1000.0),
    *[leg(3, origin="DEN", dest="SEA", distance=900.0)] * 2,
]

DISTANCE_MODEL = ClusterModel(
    Scaler.identity(["distance"]), np.array([[500.0], [2000.0]])
)


@pytest.fixture
def raw(spark):
    """Return tickets and coupons: itinerary 1 is valid but duplicated, 2 to 8 each fail a different rule, and 9 has no ticket."""
    tickets = [
        ticket(1),
        ticket(1),
        ticket(2, bulk_fare=1),
        ticket(3, itin_fare=25.0),
        ticket(4, itin_fare=2500.0),
    ]
    tickets += [ticket(5), ticket(6), ticket(7), ticket(8, rp_carrier="UA")]
    coupons = [
        leg(1),
        leg(2),
        leg(5, fare_class=None),
        leg(6, n_coupons=2),
        leg(7, trip_break="Q"),
        leg(9),
    ]
    return frame(spark, "tickets", tickets), frame(spark, "coupons", coupons)


def test_cleaning_funnel(raw):
    expected = [("AS", 8, 7, 6, 5, 4, 3, 2, 1), ("UA", 1, 1, 1, 1, 1, 1, 0, 0)]
    assert_same_rows(audits.compute_cleaning_funnel(*raw).collect(), expected)


def test_break_mismatch_count(raw):
    assert audits.break_mismatch_count(*raw).collect() == [(5, 1, 4, 2, 2)]


def test_break_consistency(spark):
    tickets = frame(
        spark,
        "tickets",
        [ticket(1), ticket(1, round_trip=1), ticket(2), ticket(3), ticket(4)],
    )
    expected = [
        (1, 0, 3, 2, False),
        (1, 1, 3, 2, True),
        (2, 0, 1, 0, False),
        (3, 0, 2, 2, False),
    ]
    assert_same_rows(
        audits.check_break_consistency(
            tickets, frame(spark, "coupons", SAMPLE_LEGS)
        ).collect(),
        expected,
    )


def test_fare_limit_sensitivity(spark):
    fares = [
        (20.0, 0, 0.1),
        (40.0, 1, 0.2),
        (100.0, 0, 0.4),
        (1200.0, 0, 0.8),
        (1400.0, 1, 1.6),
    ]
    rows = [
        ticket(1, itin_fare=fare, round_trip=round_trip, fare_per_mile=rate)
        for fare, round_trip, rate in fares
    ]
    actual = screening.fare_limit_sensitivity(
        frame(spark, "tickets", rows * 2), [10, 25, 900], [1000, 2500]
    )
    expected_low_min_fare = [
        (10, 1000, 4, 390.0, 0.3),
        (10, 2500, 5, 552.0, 0.4),
        (25, 1000, 2, 750.0, 1.0),
        (25, 2500, 3, 900.0, 0.8),
    ]
    assert_same_rows(
        actual.collect(),
        [
            *expected_low_min_fare,
            (900, 1000, 0, None, None),
            (900, 2500, 1, 1200.0, 0.8),
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            network.segment_traffic,
            [
                ("SEA", "DEN", "DEN-SEA", 2, 2, 2, 4, 2000.0, 0.5),
                ("DEN", "SEA", "DEN-SEA", 2, 1, 1, 4, 1800.0, 1.0),
                ("DEN", "BOS", "BOS-DEN", 1, 1, 1, 1, 1700.0, 1.0),
                ("BOS", "SEA", "BOS-SEA", 1, 1, 1, 1, 2500.0, 1.0),
            ],
        ),
        (
            network.connecting_airports,
            [
                ("DEN", 2, 0, 1, 1, 0.5),
                ("BOS", 1, 1, 0, 0, 0.0),
                ("SEA", 2, 2, 0, 0, 0.0),
            ],
        ),
        (
            network.operating_partners,
            [
                ("AS", "AS", True, 5, 4, 1, 0, 0, 7000.0, 0.875),
                ("AS", "QX", False, 1, 1, 0, 0, 0, 1000.0, 0.125),
            ],
        ),
        (
            network.directional_markets,
            [
                (1, 1, "SEA", "BOS", 2, "SEA-DEN-BOS", 2700.0, True),
                (1, 2, "BOS", "SEA", 1, "BOS-SEA", 2500.0, True),
                (2, 1, "SEA", "DEN", 1, "SEA-DEN", 1000.0, False),
                (3, 1, "DEN", "SEA", 1, "DEN-SEA", 900.0, True),
            ],
        ),
    ],
)
def test_network_reports(spark, report, expected):
    assert_same_rows(report(frame(spark, "coupons", SAMPLE_LEGS)).collect(), expected)


def test_ticket_and_leg_reconciliation(spark):
    tickets = [
        ticket(1),
        ticket(1),
        ticket(2),
        ticket(4),
        ticket(5, distance=700.5),
        ticket(6, distance=700.6),
    ]
    tickets += [
        ticket(7),
        ticket(7, origin="sea"),
        ticket(8, n_coupons=None, distance=None, origin=None),
    ]
    tickets += [ticket(9, n_coupons=2, distance=700.0)]
    coupons = [leg(n) for n in (1, 3, 4, 4, 5, 6, 7, 8)] + [
        leg(9, origin=None),
        leg(9, seq_num=None, distance=None),
    ]
    actual = audits.reconcile(
        frame(spark, "tickets", tickets), frame(spark, "coupons", coupons)
    )
    duplicate_leg_issues = [(4, "sequence"), (4, "leg_count"), (4, "distance")]
    expected = [
        (2, "no_coupons"),
        (3, "no_ticket"),
        *duplicate_leg_issues,
        (6, "distance"),
        (7, "origin"),
        (9, "sequence"),
    ]
    assert_same_rows(actual.collect(), expected)


def test_distinct_routes_with_duplicates_and_equal_or_null_endpoints(spark):
    trips = [("A-B", "A", "B", 2018, 4)] * 2 + [
        ("A-B", "B", "A", 2019, 1),
        ("A-B", "B", None, 2019, 3),
    ]
    trips += [
        ("C-C", "C", "C", 2019, 2),
        ("a-b", None, "b", 2019, 2),
        (None, "A", None, 2019, 2),
    ]
    rows = [
        make_itinerary(
            1, route, origin=origin, dest=dest, survey_year=y, survey_quarter=q
        )
        for route, origin, dest, y, q in trips
    ]
    expected = [
        ("A-B", 20184, 20193, 3, 2),
        ("C-C", 20192, 20192, 1, 1),
        ("a-b", 20192, 20192, 1, 0),
    ]
    assert_same_rows(
        route_reports.distinct_routes(frame(spark, "itineraries", rows)).collect(),
        expected,
    )


def test_carrier_shares_with_tie_and_null_carrier(spark):
    carriers_by_route = {
        "A-B": ["UA", "aa", "UA", "aa", "", None, None, None],
        "C-D": [None],
        None: ["UA"],
    }
    rows = [
        make_itinerary(1, route, rp_carrier=carrier)
        for route, carriers in carriers_by_route.items()
        for carrier in carriers
    ]
    expected = [
        ("A-B", "UA", 2, 5, 0.4, 1),
        ("A-B", "aa", 2, 5, 0.4, 2),
        ("A-B", "", 1, 5, 0.2, 3),
    ]
    assert_same_rows(
        routes.compute_carrier_shares(frame(spark, "itineraries", rows)).collect(),
        expected,
    )


def test_state_pair_median_is_computed_over_tickets_not_routes(spark):
    rows = [
        make_itinerary(1, "SEA-SFO", fare_per_mile=fare) for fare in (0.1, 0.1, 0.3)
    ]
    rows += [
        make_itinerary(
            2,
            "LAX-SEA",
            fare_per_mile=0.9,
            rp_carrier="UA",
            n_coupons=2,
            distance=1200.0,
            on_line=0,
        )
    ]
    rows += [
        make_itinerary(
            3,
            None,
            fare_per_mile=None,
            rp_carrier=None,
            round_trip=1,
            coach_only=False,
            first_only=True,
        )
    ]
    rows += [
        make_itinerary(4, None, state_ndir="WA-WA"),
        make_itinerary(5, state_ndir=None),
    ]
    expected = [
        (
            "CA-WA",
            2,
            5,
            "AS",
            0.8,
            0.2,
            0,
            0,
            0,
            0.75,
            0.6,
            0.2,
            0,
            0.2,
            800,
            0.2,
            0.8,
            1,
        ),
        ("WA-WA", 0, 1, "AS", 1, 0, 0, 0, 0, 1, 1, 0, 0, 0.2, 700, 0, 1, 1),
    ]
    assert_same_rows(
        route_reports.state_pair_features(frame(spark, "itineraries", rows)).collect(),
        expected,
    )


def test_fare_quartiles_by_stops_and_cabin(spark):
    rows = [
        make_itinerary(1, fare_per_mile=fare) for fare in (1.0, 2.0, 4.0, 8.0, None)
    ]
    rows += [
        make_itinerary(
            2, round_trip=1, n_coupons=n, fare_per_mile=0.1 * n, first_only=True
        )
        for n in (3, 4, 5)
    ]
    rows += [
        make_itinerary(
            3, rp_carrier=None, round_trip=1, coach_only=False, fare_per_mile=None
        )
    ]
    expected = [
        ("AS", "nonstop", "coach", 5, 1.75, 3.0, 5.0),
        ("AS", "onestop", "coach", 2, 0.325, 0.35, 0.375),
        ("AS", "multistop", "coach", 1, 0.5, 0.5, 0.5),
        (None, "none", "none", 1, None, None, None),
    ]
    assert_same_rows(
        route_reports.fares_by_stops_and_cabin(
            frame(spark, "itineraries", rows)
        ).collect(),
        expected,
    )


def test_feature_correlations(spark):
    features = [
        (100.0, 0.3, 0.0),
        (200.0, 0.2, 1.0),
        (300.0, 0.1, 0.5),
        (900.0, 0.9, None),
    ]
    rows = [
        make_profile(1, distance=miles, fare_per_mile=fare, on_line=share)
        for miles, fare, share in features
    ]
    actual = diagnostics.feature_correlations(frame(spark, "route_profiles", rows))
    expected = [
        ("distance", "fare_per_mile", -1.0),
        ("distance", "on_line", 0.5),
        ("fare_per_mile", "on_line", -0.5),
    ]
    assert_same_rows(actual.dropna().drop("n_routes").collect(), expected)
    assert values(actual, "n_routes") == [3] * 91


def test_intercluster_center_and_mean_distances_with_empty_cluster(spark):
    scaler = Scaler(("distance", "fare_per_mile"), (1000.0, 0.0), (100.0, 0.5), 2)
    model = ClusterModel(scaler, np.array([[0.0, 0.0], [3.0, 4.0], [-60.0, -80.0]]))
    # These scale to (-1, 0), (1, 0) and (5, 12). The last row has a null fare, so it is not assigned a cluster.
    features = [(900.0, 0.0), (1100.0, 0.0), (1500.0, 6.0), (-5000.0, None)]
    profiles = frame(
        spark,
        "route_profiles",
        [
            make_profile(1, distance=miles, fare_per_mile=fare)
            for miles, fare in features
        ],
    )
    expected = [
        (0, 1, 2, 1, 5.0, 13.0),
        (0, 2, 2, 0, 100.0, None),
        (1, 2, 1, 0, 105.0, None),
    ]
    assert_same_rows(
        diagnostics.compute_intercluster_distances(
            model.label(profiles), model
        ).collect(),
        expected,
    )


def test_silhouette_summary_with_single_cluster_run(spark):
    # In run 1, the routes at 0, 1 and 8 score 5.5 / 10, 5 / 9 and -5.5 / 7.5. The singleton cluster at 10 scores 0.
    assignments = [
        (1, 0, 0.0),
        (1, 0, 1.0),
        (1, 0, 8.0),
        (1, 2, 10.0),
        (2, 1, 3.0),
        (2, 1, 4.0),
    ]
    rows = [
        (row_id, run, cluster, [x])
        for row_id, (run, cluster, x) in enumerate(assignments)
    ]
    vectors = spark.createDataFrame(
        rows, "id long, run long, cluster_no int, vector array<double>"
    )
    actual = silhouette.silhouette_summary(
        silhouette.silhouette_samples(vectors, "id", 3, by="run"), by="run"
    )
    expected = [
        (1, 0, 3, 1, 67 / 540, -11 / 15, 5 / 9),
        (1, 2, 1, 0, 0.0, 0.0, 0.0),
        (1, -1, 4, 1, 67 / 720, -11 / 15, 5 / 9),
        (2, 1, 2, 0, None, None, None),
        (2, -1, 2, 0, None, None, None),
    ]
    assert_same_rows(actual.collect(), expected)


def test_all_tickets_are_saved_with_cluster_labels_and_counted_by_reporting_carrier(
    spark, layout
):
    trips = [
        ("A", "AS", 400.0),
        ("A", "AS", 400.0),
        ("A", "UA", 1600.0),
        ("B", "AS", 700.0),
        ("C", None, 2100.0),
    ]
    trips += [("no distance", "AS", None), (None, "AS", 700.0)]
    rows = [
        make_itinerary(1, route, rp_carrier=carrier, distance=miles)
        for route, carrier, miles in trips
    ]
    labelled_tickets = save_labelled_tickets(
        frame(spark, "itineraries", rows), DISTANCE_MODEL, layout
    )
    assert labelled_tickets.columns == [
        *TABLE_SCHEMAS["itineraries"].names,
        "cluster_no",
    ]
    assert values(labelled_tickets, "cluster_no") == [-1, -1, 0, 0, 0, 0, 1]
    expected = [
        (0, "AS", 3, 2, 420.0, 0.75, 0.6),
        (0, "UA", 1, 1, 140.0, 0.25, 1.0),
        (1, None, 1, 1, 140.0, 1.0, 1.0),
        (-1, "AS", 2, 1, 280.0, 1.0, 0.4),
    ]
    assert_same_rows(
        traffic.summarize_carrier_traffic(labelled_tickets).collect(), expected
    )


def test_quarter_trends(spark):
    rows = [
        make_itinerary(1, survey_year=2017),
        make_itinerary(2, survey_year=2017, fare_per_mile=0.4),
    ]
    rows += [
        make_itinerary(3, survey_year=2018, rp_carrier="UA"),
        make_itinerary(4, survey_year=2020),
    ]
    expected = [
        ("SEA-SFO", 2017, 3, 2, 0.3, "AS", None, None, None, None),
        ("SEA-SFO", 2018, 3, 1, 0.2, "UA", 2, 0.3, "AS", True),
        ("SEA-SFO", 2020, 3, 1, 0.2, "AS", None, None, None, None),
    ]
    assert_same_rows(
        route_reports.quarter_trends(frame(spark, "itineraries", rows)).collect(),
        expected,
    )


def test_cluster_transitions(spark):
    trips = [
        ("A", 2018, 4, 400),
        ("A", 2019, 1, 1900),
        ("A", 2019, 1, 1500),
        ("B", 2018, 4, 700),
        ("B", 2019, 1, 1300),
    ]
    trips += [("B", 2019, 2, 2100), ("C", 2018, 4, 400), ("C", 2019, 2, 400)]
    rows = [
        make_itinerary(1, route, survey_year=y, survey_quarter=q, distance=float(miles))
        for route, y, q, miles in trips
    ]
    actual = diagnostics.count_cluster_transitions(
        frame(spark, "itineraries", rows), DISTANCE_MODEL
    )
    assert_same_rows(actual.collect(), [(2019, 1, 0, 1, 2, 3), (2019, 2, 1, 1, 1, 1)])


def test_cluster_extremes(spark):
    rows = [
        make_profile(n, distance=miles)
        for n, miles in enumerate([490.0, 510.0, 900.0, 2100.0, None])
    ]
    actual = diagnostics.find_cluster_extremes(
        DISTANCE_MODEL.label(frame(spark, "route_profiles", rows)), "profile_id", 1
    )
    expected = [
        (0, "typical", 0, 1e2),
        (0, "unusual", 2, 16e4),
        (1, "typical", 3, 1e4),
        (1, "unusual", 3, 1e4),
    ]
    assert_same_rows(
        actual.select("cluster_no", "side", "profile_id", "sq_distance").collect(),
        expected,
    )


def test_feature_drift(spark):
    model = ClusterModel(
        Scaler(("distance", "carrier_UA"), (500.0, 0.5), (100.0, 0.5), 1),
        np.zeros((1, 2)),
    )
    profiles = frame(
        spark,
        "route_profiles",
        [
            make_profile(1, distance=600.0, top_carrier="AS"),
            make_profile(2, distance=800.0),
        ],
    )
    actual = diagnostics.feature_drift(profiles, model).filter(
        "feature RLIKE '^(distance|carrier_)'"
    )
    expected_carrier_drift = [
        ("carrier_UA", "gone", 0.5, 0.0, -1.0),
        ("carrier_AS", "new", None, 0.5, None),
    ]
    assert_same_rows(
        actual.collect(),
        [("distance", "known", 500.0, 700.0, 2.0), *expected_carrier_drift],
    )


@pytest.mark.parametrize("job", [cleaning.prepare_tickets, cleaning.prepare_coupons])
def test_preparation_reports_invalid_break_markers(spark, tmp_path, layout, job):
    coupons = [
        leg(n, trip_break=marker)
        for n, marker in enumerate([None, "X", "0", "1", "x", "Q", "Q", ""])
    ]
    job(
        spark, write_tables(tmp_path, tickets=[ticket(1)], coupons=coupons), layout.root
    )
    assert dict(
        spark.read.parquet(layout.report("pooled_invalid_breaks")).collect()
    ) == {"x": 1, "Q": 2, "": 1}


def test_sample_is_saved_with_raw_table_schemas(spark, tmp_path, layout):
    ids = [-30, 9, 10, 10, 21]
    data_dir = write_tables(
        tmp_path, tickets=list(map(ticket, ids)), coupons=list(map(leg, ids))
    )
    cleaning.sample_itineraries(spark, data_dir, layout.root)
    for table in ("tickets", "coupons"):
        sample_df = spark.read.parquet(layout.raw(f"sampled_{table}"))
        assert (sample_df.schema, values(sample_df, "itin_id")) == (
            TABLE_SCHEMAS[table],
            [-30, 10, 10],
        )
