"""Synthetic tables with deliberate data quality issues: nulls, duplicates, ties, invalid codes and corrupt files."""

import random
from datetime import datetime, timedelta

from routeloom.schemas import CABIN_FLAGS, NUMERIC_FEATURES
from tests.building import (
    make_archive,
    make_csv_text,
    make_file_lines,
    make_itinerary,
    leg,
    period,
    make_profile,
    ticket,
    make_zip,
)

AIRPORTS = ["QAX", "JBQ", "XCQ", "ZDL", "JFF", "ZZA"]
STATES = ["XC", "XC", "XN", "QM"]
CARRIERS = ["K0", "V0", "R0", "NA"]

EDGE_CASE_AIRPORTS = [None, "", "qax", "QA", "QAXX", " QAX", "ÅQZ", "Q-X"]
EDGE_CASE_CARRIERS = [None, "", "k0", "07", "K0,V0", 'R"0', "V|0", "Ｋ0", "😀", "a'b\\"]
EDGE_CASE_NUMBERS = [None, 0.0, -0.0]

EDGE_CASE_PERIOD_VALUES = {
    "survey_year": [None, 18, 2081],
    "survey_quarter": [None, 0, 5],
    "file_quarter": [4],
}
EDGE_CASE_TICKET_VALUES = EDGE_CASE_PERIOD_VALUES | {
    "n_coupons": [None, 0, 7],
    "origin": EDGE_CASE_AIRPORTS,
    "round_trip": [None, 0, 1, 9],
    "on_line": [None],
    "dollar_cred": [None, 0],
    "fare_per_mile": EDGE_CASE_NUMBERS,
    "bulk_fare": [None, 1],
    "rp_carrier": EDGE_CASE_CARRIERS,
    "itin_fare": [None, 0.0, 10.0, 25.0, 50.0, 1000.0, 2500.0, 99999.0],
    "distance": EDGE_CASE_NUMBERS,
    "itin_geo_type": [None, 1],
}
EDGE_CASE_LEG_VALUES = EDGE_CASE_PERIOD_VALUES | {
    "mkt_id": [None, 2],
    "seq_num": [None, 0, 1, 2, 65, 2**31 - 1],
    "n_coupons": [None, 1, 2],
    "origin": EDGE_CASE_AIRPORTS,
    "dest": EDGE_CASE_AIRPORTS,
    "trip_break": [None, "X", "1", "0", "x", "", "2"],
    "tk_carrier": EDGE_CASE_CARRIERS,
    "op_carrier": EDGE_CASE_CARRIERS,
    "fare_class": [None, "", "Z", "F", "U"],
    "distance": EDGE_CASE_NUMBERS,
    "origin_state": [None, "", "x"],
    "dest_state": [None, "XCC"],
}
EDGE_CASE_ITINERARY_VALUES = dict.fromkeys(CABIN_FLAGS.values(), [True, False]) | {
    name: EDGE_CASE_TICKET_VALUES.get(name, [None])
    for name in (
        "n_coupons",
        "on_line",
        "fare_per_mile",
        "rp_carrier",
        "distance",
        "origin",
        "od_ndir",
        "state_ndir",
    )
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tickets, coupons = _generate_trips(rng)
    return {
        "tickets": tickets,
        "coupons": coupons,
        "ticket_lines": _lines("ticket", tickets),
        "coupon_lines": _lines("coupon", coupons),
        "survey_archives": _generate_archives("ticket", tickets)
        + _generate_archives("coupon", coupons),
        "itineraries": _inject_faults(
            rng,
            [_generate_itinerary(rng, n) for n in range(1500)],
            EDGE_CASE_ITINERARY_VALUES,
        ),
        "route_profiles": _generate_profiles(rng),
        "saved_models": _generate_models(rng),
        "studies": _studies(),
    }


def _inject_faults(
    rng: random.Random, rows: list[dict], edge_case_values: dict[str, list]
) -> list[dict]:
    """Randomly drop and duplicate ``rows``, inject edge-case values, and shuffle the result."""
    corrupted_rows = []
    for row in rows:
        for _ in range(rng.choices([0, 1, 2, 3], [3, 85, 10, 2])[0]):
            corrupted_rows.append(
                row
                | {
                    name: rng.choice(values)
                    for name, values in edge_case_values.items()
                    if rng.random() < 0.04
                }
            )
    rng.shuffle(corrupted_rows)
    return corrupted_rows


def _generate_trips(rng: random.Random) -> tuple[list[dict], list[dict]]:
    tickets, coupons = [], []
    for itin_id in [*range(-20, 500), 2**62]:
        round_trip = rng.randrange(2)
        n_legs = rng.randrange(1, 4) + round_trip
        stops = rng.choices(AIRPORTS, k=n_legs + 1)
        shared_fields = period(2019, rng.randrange(2, 5)) | {
            "n_coupons": n_legs,
            "rp_carrier": rng.choice(CARRIERS),
        }
        shared_fields["received_at"] = datetime(2019, 10, 1) + timedelta(
            hours=rng.randrange(100)
        )
        fare_fields = {
            "itin_fare": rng.choice([30.0, 80.0, 400.0, 1800.0]),
            "fare_per_mile": rng.randrange(1, 99) / 100,
        }
        trip_fields = {
            "round_trip": round_trip,
            "origin": stops[0],
            "distance": 700.0 * n_legs,
        }
        tickets.append(ticket(itin_id, **trip_fields, **fare_fields, **shared_fields))
        shared_fields |= {
            "fare_class": rng.choice("XXYFGCDU"),
            "op_carrier": rng.choice(["AS", "OO"]),
        }
        for seq_num in range(1, n_legs + 1):
            trip_break = (
                "X"
                if seq_num == n_legs or round_trip and seq_num == n_legs // 2
                else None
            )
            location_fields = {
                "origin": stops[seq_num - 1],
                "dest": stops[seq_num],
                "dest_state": rng.choice(STATES),
            }
            coupons.append(
                leg(
                    itin_id,
                    seq_num=seq_num,
                    trip_break=trip_break,
                    **location_fields,
                    **shared_fields,
                )
            )
    long_trip_legs = [leg(900, seq_num=n, trip_break=None) for n in range(1, 71)]
    long_trip_legs += [
        leg(901, seq_num=n, mkt_id=i) for i, n in enumerate([*range(1, 67), 66, 68])
    ]
    signed_zero_tickets = [ticket(902, distance=0.0), ticket(902, distance=-0.0)]
    return (
        _inject_faults(rng, tickets, EDGE_CASE_TICKET_VALUES) + signed_zero_tickets,
        _inject_faults(rng, coupons, EDGE_CASE_LEG_VALUES) + long_trip_legs,
    )


def _lines(kind: str, rows: list[dict]) -> list[dict]:
    header, *body = make_csv_text(kind, rows[:120]).splitlines()
    non_key_fields = body[0].partition(",")[2]
    malformed_lines = ["", header, body[1] + ",", body[2][:9]]
    malformed_lines += [
        f"{key},{non_key_fields}" for key in ("", '""', "1.5", "1e3", " 1", "9" * 20)
    ]
    return [
        *make_file_lines("plain.csv", [header, *body[:60], *malformed_lines]),
        *make_file_lines(
            "wider.csv",
            [f'"Remarks",{header},', *[f'"a, ""b""",{line},' for line in body[60:]]],
        ),
        *make_file_lines(
            "renamed.csv", [header.replace("Origin", "origin"), *body[:3]]
        ),
        *make_file_lines("headless.csv", body[:3], first_line_no=2),
    ]


def _generate_archives(kind: str, rows: list[dict]) -> list[dict]:
    def filter_by_quarter(quarter: int) -> list[dict]:
        return [
            row
            for row in rows
            if (row["survey_year"], row["survey_quarter"]) == (2019, quarter)
        ]

    valid_csv = make_csv_text(kind, filter_by_quarter(3)[::2])
    return [
        make_archive(f"{kind}-a", kind, valid_csv + "cut,short\n\n"),
        make_archive(
            f"{kind}-b",
            kind,
            make_csv_text(kind, filter_by_quarter(3)[1::2], "\r\n").removesuffix(
                "\r\n"
            ),
        ),
        make_archive(
            f"{kind}-later", kind, make_csv_text(kind, filter_by_quarter(4)), quarter=4
        ),
        make_archive(f"{kind}-mixed", kind, make_csv_text(kind, rows[:50])),
        make_archive(f"{kind}-no-rows", kind, make_csv_text(kind, [])),
        make_archive(f"{kind}-blank", kind, ""),
        make_archive(
            f"{kind}-renamed", kind, valid_csv.replace("Year", "Yr", 1), quarter=1
        ),
        make_archive(f"{kind}-cut", kind, make_zip({"rows.csv": valid_csv})[:-40]),
        make_archive(f"{kind}-page", kind, b"<html>Not found</html>"),
        make_archive(f"{kind}-none", kind, make_zip({})),
        make_archive(
            f"{kind}-two", kind, make_zip({"a.csv": valid_csv, "b.csv": valid_csv})
        ),
        make_archive(f"{kind}-market", "market", valid_csv),
    ]


def _generate_itinerary(rng: random.Random, itin_id: int) -> dict:
    origin, dest = (
        rng.choices(AIRPORTS, k=2)
        if rng.random() < 0.9
        else (f"J{rng.randrange(99):02d}", "QAX")
    )
    airports = sorted([origin, dest])
    states = sorted(rng.choices(STATES, k=2))
    cabin_flags = dict.fromkeys(CABIN_FLAGS.values(), False) | {
        rng.choice(list(CABIN_FLAGS.values())): True
    }
    return make_itinerary(
        itin_id, "-".join(airports), origin=origin, dest=dest, **cabin_flags
    ) | {
        "origin_ndir": airports[0],
        "dest_ndir": airports[1],
        "state_ndir": "-".join(states),
        "origin_state_ndir": states[0],
        "dest_state_ndir": states[1],
        "n_coupons": rng.randrange(1, 7),
        "round_trip": rng.choice([0, 0, 0, 1, 1, 1, 2]),
        "on_line": rng.randrange(2),
        "rp_carrier": rng.choice(CARRIERS),
        "fare_per_mile": round(rng.lognormvariate(-2, 1), 2),
        "distance": rng.choice([300.0, 800.0, 1200.0, 2000.0, 2500.0]),
        "tk_op_share": rng.choice([None, 0.0, 0.5, 1.0, 1.0, 1.0]),
        "survey_year": rng.choice([2014, 2016, 2017]),
        "survey_quarter": rng.randrange(1, 6),
    }


def _generate_profiles(rng: random.Random) -> list[dict]:
    def generate_features() -> dict:
        mean = rng.choice([0.1, 0.5, 0.9])
        return {
            name: None if rng.random() < 0.005 else rng.gauss(mean, 0.15)
            for name in NUMERIC_FEATURES
        } | {"on_line": 0.1}

    carriers = CARRIERS * 20 + EDGE_CASE_CARRIERS
    run_ids = [1, 1, 1, 2, -3]
    random_rows = [
        generate_features()
        | {"run_id": rng.choice(run_ids), "top_carrier": rng.choice(carriers)}
        for _ in range(300)
    ]
    duplicate_rows = [random_rows[0] | {"run_id": 4}] * 3
    single_row_run = [{"run_id": 5}]
    incomplete_rows = [{"run_id": 6, "distance": None}]
    rows = (
        random_rows
        + random_rows[:20]
        + duplicate_rows
        + single_row_run
        + incomplete_rows
    )
    return [make_profile(1000 - i, **row) for i, row in enumerate(rows)]


def _generate_models(rng: random.Random) -> list[dict]:
    """Generate clustering models, each with its own scaling. Models with k >= 5 have an outlier and a duplicate center."""
    rows = []
    for k in (2, 3, 4, 5, 6, 8):
        for feature in [
            *NUMERIC_FEATURES,
            "carrier_K0",
            "carrier_k0",
            "carrier_",
            "carrier_a'b\\",
            f"carrier_gone{k}",
        ]:
            scaling = {
                "k": k,
                "feature": feature,
                "feature_mean": 0.5,
                "feature_scale": rng.uniform(0.3, 0.4),
            }
            centers = [rng.gauss(mean, 0.1) for mean in (0.0, 1.1, -1.1, 50.0)] * 2
            rows += [
                scaling | {"cluster_no": cluster_no, "center": centers[cluster_no]}
                for cluster_no in range(k)
            ]
    rng.shuffle(rows)
    return rows


def _studies() -> list[dict]:
    options = [
        {"state_opt": "", "airport_opt": ""},
        {"state_opt": "XC", "n_clusters": 5},
        {"state_opt": "XC", "n_clusters": 0},
        {"airport_opt": "^J|ZDL$", "round_trip_opt": False, "n_clusters": 1},
        {"airport_opt": "JBQ, XCQ,", "carrier_opt": "K0,,NA", "distance_min": 800},
        {"airport_opt": "QAX-ZDL", "n_clusters": 9},
        {"carrier_opt": "[K"},
        {"distance_min": 2500, "distance_max": 800, "round_trip_opt": True},
    ]
    return [{"study_id": 2**40 + i} | study for i, study in enumerate(options)]
