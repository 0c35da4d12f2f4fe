from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.execution import create_small_df
from routeloom.operators import quantiles
from routeloom.operators.quantiles import exact_quantiles
from routeloom.operators.route_reports import (
    approx_distinct_counts,
    approx_median_fares,
)
from routeloom.queries import routes
from routeloom.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.building import read_rows
from tests.comparing import assert_same_rows

QUANTILE_PROBABILITIES = {
    "least": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p90": 0.9,
    "greatest": 1.0,
}

numbers = st.one_of(
    st.floats(-1e6, 1e6),
    st.floats(1.0, 1.01),
    st.sampled_from([None, 0.0, -0.0, 1.0, 1e-300]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([*"abcdef", None]), numbers, st.integers(1, 4)),
        min_size=40,
        max_size=200,
    )
)
def test_weighted_quantiles_match_numpy(spark, rows):
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [] if value is None else [value] * weight
    expected = [
        (key, *np.quantile(group, list(QUANTILE_PROBABILITIES.values())))
        for key, group in groups.items()
        if group
    ]
    df = create_small_df(spark, rows, build_schema(key=TEXT, x=DOUBLE, weight=LONG))
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", QUANTILE_PROBABILITIES, "weight").collect(),
        expected,
        tolerance=1e-8,
    )


def test_median_is_exact_for_close_values_of_any_sign_and_magnitude(spark):
    rng = np.random.default_rng(0)
    groups = {
        str(scale): scale * rng.uniform(1, 3, 501)
        for scale in (-1e305, -1e9, -40.0, -1e-7, 1e-300, 40.0, 1e305)
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    medians = exact_quantiles(
        create_small_df(spark, rows, build_schema(key=TEXT, x=DOUBLE)),
        ["key"],
        "x",
        {"median": 0.5},
    )
    assert_same_rows(
        medians.collect(),
        [(key, np.median(group)) for key, group in groups.items()],
        tolerance=0,
    )


def test_quantiles_are_exact_for_values_concentrated_in_few_buckets(spark):
    rng = np.random.default_rng(1)
    groups = {
        str(stddev): 1 + stddev * rng.standard_normal(1000).round(2)
        for stddev in (1e-7, 1e-4, 0.01, 10)
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_small_df(spark, rows, build_schema(key=TEXT, x=DOUBLE))
    expected = [
        (key, *np.quantile(group, list(QUANTILE_PROBABILITIES.values())))
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", QUANTILE_PROBABILITIES).collect(),
        expected,
        tolerance=1e-13,
    )


@pytest.mark.parametrize("max_broadcast_bands", [quantiles.MAX_BROADCAST_BANDS, 0])
def test_quantiles_are_exact_when_oversized_buckets_are_split_repeatedly(
    spark, monkeypatch, max_broadcast_bands
):
    monkeypatch.setattr(quantiles, "RANKED_VALUES", 16)
    monkeypatch.setattr(quantiles, "FINE_BANDS", 16)
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_BANDS", max_broadcast_bands)
    rng = np.random.default_rng(2)
    groups = {
        "nested": 1 + rng.random(900) * np.repeat([1e-2, 1e-3, 1e-4], 300),
        None: -rng.random(400).round(2),
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_small_df(spark, rows, build_schema(key=TEXT, x=DOUBLE))
    expected = [
        (key, *np.quantile(group, list(QUANTILE_PROBABILITIES.values())))
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", QUANTILE_PROBABILITIES).collect(),
        expected,
        tolerance=1e-13,
    )


def test_infinities_and_nan_follow_spark_sort_order(spark):
    rows = [
        ("key", x)
        for x in [-np.inf] * 3 + [-1e308, 0.0, 1e308] + [np.inf] * 3 + [np.nan] * 2
    ]
    df = create_small_df(spark, rows, build_schema(key=TEXT, x=DOUBLE))
    actual = exact_quantiles(
        df, ["key"], "x", {"p10": 0.1, "p40": 0.4, "median": 0.5, "p75": 0.75}
    )
    assert actual.collect() == [("key", -np.inf, 0.0, 1e308, np.inf)]


def test_approx_median_rank_error_is_within_one_percent(spark, data_dir):
    fares = defaultdict(list)
    for row in read_rows(data_dir, "itineraries"):
        if row["od_ndir"] is not None and row["fare_per_mile"] is not None:
            fares[row["od_ndir"]].append(row["fare_per_mile"])
    estimates = routes.approx_route_median_fare(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(route, len(group)) for route, group in fares.items()],
    )
    for route, _, median in estimates:
        assert (
            min(
                np.mean(np.array(fares[route]) <= median),
                np.mean(np.array(fares[route]) >= median),
            )
            >= 0.49
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "itineraries"):
        for period in (f"{row['survey_year']}Q{row['survey_quarter']}", "all"):
            groups[row["rp_carrier"], period].append(row)
    estimates = routes.approx_distinct_routes(spark, data_dir).collect()
    expected_row_counts = [
        (*key, len(rows)) for key, rows in groups.items() if key[0] is not None
    ]
    assert_same_rows([row[:3] for row in estimates], expected_row_counts)
    for carrier, period, _, *counts in estimates:
        for column, estimate in zip(("od_ndir", "itin_id"), counts, strict=True):
            exact = len({row[column] for row in groups[carrier, period]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_estimates_stay_within_tolerance_under_sketch_compression(spark):
    tickets = spark.range(600_000).selectExpr(
        "id AS itin_id",
        "if(id % 3 = 0, 'busy', string(id % 30000)) AS od_ndir",
        "double(id) AS fare_per_mile",
        "'AS' AS rp_carrier",
        "2019 AS survey_year",
        "int(id % 7) AS survey_quarter",
    )
    overall = approx_distinct_counts(tickets).filter("survey_period = 'all'").first()
    np.testing.assert_allclose(
        [overall.approx_routes, overall.approx_itineraries],
        [20_001, 600_000],
        rtol=0.05,
    )
    assert (
        abs(
            approx_median_fares(tickets)
            .filter("od_ndir = 'busy'")
            .first()
            .median_fare_per_mile
            - 300_000
        )
        < 6000
    )
