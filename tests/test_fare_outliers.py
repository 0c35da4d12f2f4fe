"""Test fare outlier fences and flags against hand-computed values, and their scan and shuffle cost on skewed routes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom.operators import fare_outliers
from routeloom.operators.fare_outliers import (
    FenceRule,
    drop_fare_outliers,
    fare_fences,
    flag_fare_outliers,
)
from routeloom.operators.route_reports import fares_by_stops_and_cabin
from routeloom.plans.aggregation import save_flagged_fares
from routeloom.sources.stages import staged
from tests.building import frame, make_itinerary
from tests.comparing import assert_same_rows
from tests.metering import JobMetrics, metered

FARES = {
    "spread": [0.124, 0.125, 1.0, 1.5, 1.5, 1.5, 2.0, 16.0, 16.5, None],
    "standard": [1.0] * 7 + [1.9, 2.0],
    "quiet": [1.0, 1.0, 1.0, 1.0, 500.0],
    "mostly free": [0.0] * 7 + [1.0, 9.0],
    "no fares": [None, None],
    None: [1.0] * 8 + [500.0],
}
N_HOT_KEY_ROWS = 300_000


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [
        make_itinerary(1, route, fare_per_mile=fare)
        for route, fares in FARES.items()
        for fare in fares
    ]
    return frame(spark, "itineraries", rows)


@pytest.fixture(scope="module")
def fences(tickets):
    return staged(fare_fences(tickets))


@pytest.fixture(scope="module")
def busy(spark):
    """Build skewed tickets with distinct fares on two routes, one of which has two thirds of the rows."""
    constant_values = (
        frame(spark, "itineraries", [make_itinerary(1)])
        .drop("itin_id", "od_ndir", "fare_per_mile")
        .first()
        .asDict()
    )
    generated_columns = {
        "od_ndir": F.expr("if(id % 3 = 0, 'A-B', 'C-D')"),
        "fare_per_mile": F.exp(F.randn(1)),
    }
    df = spark.range(N_HOT_KEY_ROWS, numPartitions=4).withColumns(
        generated_columns | {k: F.lit(v) for k, v in constant_values.items()}
    )
    return staged(df.withColumnRenamed("id", "itin_id"))


def count_ticket_rows_read(metrics: JobMetrics) -> int:
    """Sum the rows read by tasks that scan at least 10% of the tickets. Intermediate tables must stay below that size."""
    return sum(
        n_rows for n_rows in metrics.scanned_rows if n_rows >= N_HOT_KEY_ROWS / 10
    )


def test_fences_are_computed_from_route_quartiles(fences):
    expected = [
        ("spread", 10, 9, 1.0, 1.5, 2.0, 0.125, 16.0),
        ("standard", 9, 9, 1.0, 1.0, 1.0, 0.512, 1.953125),
        ("quiet", 5, 5, 1.0, 1.0, 1.0, None, None),
        ("mostly free", 9, 9, 0.0, 0.0, 0.0, None, None),
        ("no fares", 2, 0, None, None, None, None, None),
    ]
    assert_same_rows(fences.collect(), expected)


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_only_fares_strictly_outside_fences_are_outliers(
    tickets, fences, monkeypatch, configure, max_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(fare_outliers, "MAX_BROADCAST_ROUTES", max_broadcast)
    flagged_df = flag_fare_outliers(tickets, fences).select(
        "od_ndir", "fare_per_mile", "fare_verdict"
    )
    expected_outliers = {
        ("spread", 0.124): "too_low",
        ("spread", 16.5): "too_high",
        ("standard", 2.0): "too_high",
    }
    expected = [
        (
            route,
            fare,
            expected_outliers.get(
                (route, fare),
                "usual" if fare and route in ("spread", "standard") else "unjudged",
            ),
        )
        for route, fares in FARES.items()
        for fare in fares
    ]
    assert_same_rows(flagged_df.collect(), expected)


def test_reflagging_overwrites_flags_and_dropping_outliers_restores_columns(
    tickets, fences
):
    filtered_df = drop_fare_outliers(
        flag_fare_outliers(flag_fare_outliers(tickets, fences.limit(0)), fences)
    )
    assert filtered_df.columns == tickets.columns
    assert sorted(
        row.fare_per_mile for row in tickets.exceptAll(filtered_df).collect()
    ) == [0.124, 2.0, 16.5]


def test_fence_rule_rejects_negative_iqr_multiplier():
    with pytest.raises(ValueError, match="reach"):
        FenceRule(reach=-1)


def test_flags_skewed_routes_in_three_scans_without_shuffling_tickets(
    spark, busy, layout
):
    with metered(spark) as metrics:
        flagged_df = save_flagged_fares(busy, layout, FenceRule(reach=1.5))
    assert count_ticket_rows_read(metrics) == 3 * N_HOT_KEY_ROWS
    assert sum(metrics.shuffles) < 0.2 * N_HOT_KEY_ROWS
    for route in ("A-B", "C-D"):
        fares = (
            busy.filter(F.col("od_ndir") == route)
            .select("fare_per_mile")
            .toArrow()[0]
            .to_numpy()
        )
        log_q1, log_q3 = np.log(np.quantile(fares, [0.25, 0.75]))
        expected_outliers = fares[
            np.abs(np.log(fares) - (log_q1 + log_q3) / 2) > 2 * (log_q3 - log_q1)
        ]
        outlier_rows = flagged_df.filter(
            (F.col("od_ndir") == route) & (F.col("fare_verdict") != "usual")
        ).collect()
        assert (
            sorted(row.fare_per_mile for row in outlier_rows)
            == sorted(expected_outliers)
            != []
        )


def test_computes_fare_quartiles_and_counts_in_two_scans(spark, busy):
    with metered(spark) as metrics:
        (actual,) = fares_by_stops_and_cabin(busy).collect()
    assert count_ticket_rows_read(metrics) == 2 * N_HOT_KEY_ROWS
    assert sum(metrics.scanned_rows) < 2.3 * N_HOT_KEY_ROWS
    expected = np.quantile(
        busy.select("fare_per_mile").toArrow()[0].to_numpy(), [0.25, 0.5, 0.75]
    )
    assert_same_rows(
        [actual], [("AS", "nonstop", "coach", N_HOT_KEY_ROWS, *expected.tolist())]
    )
