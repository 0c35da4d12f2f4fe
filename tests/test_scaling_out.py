"""Tests for physical plan properties that affect scalability but would go unnoticed on small data."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom import execution
from routeloom.execution import broadcast_if_small, collect_bounded, get_checkpoint_dir
from routeloom.operators import network, quantiles
from routeloom.operators.blocks import Blocks
from routeloom.operators.filters import Selections, load_study_filters
from routeloom.operators.itineraries import (
    attach_endpoints,
    prepare_coupons,
    prepare_tickets,
    reconstruct_trips,
)
from routeloom.operators.kmeans import KMeansOptions
from routeloom.operators.routes import route_features, compute_study_route_features
from routeloom.operators.training import train
from routeloom.plans import aggregation, preparation, updates
from routeloom.queries import (
    cleaning,
    network_sql,
    routes,
    scoring,
    studies,
    studies_sql,
)
from routeloom.schemas import CSV_SCHEMAS, TABLE_SCHEMAS
from routeloom.sources.csv_files import parse_files
from routeloom.sources.stages import staged
from routeloom.sources.tables import read_raw_tables, read_table
from tests.building import frame, make_itinerary, leg, ticket, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.metering import metered

# Disable automatic broadcast joins and lower the AQE skew thresholds so a few thousand rows act like a large table.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
COMPILED_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_legs_df(spark, n_rows: int, template: dict):
    """Generate legs from a template whose values are literals or expressions over the row index ``id``."""
    columns = [
        F.lit(template[field.name]).cast(field.dataType)
        for field in TABLE_SCHEMAS["coupons"]
    ]
    return spark.range(0, n_rows, numPartitions=8).select(*columns)


def test_cleaning_and_aggregation_run_in_jvm_and_push_down_filters(
    spark, sample_dir, plan_of
):
    tickets, coupons = read_raw_tables(spark, sample_dir)
    prepared_df = prepare_tickets(tickets, coupons)
    steps = (
        reconstruct_trips(coupons),
        attach_endpoints(tickets, coupons),
        prepared_df,
        route_features(prepared_df),
    )
    plan = "".join(map(plan_of, steps))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|collect_list", plan
    )
    assert "EqualTo(dollar_cred,1)" in plan
    assert "EqualTo(seq_num,1)" in plan
    assert "mkt_id" not in plan


def test_top_carrier_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(routes.route_top_carrier(spark, sample_dir))
    assert "ReadSchema: struct<rp_carrier:string,od_ndir:string>" in plan


def test_study_scope_counts_use_single_scan_without_cross_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(studies.study_scope_counts(spark, sample_dir))
    assert plan.count("itineraries.parquet") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_cluster_assignment_is_projection_only(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow|Join|Exchange",
        plan_of(scoring.assign_clusters(spark, sample_dir)),
    )


def test_codegen_for_wide_expressions_stays_below_jit_limit(
    spark, sample_dir, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    parsed_dfs = [
        parse_files(read_table(spark, sample_dir, f"{kind}_lines"), schema)
        for kind, schema in CSV_SCHEMAS.items()
    ]
    for df in (*parsed_dfs, scoring.assign_clusters(spark, sample_dir, k=17)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < COMPILED_METHOD_LIMIT


def test_duplicate_legs_are_distributed_across_partitions(spark, configure):
    configure(LARGE_CLUSTER_CONF)
    valid_df = frame(
        spark, "coupons", [leg(0, seq_num=2, n_coupons=2), *map(leg, range(1, 200))]
    )
    duplicates_df = make_legs_df(spark, 80_000, leg(0, n_coupons=2, trip_break=None))
    tickets = frame(spark, "tickets", list(map(ticket, range(200))))
    coupons = valid_df.union(duplicates_df)
    for df, n_rows in (
        (prepare_tickets(tickets, coupons), 80_199),
        (prepare_coupons(coupons, tickets), 80_200),
    ):
        partition_sizes = np.bincount(
            df.select(F.spark_partition_id(), "*").toArrow()[0]
        )
        assert partition_sizes.sum() == n_rows
        assert partition_sizes.max() < n_rows / 3


def test_legs_without_valid_ticket_do_not_cause_join_fanout(spark, configure):
    configure(LARGE_CLUSTER_CONF)
    coupons = frame(spark, "coupons", [leg(1), leg(2), leg(3)])
    for itin_id in (1, 2):
        coupons = coupons.union(
            make_legs_df(spark, 50_000, leg(itin_id, trip_break=None))
        )
    with metered(spark) as metrics:
        prepared_df = prepare_tickets(
            frame(spark, "tickets", [ticket(2, bulk_fare=1), ticket(3)]), coupons
        )
        assert values(prepared_df, "itin_id") == [3]
    assert sum(metrics.shuffled_rows) < 100


def test_legs_are_hash_aggregated_and_joined_once(
    spark, sample_dir, configure, plan_of
):
    configure(LARGE_CLUSTER_CONF)
    plan = plan_of(
        reconstruct_trips(read_table(spark, sample_dir, "coupons")), "simple"
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (1, 1, 2)
    assert not re.search("Sort|ObjectHash", plan)
    plan = plan_of(
        prepare_tickets(
            frame(spark, "tickets", [ticket(1)]), frame(spark, "coupons", [leg(1)])
        ),
        "simple",
    )
    assert plan.count("Join") == 1
    assert plan.count("Exchange") <= 3


def test_preparation_scans_raw_tables_once_and_validates_on_write(
    spark, configure, tmp_path, layout
):
    configure(LARGE_CLUSTER_CONF)
    n_trips = 1000
    stopover = {"n_coupons": 2, "trip_break": None}
    legs = [
        row
        for n in range(n_trips)
        for row in (leg(n, **stopover), leg(n, seq_num=2, n_coupons=2))
    ]
    legs += [leg(0, **stopover)] * 3 + [leg(1, origin="PDX", **stopover)]
    data_dir = write_tables(
        tmp_path, tickets=list(map(ticket, range(n_trips))), coupons=legs
    )
    with metered(spark) as metrics:
        saved_df = preparation.save_prepared_tickets(
            *read_raw_tables(spark, data_dir), layout
        )
    assert sum(metrics.scanned_rows) == len(legs) + 2 * n_trips + 4
    assert saved_df.count() == n_trips + 4


def test_rebuild_above_broadcast_limit_shuffles_only_requested_itineraries(
    spark, configure, layout, monkeypatch
):
    configure(LARGE_CLUSTER_CONF)
    monkeypatch.setattr(updates, "MAX_BROADCAST_IDS", 10)
    tickets = frame(spark, "tickets", list(map(ticket, range(5000))))
    coupons = frame(spark, "coupons", list(map(leg, range(5000))))
    table = updates.prepared_ticket_table(spark, layout)
    with metered(spark) as metrics:
        updates.rebuild_itineraries(
            table, tickets, coupons, spark.range(0, 5000, 50).toDF("itin_id")
        )
    assert values(table.read(), "itin_id") == list(range(0, 5000, 50))
    assert max(metrics.shuffles) <= 100


def test_rebuild_ignores_false_positives_from_saturated_bloom_filter(
    spark, layout, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_FILTER_WORDS", 1)
    ids = [-(2**63), *range(-300, 300), 2**63 - 1]
    tickets = frame(spark, "tickets", list(map(ticket, ids)))
    coupons = frame(spark, "coupons", list(map(leg, ids)))
    table = updates.prepared_ticket_table(spark, layout)
    requested_df = frame(spark, "tickets", list(map(ticket, ids[::2])))
    updates.rebuild_itineraries(table, tickets, coupons, requested_df.select("itin_id"))
    assert values(table.read(), "itin_id") == ids[::2]


def test_exact_median_preaggregates_duplicate_fares_before_shuffle(spark, configure):
    configure(LARGE_CLUSTER_CONF)
    fares = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "if(id < 500, id, -1) AS route", "0.25D AS fare"
    )
    with metered(spark) as metrics:
        assert {
            row.fare
            for row in quantiles.exact_median(fares, ["route"], "fare").collect()
        } == {0.25}
    assert max(metrics.shuffled_rows) < 500


@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        (routes.route_features, "itineraries", "fare_per_mile"),
        (cleaning.fare_limit_sensitivity, "tickets", "median_fare_per_mile"),
    ],
)
def test_median_avoids_task_skew_for_hot_route_in_single_file(
    spark, configure, tmp_path, query, table, column
):
    configure(LARGE_CLUSTER_CONF)
    fares = 0.25 + 1e-8 * np.arange(30_001)
    data_dir = write_tables(
        tmp_path,
        **{
            table: [
                make_itinerary(n, fare_per_mile=fare) for n, fare in enumerate(fares)
            ]
        },
    )
    options = {"floors": [25], "caps": [2500]} if table == "tickets" else {}
    with metered(spark) as metrics:
        assert values(query(spark, data_dir, **options), column) == [np.median(fares)]
    assert max(metrics.shuffled_rows) < len(fares) / 4


def test_route_job_scans_tickets_at_most_twice(spark, configure, tmp_path):
    configure(LARGE_CLUSTER_CONF)
    rows = [make_itinerary(n, f"R{n % 7}", fare_per_mile=n % 13) for n in range(10_000)]
    data_dir = write_tables(tmp_path, itineraries=rows)
    with metered(spark) as metrics:
        assert len(routes.route_features(spark, data_dir).collect()) == 7
    assert len(rows) < sum(metrics.scanned_rows) < 2.1 * len(rows)


@pytest.fixture(scope="module")
def busy_routes(spark):
    """Stage 400,000 tickets on five routes across four files, with nearly all fares distinct."""
    row_id = F.col("id")
    overrides = {
        "rp_carrier": row_id % 3,
        "round_trip": row_id % 2,
        "fare_per_mile": 0.2 * F.exp(0.6 * F.randn(1)),
    }
    template = make_itinerary(
        row_id, F.least(row_id % 7, F.lit(4)), distance=row_id % 1000, **overrides
    )
    columns = [
        F.lit(template.get(field.name)).cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS["itineraries"]
    ]
    return staged(spark.range(0, 400_000, numPartitions=4).select(*columns))


def test_busy_route_medians_shuffle_under_ten_percent_of_tickets(
    spark, configure, busy_routes, layout
):
    configure(LARGE_CLUSTER_CONF)
    with metered(spark) as metrics:
        actual = (
            aggregation.save_routes(busy_routes, layout)
            .select("od_ndir", "fare_per_mile")
            .collect()
        )
    assert_same_rows(
        actual,
        busy_routes.groupBy("od_ndir").agg(F.median("fare_per_mile")).collect(),
        tolerance=1e-15,
    )
    assert sum(metrics.shuffles) < 0.1 * busy_routes.count()
    assert sum(metrics.scanned_rows) < 2.1 * busy_routes.count()


def test_route_job_uses_at_most_eight_shuffles(spark, configure, sample_dir):
    configure(LARGE_CLUSTER_CONF)
    with metered(spark) as metrics:
        routes.route_features(spark, sample_dir)
    assert 4 <= len(metrics.shuffles) <= 8


def test_many_studies_share_two_scans_and_shuffle_only_counts(
    spark, configure, busy_routes, layout
):
    configure(LARGE_CLUSTER_CONF)
    tickets = busy_routes.withColumn(
        "fare_per_mile", F.round(F.col("fare_per_mile") / 10 + 1, 1)
    )
    study_rows = [{"study_id": n, "distance_min": n % 70} for n in range(75)]
    with metered(spark) as metrics:
        actual = compute_study_route_features(
            tickets, Selections(load_study_filters(frame(spark, "studies", study_rows)))
        ).collect()
    tickets_per_study = Counter()
    for row in actual:
        tickets_per_study[row.study_id] += row.n_tickets
    assert tickets_per_study == {n: 400 * (999 - n % 70) for n in range(75)}
    assert sum(metrics.scanned_rows) < 2.1 * 400_000
    assert sum(metrics.shuffles) < 0.1 * 400_000


def test_counts_are_exploded_per_study_only_after_final_shuffle(
    spark, configure, tmp_path
):
    configure(LARGE_CLUSTER_CONF)
    rows = [
        make_itinerary(
            n, f"R{n % 2}", rp_carrier=f"C{n % 25}", fare_per_mile=1.1 ** (n % 75)
        )
        for n in range(150)
    ]
    edge_cases = [
        make_itinerary(0, None),
        make_itinerary(0, ""),
        make_itinerary(1, "R1", rp_carrier=None, fare_per_mile=None),
    ] * 2
    study_rows = [{"study_id": n, "distance_min": n} for n in range(70)] + [
        {"study_id": 70, "carrier_opt": "none"}
    ]
    data_dir = write_tables(tmp_path, itineraries=rows + edge_cases, studies=study_rows)
    with metered(spark) as metrics:
        actual_df = studies.study_route_features(spark, data_dir)
    assert_matches_sql(actual_df, data_dir, studies_sql.STUDY_ROUTE_FEATURES)
    # Both routes have 25 carriers and 75 fare buckets. Exploding for 70 studies first would shuffle 14,000 rows.
    assert sum(metrics.shuffles) < 2000


def test_fare_bucket_counts_are_shuffled_without_measure_sums(spark):
    def measure_shuffle_bytes(distances: np.ndarray) -> int:
        rows = [
            make_itinerary(n, fare_per_mile=1.1**n, distance=x, tk_op_share=1 / x)
            for n, x in enumerate(distances)
        ]
        with metered(spark) as metrics:
            route_features(frame(spark, "itineraries", rows)).collect()
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(
        np.random.default_rng(1).uniform(1, 5000, 3000)
    ) < 1.02 * measure_shuffle_bytes(np.ones(3000))


def test_route_features_can_group_by_aggregated_column_and_ignore_nulls(spark):
    rows = [
        make_itinerary(1, fare_per_mile=fare) for fare in (0.1, 0.2, 0.2, 0.7, None)
    ]
    rows += [
        make_itinerary(2, n_coupons=2, rp_carrier=None, fare_per_mile=None),
        make_itinerary(3, n_coupons=None),
    ]
    features = route_features(frame(spark, "itineraries", rows), ["n_coupons"])
    actual = features.select(
        "n_coupons", "n_tickets", "top_carrier", "fare_per_mile", "prop_nonstop"
    ).collect()
    assert_same_rows(actual, [(1, 5, "AS", 0.2, 1.0), (2, 1, None, None, 0.0)])


def test_training_recovers_from_cache_eviction(spark, messy_dir, monkeypatch):
    profiles = read_table(spark, messy_dir, "route_profiles")
    options = KMeansOptions(block_rows=50)
    baseline = train(profiles, "profile_id", [4], options).model(4)
    original_reduce = Blocks.reduce

    def clear_cache_then_reduce(*args):
        spark.catalog.clearCache()
        return original_reduce(*args)

    monkeypatch.setattr(Blocks, "reduce", clear_cache_then_reduce)
    np.testing.assert_allclose(
        train(profiles, "profile_id", [4], options).model(4).centers, baseline.centers
    )


def test_markets_avoid_task_skew_for_long_itinerary_with_sequence_gaps(
    spark, configure
):
    configure(LARGE_CLUSTER_CONF)
    gapped_legs = make_legs_df(spark, 200_000, leg(0, seq_num=2 * F.col("id") + 1))
    coupons = frame(spark, "coupons", list(map(leg, range(1, 200)))).union(gapped_legs)
    with metered(spark) as metrics:
        assert sorted(
            row.itin_id for row in network.directional_markets(coupons).collect()
        ) == list(range(1, 200))
    assert max(metrics.shuffled_rows) < 200_000 / 4


def test_long_valid_itinerary_is_split_into_markets_across_tasks(spark, configure):
    configure(
        LARGE_CLUSTER_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    )
    trip_break = F.when(F.col("id") % 3 == 2, "X")
    template = leg(
        0,
        seq_num=F.col("id") + 1,
        origin=F.col("id"),
        dest=F.col("id") + 1,
        trip_break=trip_break,
    )
    coupons = frame(spark, "coupons", list(map(leg, range(1, 200)))).union(
        make_legs_df(spark, 60_000, template)
    )
    with metered(spark) as metrics:
        markets = sorted(
            network.directional_markets(coupons, stretch_legs=500).collect()
        )
    expected = [
        (n + 1, "-".join(map(str, range(3 * n, 3 * n + 4)))) for n in range(20_000)
    ]
    assert [(row.market_no, row.airport_path) for row in markets[:-199]] == expected
    assert max(metrics.shuffled_rows) < 60_000 / 3


def test_markets_scan_legs_once(spark, sample_dir, configure):
    configure(LARGE_CLUSTER_CONF)
    coupons = read_table(spark, sample_dir, "coupons")
    with metered(spark) as metrics:
        network.directional_markets(coupons).collect()
    assert sum(metrics.scanned_rows) == coupons.count()


def test_markets_shuffle_legs_at_most_twice_and_read_each_shuffle_once(
    spark, sample_dir, configure
):
    configure(LARGE_CLUSTER_CONF)
    coupons = read_table(spark, sample_dir, "coupons")
    with metered(spark) as metrics:
        network.directional_markets(coupons).collect()
    assert sum(metrics.shuffled_rows) == sum(metrics.shuffles) <= 2 * coupons.count()


def test_markets_avoid_task_skew_for_duplicate_or_conflicting_legs(spark, configure):
    configure(LARGE_CLUSTER_CONF)
    coupons = frame(spark, "coupons", list(map(leg, range(2, 200))))
    for template in (leg(0, mkt_id=F.col("id")), leg(1)):
        coupons = coupons.union(make_legs_df(spark, 50_000, template))
    with metered(spark) as metrics:
        assert values(network.directional_markets(coupons), "itin_id") == list(
            range(1, 200)
        )
    assert max(metrics.shuffled_rows) < 50_000 / 4


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_markets_apply_same_rules_to_short_and_long_itineraries(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(network, "MAX_BROADCAST_LONG", max_broadcast)
    rows, ids = [], iter(range(1000))
    for n_legs in (
        2,
        network.MAX_SHORT_ITINERARY_LEGS,
        network.MAX_SHORT_ITINERARY_LEGS + 1,
        network.MAX_SHORT_ITINERARY_LEGS + 2,
    ):
        override_cases = [
            {},
            {"mkt_id": None},
            *({"seq_num": seq_num} for seq_num in (None, 0, n_legs + 2, 2**31 - 1)),
        ]
        for overrides, itin_id in zip(override_cases, ids):
            breaks = {n: "X" if n % 3 == 0 else None for n in range(1, n_legs + 1)}
            legs = [
                leg(itin_id, seq_num=n, dest=flag, distance=None, trip_break=flag)
                for n, flag in breaks.items()
            ]
            rows += [*legs, legs[-1] | overrides]
    data_dir = write_tables(tmp_path, coupons=[*rows, leg(None)])
    markets = network.directional_markets(read_table(spark, data_dir, "coupons"))
    assert_matches_sql(markets, data_dir, network_sql.DIRECTIONAL_MARKETS)
    assert set(values(markets, "itin_id")) == {0, 6, 12, 18}


def test_broadcast_and_collect_enforce_row_limits(spark, configure, plan_of):
    configure(LARGE_CLUSTER_CONF)
    assert "BroadcastHashJoin" in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(5), 5), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(99).join(broadcast_if_small(spark.range(6), 5), "id")
    )
    with pytest.raises(ValueError, match="at most 5 numbers"):
        collect_bounded(spark.range(6), 5, "numbers")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///checkpoints"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
