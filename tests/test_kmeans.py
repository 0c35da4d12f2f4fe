"""K-means tests on synthetic routes. Small block sizes exercise the large-table code path with a few hundred rows."""

import tracemalloc
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from routeloom.functions import geometry
from routeloom.functions.kmeans_seeding import (
    merge_races,
    sample_weighted_points,
    get_sampled_points,
)
from routeloom.functions.kmeans_steps import Sweep, KMeansTrial, combine
from routeloom.operators import blocks, kmeans
from routeloom.operators.diagnostics import summarize_clusters
from routeloom.operators.features import fit_scaler, indicator_column, is_complete
from routeloom.operators.kmeans import KMeansOptions
from routeloom.operators.training import choose_k, find_knee, train
from routeloom.plans.clustering import cluster_groups, cluster_routes
from routeloom.schemas import TABLE_SCHEMAS
from routeloom.sources.models import load_model, model_from_table
from routeloom.sources.stages import staged
from routeloom.sources.storage import OutputLayout
from routeloom.sources.tables import read_table
from tests import brute_force
from tests.building import frame, make_profile, read_rows
from tests.comparing import assert_same_rows, collect_dicts, values
from tests.metering import metered

ONE_BLOCK = KMeansOptions()
MANY_BLOCKS = KMeansOptions(block_rows=16)

parametrize_block_modes = pytest.mark.parametrize(
    "options", [ONE_BLOCK, MANY_BLOCKS], ids=["one block", "many blocks"]
)


def make_routes_df(spark, points):
    rows = [
        make_profile(profile_id, distance=float(x), fare_per_mile=float(y))
        for profile_id, (x, y) in enumerate(points)
    ]
    return frame(spark, "route_profiles", rows)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    routes = make_routes_df(spark, [(0, 0.1), (1, 0.1), (10, 0.1), (11, 0.1)])
    scaler, n_routes = fit_scaler(routes)
    vectors = np.array(values(scaler.with_vector(routes), "vector"))
    distance_idx = scaler.features.index("distance")
    np.testing.assert_allclose(
        vectors[:, distance_idx], [-1.094541, -0.895533, 0.895533, 1.094541], atol=1e-6
    )
    assert n_routes == 4
    assert not np.delete(vectors, distance_idx, axis=1).any()


def test_indicator_column_names_are_unique_ignoring_case():
    codes = ["K0", "k0", " K0", "K0 ", "_6B_0", "", "K0,V0", "Ｋ0"]
    assert len({indicator_column(code).lower() for code in codes}) == len(codes)
    assert all(indicator_column(code).isidentifier() for code in codes)


@parametrize_block_modes
def test_recovers_synthetic_clusters_and_selects_k_at_knee(spark, options):
    points = [
        (x + dx, y + dy)
        for x, y in product((0, 20), repeat=2)
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    routes = make_routes_df(spark, points)
    training = train(routes, "profile_id", range(2, 9), options)
    labels = training.label(routes, 4).select("profile_id", "cluster_no")
    assert_same_rows(
        labels.collect(), [(profile_id, profile_id // 9) for profile_id in range(36)]
    )
    assert training.costs()[4] == pytest.approx(48 / np.var(points))
    assert choose_k(training.costs()) == 4


@parametrize_block_modes
def test_rare_vectors_get_own_clusters_and_duplicates_share_a_cluster(spark, options):
    routes = make_routes_df(spark, [(0, 0)] * 800 + [(1, 0), (0, 1), (1, 1)])
    training = train(routes, "profile_id", [4, 6], options)
    assert (
        training.model(4).sizes.tolist()
        == training.model(6).sizes.tolist()
        == [800, 1, 1, 1]
    )
    assert list(training.costs()) == [4]


def test_multi_block_fit_is_valid_partition_independent_and_reproducible_from_saved_model(
    spark, sample_dir, layout, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_DIRECT_PARTIALS", 2)
    profiles = read_table(spark, sample_dir, "route_profiles")
    options = KMeansOptions(block_rows=500)
    labelled = cluster_routes(
        profiles.repartition(7), "profile_id", layout, 5, options=options
    ).labelled
    brute_force.assert_good_clustering(
        brute_force.filter_complete_routes(collect_dicts(labelled)), "profile_id", 5
    )
    assert_same_rows(
        load_model(spark, layout.result("model", 5)).label(profiles).collect(),
        labelled.collect(),
    )
    assert_same_rows(
        train(profiles, "profile_id", [5]).label(profiles, 5).collect(),
        labelled.collect(),
    )


@pytest.fixture(scope="module")
def sweep(spark, sample_dir):
    profiles = read_table(spark, sample_dir, "route_profiles")
    return profiles, train(
        profiles, "profile_id", range(2, 18), KMeansOptions(block_rows=10**6)
    )


def test_block_size_does_not_affect_models_or_selected_k(sweep):
    profiles, single_block = sweep
    multi_block = train(
        profiles, "profile_id", range(2, 18), KMeansOptions(block_rows=500)
    )
    for k in range(2, 18):
        assert (
            multi_block.model(k).sizes.tolist() == single_block.model(k).sizes.tolist()
        )
        np.testing.assert_allclose(
            multi_block.model(k).centers, single_block.model(k).centers, atol=1e-10
        )
    assert choose_k(multi_block.costs()) == choose_k(single_block.costs())


@pytest.mark.parametrize("k", range(2, 11))
def test_labelling_preserves_rows_and_columns_and_summary_has_k_rows(sweep, k):
    profiles, training = sweep
    labelled = training.label(profiles, k)
    assert (labelled.count(), labelled.columns) == (
        profiles.count(),
        [*profiles.columns, "cluster_no", "sq_distance"],
    )
    assert values(summarize_clusters(labelled, training.scaler), "cluster_no") == list(
        range(k)
    )


def run_iteration(sweep: Sweep, points: np.ndarray, n_blocks: int = 2) -> None:
    splits = np.array_split(np.arange(len(points)), n_blocks)
    sweep.advance(
        reduce(
            combine,
            [
                sweep.observe(points[idx], pa.array(idx), idx.astype(np.uint64))
                for idx in splits
            ],
        )
    )


def reference_labels(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)


def test_candidate_sampling_probability_is_proportional_to_squared_distance():
    points, hashes, sampled = (
        np.array([[0.0], [1.0], [2.0], [-3.0], [1.0]]),
        np.arange(5, dtype=np.uint64),
        [],
    )
    for restart in range(4000):
        partials = [
            sample_weighted_points(
                points[idx], hashes[idx], points[:1], (1, restart), 1
            )
            for idx in ([0, 1], [2, 3, 4])
        ]
        sampled += get_sampled_points(merge_races(*partials))[0].tolist()
    assert [sampled.count(x) / len(sampled) for x in (0, 1, 2, -3)] == pytest.approx(
        [0, 2 / 15, 4 / 15, 9 / 15], abs=0.03
    )


@pytest.mark.parametrize("k", [2, 17, 400])
def test_seeding_takes_six_passes_for_any_k_with_mostly_duplicate_rows(k):
    points = np.random.default_rng(k).normal(size=(18_000, 3))
    points[6000:] = [40.0, 0.0, 0.0]
    sweep = Sweep(KMeansOptions(starts=2).trials([k]))
    for _ in range(6):
        run_iteration(sweep, points)
    assert [
        (trial.step, len(np.unique(trial.centers, axis=0))) for trial in sweep.trials
    ] == [("move", k)] * 2


def test_batched_iterations_match_reference_lloyd_iterations():
    points = np.random.default_rng(0).normal(size=(1500, 4))
    trial_configs = [
        (9, None),
        (2, None),
        (5, [0, 2]),
        (9, None),
        (3, None),
        (4, [0, 2]),
    ]
    trials = [
        KMeansTrial(k, columns, (1, restart), "move")
        for restart, (k, columns) in enumerate(trial_configs)
    ]
    for restart, trial in enumerate(trials):
        trial.centers = trial.view(points)[10 * restart :][: trial.k]
    sweep = Sweep(trials)
    while active_trials := [
        (trial, trial.centers) for trial in trials if trial.step == "move"
    ]:
        run_iteration(sweep, points, n_blocks=3)
        for trial, centers in active_trials:
            labels = reference_labels(trial.view(points), centers)
            assert trial.sizes.tolist() == np.bincount(labels).tolist()
            np.testing.assert_allclose(
                trial.means,
                [points[labels == label].mean(axis=0) for label in range(trial.k)],
            )


def test_equidistant_point_is_assigned_only_to_first_center():
    points = np.array([[0.0], [1.0], [2.0]])
    cluster_stats = geometry.compute_cluster_stats(
        points, [np.array([[2.0], [0.0]]), np.array([[0.0], [2.0]])], points
    )
    assert [stats.tolist() for stats in cluster_stats] == [
        [[2, 5, 3], [1, 0, 0]],
        [[2, 1, 1], [1, 4, 2]],
    ]


def test_single_k_fit_matches_sweep_model(sweep):
    profiles, training = sweep
    single_k_training = train(profiles, "profile_id", [7])
    np.testing.assert_allclose(
        single_k_training.model(7).centers, training.model(7).centers, atol=1e-10
    )


def test_empty_cluster_is_reseeded():
    points = np.array([[0.0], [1.0], [10.0], [11.0], [30.0]])
    trial = KMeansTrial(
        3, None, (1, 0), step="move", centers=np.array([[99.0], [20.0], [0.0]])
    )
    sweep = Sweep([trial])
    while not sweep.is_finished:
        run_iteration(sweep, points)
    assert (trial.centers.ravel().tolist(), trial.cost) == ([0.5, 10.5, 30.0], 1.0)


def test_large_group_uses_tree_aggregation(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(kmeans, "FAN_IN", 8)
    vectors = spark.range(640).selectExpr(
        "id", "1 AS run", "640 AS n_routes", "array(double(id % 2)) AS vector"
    )
    packed = blocks.pack_groups(vectors, "run", "id", 640, block_rows=10)
    packed = packed._replace(frame=staged(packed.frame), n_tasks=8)
    with metered(spark) as metrics:
        [fit] = kmeans.fit_groups(packed, F.lit(2), KMeansOptions(starts=1)).collect()
    assert (fit.n_blocks, fit.centers, fit.sizes) == (64, [[0.0], [1.0]], [320, 320])
    assert max(metrics.shuffled_rows) < 40


def test_task_receives_one_large_block_per_arrow_batch(spark, monkeypatch):
    monkeypatch.setattr(blocks, "task_count", lambda *_: 1)
    template = make_profile(0, distance=F.col("id") % 2) | {"profile_id": F.col("id")}
    columns = [
        F.lit(template.get(field.name)).cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS["route_profiles"]
    ]
    original_reduce = blocks.Blocks.reduce
    blocks_per_batch = set()

    def spy_reduce(packed, *args):
        sizes = packed.frame.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        blocks_per_batch.add(tuple(values(sizes, "n")))
        return original_reduce(packed, *args)

    monkeypatch.setattr(blocks.Blocks, "reduce", spy_reduce)
    original_conf = spark.conf.getAll
    options = KMeansOptions(starts=1, block_rows=10_000)
    training = train(spark.range(40_000).select(*columns), "profile_id", [2], options)
    assert training.model(2).sizes.tolist() == [20_000, 20_000]
    assert blocks_per_batch == {(1, 1, 1, 1)}
    assert spark.conf.getAll == original_conf


def test_packing_sorts_block_with_single_copy_of_points(spark, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda _, func, schema: func)
    pack_block = blocks.pack_population(
        spark.range(1).selectExpr("id", "array(0D) AS vector"), "id", 1
    ).frame
    points = np.random.default_rng(0).normal(size=(5000, 100))
    shuffled_ids = np.random.default_rng(1).permutation(5000)

    def make_batch(ids: np.ndarray) -> pa.RecordBatch:
        metadata_columns = dict.fromkeys(
            ("group", "block", "n_blocks"), np.ones_like(ids)
        )
        return pa.record_batch(
            metadata_columns
            | {
                "id": ids,
                "hash": 3 * ids,
                "vector": blocks.matrix_to_vectors(points[ids]),
            }
        )

    table = pa.Table.from_batches(
        map(make_batch, np.split(shuffled_ids, [700, 700, 3000]))
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        packed = pack_block(table)
        allocated_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    [block] = blocks.unpack_blocks(packed.to_batches())
    assert (block.ids.to_pylist(), block.hashes.tolist()) == (
        list(range(5000)),
        list(range(0, 15_000, 3)),
    )
    np.testing.assert_array_equal(block.points, points)
    assert allocated_bytes < 1.2 * points.nbytes


def test_groups_spanning_multiple_blocks_match_single_block_clustering(
    spark, sample_dir, layout, tmp_path
):
    profiles = read_table(spark, sample_dir, "route_profiles")
    labels = cluster_groups(
        profiles, "run_id", "profile_id", layout, options=KMeansOptions(block_rows=250)
    )
    rows = collect_dicts(profiles.join(labels, ["run_id", "profile_id"]))
    assert len(rows) == len(
        brute_force.filter_complete_routes(read_rows(sample_dir, "route_profiles"))
    )
    runs = [
        [row for row in rows if row["run_id"] == run_id]
        for run_id in {row["run_id"] for row in rows}
    ]
    large_runs = [run for run in runs if len(run) > 250]
    assert len(large_runs) > 2
    for run in large_runs:
        brute_force.assert_good_clustering(run, "profile_id", 3)
    single_block_labels = cluster_groups(
        profiles, "run_id", "profile_id", OutputLayout(str(tmp_path / "unsplit"))
    )
    assert_same_rows(labels.collect(), single_block_labels.collect())

    run_filter = f"run_id = {large_runs[0][0]['run_id']}"
    saved_model = model_from_table(
        spark.read.parquet(layout.result("model_by_run_id")).filter(run_filter), 3
    )
    relabelled = saved_model.label(
        profiles.filter(run_filter).filter(is_complete())
    ).select("profile_id", "cluster_no")
    assert_same_rows(
        relabelled.collect(),
        [(row["profile_id"], row["cluster_no"]) for row in large_runs[0]],
    )


def test_train_rejects_k_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        train(make_routes_df(spark, [(0, 0)]), "profile_id", [0])


@pytest.mark.parametrize(
    ("costs", "knee"),
    [
        ([100, 50, 12, 10, 9, 8, 7], 4),
        ([50, 40, 30, 20, 10], None),
        ([5, 5, 5, 5], None),
        ([9, 1], None),
        ([], None),
    ],
)
def test_choose_k_uses_knee_or_falls_back_to_default(costs, knee):
    cost_curve = dict(enumerate(costs, start=2))
    assert (find_knee(cost_curve), choose_k(cost_curve)) == (knee, knee or 3)
