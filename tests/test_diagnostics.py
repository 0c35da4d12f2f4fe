import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from routeloom.execution import create_small_df
from routeloom.operators.feature_selection import select_features
from routeloom.operators.model_comparison import (
    adjusted_rand_index,
    compare_models,
    normalized_mutual_information,
)
from routeloom.operators.silhouette import estimate_silhouette, silhouette_samples
from routeloom.queries import clustering, features, scoring
from routeloom.schemas import DOUBLE, INT, NUMERIC_FEATURES, build_schema
from tests import brute_force
from tests.building import frame, make_profile, read_rows
from tests.comparing import assert_same_rows

INFORMATIVE_FEATURES = ("prop_first", "prop_onestop", "distance", "on_line")


def make_labelled_vectors_df(spark, points, labels):
    rows = [
        (row_id, label, list(point))
        for row_id, (point, label) in enumerate(zip(points, labels, strict=True))
    ]
    return create_small_df(
        spark, rows, build_schema(id=INT, cluster_no=INT, vector=ArrayType(DOUBLE))
    )


def predict_with_stored_model(data_dir: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    model = [row for row in read_rows(data_dir, "saved_models") if row["k"] == k]
    _, centers, points = brute_force.apply_model(
        brute_force.filter_complete_routes(read_rows(data_dir, "route_profiles")), model
    )
    return points, brute_force.distances(points, centers).argmin(axis=1)


def mean_silhouettes(points: np.ndarray, labels: np.ndarray) -> list[tuple]:
    scores = brute_force.silhouettes(points, labels)
    per_cluster = [
        (label, (labels == label).sum(), scores[labels == label].mean())
        for label in np.unique(labels)
    ]
    return [*per_cluster, (-1, len(labels), scores.mean())]


@pytest.fixture(scope="module")
def planted(spark):
    """Build profiles with three well-separated clusters in four features, noise in the rest, and one incomplete route."""
    rng = np.random.default_rng(5)
    rows = [
        make_profile(
            i,
            **{
                name: rng.normal(40 * (i % 3) if name in INFORMATIVE_FEATURES else 0)
                for name in NUMERIC_FEATURES
            }
        )
        for i in range(600)
    ]
    return frame(spark, "route_profiles", [*rows, make_profile(600, distance=None)])


@pytest.mark.parametrize(
    ("positions", "labels", "expected"),
    [
        ([0, 1, 10, 11], [0, 0, 1, 1], [19 / 21, 17 / 19, 17 / 19, 19 / 21]),
        ([0, 1, 10], [0, 0, 2], [0.9, 8 / 9, 0.0]),
        ([0.1, 0.1, 0.1], [0, 0, 1], [0.0, 0.0, 0.0]),
        ([0, 1], [1, 1], [None, None]),
    ],
)
def test_silhouettes_match_hand_computed_values(spark, positions, labels, expected):
    scores_df = silhouette_samples(
        make_labelled_vectors_df(spark, [[float(x)] for x in positions], labels),
        "id",
        3,
    )
    assert_same_rows(
        scores_df.select("id", "silhouette").collect(), enumerate(expected)
    )


def test_tiled_silhouettes_match_brute_force(spark, messy_dir):
    points, labels = predict_with_stored_model(messy_dir, 3)
    scores_df = silhouette_samples(
        make_labelled_vectors_df(spark, points[:60], labels[:60]), "id", 3, tile_rows=2
    )
    expected = brute_force.silhouettes(points[:60], labels[:60])
    assert_same_rows(
        scores_df.select("id", "silhouette").collect(), enumerate(expected)
    )


def test_silhouette_estimate_is_close_to_exact_value(spark, data_dir):
    expected = mean_silhouettes(*predict_with_stored_model(data_dir, 3))
    assert_same_rows(
        scoring.approx_silhouette(spark, data_dir).collect(), expected, tolerance=0.02
    )


def test_silhouette_estimate_increases_sample_size_until_within_tolerance(spark):
    rng = np.random.default_rng(2)
    labels = rng.choice(3, 6000, p=[0.8, 0.19, 0.01])
    points = rng.normal(4 * labels[:, None], size=(6000, 3))
    estimate_df = estimate_silhouette(
        make_labelled_vectors_df(spark, points, labels), "id", 3, first_probes=20
    )
    assert_same_rows(
        estimate_df.collect(), mean_silhouettes(points, labels), tolerance=0.02
    )


def test_silhouette_estimate_is_null_for_single_cluster(spark):
    estimate_df = estimate_silhouette(
        make_labelled_vectors_df(spark, [[0.0], [1.0]], [2, 2]), "id", 3
    )
    assert_same_rows(estimate_df.collect(), [(2, 2, None), (-1, 2, None)])


def test_cluster_map_matches_svd_projection(spark, data_dir):
    points, labels = predict_with_stored_model(data_dir, 5)
    centered = points - points.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centered, full_matrices=False).Vh[:2]
    ]
    clusters = {
        label: centered[labels == label] @ np.transpose(axes)
        for label in np.unique(labels)
    }
    expected = [
        (label, len(coords), *coords.mean(axis=0), np.sqrt(coords.var(axis=0).sum()))
        for label, coords in clusters.items()
    ]
    assert_same_rows(scoring.cluster_map_2d(spark, data_dir).collect(), expected)


def test_feature_selection_finds_informative_features(planted):
    (selected,) = select_features(planted, "profile_id").filter("is_selected").collect()
    assert (selected.features, selected.n_routes) == (
        ",".join(INFORMATIVE_FEATURES),
        600,
    )
    assert min(selected.explained_share, selected.separation) > 0.9


def test_feature_subset_explained_variance_matches_reference_fit(spark, data_dir):
    points = brute_force.compute_z_scores(
        brute_force.filter_complete_routes(read_rows(data_dir, "route_profiles"))
    )
    subsets = features.select_route_features(spark, data_dir).collect()
    assert [row.n_features for row in subsets] == list(range(3, 15))
    assert sum(row.is_selected for row in subsets) == 1
    for row in subsets[::4]:
        subset_points = points[
            :, [NUMERIC_FEATURES.index(name) for name in row.features.split(",")]
        ]
        expected_share = (
            1
            - brute_force.best_of_ten_cost(subset_points, 3) / (subset_points**2).sum()
        )
        assert row.explained_share == pytest.approx(expected_share, abs=0.02)


def test_all_models_agree_on_well_separated_clusters(spark):
    rng = np.random.default_rng(4)
    rows = [
        make_profile(i, **{name: rng.normal(30 * (i % 2)) for name in NUMERIC_FEATURES})
        for i in range(400)
    ]
    points = brute_force.compute_z_scores(rows)
    wcss = 200 * (points[::2].var(axis=0).sum() + points[1::2].var(axis=0).sum())
    converged_by_model = {
        "kmeans": True,
        "bisecting_kmeans": None,
        "gaussian_mixture": True,
    }
    expected = [
        (name, 2, 400, 200, wcss, 1.0, 1.0, is_converged)
        for name, is_converged in converged_by_model.items()
    ]
    assert_same_rows(
        compare_models(frame(spark, "route_profiles", rows), "profile_id", 2).collect(),
        expected,
    )


def test_model_comparison_covers_every_complete_route(spark, data_dir):
    points = brute_force.compute_z_scores(
        brute_force.filter_complete_routes(read_rows(data_dir, "route_profiles"))
    )
    kmeans, *other_models = clustering.compare_cluster_models(spark, data_dir).collect()
    assert kmeans.wcss == pytest.approx(
        brute_force.best_of_ten_cost(points, 3), rel=0.05
    )
    assert [model.is_converged for model in other_models] == [None, True]
    for model in other_models:
        assert model.n_routes == len(points)
        assert 0.95 * kmeans.wcss <= model.wcss <= (points**2).sum() + 1e-6


def test_agreement_metrics_on_known_contingency_tables():
    assert adjusted_rand_index(np.array([[2.0, 0, 0], [0, 1, 1]])) == pytest.approx(
        4 / 7
    )
    assert adjusted_rand_index(np.array([[0.0, 5], [7, 0]])) == 1
    assert normalized_mutual_information(
        np.array([[2.0, 0, 0], [0, 1, 1]])
    ) == pytest.approx(0.8)
    assert normalized_mutual_information(np.ones((2, 2))) == pytest.approx(0)
