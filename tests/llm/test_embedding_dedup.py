from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from routeloom.llm import queries
from routeloom.llm.binary_codes import Bands, Quantizer
from routeloom.llm.embedding_dedup import group_similar_embeddings
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    cosine_matrix,
    make_embeddings_df,
    reference_connected_components,
    read_table_rows,
)


def directions(rng, count: int, dimension: int = 64) -> np.ndarray:
    vectors = rng.standard_normal((count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    """Randomly rotate each unit vector so that its cosine similarity to the original is exactly ``cosine``."""
    orthogonal = directions(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_anisotropic_vectors(
    rng, count: int, mean_cosine: float, dimension: int = 64
) -> np.ndarray:
    """Generate independent unit vectors biased toward a common direction, as in many embedding models."""
    vectors = np.sqrt(1 - mean_cosine) * directions(rng, count, dimension)
    vectors[:, 0] += np.sqrt(mean_cosine)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_groups(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    adjacency = cosine_matrix(vectors) >= 0.95
    groups = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return sorted(
        (n, int(edges.sum()), groups[n], groups[n] == n)
        for n, edges in zip(ids, adjacency, strict=True)
    )


def test_similarity_estimates_are_unbiased_over_random_rotations():
    rng = np.random.default_rng(5)
    left = directions(rng, 1, 20)
    right = rotate_vectors(rng, left, 0.9)
    quantizers = [Quantizer.random(20, rng) for _ in range(2000)]
    estimates = [
        q.estimates(pa.table(q.encode(left)), pa.table(q.encode(right)))
        for q in quantizers
    ]
    assert np.mean(estimates) == pytest.approx(
        0.9, abs=4 * np.std(estimates) / np.sqrt(2000)
    )


def test_error_bounds_keep_similar_pairs_and_prune_nearly_all_others():
    rng = np.random.default_rng(6)
    quantizer = Quantizer.random(64, rng)
    vectors = directions(rng, 2000)
    left, right = (
        pa.table(quantizer.encode(side))
        for side in (vectors, rotate_vectors(rng, vectors, 0.95))
    )
    estimates = quantizer.estimates(left, right)
    assert (
        np.mean(np.diag(estimates + quantizer.margins(left, right, 0.95, 0.05)) < 0.95)
        <= 0.05
    )
    is_candidate = estimates + quantizer.margins(left, right, 0.95, 1e-6) >= 0.95
    assert np.diag(is_candidate).all()
    assert is_candidate.sum() - 2000 < 1e-4 * is_candidate.size


@pytest.mark.parametrize("n_buckets", [1, 1000, 1_000_000])
def test_lsh_bands_meet_recall_target_across_bucket_counts(n_buckets):
    rng = np.random.default_rng(7)
    bands = Bands.random(64, n_buckets, 0.95, 0.02, rng)
    vectors = directions(rng, 5000)
    left = bands.signatures(vectors)
    right = bands.signatures(rotate_vectors(rng, vectors, 0.95))
    collides = np.any(
        [
            bands.keys(left, band) == bands.keys(right, band)
            for band in range(len(bands.bits))
        ],
        axis=0,
    )
    assert np.mean(~collides) < 0.03


def test_mean_centered_codes_stay_accurate_and_prune_unrelated_anisotropic_vectors():
    rng = np.random.default_rng(11)
    vectors = make_anisotropic_vectors(rng, 2000, 0.7)
    quantizer = Quantizer.random(64, rng, vectors[:500].mean(axis=0))
    left, right = (
        pa.table(quantizer.encode(side))
        for side in (vectors, rotate_vectors(rng, vectors, 0.95))
    )
    estimates = np.diag(quantizer.estimates(left, right))
    assert estimates.mean() == pytest.approx(0.95, abs=0.002)
    assert (
        np.mean(estimates + np.diag(quantizer.margins(left, right, 0.95, 0.05)) < 0.95)
        <= 0.05
    )
    assert (
        np.mean(
            quantizer.estimates(left, left) + quantizer.margins(left, left, 0.95, 5e-7)
            >= 0.95
        )
        < 0.01
    )


def test_mean_centered_lsh_bands_keep_buckets_small_and_meet_recall_target_even_near_mean():
    rng = np.random.default_rng(12)
    vectors = make_anisotropic_vectors(rng, 100_000, 0.7)
    bands = Bands.fitted(vectors[:512], len(vectors) / 512, 0.95, 5e-7, rng)
    counts, signatures = bands.counts(vectors), bands.signatures(vectors)
    sizes = np.concatenate(
        [
            np.bincount(bands.keys(signatures[counts > band], band))
            for band in range(counts.max())
        ]
    )
    assert sizes @ np.ceil(sizes / 1024) < 140 * len(vectors)

    bands = Bands.random(64, 200, 0.95, 0.02, rng).around(vectors.mean(axis=0))
    for left in (vectors[:3000], make_anisotropic_vectors(rng, 3000, 0.975)):
        right = rotate_vectors(rng, left, 0.95)
        n_shared, signatures = np.minimum(bands.counts(left), bands.counts(right)), map(
            bands.signatures, (left, right)
        )
        differing_bits = np.bitwise_xor(*signatures)
        collisions = [
            (bands.keys(differing_bits, band) == 0) & (band < n_shared)
            for band in range(n_shared.max())
        ]
        assert np.mean(~np.any(collisions, axis=0)) < 0.03


@pytest.mark.parametrize(
    ("dimension", "bucket_rows", "mean_cosine"),
    [(64, 512, 0), (70, 40, 0), (3, 512, 0), (64, 40, 0.7)],
)
def test_edge_counts_and_components_match_brute_force(
    spark, dimension, bucket_rows, mean_cosine
):
    rng = np.random.default_rng(8)
    base = make_anisotropic_vectors(rng, 250, mean_cosine, dimension)
    at_threshold = rotate_vectors(rng, base[:120], rng.uniform(0.949, 0.951, (120, 1)))
    dense_cluster = rotate_vectors(
        rng, np.repeat(base[-1:], 300, axis=0), rng.uniform(0.96, 1, (300, 1))
    )
    chain = [base[130:131]]
    for _ in range(12):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    duplicates = np.repeat(at_threshold[:10], 5, axis=0)
    vectors = np.concatenate(
        [base, at_threshold, dense_cluster, *chain, duplicates, 7 * base[:5]]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, zip(ids, vectors, strict=True)),
        bucket_rows=bucket_rows,
    )
    assert sorted(result_df.collect()) == reference_duplicate_groups(ids, vectors)


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_group_by_vector(
    spark,
):
    invalid = list(enumerate(EDGE_CASE_VECTORS + EDGE_CASE_VECTORS))
    similar = [
        (20, [1.0] * 8),
        (20, [1.0] * 8),
        (21, [1e300] * 8),
        (22, [1e-300] * 8),
        (None, [2.0] * 8),
    ]
    actual = group_similar_embeddings(
        make_embeddings_df(
            spark, [*invalid, *similar, (None, [-1.0] * 8)], pa.float64()
        )
    ).collect()
    expected = [
        *((n, 0, n, True) for n, _ in invalid),
        *((n, 4, 20, n == 20) for n, _ in similar),
        (None, 0, None, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_vectors_with_rare_dimension_match_only_each_other(spark):
    vectors = [
        [1, 0, 0, 0],
        [0, 1, 0, 0],
        [0, 0, 1, 0],
        [0, 0, 0, 1],
        [1, 0],
        [1, 0],
        [1, 0.1],
        [1, 0, 0],
    ]
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, enumerate(vectors))
    ).select("n_links", "component_id")
    assert sorted(result_df.collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 7),
        (2, 4),
        (2, 4),
        (2, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"), strict=True
    )
    assert sorted(
        queries.embedding_duplicates(spark, sample_dir).collect()
    ) == reference_duplicate_groups(ids, np.array(vectors))
