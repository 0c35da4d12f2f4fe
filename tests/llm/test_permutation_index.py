import numpy as np
import pytest
from pyspark.sql import functions as F

from routeloom.llm import queries
from routeloom.llm.footrule import footrule_distances
from routeloom.llm.permutation_index import (
    EXACT_SEARCH_PARAMS,
    N_POSTINGS,
    build_index,
    search,
    tune_search_params,
)
from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    cosine_matrix,
    make_embeddings_df,
    read_table_rows,
)


def reference_neighbours(vectors: np.ndarray, query_ids) -> list[tuple[int, int, int]]:
    similarities = cosine_matrix(vectors)
    neighbours = {
        query_id: np.argsort(-similarities[query_id], kind="stable")[:5].tolist()
        for query_id in query_ids
    }
    return [
        (query_id, rank, vec_id)
        for query_id, vec_ids in neighbours.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    ]


def recall(actual, expected) -> float:
    return len(
        {(row.query_id, row.vec_id) for row in actual} & {row[::2] for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return random vectors with no cluster structure, the worst case for an index."""
    return np.random.default_rng(9).standard_normal((5000, 64)).astype(np.float32)


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    return make_embeddings_df(spark, enumerate(vectors))


@pytest.fixture(scope="module")
def index(embeddings):
    return build_index(embeddings, shard_rows=1200)


def test_inverted_index_footrule_distances_match_brute_force():
    rng = np.random.default_rng(10)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(60)])
    rows = permutations.tolist()
    positions = np.array(
        [
            [row.index(pivot) if pivot in row else 5 for pivot in range(12)]
            for row in rows
        ]
    )
    actual = footrule_distances(permutations[:2], permutations)
    assert (
        actual.tolist() == np.abs(positions - positions[:2, None]).sum(axis=2).tolist()
    )


def test_tuned_search_params_give_high_recall_on_held_out_queries(
    spark, index, vectors
):
    all_vectors = np.vstack(
        [
            vectors,
            np.random.default_rng(1).standard_normal((300, 64)).astype(np.float32),
        ]
    )
    search_params = tune_search_params(index[64], 5)
    similarities = cosine_matrix(all_vectors)[:, :5000]
    actual = search(
        index,
        make_embeddings_df(spark, enumerate(all_vectors[5000:], 5000)),
        5,
        search_params,
    ).collect()
    expected = [
        (query_id, None, vec_id)
        for query_id in range(5000, 5300)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    ]
    permutations = np.array(values(index[64].entries, "permutation"))
    query_permutations = np.argsort(-all_vectors[5000:] @ index[64].pivots.T, axis=1)
    is_probed = (
        query_permutations.argsort(axis=1)[:, permutations[:, :N_POSTINGS]]
        < search_params.n_lists
    ).any(axis=2)
    assert (
        np.mean(
            is_probed
            & (
                footrule_distances(query_permutations[:, :64], permutations)
                <= search_params.max_footrule
            )
        )
        < 0.15
    )
    assert recall(actual, expected) > 0.95
    assert (
        max(abs(row.score - similarities[row.query_id, row.vec_id]) for row in actual)
        < 1e-14
    )


def test_full_reranking_is_exact_across_shards_and_blocks(index, embeddings, vectors):
    actual = search(
        index, embeddings.filter("vec_id < 60"), 5, EXACT_SEARCH_PARAMS, block_rows=25
    ).collect()
    assert sorted(row[:3] for row in actual) == reference_neighbours(vectors, range(60))


def test_scored_pair_count_grows_subquadratically(spark):
    rng = np.random.default_rng(2)
    # Like real embeddings, these vectors have an intrinsic dimension far below their length.
    vectors = rng.standard_normal((16_000, 12)) @ rng.standard_normal((12, 64))

    def count_scored_pairs(n_rows: int) -> int:
        embeddings_df = make_embeddings_df(spark, enumerate(vectors[:n_rows]))
        inverted_index = build_index(embeddings_df)[64]
        routed_df = inverted_index.route(
            embeddings_df.filter("vec_id % 50 = 0"),
            tune_search_params(inverted_index, 5).n_lists,
        )
        probed_lists_df = routed_df.select("shard", F.explode("lists").alias("pivot"))
        return probed_lists_df.join(
            inverted_index.postings(), ["shard", "pivot"]
        ).count()

    n_scored_pairs = count_scored_pairs(16_000)
    assert n_scored_pairs < 8 * count_scored_pairs(4000)
    assert n_scored_pairs < 0.1 * 16_000 * 320


def test_high_dimensional_vectors_use_smaller_shards(spark):
    high_dim_df = spark.range(300).selectExpr(
        "id AS vec_id", "array_append(array_repeat(1F, 16383), float(id)) AS embedding"
    )
    assert build_index(high_dim_df, n_pivots=4)[16_384].shard_rows == 256


def test_skewed_posting_lists_are_split_across_shards(spark, vectors):
    skewed_df = make_embeddings_df(
        spark, [(n, vectors[n if n % 3 else 0]) for n in range(3000)]
    )
    shard_sizes = (
        build_index(skewed_df, shard_rows=200)[64]
        .postings()
        .groupBy("shard")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )
    assert (shard_sizes.sum(), shard_sizes.max() < 300) == (N_POSTINGS * 3000, True)


def test_duplicate_queries_are_routed_once_per_shard(spark, index, vectors):
    duplicates_df = make_embeddings_df(spark, [(0, vectors[0])] * 300)
    routed_shards = index[64].route(duplicates_df, 10).select("shard").collect()
    assert 0 < len(routed_shards) == len(set(routed_shards))


def test_finds_neighbours_for_vectors_with_rare_dimensions(spark):
    rows = [
        (0, [1, 0, 0, 0]),
        (1, [1, 1, 0, 0]),
        (2, [0, 0, 1, 0]),
        (50, [3, 4]),
        (51, [3, 4]),
        (100, [1, 2, 3]),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    actual = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 50 = 0"), 5
    ).collect()
    assert sorted(row[:3] for row in actual) == [(0, 1, 1), (0, 2, 2), (50, 1, 51)]


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark, vectors):
    embeddings_df = make_embeddings_df(
        spark, [(n, vectors[n if n % 3 else 0]) for n in range(900)]
    )
    actual = search(
        build_index(embeddings_df, shard_rows=200),
        embeddings_df.filter("vec_id IN (3, 600)"),
        5,
    ).collect()
    assert [row.vec_id for row in sorted(actual)] == [0, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (20, [1.0] * 8),
        (20, [1.0] * 8),
        (21, [1.0] * 4 + [0.0] * 4),
        (22, [-3.0] * 8),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(EDGE_CASE_VECTORS), *valid_rows, (None, [1.0] * 8)]
    )
    actual = search(build_index(embeddings_df), embeddings_df, 5).collect()
    expected = [
        (20, 1, 21),
        (20, 2, 22),
        (21, 1, 20),
        (21, 2, 22),
        (22, 1, 21),
        (22, 2, 20),
    ]
    assert sorted(row[:3] for row in actual) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert search(build_index(embeddings_df), embeddings_df, 5).collect() == []


def test_high_recall_on_sample_embeddings(spark, sample_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")),
        strict=True,
    )
    expected = reference_neighbours(np.array(vectors), ids[::50])
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
