import math
import re
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest

from routeloom.execution import checkpoint
from routeloom.llm.block_pruning import TopKAccumulator
from routeloom.llm.exact_search import (
    build_block_index,
    read_blocks,
    search_exact_top_k,
)
from tests.llm.samples import EDGE_CASE_VECTORS, make_embeddings_df, get_physical_plan
from tests.metering import metered


def clamp_to_long(value: int) -> int:
    return max(-(2**63), min(2**63 - 1, value))


def reference_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantize(rows: list[tuple]) -> set[tuple]:
        valid = [
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        ]
        return {
            (vec_id, tuple(clamp_to_long(math.floor(256 * x)) for x in vector))
            for vec_id, vector in valid
        }

    candidates, scores_by_query = quantize(rows), {}
    for query_id, query in quantize(queries):
        scores = [
            (-clamp_to_long(sum(map(int.__mul__, query, weights))), vec_id)
            for vec_id, weights in candidates
        ]
        scores_by_query.setdefault(query_id, []).extend(
            entry for entry in scores if entry[1] != query_id
        )
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, entries in sorted(scores_by_query.items())
        for rank, (negated_score, vec_id) in enumerate(sorted(entries)[:k], 1)
    ]


def run_search(spark, rows, queries, k, block_rows=4, **options) -> list[tuple]:
    index = build_block_index(
        make_embeddings_df(spark, rows, pa.float64()), block_rows=block_rows
    )
    result_df = search_exact_top_k(
        index, make_embeddings_df(spark, queries, pa.float64()), k, **options
    )
    return sorted(map(tuple, result_df.collect()))


def topics(n_topics: int, rows_per_topic: int) -> np.ndarray:
    """Generate sparse vectors ordered by topic, where rows in a topic share the same nonzero dimensions."""
    rng = np.random.default_rng(3)
    term_mask = np.repeat(rng.random((n_topics, 200)) < 0.04, rows_per_topic, axis=0)
    return term_mask * rng.uniform(0.2, 1, term_mask.shape) * rng.choice([-1, 1], 200)


def make_interleaved_clusters(n_clusters: int, rows_per_cluster: int) -> np.ndarray:
    """Generate dense vectors where adjacent rows belong to different clusters."""
    rng = np.random.default_rng(4)
    centers = np.tile(rng.normal(size=(n_clusters, 64)), (rows_per_cluster, 1))
    return centers + 0.3 * rng.normal(size=centers.shape)


@pytest.mark.parametrize(("k", "block_rows"), [(5, 32), (1, 1), (40, 7)])
def test_ranking_matches_brute_force_for_signed_vectors_with_ties(
    spark, configure, k, block_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(k)
    vectors = rng.integers(-2, 3, (900, 5)) / 256
    vectors[::3] = vectors[0]
    rows = list(
        zip((rng.permutation(900) - 300).tolist(), vectors.tolist(), strict=True)
    )
    assert run_search(spark, rows, rows[::13], k, block_rows) == reference_search(
        rows, rows[::13], k
    )


def test_edge_case_vectors_match_brute_force_regardless_of_query_batching(spark):
    valid = np.random.default_rng(1).normal(size=(20, 8)).tolist()
    extreme = [
        [1e7, -1e7, 3.0],
        [1e7, 1e7, 1.0],
        [1e300] * 8,
        [-1e300] * 8,
        [0.5] * 300,
    ]
    rows = [
        *enumerate(valid + EDGE_CASE_VECTORS + extreme),
        (3, valid[3]),
        (4, valid[5]),
        (None, valid[6]),
        (2**63 - 1, []),
    ]
    assert run_search(spark, rows, rows, 50) == reference_search(rows, rows, 50)
    assert run_search(spark, rows, rows, 3, wave_values=200) == reference_search(
        rows, rows, 3
    )


def test_empty_input_or_self_match_only_returns_no_rows(spark):
    rows = [(0, [1.0])]
    assert (
        run_search(spark, [], rows, 5)
        == run_search(spark, rows, [], 5)
        == run_search(spark, rows, rows, 5)
        == []
    )


@pytest.mark.parametrize(
    ("vectors", "order_by_id", "share_scored"),
    [
        (topics(100, 32), True, 0.03),
        (np.ones((3200, 200)), False, 0.03),
        (make_interleaved_clusters(8, 400), False, 0.4),
    ],
    ids=["topics", "copies", "clusters"],
)
def test_prunes_blocks_that_cannot_reach_top_k(
    spark, vectors, order_by_id, share_scored
):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors), pa.float64())
    index = build_block_index(embeddings_df, block_rows=16, order_by_id=order_by_id)
    blocks = list(read_blocks(index.blocks.toArrow().to_batches()))
    weights = np.floor(256 * vectors).astype(np.int64)
    query_ids = np.arange(0, 3200, 50)
    top_k = TopKAccumulator(query_ids, weights[query_ids], 5)
    top_k.search(blocks)
    scores = weights[query_ids] @ weights.T
    scores[np.arange(len(query_ids)), query_ids] = -(2**62)
    assert (
        top_k.found()["vec_id"].to_pylist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    )
    assert top_k.n_blocks_scored < share_scored * len(blocks) * len(query_ids)


def test_score_lower_bound_reduces_blocks_scored_across_tasks(spark):
    vectors = make_interleaved_clusters(8, 400)
    index = build_block_index(
        make_embeddings_df(spark, enumerate(vectors), pa.float64()), block_rows=16
    )
    blocks = list(read_blocks(index.blocks.toArrow().to_batches()))
    weights = np.floor(256 * vectors).astype(np.int64)
    query_ids = np.arange(0, 3200, 50)
    lower_bounds = np.sort(weights[query_ids] @ weights.T, axis=1)[:, -80]

    def count_scored(bounds: dict | None) -> int:
        tasks = [
            (TopKAccumulator(query_ids, weights[query_ids], 5, bounds), batch)
            for batch in batched(blocks, 5)
        ]
        for top_k, batch in tasks:
            top_k.search(batch)
        return sum(top_k.n_blocks_scored for top_k, _ in tasks)

    assert count_scored(
        {query_id: (score, 0) for query_id, score in zip(query_ids, lower_bounds)}
    ) < 0.5 * count_scored(None)


def test_shuffle_size_does_not_grow_with_task_count(spark):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(4000, 8)).tolist()))
    embeddings_df = make_embeddings_df(spark, rows, pa.float64())
    n_tasks = 80
    n_queries = 20
    k = 5
    index = build_block_index(embeddings_df, block_rows=4)
    repartitioned_index = replace(
        index, blocks=checkpoint(index.blocks.repartition(n_tasks))
    )
    with metered(spark) as metrics:
        actual = search_exact_top_k(
            repartitioned_index, embeddings_df.filter(f"vec_id < {n_queries}"), k
        ).collect()
    assert sorted(map(tuple, actual)) == reference_search(rows, rows[:n_queries], k)
    assert sum(metrics.shuffles) < n_tasks * n_queries * k / 3


def test_search_shuffles_only_queries_and_top_k_rows(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(5000, 8)))
    )
    index = build_block_index(embeddings_df, block_rows=2)
    with metered(spark) as metrics:
        result_df = search_exact_top_k(index, embeddings_df.filter("vec_id < 10"), 5)
        assert result_df.count() == 50
    assert sum(metrics.shuffled_rows) < 500
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result_df))
