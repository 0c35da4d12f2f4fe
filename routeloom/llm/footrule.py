"""Executor-side nearest neighbour search: rank pivot posting lists by Spearman footrule and rerank the top rows."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa

from routeloom.llm.arrays import (
    from_lists,
    matrix_from_lists,
    lengths_to_parent_indices,
)
from routeloom.llm.vectors import Vectors

_VALUES_PER_BATCH = 2**21
_SELF_MATCH_DISTANCE = np.iinfo(np.int32).max


def footrule_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise footrule distances (sums of absolute pivot rank differences) between ``left`` and ``right``.

    Pivots missing from a permutation prefix are ranked immediately after it, so the sum can be derived from the larger
    of each pivot's two ranks.
    """
    prefix_length = left.shape[1]
    slots = np.zeros(max(left.max(), right.max()) + 1, np.int32)
    slots[left] = 1
    slots *= np.cumsum(slots, dtype=np.int32)
    left_ranks = np.full(
        (slots.max() + 1, len(left)), prefix_length, np.min_scalar_type(prefix_length)
    )
    left_ranks[slots[left], np.arange(len(left))[:, None]] = np.arange(prefix_length)
    right_ranks = np.arange(prefix_length, dtype=left_ranks.dtype)[:, None, None]
    max_rank_sums = np.maximum(left_ranks[slots[right.T]], right_ranks).sum(
        axis=0, dtype=np.int32
    )
    return 2 * max_rank_sums.T - prefix_length * (prefix_length - 1)


def search_posting_lists(
    postings: pa.Table, queries: pa.Table, k: int, max_footrule: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in its ``lists``, with ``footrule`` distance and exact ``score``.

    Each posting list is reranked in footrule order up to ``max_footrule``, or beyond it while the query has fewer than
    ``k`` results.
    """
    postings = postings.sort_by([("pivot", "ascending"), ("vec_id", "ascending")])
    ids, query_ids = (table["vec_id"].to_numpy() for table in (postings, queries))
    vectors, query_vectors = (
        Vectors.of(table["embedding"]) for table in (postings, queries)
    )
    permutations, query_permutations = (
        matrix_from_lists(table["permutation"]) for table in (postings, queries)
    )
    top_k = _TopKNeighbours(ids, len(queries), k)
    for query_rows, rows in _iter_posting_batches(
        postings, queries, vectors.rows.shape[1] + permutations.shape[1]
    ):
        distances = footrule_distances(
            query_permutations[query_rows], permutations[rows]
        )
        distances[query_ids[query_rows, None] == ids[rows]] = _SELF_MATCH_DISTANCE
        depths = np.count_nonzero(distances <= max_footrule, axis=1).clip(
            k * np.isinf(top_k.scores[query_rows, -1])
        )
        if not depths.any():
            continue
        query_rows = query_rows[depths > 0]
        distances = distances[depths > 0]
        depths = depths[depths > 0]
        order = np.argsort(distances, axis=1, kind="stable")[:, : depths.max()]
        candidates = rows[order]
        distances = np.take_along_axis(distances, order, axis=1)
        query, rank = np.nonzero(
            (np.arange(order.shape[1]) < depths[:, None])
            & (distances != _SELF_MATCH_DISTANCE)
        )
        scores = np.full(order.shape, -np.inf)
        scores[query, rank] = vectors[candidates[query, rank]].cosines(
            query_vectors[query_rows[query]]
        )
        top_k.offer(query_rows, candidates, scores, distances)
    query, rank = np.nonzero(top_k.scores > -np.inf)
    matches = postings.select(["vec_id", "permutation"]).take(top_k.rows[query, rank])
    metrics = {
        "score": top_k.scores[query, rank],
        "footrule": top_k.distances[query, rank],
    }
    return pa.table(
        {"query_id": query_ids[query]}
        | {name: matches[name] for name in matches.column_names}
        | metrics
    )


class _TopKNeighbours:
    """Running top-k neighbours for each query, deduplicated across posting lists."""

    def __init__(self, ids: np.ndarray, n_queries: int, k: int):
        self._ids, self._k = ids, k
        self.rows, self.distances = np.zeros((2, n_queries, k), np.int32)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(
        self,
        query_rows: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        rows, scores, distances = self._leading(rows, scores, distances)
        is_same_id = (
            self._ids[rows[:, None]] == self._ids[self.rows[query_rows, :, None]]
        )
        scores[
            (is_same_id & (scores[:, None] == self.scores[query_rows, :, None])).any(
                axis=1
            )
        ] = -np.inf
        current = (
            self.rows[query_rows],
            self.scores[query_rows],
            self.distances[query_rows],
        )
        merged = map(np.hstack, zip(current, (rows, scores, distances), strict=True))
        self.rows[query_rows], self.scores[query_rows], self.distances[query_rows] = (
            self._leading(*merged)
        )

    def _leading(
        self, rows: np.ndarray, scores: np.ndarray, distances: np.ndarray
    ) -> list[np.ndarray]:
        top_k_idx = np.lexsort((self._ids[rows], -scores))[:, : self._k]
        return [
            values[np.arange(len(rows))[:, None], top_k_idx]
            for values in (rows, scores, distances)
        ]


def _iter_posting_batches(
    postings: pa.Table, queries: pa.Table, values_per_pair: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each posting list, yield bounded batches of the query rows that probe it, with the list's row indices."""
    probed_pivots, offsets = from_lists(queries["lists"])
    order = probed_pivots.argsort(kind="stable")
    pivots, group_starts = np.unique(probed_pivots[order], return_index=True)
    starts, stops = (
        np.searchsorted(postings["pivot"].to_numpy(), pivots, side)
        for side in ("left", "right")
    )
    for query_rows, start, stop in zip(
        np.split(lengths_to_parent_indices(np.diff(offsets))[order], group_starts[1:]),
        starts,
        stops,
        strict=True,
    ):
        if n_batches := min(
            len(query_rows),
            ceil(
                len(query_rows) * (stop - start) * values_per_pair / _VALUES_PER_BATCH
            ),
        ):
            yield from (
                (batch, np.arange(start, stop))
                for batch in np.array_split(query_rows, n_batches)
            )
