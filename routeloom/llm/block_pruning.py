"""Per-task exact top-k search: scan blocks by descending upper bound and stop when none can improve the top k."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ScoreThresholds = Mapping[int, tuple[int, int]]

_INT64_INFO = np.iinfo(np.int64)
_NO_THRESHOLD = _INT64_INFO.min, _INT64_INFO.max
_QUERIES_PER_BATCH = 2048

# Doubles represent integers exactly up to this value, which lets matrix products use fast BLAS routines.
_MAX_EXACT_DOUBLE_INT = 2**53


class Block(NamedTuple):
    """An index block: sorted row ids, each term's maximum and minimum weight, and a forward index of row weights."""

    ids: np.ndarray
    extremes: np.ndarray
    forward: np.ndarray


class TopKAccumulator:
    """Tracks the top ``k`` rows for each query. The ``k``-th row sets the threshold for pruning blocks.

    ``floors`` maps query ids to the score and id of the ``k``-th best row found elsewhere. Empty slots are initialized
    to that threshold, so anything ranked below it is pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        floors: ScoreThresholds | None = None,
    ):
        self._query_ids = query_ids
        self._weights = weights
        thresholds = np.array(
            [(floors or {}).get(qid, _NO_THRESHOLD) for qid in query_ids.tolist()],
            np.int64,
        )
        self._scores, self._ids = np.repeat(thresholds.T[:, :, None], k, axis=2)
        self._is_free = np.ones((len(weights), k), bool)
        self.n_blocks_scored = 0

    def search(self, blocks: Sequence[Block]) -> None:
        """Search ``blocks`` and merge their best rows into the current top k."""
        blocks, n_terms = (
            sorted(blocks, key=lambda block: block.ids[0]),
            self._weights.shape[1],
        )
        extremes = np.zeros((len(blocks), 2, n_terms), np.int64)
        for block_idx, block in enumerate(blocks):
            extremes[block_idx, :, : block.extremes.shape[1]] = block.extremes[
                :, :n_terms
            ]
        dtype = (
            float
            if _max_abs_weight(self._weights) * _max_abs_weight(extremes) * n_terms
            <= _MAX_EXACT_DOUBLE_INT
            else object
        )
        blocks = [
            block._replace(forward=block.forward[:, :n_terms].astype(dtype))
            for block in blocks
        ]
        extremes = extremes.reshape(len(blocks), 2 * n_terms).astype(dtype)
        for start in range(0, len(self._weights), _QUERIES_PER_BATCH):
            weights = self._weights[start : start + _QUERIES_PER_BATCH].astype(dtype)
            # A term's upper bound uses the block's maximum weight if the query weight is positive, else its minimum.
            bounds = _inner_products(
                np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]), extremes
            )
            self._visit(start, weights, blocks, bounds)

    def found(self) -> pa.RecordBatch:
        query_ids = np.broadcast_to(self._query_ids[:, None], self._ids.shape)
        columns = {"query_id": query_ids, "vec_id": self._ids, "score": self._scores}
        return pa.record_batch(
            {name: values[~self._is_free] for name, values in columns.items()}
        )

    def _visit(
        self,
        query_offset: int,
        weights: np.ndarray,
        blocks: Sequence[Block],
        bounds: np.ndarray,
    ) -> None:
        """Scan each query's ranked blocks in growing windows, batching a block's queries into one matrix product."""
        first_ids = np.array([block.ids[0] for block in blocks])
        order = np.argsort(~bounds, axis=1, kind="stable")
        active, depth = np.arange(len(weights)), 0
        while len(active) and depth < len(blocks):
            window = order[active, depth : 4 * depth + 1]
            is_candidate = self._beats_last(
                query_offset + active,
                bounds[active[:, None], window],
                first_ids[window],
            )
            should_score = np.zeros((len(blocks), len(weights)), bool)
            should_score[window, active[:, None]] = is_candidate
            for block_idx in np.flatnonzero(should_score.any(axis=1)):
                block_queries = np.flatnonzero(should_score[block_idx])
                self._score(
                    query_offset + block_queries,
                    weights[block_queries],
                    blocks[block_idx],
                )
            active = active[is_candidate[:, -1]]
            depth = 4 * depth + 1

    def _score(self, queries: np.ndarray, weights: np.ndarray, block: Block) -> None:
        self.n_blocks_scored += len(queries)
        scores = _inner_products(weights[:, : block.forward.shape[1]], block.forward)
        mask = self._beats_last(queries, scores, block.ids) & (
            block.ids != self._query_ids[queries, None]
        )
        improved = np.flatnonzero(mask.any(axis=1))
        if len(improved):
            mask = mask[improved]
            candidates = (
                np.where(mask, block.ids, _INT64_INFO.max),
                np.where(mask, scores[improved], _INT64_INFO.min),
                ~mask,
            )
            self._merge(queries[improved], candidates)

    def _merge(self, queries: np.ndarray, candidates: Sequence[np.ndarray]) -> None:
        top_k = self._ids, self._scores, self._is_free
        ids, scores, is_free = (
            np.hstack([old[queries], new])
            for old, new in zip(top_k, candidates, strict=True)
        )
        top_indices = np.lexsort((ids, ~scores, is_free))[:, : self._ids.shape[1]]
        for old, combined in zip(top_k, (ids, scores, is_free), strict=True):
            old[queries] = np.take_along_axis(combined, top_indices, axis=1)

    def _beats_last(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self._scores[queries, -1:]
        kth_id = self._ids[queries, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids <= kth_id)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products as int64. Arbitrary-precision integers are clipped only after multiplying."""
    products = left @ right.T
    return (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
