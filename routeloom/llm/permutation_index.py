"""Approximate nearest neighbor search by cosine similarity using a permutation index (Amato and Savino, 2008).

Similar vectors rank a set of pivots in a similar order. Each vector is added to the posting lists of its few nearest
pivots. A query scans the lists of its own nearest pivots, ranks the candidates by the footrule distance between the
two permutations, and computes the exact cosine similarity only for the top candidates.

Posting lists are laid out contiguously across equal-sized shards, so short lists share a shard and long lists span
several. Each query is routed only to the shards that contain its lists. The number of pivots grows with the table,
so each list covers a decreasing fraction of the rows.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from routeloom.execution import broadcast_if_small, create_small_df
from routeloom.llm.arrays import (
    matrix_from_lists,
    matrix_to_lists,
    lengths_to_offsets,
    ranges,
    rebatch_by_rows,
    to_lists,
)
from routeloom.llm.footrule import search_posting_lists
from routeloom.llm.frames import broadcast_per_worker, settled
from routeloom.llm.vectors import (
    Vectors,
    count_by_dimension,
    is_valid_embedding,
    hash_sample,
)
from routeloom.schemas import DOUBLE, INT, LONG, build_schema
from routeloom.sources.stages import staged

PIVOTS_PER_ROOT = 16
PREFIX_LENGTH = 64
N_POSTINGS = 4
N_PROBES = 256
TARGET_RECALL = 0.98

_MAX_PIVOT_COSINE = 0.95
_MAX_BROADCAST_SHARDS = 4_000_000
_SIMILARITIES_PER_BATCH = 2**20
_TILE_KEYS = ["shard", "block"]
_CANDIDATE_SCHEMA = build_schema(
    query_id=LONG, vec_id=LONG, permutation=ArrayType(INT), score=DOUBLE, footrule=INT
)
_RESULT_SCHEMA = build_schema(query_id=LONG, rank=INT, vec_id=LONG, score=DOUBLE)

# Vector components plus pivot IDs per full shard or query block. Small indexes use smaller shards for parallelism.
_VALUES_PER_SIDE = 2**22
_SMALL_SHARD_ROWS = 4096
_SMALL_SHARDS = 16


@dataclass(frozen=True)
class SearchParams:
    """Per-query limits: scan the ``n_lists`` nearest posting lists and rerank candidates within ``max_footrule``."""

    n_lists: int
    max_footrule: int


EXACT_SEARCH_PARAMS = SearchParams(n_lists=2**30, max_footrule=2**30)


@dataclass(frozen=True)
class InvertedFiles:
    """Inverted index over vectors of the same dimension.

    ``entries`` holds each vector with its ``permutation``: the IDs of its nearest pivots, nearest first.
    ``list_starts`` holds each pivot's start offset in the concatenated posting lists, followed by the final end offset.
    """

    pivots: np.ndarray
    prefix_length: int
    entries: DataFrame
    list_starts: np.ndarray
    shard_rows: int

    def postings(self, n_postings: int = N_POSTINGS) -> DataFrame:
        """Explode each entry into one row per posting, with the posting's ``pivot`` and ``shard``."""
        list_ranges = zip(
            range(len(self.pivots)),
            self.list_starts,
            np.diff(self.list_starts),
            strict=False,
        )
        ranges_df = create_small_df(
            self.entries.sparkSession,
            list_ranges,
            build_schema(pivot=INT, start=LONG, size=LONG),
        )
        exploded = self.entries.withColumn(
            "pivot", F.explode(F.slice("permutation", 1, n_postings))
        )
        shard = F.expr(
            f"(start + pmod(xxhash64(vec_id, embedding), size)) div {self.shard_rows}"
        )
        return (
            exploded.join(F.broadcast(ranges_df), "pivot")
            .withColumn("shard", shard)
            .drop("start", "size")
        )

    def route(self, queries: DataFrame, n_lists: int) -> DataFrame:
        """Return one row per distinct query and target ``shard``, with its permutation and the ``lists`` to scan."""
        first_shards = self.list_starts[:-1] // self.shard_rows
        n_shards = -(-self.list_starts[1:] // self.shard_rows) - first_shards
        get_routing_table = broadcast_per_worker(
            queries.sparkSession, (self.pivots, first_shards, n_shards)
        )
        prefix_length = self.prefix_length

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, start_shards, shard_counts = get_routing_table()
            for batch, permutations in _with_nearest_pivots(
                batches, pivots, max(n_lists, prefix_length)
            ):
                list_ids = permutations[:, :n_lists]
                fanout = shard_counts[list_ids.ravel()]
                query_indices = (
                    np.arange(len(batch)).repeat(list_ids.shape[1]).repeat(fanout)
                )
                route_keys = (
                    ranges(start_shards[list_ids.ravel()], fanout) * len(batch)
                    + query_indices
                )
                unique_keys, list_counts = np.unique(route_keys, return_counts=True)
                shard_ids, query_indices = np.divmod(unique_keys, len(batch))
                lists = to_lists(
                    list_ids.ravel().repeat(fanout)[route_keys.argsort()],
                    lengths_to_offsets(list_counts),
                )
                routed = batch.append_column(
                    "permutation", matrix_to_lists(permutations[:, :prefix_length])
                )
                yield routed.take(query_indices).append_column(
                    "lists", lists
                ).append_column("shard", pa.array(shard_ids))

        valid_queries = (
            _filter_valid_embeddings(queries)
            .where(F.size("embedding") == self.pivots.shape[1])
            .distinct()
        )
        routing_schema = build_schema(
            permutation=ArrayType(INT), lists=ArrayType(INT), shard=LONG
        )
        return valid_queries.mapInArrow(
            route_batches, build_schema(valid_queries.schema, routing_schema)
        )


def build_index(
    embeddings: DataFrame,
    n_pivots: int | None = None,
    prefix_length: int = PREFIX_LENGTH,
    shard_rows: int | None = None,
) -> dict[int, InvertedFiles]:
    """Build one inverted index per embedding dimension, since cosine similarity requires equal dimensions.

    The pivots are a hash-based sample of at most ``n_pivots`` rows. The default is 16 times the square root of the
    row count, capped to fit in a task. Each shard holds about ``shard_rows`` postings, by default sized to fit a task.

    Rows are skipped if their ID is null, or their vector is null, empty, zero or contains a null or non-finite value.
    Duplicate rows are indexed once. Searching an empty index returns no results.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    index = {}
    for dim, n_rows in count_by_dimension(valid_df).items():
        max_pivots = n_pivots or min(
            ceil(PIVOTS_PER_ROOT * sqrt(n_rows)), 2 * _rows_per_side(dim, prefix_length)
        )
        index[dim] = _build_inverted_files(
            valid_df.where(F.size("embedding") == dim),
            max_pivots,
            prefix_length,
            shard_rows,
        )
    return index


def search(
    index: Mapping[int, InvertedFiles],
    queries: DataFrame,
    k: int,
    params: SearchParams | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbors for each query, excluding rows with the query's own ID.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity. Ties go to the
    smaller ID. Queries that would be invalid for indexing return no rows, and queries with the same ID share one
    result list.

    By default, ``tune_search_params`` tunes ``params`` on the indexed data. Pass ``EXACT_SEARCH_PARAMS`` for a
    brute-force search over all pairs.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    results = [
        _search_shards(
            subindex, queries, k, params or tune_search_params(subindex, k), block_rows
        )
        for subindex in index.values()
    ]
    empty_df = create_small_df(queries.sparkSession, [], _RESULT_SCHEMA)
    return reduce(
        DataFrame.union, (df.select(*_RESULT_SCHEMA.names) for df in results), empty_df
    )


def tune_search_params(
    index: InvertedFiles,
    k: int,
    recall: float = TARGET_RECALL,
    n_probes: int = N_PROBES,
) -> SearchParams:
    """Find the smallest search limits that reach ``recall`` on a sample of ``n_probes`` indexed rows.

    The actual queries are never used. The sample's exact nearest neighbors determine the number of lists to scan and
    the footrule distance threshold. Each of the two limits gets half of the allowed recall loss.
    """

    def limit_for_recall(values: np.ndarray) -> int:
        return np.quantile(values, (1 + recall) / 2, method="higher").item()

    probes = staged(hash_sample(index.entries.drop("permutation"), n_probes, "probes"))
    ground_truth = settled(
        _search_shards(index, probes, k, EXACT_SEARCH_PARAMS)
    ).toArrow()
    if not len(ground_truth):
        return EXACT_SEARCH_PARAMS
    vectors_by_id = dict(probes.collect())
    neighbor_pivots = matrix_from_lists(ground_truth["permutation"])[:, :N_POSTINGS]
    required_n_lists = []
    for query_id, pivot_ids in zip(
        ground_truth["query_id"].to_pylist(), neighbor_pivots, strict=True
    ):
        [similarities] = (
            Vectors.of(pa.array([vectors_by_id[query_id]])).directions()
            @ index.pivots.T
        )
        required_n_lists.append(
            np.count_nonzero(similarities >= similarities[pivot_ids].max())
        )
    return SearchParams(
        limit_for_recall(np.array(required_n_lists)),
        limit_for_recall(ground_truth["footrule"].to_numpy()),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_valid_embedding()
    )


def _build_inverted_files(
    df: DataFrame, n_pivots: int, prefix_length: int, shard_rows: int | None
) -> InvertedFiles:
    pivots = _deduplicate_pivots(
        Vectors.of(
            hash_sample(df, n_pivots, "pivots").toArrow()["embedding"]
        ).directions()
    )
    prefix_length = min(prefix_length, len(pivots))
    get_pivots = broadcast_per_worker(df.sparkSession, pivots)

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, permutations in _with_nearest_pivots(
            batches, get_pivots(), prefix_length
        ):
            yield batch.append_column("permutation", matrix_to_lists(permutations))

    entries = settled(
        df.distinct().mapInArrow(
            add_permutations, build_schema(df.schema, permutation=ArrayType(INT))
        )
    )
    postings = entries.select(
        F.explode(F.slice("permutation", 1, N_POSTINGS)).alias("pivot")
    )
    pivot_ids, list_sizes = (
        column.to_numpy()
        for column in postings.groupBy("pivot").count().toArrow().columns
    )
    list_starts = lengths_to_offsets(
        np.bincount(pivot_ids, list_sizes, len(pivots)).astype(np.int64)
    )
    small_shard_rows = max(_SMALL_SHARD_ROWS, ceil(list_starts[-1] / _SMALL_SHARDS))
    shard_rows = shard_rows or min(
        small_shard_rows, _rows_per_side(pivots.shape[1], prefix_length)
    )
    return InvertedFiles(pivots, prefix_length, entries, list_starts, shard_rows)


def _rows_per_side(dimension: int, prefix_length: int) -> int:
    return ceil(_VALUES_PER_SIDE / (dimension + prefix_length))


def _deduplicate_pivots(unit_vectors: np.ndarray) -> np.ndarray:
    """Drop near-duplicates of earlier pivots, which would take up permutation slots without adding information."""
    batch_size = ceil(_SIMILARITIES_PER_BATCH / len(unit_vectors))
    is_duplicate = [
        np.tril(
            unit_vectors[start : start + batch_size] @ unit_vectors.T
            > _MAX_PIVOT_COSINE,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(unit_vectors), batch_size)
    ]
    return unit_vectors[~np.concatenate(is_duplicate)]


def _with_nearest_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, n_nearest: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches along with the IDs of up to ``n_nearest`` pivots per row, nearest first."""
    n_nearest = min(n_nearest, len(pivots))
    for batch in rebatch_by_rows(batches, ceil(_SIMILARITIES_PER_BATCH / len(pivots))):
        distances = -Vectors.of(batch["embedding"]).directions() @ pivots.T
        nearest = np.argpartition(distances, n_nearest - 1, axis=1)[
            :, :n_nearest
        ].astype(np.int32)
        yield batch, np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )


def _search_shards(
    index: InvertedFiles,
    queries: DataFrame,
    k: int,
    params: SearchParams,
    block_rows: int | None = None,
) -> DataFrame:
    """Search each shard with the queries routed to it, splitting them into blocks if too many for one task."""
    # Each pivot is in its own posting list, so k + 1 lists always contain enough rows besides the query itself.
    n_lists = max(params.n_lists, k + 1)
    max_footrule = params.max_footrule
    routed = staged(index.route(queries, n_lists))
    block_rows = block_rows or _rows_per_side(
        index.pivots.shape[1], index.prefix_length
    )
    block_counts = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    block_counts = broadcast_if_small(
        block_counts,
        _MAX_BROADCAST_SHARDS,
        ceil(index.list_starts[-1] / index.shard_rows),
    )
    postings = index.postings(1 if n_lists >= len(index.pivots) else N_POSTINGS).join(
        block_counts, "shard"
    )
    postings = postings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    routed = routed.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.hash("vec_id", "embedding"), "n_blocks")
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return to_arrow_schema(_CANDIDATE_SCHEMA).empty_table()
        return search_posting_lists(shard, block, k, max_footrule)

    # Re-alias the columns to avoid ambiguous references, since both sides were joined to the same block counts.
    shards, blocks = (
        df.toDF(*df.columns).groupBy(*_TILE_KEYS) for df in (postings, routed)
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        shards.cogroup(blocks)
        .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )
    return ranked.dropDuplicates(_RESULT_SCHEMA.names)
