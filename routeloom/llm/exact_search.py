"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term with an integer weight. The index sorts rows by their top-weighted terms
and splits them into small blocks. Each block stores the maximum and minimum weight per term, which bound any query's
score in that block, and a forward index of its rows.

The index is sorted once and never shuffled again. Queries are broadcast in fixed-size batches, each task keeps a
running top-k across its blocks, and only those candidates are shuffled. Pruning depends on the data: most blocks are
skipped if vectors are sparse or tightly clustered, and none if they are all dense and unrelated.

Most tasks hold none of a query's top-k rows and could not find a useful pruning threshold on their own. Each pass
therefore first searches the *pilot*, a small sample of blocks from across the index. The pilot's k-th best result is
the initial threshold that every task uses for the remaining blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from routeloom.execution import collect_bounded, create_small_df
from routeloom.llm.arrays import from_lists
from routeloom.llm.block_pruning import TopKAccumulator, Block, ScoreThresholds
from routeloom.llm.frames import settled
from routeloom.llm.numbering import add_global_row_number
from routeloom.llm.vectors import MAX_DISTINCT_DIMENSIONS
from routeloom.schemas import INT, LONG, TEXT, build_schema
from routeloom.sources.stages import Stage, read_stage, staged, staging
from routeloom.sources.storage import new_scratch_path

SCALE = 256
BLOCK_ROWS = 32
PILOT_SAMPLE_MODULUS = 16

# Size budget for one broadcast batch of queries, counting their weights and top-k result slots.
VALUES_PER_PASS = 2**22

_VALUES_PER_BATCH = 2**21
_MAX_BLOCKS_PER_BATCH = 1024
_N_SORT_TERMS = 4
_BLOCK_SCHEMA = build_schema(
    width=INT,
    weight_type=TEXT,
    ids=BinaryType(),
    extremes=BinaryType(),
    forward=BinaryType(),
)
_RESULT_SCHEMA = build_schema(query_id=LONG, rank=INT, vec_id=LONG, score=LONG)


@dataclass(frozen=True)
class BlockIndex:
    """A materialized index. ``blocks`` has one row per block, and ``pilot`` is a copy of the blocks searched first."""

    blocks: DataFrame
    pilot: DataFrame
    scale: float
    block_rows: int


def build_block_index(
    embeddings: DataFrame,
    scale: float = SCALE,
    block_rows: int = BLOCK_ROWS,
    order_by_id: bool = False,
) -> BlockIndex:
    """Build a block-max index, quantizing each vector to the weights ``floor(scale * component)``.

    Smaller blocks of more similar rows give tighter bounds. Set ``order_by_id`` if adjacent ids already have similar
    vectors. Neither setting affects the results.

    Rows are skipped if their id or vector is null, or the vector contains a null or non-finite value. Zero and empty
    vectors are indexed. Dimensions may differ: missing components are treated as 0. Duplicate rows are indexed once.
    """
    if block_rows < 1:
        raise ValueError("a block must hold at least one row")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [
                _serialize_block(batch[start : start + block_rows])
                for start in range(0, len(batch), block_rows)
            ]
            yield pa.RecordBatch.from_pylist(blocks, to_arrow_schema(_BLOCK_SCHEMA))

    keyed_df = _quantize_embeddings(embeddings, scale).withColumn(
        "place", F.col("vec_id") if order_by_id else _top_weighted_terms()
    )
    sorted_df = keyed_df.orderBy("place", F.xxhash64("weights"), "vec_id").drop("place")
    blocks = settled(sorted_df.mapInArrow(build_blocks, _BLOCK_SCHEMA))
    return BlockIndex(
        blocks, staged(blocks.where(_is_pilot_block())), scale, block_rows
    )


def search_exact_top_k(
    index: BlockIndex, queries: DataFrame, k: int, wave_values: int = VALUES_PER_PASS
) -> DataFrame:
    """Return up to ``k`` rows with the highest inner product for each query, excluding rows with the query's own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id. Weights and scores
    are clamped to the range of a long. Queries are filtered and quantized like indexed rows, and queries with the same
    id share one result list. The output is empty if there are no queries or the index is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    quantized_df = _quantize_embeddings(queries, index.scale)
    width = F.size("weights")
    output_dir = new_scratch_path(spark)
    with staging(spark) as stage:
        numbered_df = add_global_row_number(
            quantized_df, "number", width.desc(), "vec_id", "weights", stage=stage
        )
        width_counts = collect_bounded(
            numbered_df.groupBy(width).count(),
            MAX_DISTINCT_DIMENSIONS,
            "lengths of query vectors",
        )
        for first, last in _split_query_ranges(width_counts, k, wave_values):
            batch = numbered_df.where(F.col("number").between(first, last)).toArrow()
            queries_bc = spark.sparkContext.broadcast(
                (batch["vec_id"].to_numpy(), _to_padded_matrix(batch["weights"]))
            )
            _run_search_pass(
                index, queries_bc, k, stage, f"{output_dir}/first_query={first}"
            )
            queries_bc.destroy()
    return (
        read_stage(spark, output_dir, _RESULT_SCHEMA)
        if width_counts
        else create_small_df(spark, [], _RESULT_SCHEMA)
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize index rows into blocks inside a task."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            extremes, forward = (
                np.frombuffer(row[name], row["weight_type"])
                for name in ("extremes", "forward")
            )
            yield Block(
                ids,
                extremes.reshape(2, row["width"]),
                forward.reshape(len(ids), row["width"]),
            )


def _quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    weights = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    valid_df = embeddings.where(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"), weights.alias("weights")
    ).distinct()


def _top_weighted_terms() -> Column:
    """Return the 1-based indices of a row's largest-magnitude terms, each with the sign of its weight."""

    def to_term_struct(weight: Column, position: Column) -> Column:
        return F.struct(
            F.abs(weight.cast("double")).alias("size"),
            ((position + 1) * F.signum(weight)).alias("term"),
        )

    return F.slice(
        F.sort_array(F.transform("weights", to_term_struct), asc=False),
        1,
        _N_SORT_TERMS,
    )["term"]


def _to_padded_matrix(weights: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert weight lists to a matrix zero-padded to the longest list, using the smallest dtype that fits."""
    values, offsets = from_lists(weights)
    lengths = np.diff(offsets)
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _serialize_block(batch: pa.RecordBatch) -> dict:
    batch = batch.sort_by("vec_id")
    forward = _to_padded_matrix(batch["weights"])
    block = Block(
        batch["vec_id"].to_numpy(),
        np.stack([forward.max(axis=0), forward.min(axis=0)]),
        forward,
    )
    metadata = {"width": forward.shape[1], "weight_type": forward.dtype.str}
    return metadata | {
        name: values.tobytes() for name, values in block._asdict().items()
    }


def _split_query_ranges(
    width_counts: Iterable[tuple[int, int]], k: int, wave_values: int
) -> Iterator[tuple[int, int]]:
    """Yield the inclusive row number range of each query batch. Queries must be numbered by descending width."""
    n_seen = n_assigned = 0
    for width, count in sorted(width_counts, reverse=True):
        n_seen += count
        while n_assigned < n_seen:
            batch_size = max(1, wave_values // (width + k))
            yield n_assigned + 1, n_assigned + batch_size
            n_assigned += batch_size


def _is_pilot_block() -> Column:
    return F.xxhash64("ids") % PILOT_SAMPLE_MODULUS == 0


def _run_search_pass(
    index: BlockIndex, queries_bc: Broadcast, k: int, stage: Stage, path: str
) -> None:
    """Write the top-k results of one query batch to ``path``.

    There is at most one threshold per query, so the batch size also bounds what is collected to the driver.
    """
    pilot_top_k = settled(
        _rank_top_k(_candidates(index.pilot, index.block_rows, queries_bc, k), k), stage
    )
    kth_results = (
        pilot_top_k.where(F.col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toArrow()
        .to_pydict()
    )
    thresholds = {
        query_id: (score, vec_id)
        for query_id, score, vec_id in zip(*kth_results.values(), strict=True)
    }
    thresholds_bc = pilot_top_k.sparkSession.sparkContext.broadcast(thresholds)
    candidates = _candidates(
        index.blocks.where(~_is_pilot_block()),
        index.block_rows,
        queries_bc,
        k,
        thresholds_bc,
    )
    settled(
        _rank_top_k(candidates.unionByName(pilot_top_k.drop("rank")), k),
        partial(staged, path=path),
    )
    thresholds_bc.destroy()


def _candidates(
    blocks_df: DataFrame,
    block_rows: int,
    queries_bc: Broadcast,
    k: int,
    thresholds_bc: Broadcast[ScoreThresholds] | None = None,
) -> DataFrame:
    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, weights = queries_bc.value
        top_k = TopKAccumulator(
            query_ids, weights, k, thresholds_bc and thresholds_bc.value
        )
        n_blocks = min(
            _MAX_BLOCKS_PER_BATCH,
            1 + _VALUES_PER_BATCH // (1 + block_rows * weights.shape[1]),
        )
        for blocks in batched(read_blocks(batches), n_blocks):
            top_k.search(blocks)
        yield top_k.found()

    return blocks_df.mapInArrow(search_blocks, "query_id long, vec_id long, score long")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(*_RESULT_SCHEMA.names)
    )
