"""Pack feature vectors into bounded-size matrix blocks for iterative algorithms.

Groups are split into blocks by id hash, so no task holds an entire large group in memory and
block contents are independent of input partitioning and row order.
"""

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from routeloom.execution import cached, overridden, task_count
from routeloom.schemas import DOUBLE, LONG, build_schema

BLOCK_ROWS = 50_000

# Maximum number of tasks that send partial results directly to the driver. Above this, a shuffle aggregates them first.
MAX_DIRECT_PARTIALS = 64

# Limit task memory: each row is a whole block, a default-size batch would hold several, and tasks buffer several batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_PARTIAL_SUM_SCHEMA = build_schema(cell=LONG, amount=DOUBLE)


class Block(NamedTuple):
    """A subset of one group's rows, sorted by id, with a 64-bit hash of each id."""

    group: int
    number: int
    n_blocks: int
    ids: pa.Array
    hashes: np.ndarray
    points: np.ndarray


class Blocks(NamedTuple):
    """A DataFrame with one row per block, its task count per pass, and whether it contains a single block."""

    frame: DataFrame
    n_tasks: int
    is_single: bool = False

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the blocks for repeated passes and limit the Arrow batch size so tasks get one full block at a time."""
        with overridden(self.frame.sparkSession, _SMALL_BATCH_CONF), cached(self.frame):
            yield

    def reduce[T](
        self, partial: Callable[[Block], T], combine: Callable[[T, T], T]
    ) -> T:
        """Apply ``partial`` to each block and combine the results in one Spark job, per task and then by tree reduction."""

        def reduce_partials(partials: Iterator[T]) -> Iterator[pa.RecordBatch]:
            for first in partials:
                yield pa.record_batch(
                    {
                        "partial": [
                            pickle.dumps(functools.reduce(combine, partials, first))
                        ]
                    }
                )

        def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[T]:
            return (
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch["partial"]
            )

        reduced = self.frame.mapInArrow(
            lambda batches: reduce_partials(map(partial, unpack_blocks(batches))),
            "partial binary",
        )
        n_tasks = self.n_tasks
        while n_tasks > max(1, MAX_DIRECT_PARTIALS):
            n_tasks = isqrt(n_tasks)
            repartitioned = reduced.withColumn(
                "task", F.spark_partition_id()
            ).repartitionById(n_tasks, "task")
            reduced = repartitioned.mapInArrow(
                lambda batches: reduce_partials(deserialize(batches)), "partial binary"
            )
        return functools.reduce(
            combine, (pickle.loads(row.partial) for row in reduced.collect())
        )

    def add_up(
        self, partial: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum the results of ``partial`` over all blocks in one Spark job."""
        without_ids = self.frame.drop("ids")
        return sum_over_batches(
            without_ids,
            lambda batch: sum(map(partial, unpack_blocks([batch]))),
            shape,
            self.n_tasks,
        )


def pack_population(
    vectors: DataFrame, id_column: str, n_rows: int, block_rows: int = BLOCK_ROWS
) -> Blocks:
    """Pack the ``vector`` column of all ``n_rows`` rows into blocks as a single group with id 0."""
    n_tasks = task_count(vectors.sparkSession, n_rows, block_rows)
    packed = _pack_blocks(
        vectors, F.lit(0), id_column, F.lit(n_rows), block_rows, n_tasks
    )
    return Blocks(packed, n_tasks, is_single=n_rows <= block_rows)


def pack_groups(
    vectors: DataFrame,
    by: str,
    id_column: str,
    n_rows: int,
    block_rows: int = BLOCK_ROWS,
) -> Blocks:
    """Pack ``n_rows`` rows into blocks per group. Requires the columns ``vector`` and ``n_routes`` (the group size)."""
    n_tasks = task_count(vectors.sparkSession, n_rows)
    return Blocks(
        _pack_blocks(
            vectors, F.col(by), id_column, F.col("n_routes"), block_rows, n_tasks
        ),
        n_tasks,
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a block for each packed row, with a zero-copy view of its points. Runs on executors."""
    for batch in batches:
        for i, metadata in enumerate(
            batch.select(["group", "block", "n_blocks", "width"]).to_pylist()
        ):
            ids = batch["ids"][i].values if "ids" in batch.column_names else None
            points = np.frombuffer(batch["points"][i].as_buffer()).reshape(
                -1, metadata["width"]
            )
            hashes = np.frombuffer(batch["hashes"][i].as_buffer(), np.uint64)
            yield Block(
                metadata["group"],
                metadata["block"],
                metadata["n_blocks"],
                ids,
                hashes,
                points,
            )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix. Runs on executors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. Runs on executors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    partial: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    n_tasks: int | None = None,
) -> np.ndarray:
    """Sum the results of ``partial`` over all Arrow batches of ``df``. Each task emits one partial sum of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (partial(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total[indices]})

    partials = df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    if n_tasks is None or n_tasks > MAX_DIRECT_PARTIALS:
        partials = partials.groupBy("cell").agg(F.sum("amount").alias("amount"))
    indices, values = (column.to_numpy() for column in partials.toArrow().columns)
    return np.bincount(indices, values, np.prod(shape)).astype(float).reshape(shape)


def _pack_blocks(
    vectors: DataFrame,
    group: Column,
    id_column: str,
    n_rows: Column,
    block_rows: int,
    n_tasks: int,
) -> DataFrame:
    data_schema = build_schema(
        ids=ArrayType(vectors.schema[id_column].dataType),
        hashes=BinaryType(),
        points=BinaryType(),
    )
    schema = build_schema(
        build_schema(group=LONG, block=LONG, n_blocks=LONG, width=LONG), data_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_block(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table["id"]).to_numpy()
        points = _to_ordered_matrix(table["vector"], order)
        hashes = table["hash"].to_numpy()[order]
        ids = pa.ListArray.from_arrays(
            [0, len(points)], table["id"].take(order).combine_chunks()
        )
        columns = {name: table[name][:1] for name in ("group", "block", "n_blocks")}
        columns |= {
            "width": [points.shape[1]],
            "ids": ids,
            "hashes": _to_single_row_binary(hashes),
        }
        return pa.table(
            columns | {"points": _to_single_row_binary(points)}, arrow_schema
        )

    return (
        vectors.select(
            group.cast(LONG).alias("group"),
            F.col(id_column).alias("id"),
            F.xxhash64(id_column).alias("hash"),
            F.ceil(n_rows / block_rows).alias("n_blocks"),
            "vector",
        )
        .withColumn("block", F.pmod("hash", "n_blocks"))
        .withColumn(
            "task", F.pmod(F.hash("group") + F.col("block"), F.lit(n_tasks)).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "group", "block")
        .applyInArrow(pack_block, schema)
    )


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Build a matrix with rows in ``order``, writing each chunk directly into it to avoid intermediate copies."""
    matrix = np.empty((len(vectors), len(vectors[0])))
    target_rows = order.argsort()
    for chunk in filter(len, vectors.chunks):
        matrix[target_rows[: len(chunk)]] = vectors_to_matrix(chunk)
        target_rows = target_rows[len(chunk) :]
    return matrix


def _to_single_row_binary(values: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a single-row Arrow binary array that shares its memory."""
    offsets = np.array([0, values.nbytes], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
