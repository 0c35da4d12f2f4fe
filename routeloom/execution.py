"""Utilities for running jobs safely at scale: bounded collects, size-checked broadcasts and skew join handling."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 4_000_000

_ALL_PARTITIONS = 2**31 - 1
_MAX_ROWS_PER_TASK = 1_000_000


def enable_skew_split(rows: DataFrame) -> DataFrame:
    """Force a new shuffle for the next join, so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A side
    that was just aggregated or joined on the same key would reuse its partitioning, and pin the other
    side's hot key to one task. This keeps every partition but drops the output partitioning metadata.
    """
    return rows.coalesce(_ALL_PARTITIONS)


def exclude_from_codegen(array: Column) -> Column:
    """Exclude an array of many large expressions from whole-stage codegen without changing its value.

    Whole-stage codegen would produce one method too large to JIT-compile, which runs ten times slower. Spark skips it
    for a projection that contains a lambda, and generates a separate method for each array element.
    """
    return F.when(F.expr("forall(array(true), always -> always)"), array)


def broadcast_if_small(
    rows: DataFrame, max_rows: int, n_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``max_rows``. Otherwise fall back to a shuffle join.

    Pass ``n_rows`` if the count is already known.
    """
    return (
        F.broadcast(rows)
        if (rows.count() if n_rows is None else n_rows) <= max_rows
        else enable_skew_split(rows)
    )


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a bounded-size Bloom filter with one row per 64-bit word. Each key, including null, sets one bit.

    Consecutive integers share a word, which keeps the filter compact for contiguous id ranges.
    """
    word_index, bit_index = _bloom_filter_position(keys.schema)
    return (
        keys.select(word_index.alias("_word"), bit_index.alias("_bit"))
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, int(_bit)))").alias("_bits"))
    )


def flag_candidates(
    rows: DataFrame, keys: DataFrame, flag: str, bloom: DataFrame | None = None
) -> DataFrame:
    """Add a boolean ``flag`` column marking rows that may match ``keys``, without shuffling ``rows``.

    There are no false negatives. The false positive rate is the fraction of bits set by :func:`build_bloom_filter`,
    about 2% for five million keys, so follow this with an exact join. Pass ``bloom`` to reuse an existing filter,
    which must have been built from the same key types as in ``rows``.
    """
    schema = rows.select(*keys.columns).schema
    if bloom is None:
        bloom = build_bloom_filter(
            keys.select(*[F.col(field.name).cast(field.dataType) for field in schema])
        )
    word, bit = _bloom_filter_position(schema)
    is_set = F.bit_get("_bits", bit.cast("int")).eqNullSafe(1)
    return (
        rows.join(F.broadcast(bloom), word == F.col("_word"), "left")
        .withColumn(flag, is_set)
        .drop(*bloom.columns)
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, such as settings or model parameters. Raise ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side results via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def task_count(spark: SparkSession, n_rows: int, min_rows: int = 1000) -> int:
    """Return the task count for CPU-bound work on ``n_rows``, which Spark would under-partition based on byte size.

    Uses as many cores as possible with about ``min_rows`` or more each, and adds tasks beyond that to keep them short.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, ceil(n_rows / min_rows))
    return max(1, parallelism, ceil(n_rows / _MAX_ROWS_PER_TASK))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routeloom-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so losing an executor only causes recomputation."""
    # By default a cached result keeps one partition per shuffle partition, and would be written as that many files.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _bloom_filter_position(keys: StructType) -> tuple[Column, Column]:
    is_integer = len(keys) == 1 and isinstance(keys[0].dataType, IntegralType)
    int_key = (
        F.coalesce(F.col(keys[0].name).cast("long"), F.lit(0))
        if is_integer
        else F.xxhash64(*keys.names)
    )
    bucket = F.shiftright(int_key, 6)
    return F.pmod(F.xxhash64(bucket), F.lit(MAX_FILTER_WORDS)), int_key.bitwiseXOR(
        F.hash(bucket)
    ).bitwiseAND(63)
