"""Evaluate route clusters with the Euclidean silhouette score (Rousseeuw, 1987).

A route's silhouette is ``(b - a) / max(a, b)``: ``a`` is its mean distance to the rest of its cluster and
``b`` its lowest mean distance to another cluster. MLlib's evaluator uses squared distances, so its
scores differ. Inputs must have ``vector`` and ``cluster_no`` columns.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from routeloom.execution import cached, create_small_df, enable_skew_split, task_count
from routeloom.functions import geometry
from routeloom.operators.blocks import (
    sum_over_batches,
    vectors_to_matrix,
    matrix_to_vectors,
)
from routeloom.schemas import DOUBLE, INT, LONG, build_schema

ALL_CLUSTERS = -1

# Each row is replicated to one tile per block in its group. To limit replication, once a group has enough blocks
# for good parallelism, the block size grows instead of the block count, up to a factor of MAX_TILE_GROWTH.
TILE_ROWS = 4096
MAX_TILE_GROWTH = 16

# The initial sample size per cluster, and the number of standard errors that must fit within the tolerance.
INITIAL_SAMPLE_SIZE = 1000
STANDARD_ERRORS = 4


def silhouette_samples(
    df: DataFrame,
    id_column: str,
    k: int,
    by: str | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute the exact silhouette of every row, across all rows or within its ``by`` group.

    The score is null if there is only one cluster, and 0 for a singleton cluster. The computation is
    inherently quadratic, but row pairs are never emitted: each group is split into blocks, and a task
    processes a tile of two blocks and returns ``k`` sums per row. For millions of rows in one group, use
    :func:`estimate_silhouette`.
    """
    keys = [by] if by else []
    row_keys = [id_column, *keys, "cluster_no"]
    tile_keys = [*keys, "low_block", "high_block"]
    df = df.select(*row_keys, "vector")
    n_rows = df.count()
    with_group_size = (
        df.join(enable_skew_split(df.groupBy(by).count()), by)
        if by
        else df.withColumn("count", F.lit(n_rows))
    )
    schema = build_schema(
        df.drop("vector").schema, sums=ArrayType(DOUBLE), counts=ArrayType(DOUBLE)
    )
    totals_aggs = [
        F.array(*[F.sum(F.get(name, i)) for i in range(k)]).alias(name)
        for name in ("sums", "counts")
    ]
    return (
        _replicate_to_tiles(with_group_size, id_column, tile_rows)
        .repartition(task_count(df.sparkSession, n_rows * MAX_TILE_GROWTH), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _sum_tile_distances(tile, row_keys, k), schema)
        .groupBy(*row_keys)
        .agg(*totals_aggs)
        .select(*row_keys, _silhouette_score().alias("silhouette"))
    )


def silhouette_summary(samples: DataFrame, by: str | None = None) -> DataFrame:
    """Summarize silhouette scores per cluster, plus an overall row with ``cluster_no`` -1."""
    keys = [by] if by else []
    return (
        samples.withColumn(
            "cluster_no", F.explode(F.array("cluster_no", F.lit(ALL_CLUSTERS)))
        )
        .groupBy(*keys, "cluster_no")
        .agg(
            F.count("*").alias("n_routes"),
            F.count_if(F.col("silhouette") < 0).alias("n_negative"),
            F.avg("silhouette").alias("mean_silhouette"),
            F.min("silhouette").alias("min_silhouette"),
            F.max("silhouette").alias("max_silhouette"),
        )
    )


def estimate_silhouette(
    df: DataFrame,
    id_column: str,
    k: int,
    tolerance: float = 0.02,
    first_probes: int = INITIAL_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate the mean silhouette per cluster and overall (``cluster_no`` -1) in time linear in the row count.

    Rows are sampled by a hash of their id, and each is scored exactly against all rows, so the estimate is
    unbiased. The sample is enlarged if its standard deviation shows that ``tolerance`` is not met. Silhouettes
    lie in [-1, 1], which bounds the sample size by ``(STANDARD_ERRORS / tolerance) ** 2`` per cluster.
    """
    spark = df.sparkSession
    uniform_hash = F.pmod(F.xxhash64(id_column), F.lit(1 << 53)) / (1 << 53)
    population = df.select(
        uniform_hash.alias("draw"), "cluster_no", "vector"
    ).repartition(task_count(spark, df.count()), "draw")
    with cached(population):
        sizes = np.zeros(k)
        for cluster, size in population.groupBy("cluster_no").count().collect():
            sizes[cluster] = size
        estimates = _sample_silhouette_stats(population, sizes, first_probes)
        max_stddev = max(
            (
                row.spread or 0.0
                for row in estimates
                if sizes[row.cluster_no] > first_probes
            ),
            default=0.0,
        )
        required_sample_size = ceil((STANDARD_ERRORS * max_stddev / tolerance) ** 2)
        if required_sample_size > first_probes:
            estimates = _sample_silhouette_stats(
                population, sizes, required_sample_size
            )

    result = [
        (row.cluster_no, int(sizes[row.cluster_no]), row.mean) for row in estimates
    ]
    if result:
        overall_mean = (
            sum(size * mean for _, size, mean in result) / sizes.sum()
            if len(result) > 1
            else None
        )
        result.append((ALL_CLUSTERS, int(sizes.sum()), overall_mean))
    return create_small_df(
        spark,
        result,
        build_schema(cluster_no=INT, n_routes=LONG, mean_silhouette=DOUBLE),
    )


def _replicate_to_tiles(df: DataFrame, id_column: str, tile_rows: int) -> DataFrame:
    """Hash each row to a block within its group of ``count`` rows, and replicate it to every tile with that block."""
    n_base_blocks = F.col("count") / tile_rows
    n_blocks = F.ceil(
        F.greatest(
            F.least(n_base_blocks, F.lit(MAX_TILE_GROWTH)),
            n_base_blocks / MAX_TILE_GROWTH,
        )
    )
    return (
        df.withColumn("block", F.pmod(F.xxhash64(id_column), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("count", "partner")
    )


def _sum_tile_distances(tile: pa.Table, row_keys: list[str], k: int) -> pa.Table:
    """For each row in a tile, compute per-cluster distance ``sums`` and row ``counts`` over the opposite block."""
    tile = tile.sort_by("block")
    points = vectors_to_matrix(tile["vector"])
    membership = geometry.membership_matrix(tile["cluster_no"].to_numpy(), k)
    if tile["low_block"][0] == tile["high_block"][0]:
        sums, _ = geometry.distance_sums(points, points, membership[:0], membership)
        counts = np.tile(membership.sum(axis=1), (len(points), 1))
    else:
        split = tile["block"].to_numpy().searchsorted(tile["high_block"][0].as_py())
        low = membership[:, :split]
        high = membership[:, split:]
        sums = np.vstack(
            geometry.distance_sums(points[:split], points[split:], low, high)
        )
        counts = np.repeat(
            [high.sum(axis=1), low.sum(axis=1)], [split, len(points) - split], axis=0
        )
    return (
        tile.select(row_keys)
        .append_column("sums", matrix_to_vectors(sums))
        .append_column("counts", matrix_to_vectors(counts))
    )


def _sample_silhouette_stats(
    population: DataFrame, sizes: np.ndarray, sample_size: int
) -> list[Row]:
    """Sample about ``sample_size`` rows per cluster and return their exact silhouettes' ``mean`` and stddev (``spread``)."""
    k = len(sizes)
    sample_fraction = F.get(
        F.lit((sample_size / np.maximum(sizes, 1)).tolist()), "cluster_no"
    )
    sample = (
        population.filter(F.col("draw") < sample_fraction).toArrow().sort_by("draw")
    )
    if not sample.num_rows:
        return []
    points = vectors_to_matrix(sample["vector"])

    def sum_distances(batch: pa.RecordBatch) -> np.ndarray:
        membership = geometry.membership_matrix(batch["cluster_no"].to_numpy(), k)
        return geometry.distance_sums(
            points,
            vectors_to_matrix(batch["vector"]),
            np.empty((0, len(points))),
            membership,
        )[0]

    sums = sum_over_batches(population.drop("draw"), sum_distances, (len(points), k))
    return (
        population.sparkSession.createDataFrame(
            sample.select(["cluster_no"]).append_column("sums", matrix_to_vectors(sums))
        )
        .withColumn("counts", F.lit(sizes.tolist()))
        .withColumn("silhouette", _silhouette_score())
        .coalesce(1)
        .groupBy("cluster_no")
        .agg(
            F.avg("silhouette").alias("mean"),
            F.stddev_pop("silhouette").alias("spread"),
        )
        .collect()
    )


def _silhouette_score() -> Column:
    """Compute a row's silhouette from per-cluster distance ``sums`` and row ``counts``, which include the row itself."""
    n_other_members = F.get("counts", "cluster_no") - 1
    intra_distance = F.try_divide(F.get("sums", "cluster_no"), n_other_members)
    inter_distance = F.array_min(
        F.transform(
            "sums",
            lambda total, i: F.when(
                i != F.col("cluster_no"), F.try_divide(total, F.get("counts", i))
            ),
        )
    )
    score = F.try_divide(
        inter_distance - intra_distance, F.greatest(intra_distance, inter_distance)
    )
    return F.when(inter_distance.isNotNull(), F.coalesce(score, F.lit(0.0)))
