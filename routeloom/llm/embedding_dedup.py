"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated, then quantized to short binary codes and hashed into LSH buckets. Within a bucket,
a similarity estimate from the codes and its confidence bound prune nearly all pairs. Only rows in a candidate pair are
joined back to their vectors for exact verification. Tasks return counts and one edge per row, never the pairs.

Larger tables use more LSH bands. Bands are processed a few per pass, so executor disk usage stays a fixed multiple of
the size of the codes at any scale, and losing an executor only recomputes the bands in progress.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small, create_small_df, enable_skew_split
from routeloom.llm.arrays import (
    matrix_from_bytes,
    matrix_to_bytes,
    lengths_to_offsets,
    rebatch_by_rows,
    to_lists,
)
from routeloom.llm.binary_codes import CODE_SCHEMA, Bands, Quantizer
from routeloom.llm.components import label_components
from routeloom.llm.frames import settled
from routeloom.llm.vectors import (
    Vectors,
    count_by_dimension,
    is_valid_embedding,
    hash_sample,
)
from routeloom.schemas import LONG, build_schema
from routeloom.sources.stages import Stage, write_with_metrics, staging

MIN_COSINE = 0.95
MISS_PROBABILITY = 1e-6
BUCKET_ROWS = 512
SEED = 42

# Sample size for fitting the quantizer's center and the LSH bands. Affects performance, not the recall guarantee.
SAMPLE_ROWS = 512

_BUCKET_KEYS = ["band", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "left_slice", "right_slice"]
_EDGE_SCHEMA = build_schema(node=LONG, other=LONG, n_links=LONG)
_BANDS_PER_PASS = 6
_MAX_BROADCAST_BUCKETS = 1_000_000
_ROWS_PER_BATCH = 2048
_VALUES_PER_BATCH = 2**20


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    risk: float = MISS_PROBABILITY,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Match vectors with a double-precision cosine of at least ``min_cosine`` and label the connected components.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id). There are no false
    positives. At any table size, a pair exactly at the threshold is missed with probability at most ``risk``, and a
    more similar pair far less often.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. The rest are compared
    with all vectors of the same dimension. Matching depends only on the vector, even if ids are duplicated or null,
    and a component with only null ids has a null ``component_id``. Empty input produces empty output.

    Buckets hold about ``bucket_rows`` rows. A bucket over twice that size is split into slices, and each pair of slices
    (a tile) is processed independently. This spreads a dense cluster of any size across all executors, although
    matching it still takes quadratic time.
    """
    if not (0 < min_cosine < 1 and 0 < risk < 1):
        raise ValueError("min_cosine and risk must lie strictly between 0 and 1")
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = df.filter(is_valid_embedding())
    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = settled(
        distinct_df.withColumns(
            {"digest": _embedding_digest(), "node": F.monotonically_increasing_id()}
        )
    )

    edges = create_small_df(embeddings.sparkSession, [], _EDGE_SCHEMA)
    for dimension, n_nodes in count_by_dimension(nodes).items():
        if n_nodes > 1:
            same_dim_nodes = nodes.filter(F.size("embedding") == dimension)
            matcher = _Matcher.fitted(
                same_dim_nodes, n_nodes / bucket_rows, min_cosine, risk, seed
            )
            with staging(embeddings.sparkSession) as stage:
                edges = edges.union(
                    settled(
                        _find_similarity_edges(
                            same_dim_nodes, matcher, 2 * bucket_rows, stage
                        )
                    )
                )

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = label_components(nodes.drop("embedding"), edges).join(
        link_counts, "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    labelled_df = valid_df.select("vec_id", _embedding_digest().alias("digest")).join(
        components, "digest"
    )
    invalid_df = df.filter(~is_valid_embedding()).select(
        "vec_id", F.lit(0), F.col("vec_id").alias("component_id")
    )
    result = labelled_df.select(
        "vec_id", n_links.alias("n_links"), "component_id"
    ).union(invalid_df)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


@dataclass(frozen=True)
class _Matcher:
    """Executor-side encoding, candidate filtering and exact verification."""

    quantizer: Quantizer
    bands: Bands
    min_cosine: float
    risk: float

    @classmethod
    def fitted(
        cls,
        nodes: DataFrame,
        n_buckets: float,
        min_cosine: float,
        risk: float,
        seed: int,
    ) -> "_Matcher":
        """Fit a matcher on a sample, splitting ``risk`` evenly between LSH bucketing and bound-based pruning."""
        sample_table = hash_sample(
            nodes.select("embedding"), SAMPLE_ROWS, "center"
        ).toArrow()
        sample = Vectors.of(sample_table["embedding"]).directions()
        rng = np.random.default_rng(seed)
        quantizer = Quantizer.random(sample.shape[1], rng, sample.mean(axis=0))
        return cls(
            quantizer,
            Bands.fitted(sample, n_buckets, min_cosine, risk / 2, rng),
            min_cosine,
            risk / 2,
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, _ROWS_PER_BATCH):
            unit_vectors = Vectors.of(batch["embedding"]).directions()
            signatures, n_bands = self.bands.signatures(
                unit_vectors
            ), self.bands.counts(unit_vectors)
            keys = np.stack(
                [self.bands.keys(signatures, band) for band in range(n_bands.max())],
                axis=1,
            )
            keys = to_lists(
                keys[np.arange(n_bands.max()) < n_bands[:, None]],
                lengths_to_offsets(n_bands),
            )
            columns = {
                "node": batch["node"],
                "n_bands": n_bands,
                "keys": keys,
                "signature": matrix_to_bytes(signatures),
            }
            yield pa.record_batch(columns | self.quantizer.encode(unit_vectors))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that are in a candidate pair and need exact verification."""
        tile = tile.sort_by("node")
        return tile.take(np.union1d(*self._candidates(tile)))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each matched row's link count and smallest reachable node in the tile."""
        tile = tile.sort_by("node")
        left, right = self._candidates(tile)
        vectors = Vectors.of(tile["embedding"])
        is_match = np.zeros(len(left), bool)
        batch_size = max(1, _VALUES_PER_BATCH // vectors.rows.shape[1])
        for start in range(0, len(left), batch_size):
            pairs = slice(start, start + batch_size)
            is_match[pairs] = (
                vectors[left[pairs]].cosines(vectors[right[pairs]]) >= self.min_cosine
            )
        left, right = left[is_match], right[is_match]
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        edges = {
            "node": nodes,
            "other": nodes[_find_local_roots(src, dst, len(nodes))],
            "n_links": n_links,
        }
        return pa.table(edges).filter(n_links > 0)

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose upper bound meets the threshold, skipping any that collide in an earlier band."""
        band, left_slice, right_slice = (
            tile[name][0].as_py() for name in ("band", "left_slice", "right_slice")
        )
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (left_slice, right_slice)
        )
        if not (len(left) and len(right)):
            return left[:0], right[:0]
        sides = tile.take(left), tile.take(right)
        upper_bounds = self.quantizer.estimates(*sides) + self.quantizer.margins(
            *sides, self.min_cosine, self.risk
        )
        is_candidate = upper_bounds >= self.min_cosine
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if left_slice == right_slice else is_candidate
        )
        left, right = left[left_idx], right[right_idx]
        signatures = matrix_from_bytes(tile["signature"])
        for earlier_band in range(band):
            if not len(left):
                break
            keys = self.bands.keys(signatures, earlier_band)
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
        return left, right


def _find_similarity_edges(
    nodes: DataFrame, matcher: _Matcher, slice_rows: int, stage: Stage
) -> DataFrame:
    schema = (
        f"node long, n_bands long, keys array<long>, signature binary, {CODE_SCHEMA}"
    )
    codes = stage(nodes.select("node", "embedding").mapInArrow(matcher.encode, schema))

    def find_candidates(band_range: tuple[int, int]) -> DataFrame:
        start, stop = band_range
        keys = F.posexplode(F.slice("keys", start + 1, stop - start)).alias(
            *_BUCKET_KEYS
        )
        entries = (
            codes.filter(F.col("n_bands") > start)
            .select("*", keys)
            .drop("n_bands", "keys")
        )
        tiles = _assign_tiles(
            entries.withColumn("band", F.col("band") + start), slice_rows, stage
        )
        return settled(
            tiles.groupBy(*_TILE_KEYS).applyInArrow(
                lambda tile: matcher.screen(tile), tiles.schema
            ),
            stage,
        )

    candidates = reduce(
        DataFrame.union, map(find_candidates, _split_band_ranges(codes))
    )
    with_embeddings = candidates.join(
        enable_skew_split(nodes.select("node", "embedding", "copies")), "node"
    )
    return with_embeddings.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: matcher.verify(tile), _EDGE_SCHEMA
    )


def _split_band_ranges(codes: DataFrame) -> Iterator[tuple[int, int]]:
    """Split the bands into ranges with roughly equal entry counts. The last bands may contain only a few vectors."""
    n_bands, n_nodes = (
        column.to_numpy()
        for column in codes.groupBy("n_bands").count().toArrow().columns
    )
    entries_per_band = (np.arange(n_bands.max())[:, None] < n_bands) @ n_nodes
    pass_ids = lengths_to_offsets(entries_per_band)[:-1] // (
        _BANDS_PER_PASS * n_nodes.sum()
    )
    return pairwise(
        [*np.flatnonzero(np.diff(pass_ids, prepend=-1)).tolist(), len(pass_ids)]
    )


def _assign_tiles(entries: DataFrame, slice_rows: int, stage: Stage) -> DataFrame:
    """Replicate each entry to every tile that includes its slice. A non-skewed bucket has one slice and one tile."""
    slice_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    skewed_df, metrics = write_with_metrics(
        partial(settled, stage=stage),
        slice_counts.filter(F.col("n_slices") > 1),
        n_rows=F.count("*"),
    )
    skewed_df = broadcast_if_small(skewed_df, _MAX_BROADCAST_BUCKETS, metrics.n_rows)
    n_slices = F.coalesce("n_slices", F.lit(1))
    salted_df = entries.join(skewed_df, _BUCKET_KEYS, "left").withColumn(
        "slice", F.pmod(F.xxhash64("node"), n_slices)
    )
    replicated_df = salted_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    tile_columns = {
        "left_slice": F.least("slice", "partner"),
        "right_slice": F.greatest("slice", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("n_slices", "partner")


def _embedding_digest() -> Column:
    """Return a 128-bit hash used as the join key from rows to components, to avoid shuffling the vectors again."""
    return F.struct(
        F.xxhash64("embedding").alias("first"),
        F.xxhash64(F.lit(1), "embedding").alias("second"),
    )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component. Edges must be listed in both directions."""
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
