"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Two fingerprints that differ in at most d bits differ in at most d blocks, so they match in a join on some combination
of the remaining blocks. The Hamming distance is computed only for these candidate pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small, enable_skew_split
from routeloom.llm.components import label_components
from routeloom.llm.frames import unique_column_name, sanitized_text
from routeloom.sources.stages import write_with_metrics, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_ROWS = 128

# Three blocks per join key give about 38 bits at distance 2, which is selective enough for billions of rows.
_BLOCKS_PER_KEY = 3
_BUCKET_KEYS = ["mask", "bits"]
_HASHES_PER_BATCH = 2**14
_MAX_BROADCAST_ROW_KEYS = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is 1 if it is set in more than half of the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Duplicate shingles are counted each time. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[shift:] for shift in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    )
    hashes = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.uint32)
    for i in range(0, len(hashes), _HASHES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[i : i + _HASHES_PER_BATCH])
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.
    Null and blank texts have fingerprint 0 and therefore share a group. Grouping depends only on the text, even for
    duplicate or null ids, and ``component_id`` is null if all ids in the group are null. Long texts are not truncated.
    Empty input produces an empty result.
    """
    return _grouped(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    Null ids sort last and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    Only those exact duplicates are shuffled, unless there are too many keys to drop for a broadcast join.
    """
    key_col = unique_column_name(documents, "identity")
    grouped = _grouped(documents, shingle_words, max_distance)
    key_counts = staged(grouped.groupBy("root", "doc_id", "identity").count())
    canonical = key_counts.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "identity")).alias("first")
    )
    flagged = key_counts.join(enable_skew_split(canonical), "root").withColumn(
        "stays", F.col("identity") == F.col("first.identity")
    )
    duplicates = flagged.filter("NOT stays OR count > 1").select(
        F.col("identity").alias(key_col), "stays"
    )
    duplicates, metrics = write_with_metrics(
        staged, duplicates, n_rows=F.count("*"), n_repeated=F.count_if("stays")
    )

    def join_on_row_key(keys: DataFrame, n_rows: int, how: str) -> DataFrame:
        lookup = broadcast_if_small(
            keys.select(key_col), _MAX_BROADCAST_ROW_KEYS, n_rows
        )
        return documents.withColumn(key_col, _row_key()).join(lookup, key_col, how)

    deduplicated = join_on_row_key(duplicates, metrics.n_rows, "left_anti")
    if metrics.n_repeated:
        exact_duplicates = join_on_row_key(
            duplicates.filter("stays"), metrics.n_repeated, "left_semi"
        )
        deduplicated = deduplicated.union(
            enable_skew_split(exact_duplicates).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all fingerprint pairs ``node`` < ``other`` within ``max_distance`` bits. Pairs are not deduplicated.

    Only buckets with at most ``bucket_rows`` rows are self-joined. Larger ones are split on the bits where their members
    still differ, until the sub-buckets are small enough. The same pigeonhole argument guarantees that no pair is missed.
    """
    if not 0 <= max_distance <= 64 - _BLOCKS_PER_KEY:
        raise ValueError(f"max_distance must lie between 0 and {64 - _BLOCKS_PER_KEY}")
    entries = nodes.select(
        "node", F.explode(F.array(*map(F.lit, _key_masks(max_distance)))).alias("mask")
    )
    pairs = []
    while True:
        members = staged(_drop_singleton_buckets(entries, max_distance, bucket_rows))
        small_buckets = members.filter(F.isnull("finer_masks")).select(
            *_BUCKET_KEYS, "node"
        )
        candidates = small_buckets.join(
            small_buckets.withColumnRenamed("node", "other"), _BUCKET_KEYS
        )
        distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
        pairs.append(
            candidates.filter(
                (F.col("node") < F.col("other")) & (distance <= max_distance)
            )
        )
        oversized_buckets = members.filter(F.isnotnull("finer_masks"))
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, pairs).select("node", "other")
        entries = oversized_buckets.select(
            "node", F.explode("finer_masks").alias("mask")
        ).distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Compute each row's fingerprint and group. Identical fingerprints are first deduplicated into a single node."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes, pa.int64())
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        _row_key().alias("identity"),
        sanitized_text().cast("binary").alias("text"),
    )
    fingerprints = staged(
        texts.mapInArrow(
            add_fingerprints, "doc_id long, identity string, fingerprint long"
        )
    )
    nodes = staged(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components = label_components(nodes, find_near_duplicate_pairs(nodes, max_distance))
    return fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )


def _row_key() -> Column:
    """Build a non-null row key that distinguishes rows with the same id but different text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def _key_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks that near-duplicate fingerprints may share."""
    n_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(64) if bit * n_blocks // 64 == block)
        for block in range(n_blocks)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(blocks, _BLOCKS_PER_KEY)
    ]


def _drop_singleton_buckets(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Drop single-entry buckets and attach sub-bucket masks to the entries of oversized buckets."""
    entries = entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
    bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("size"),
        F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying"),
    )
    can_split = (F.col("size") > bucket_rows) & (F.bit_count("varying") > max_distance)
    split_masks = F.when(
        can_split, _sub_bucket_masks(F.col("varying"), max_distance + 1)
    )
    candidate_buckets = bucket_stats.filter(F.col("size") > 1).select(
        *_BUCKET_KEYS, split_masks.alias("finer_masks")
    )
    return entries.join(enable_skew_split(candidate_buckets), _BUCKET_KEYS)


def _sub_bucket_masks(varying_mask: Column, n_blocks: int) -> Column:
    """Assign the varying bits to blocks round-robin and return each block's mask, including all constant bits."""
    single_bits = F.expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits,
            F.bitwise_not(varying_mask),
            lambda mask, bit: mask.bitwiseOR(bit),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_block_mask)
