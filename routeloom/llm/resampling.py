"""Select documents similar to a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

The text is scanned once to build a table of per-document bucket counts. Totals and weights are derived from that table,
so only ids and scores are shuffled. Adding Gumbel noise to the log weights and taking the top k is equivalent to
sampling without replacement. Log values are stored as integers scaled by 1,000 to make sums order-independent.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import enable_skew_split
from routeloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch_by_text_bytes,
    to_lists,
)
from routeloom.llm.frames import (
    doc_id_hashes,
    select_id_and_text,
    broadcast_per_worker,
    unique_column_name,
)
from routeloom.llm.numbering import add_global_row_number
from routeloom.operators.blocks import sum_over_batches
from routeloom.sources.stages import staging

MIN_WORDS = 20
SAMPLE_PERCENT = 10
SEED = 2024
MAX_BUCKETS = 2**22

_LOG_SCALE = 1000

# Non-alphanumeric ASCII characters are word separators. Non-ASCII bytes are always part of a word.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MULTI_SPACE_PATTERN = regex.compile(rb"  +")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of ``shortest`` to ``longest`` words into buckets with CRC-32."""

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"expected 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets"
            )

    def scan(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket index of each n-gram.

        Normalizing separators to single spaces makes every n-gram a substring, which avoids concatenating words.
        """
        normalized = _MULTI_SPACE_PATTERN.sub(
            b" ", b" %b " % text.translate(_NORMALIZATION_TABLE), concurrent=False
        )
        patterns = (
            rb"(?<= )%b(?= )" % b" ".join([rb"[^ ]+"] * n)
            for n in range(self.shortest, self.longest + 1)
        )
        matches = chain.from_iterable(
            regex.finditer(p, normalized, overlapped=True, concurrent=False)
            for p in patterns
        )
        hashes = np.fromiter(map(zlib.crc32, map(itemgetter(0), matches)), np.uint32)
        return normalized.count(b" ") - 1, hashes % self.n_buckets


DEFAULT_FEATURES = HashedNgrams()


def resample_to_target(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgrams = DEFAULT_FEATURES,
    percent: float = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, weighted by similarity to ``target``.

    The sample size is rounded down. Returns one row per input row with ``doc_id``, ``n_features``, ``weight`` (the sum
    of its features' log ratios), ``score`` (the weight plus noise determined by the id and ``seed``), ``rank`` (1-based
    sampling order, null if not sampled) and ``n_words``. Ties are broken by smallest id, nulls last, then fewest words.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. Duplicate rows are counted
    and ranked individually, and all null ids get the same noise. An empty target is treated as a uniform distribution
    over the buckets. Empty input produces an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    is_eligible = F.col("n_words") >= min_words
    with staging(documents.sparkSession) as stage:
        doc_counts = stage(count_features(documents, features))
        target_counts = count_features(
            target.select(F.lit(None).alias("doc_id"), "text"), features
        )
        log_ratios = compute_log_ratios(
            *(
                sum_bucket_counts(df, features.n_buckets)
                for df in (target_counts, doc_counts)
            )
        )
        # A unique row id lets the sort spread identical rows across partitions, avoiding skew.
        sort_columns = {
            "score": F.col("weight") + _gumbel_noise(seed),
            "row": F.monotonically_increasing_id(),
        }
        scored = stage(
            compute_importance_weights(doc_counts, log_ratios).withColumns(sort_columns)
        )
        sample_size = scored.filter(is_eligible).count() * Fraction(str(percent)) // 100
        sort_order = (
            is_eligible.desc(),
            F.desc("score"),
            F.asc_nulls_last("doc_id"),
            "n_words",
            "row",
        )
        ranked = add_global_row_number(scored, "rank", *sort_order)
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return ranked.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def filter_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Filter ``documents`` to the ids with a non-null rank in a ``resample_to_target`` result, keeping all columns."""
    sampled_id_col = unique_column_name(documents, "drawn_id")
    sampled_ids = (
        sample.filter(F.isnotnull("rank"))
        .select(F.col("doc_id").alias(sampled_id_col))
        .distinct()
    )
    return documents.join(
        enable_skew_split(sampled_ids),
        F.equal_null("doc_id", sampled_id_col),
        "left_semi",
    )


def count_features(
    documents: DataFrame, features: HashedNgrams = DEFAULT_FEATURES
) -> DataFrame:
    """Return each document's ``n_words``, ``n_features`` and sparse feature vector (sorted ``buckets``, ``counts``)."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            n_words, buckets = zip(
                *map(features.scan, batch["text"].cast(pa.large_binary()).to_pylist()),
                strict=True,
            )
            n_features = np.fromiter(map(len, buckets), np.int64)
            flat_indices = lengths_to_parent_indices(
                n_features
            ) * features.n_buckets + np.concatenate(buckets)
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            offsets = np.searchsorted(
                flat_indices, np.arange(len(batch) + 1) * features.n_buckets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_features": n_features,
                    "buckets": to_lists(
                        (flat_indices % features.n_buckets).astype(np.int32), offsets
                    ),
                    "counts": to_lists(counts, offsets),
                }
            )

    schema = "doc_id long, n_words long, n_features long, buckets array<int>, counts array<long>"
    return select_id_and_text(documents).mapInArrow(featurize_batches, schema)


def sum_bucket_counts(feature_counts: DataFrame, n_buckets: int) -> np.ndarray:
    """Sum the feature counts per bucket across all documents. Each task pre-aggregates before the shuffle."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            from_lists(batch["buckets"])[0], from_lists(batch["counts"])[0], n_buckets
        )

    return sum_over_batches(
        feature_counts.select("buckets", "counts"), sum_batch, (n_buckets,)
    )


def compute_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled log ratio of target to source probability, with add-one smoothing."""
    n_buckets = len(source)
    ratios = (
        (target + 1.0)
        * (source.sum() + n_buckets)
        / ((source + 1.0) * (target.sum() + n_buckets))
    )
    return np.floor(_LOG_SCALE * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    feature_counts: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Replace each document's bucket counts with its ``weight``, the sum of its features' log ratios."""
    get_log_ratios = broadcast_per_worker(feature_counts.sparkSession, log_ratios)

    def add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, offsets = from_lists(batch["buckets"])
            weights = np.diff(
                lengths_to_offsets(
                    get_log_ratios()[buckets] * from_lists(batch["counts"])[0]
                )[offsets]
            )
            yield batch.select(["doc_id", "n_words", "n_features"]).append_column(
                "weight", pa.array(weights)
            )

    return feature_counts.mapInArrow(
        add_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _gumbel_noise(seed: int) -> Column:
    uniform = (doc_id_hashes(seed)[0] + 0.5) / 2**32
    return F.floor(-_LOG_SCALE * F.ln(-F.ln(uniform)))
