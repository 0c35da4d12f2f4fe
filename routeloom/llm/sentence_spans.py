"""Deduplicate passages within and across documents using sliding windows of sentences (Raffel et al., 2020)."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import enable_skew_split
from routeloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch_by_text_bytes,
)
from routeloom.llm.frames import select_id_and_text, unique_column_name, sanitized_text
from routeloom.sources.stages import Stage, staged, staging

# Matches a newline, a full-width terminator, or a word-final terminator with any closing quotes or brackets,
# including trailing whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["')\]»”’]*(?:\s+|\Z))"""
)

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_CJK_PATTERN = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")

_DOCUMENT_KEYS = ["doc_id", "checksum"]
_SPAN_SCHEMA = (
    "doc_id long, checksum int, digest long, first int, size int, is_echo boolean"
)
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that a span of consecutive sentences must meet to be deduplicated.

    A span needs ``sentences`` sentences and at least ``min_words`` words in total, which avoids false positives on
    short common phrases. A span with fewer sentences qualifies if it has at least ``ample_words`` words.

    A copied passage may start and end mid-sentence and contain too few complete sentences. To handle this, a sentence
    is also matched with its left or right context, each half the number of words it needs to reach ``ample_words``.
    In a passage of ``ample_words`` words, every complete sentence has that much context on at least one side.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.ample_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")

    def spans(
        self, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's first sentence index, sentence count and context word count (negative for left context).

        Includes the shortest qualifying windows starting and ending at each sentence, which together fully cover any
        longer window, plus single sentences with context where that context does not already contain such a window.
        """
        n = len(word_counts)
        starts, stops, leading, right_context = self._spans_ahead(word_counts)
        reverse_starts, reverse_stops, trailing, left_context = self._spans_ahead(
            word_counts[::-1]
        )
        windows = np.unique(
            np.concatenate(
                [starts << 32 | stops, (n - reverse_stops) << 32 | (n - reverse_starts)]
            )
        )
        first = np.concatenate([windows >> 32, leading, n - 1 - trailing[::-1]])
        size = np.concatenate(
            [
                (windows & 0xFFFFFFFF) - (windows >> 32),
                np.ones(len(first) - len(windows), np.int64),
            ]
        )
        return (
            first,
            size,
            np.concatenate(
                [np.zeros_like(windows), right_context, -left_context[::-1]]
            ),
        )

    def _spans_ahead(self, word_counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return forward window starts and stops, the sentences needing right context, and its length in words."""
        word_offsets = lengths_to_offsets(word_counts)
        starts = np.arange(len(word_counts))
        base_stops = np.maximum(
            starts + self.sentences,
            word_offsets.searchsorted(word_offsets[:-1] + self.min_words),
        )
        stops = np.minimum(
            base_stops, word_offsets.searchsorted(word_offsets[:-1] + self.ample_words)
        )
        in_bounds = stops <= len(word_counts)
        context = (self.ample_words - word_counts + 1) // 2
        needs_context = (context > 0) & (
            word_offsets[1:] + context <= word_offsets.take(stops, mode="clip")
        )
        return (
            starts[in_bounds],
            stops[in_bounds],
            starts[needs_context],
            context[needs_context],
        )


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule(), removed_col: str | None = None
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that occurred earlier, preserving all rows and columns.

    Spans match if their sentences have the same words, ignoring case, whitespace and sentence terminators. The first
    occurrence is the earliest one in the document with the smallest id. Sentences are removed with their trailing
    whitespace and the rest is untouched, so a full duplicate becomes empty. If set, ``removed_col`` adds or replaces a
    column with the removed character ranges (0-based, end-exclusive).

    Only complete sentences are removed, so a duplicate passage without one is kept. Null texts, texts shorter than a
    span and rows with a null id are unchanged. Rows that share an id are treated as one document and are not
    deduplicated against each other. Long texts are not truncated. Empty input produces an empty result.
    """
    checksum_col, span_id_col, span_checksum_col, spans_col, result_col = (
        unique_column_name(documents, name)
        for name in ("checksum", "cut_id", "cut_checksum", "covered", "result")
    )
    with staging(documents.sparkSession) as stage:
        spans = (
            find_repeated_spans(documents, rule, stage)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(F.collect_set(F.array("first", "size")))
        )
        spans_to_remove = staged(
            spans.toDF(span_id_col, span_checksum_col, spans_col)
        ).hint("shuffle_hash")
    join_condition = (F.col("doc_id") == F.col(span_id_col)) & (
        F.col(checksum_col) == F.col(span_checksum_col)
    )
    joined = documents.withColumn(checksum_col, _text_checksum()).join(
        spans_to_remove, join_condition, "left"
    )

    # Mark the UDF as nondeterministic so a downstream filter on its result does not re-evaluate it in a second worker.
    remove_udf = F.arrow_udf(
        _remove_spans, f"text string, removed {_RANGES_TYPE}"
    ).asNondeterministic()
    cleaned = joined.withColumn(
        result_col,
        remove_udf(F.when(F.isnotnull(spans_col), sanitized_text()), spans_col),
    )
    columns = {
        "text": F.coalesce(F.col(result_col)["text"], F.col("text").cast("string"))
    }
    columns |= {removed_col: F.col(result_col)["removed"]} if removed_col else {}
    return cleaned.withColumns(columns).drop(
        *{checksum_col, span_id_col, span_checksum_col, spans_col, result_col}
        - {removed_col}
    )


def find_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule(), stage: Stage = staged
) -> DataFrame:
    """Return ``doc_id``, text ``checksum``, ``first`` sentence and ``size`` for each span that occurred earlier.

    Spans are shuffled as 64-bit hashes. The first document per hash is found with map-side partial aggregation, and
    Spark can split skewed partitions in the join back, so a span may occur in any number of documents.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _SLICE_BYTES):
            spans_per_doc = [
                _hash_spans(text, rule) for text in batch["text"].to_pylist()
            ]
            row_indices = lengths_to_parent_indices(
                [len(spans["digest"]) for spans in spans_per_doc]
            )
            columns = {
                name: np.concatenate([spans[name] for spans in spans_per_doc])
                for name in spans_per_doc[0]
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}
                | columns
            )

    texts = (
        select_id_and_text(documents)
        .filter(F.isnotnull("doc_id"))
        .withColumn("checksum", _text_checksum())
    )
    spans = stage(texts.mapInArrow(hash_spans, _SPAN_SCHEMA))
    first_in_doc = spans.filter(~F.col("is_echo"))
    digest_stats = first_in_doc.groupBy("digest").agg(
        F.min("doc_id").alias("origin"), F.count("*").alias("n_documents")
    )
    shared_digests = digest_stats.filter(F.col("n_documents") > 1).select(
        "digest", "origin"
    )
    duplicates = first_in_doc.join(enable_skew_split(shared_digests), "digest").filter(
        F.col("doc_id") > F.col("origin")
    )
    columns = [*_DOCUMENT_KEYS, "first", "size"]
    return duplicates.select(*columns).union(spans.filter("is_echo").select(*columns))


def _text_checksum() -> Column:
    """Hash the text for use as a join key, so removals are not applied to a different text with the same id."""
    return F.hash(sanitized_text())


def _hash_spans(text: str, rule: SpanRule) -> dict[str, np.ndarray]:
    """Hash a text's spans, in order within each span type. ``is_echo`` flags repeats of an earlier span in the text."""
    sentences = _SENTENCE_END.split(text.lower())
    if not sentences[-1].strip():
        sentences.pop()
    if not text.isascii() and _CJK_PATTERN.search(text):
        sentences = [_CJK_PATTERN.sub(r" \g<0> ", sentence) for sentence in sentences]
    # End every word with a space and every sentence with a newline, so each span is a contiguous slice.
    normalized = "".join(
        [" ".join([*sentence.split(), "\n"]) for sentence in sentences]
    ).encode()
    prev_bytes = np.frombuffer(b"\n" + normalized, np.uint8)
    sentence_starts = np.flatnonzero(prev_bytes == ord("\n"))
    word_ends = np.flatnonzero(prev_bytes == ord(" "))
    word_offsets = word_ends.searchsorted(sentence_starts)
    first, size, context = rule.spans(np.diff(word_offsets))

    starts = sentence_starts[first]
    stops = sentence_starts[first + size]
    stops[context > 0] = word_ends[(word_offsets[first + 1] + context - 1)[context > 0]]
    starts[context < 0] = np.append(0, word_ends)[
        (word_offsets[first] + context)[context < 0]
    ]
    bounds = zip(starts.tolist(), stops.tolist(), (context < 0).tolist(), strict=True)
    keys = (
        b" " + normalized[lo:hi].lstrip() if has_prefix else normalized[lo:hi]
        for lo, hi, has_prefix in bounds
    )
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, keys)), "<i8")
    is_repeat = np.ones(len(digests), bool)
    is_repeat[np.unique(digests, return_index=True)[1]] = False
    return {
        "digest": digests,
        "first": first.astype(np.int32),
        "size": size.astype(np.int32),
        "is_echo": is_repeat,
    }


def _remove_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts, covered, strict=True):
        text, removed = text.as_py(), []
        if text is not None:
            removed = _spans_to_char_ranges(text, spans.as_py())
            offsets = [
                0,
                *(offset for char_range in removed for offset in char_range),
                len(text),
            ]
            text = "".join(
                text[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        results.append((text, removed))
    range_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(range_type)})
    )


def _spans_to_char_ranges(
    text: str, spans: Iterable[list[int]]
) -> list[tuple[int, int]]:
    """Convert sentence spans to character ranges, merging overlapping and adjacent ranges."""
    sentence_starts = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    merged = []
    for first, size in sorted(spans):
        start = sentence_starts[first]
        end = sentence_starts[first + size]
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
