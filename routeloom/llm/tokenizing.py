"""Tokenize documents and split them into pieces short enough for sequence packing."""

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    rebatch_by_text_bytes,
    to_bytes,
)
from routeloom.llm.frames import select_id_and_text, broadcast_per_worker
from routeloom.llm.word_cache import WordCache

# Composite key used to identify and sort pieces, including those from duplicate rows or rows with a null id.
PIECE_KEY = ("doc_id", "occurrence", "piece", "ids_crc32")

MAX_TASKS = 200_000


class Tokenizer(Protocol):
    vocabulary_size: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""


class JsonTokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file. Does not add special tokens.

    ``by_word`` caches token ids per distinct word, which is several times faster. The output is identical provided the
    pre-tokenizer splits before whitespace and between letters and punctuation, and adds no prefix space.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache() if by_word else None
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            self._cache.encode(texts, self._encode)
            if self._cache
            else self._encode(texts.to_pylist())
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    max_length: int,
    token_dtype: str | None = None,
) -> DataFrame:
    """Tokenize each document in full, append ``eos_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids_crc32`` (checksum of the ids as little-endian uint32). ``occurrence`` is 0 unless rows in the
    same batch share an id. If ``token_dtype`` is set to a NumPy dtype such as ``<u2``, the ids are also returned in the
    binary column ``token_ids``.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with a null id are kept.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    get_tokenizer = broadcast_per_worker(documents.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            ids, offsets = from_lists(get_tokenizer().encode(batch["text"]))
            ids, n_tokens = (
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                np.diff(offsets) + 1,
            )
            n_pieces = -(-n_tokens // max_length)
            row_idx = lengths_to_parent_indices(n_pieces)
            piece_idx = ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[row_idx] - piece_idx * max_length, max_length)
            bounds = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_length,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(bounds.tolist())
                ],
                "occurrence": _count_prior_occurrences(batch["doc_id"].to_pylist())[
                    row_idx
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"token_ids": to_bytes(ids.astype(token_dtype), bounds)}
                    if token_dtype
                    else {}
                )
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, occurrence long"
    return select_id_and_text(documents).mapInArrow(
        tokenize_partition, schema + (", token_ids binary" if token_dtype else "")
    )


def group_by_shard(pieces: DataFrame, n_shards: int) -> GroupedData:
    """Group pieces into shards by hash, so each ``shard`` reflects the length distribution of the corpus.

    Each shard gets its own partition, assigned round-robin beyond ``MAX_TASKS``. Hash partitioning would cause skew.
    """
    n_shards = max(1, n_shards)
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*PIECE_KEY), F.lit(n_shards)).cast("int")
    )
    return sharded.repartitionById(min(n_shards, MAX_TASKS), "shard").groupBy("shard")


def sort_pieces(pieces: pa.Table) -> pa.Table:
    """Sort a shard by ``PIECE_KEY`` so that packing is independent of input row order."""
    return pieces.sort_by([(name, "ascending") for name in PIECE_KEY])


def _count_prior_occurrences(doc_ids: list[int | None]) -> np.ndarray:
    """Return the number of earlier occurrences of the id at each position."""
    seen, prior_counts = Counter(), []
    for doc_id in doc_ids:
        prior_counts.append(seen[doc_id])
        seen[doc_id] += 1
    return np.array(prior_counts)
