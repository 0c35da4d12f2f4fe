"""Write a corpus as packed token id matrices, with the metadata needed to prevent cross-document attention.

Packing uses best-fit decreasing (Ding et al., 2024), so only documents that exceed the sequence length are split.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    from_bytes,
    matrix_from_bytes,
    matrix_to_bytes,
    lengths_to_offsets,
)
from routeloom.llm.frames import sanitized_text
from routeloom.llm.tokenizing import (
    Tokenizer,
    group_by_shard,
    sort_pieces,
    tokenize_into_pieces,
)

SHARD_BYTES = 16 * 2**20

# Per-piece overhead on top of its token ids, so that a corpus of empty texts is still split into shards.
_BYTES_PER_ROW = 64
_SCHEMA = (
    "shard int, row int, n_tokens int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"
)


def pack_token_matrices(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    sequence_length: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize all documents, append ``eos_id`` to each, and pack them into one matrix per shard.

    Returns one row per ``shard`` and matrix ``row``:

    - ``input_ids``: exactly ``sequence_length`` token ids, padded with ``eos_id`` after the first ``n_tokens``.
    - ``position_ids``: one position per token, reset to 0 at the start of each segment. Padding positions are 0.
    - ``id_type``: the NumPy dtype of both arrays, ``<u2`` if the values fit and ``<u4`` otherwise.
    - ``cu_seqlens``: cumulative segment lengths starting at 0, as expected by variable-length attention kernels.
    - ``doc_ids`` and ``pieces``: each segment's source. Concatenating a document's pieces in order restores its tokens.

    A null or empty text becomes a one-token segment. Duplicate rows and rows with a null id are all packed. Empty input
    produces an empty result. Pieces of equal length are placed in id order.

    Token ids are shuffled once, hash-partitioned by piece into shards of about ``shard_bytes`` of text each.
    """
    id_type = (
        "<u2"
        if max(tokenizer.vocabulary_size, eos_id + 1, sequence_length) <= 2**16
        else "<u4"
    )
    total_bytes = (
        documents.agg(
            F.sum(F.octet_length(sanitized_text()).cast("long") + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer, eos_id, sequence_length, id_type
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(sort_pieces(shard), sequence_length, eos_id, id_type)

    return group_by_shard(pieces, ceil(total_bytes / shard_bytes)).applyInArrow(
        pack, _SCHEMA
    )


def write_token_matrices(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet table and read it back. Each shard is stored in one file, in row order."""
    packed.write.parquet(path, compression="zstd")
    return packed.sparkSession.read.schema(_SCHEMA).parquet(path)


def rows_to_matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more packed rows into ``input_ids`` and ``position_ids`` matrices for a data loader."""
    id_type = rows["id_type"][0].as_py()
    return matrix_from_bytes(rows["input_ids"], id_type), matrix_from_bytes(
        rows["position_ids"], id_type
    )


def unpack_segments(packed: DataFrame) -> DataFrame:
    """Explode packed rows into segments with ``doc_id``, ``piece`` and binary ``token_ids`` of dtype ``id_type``."""
    bytes_per_id = F.right("id_type", F.lit(1)).cast("int")

    def extract_segment(doc_id, i):
        start = F.col("cu_seqlens")[i]
        stop = F.col("cu_seqlens")[i + 1]
        token_ids = F.substring(
            "input_ids", start * bytes_per_id + 1, (stop - start) * bytes_per_id
        )
        return F.struct(
            doc_id.alias("doc_id"),
            F.col("pieces")[i].alias("piece"),
            token_ids.alias("token_ids"),
        )

    return packed.select(F.inline(F.transform("doc_ids", extract_segment)), "id_type")


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin it fits in. Return each bin's indices into ``lengths``."""
    bins, open_bins = [], _BinCapacityTree(capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_items, remaining = open_bins.take_tightest(lengths[item]) or ([], capacity)
        if not bin_items:
            bins.append(bin_items)
        bin_items.append(item)
        open_bins.put(bin_items, remaining - lengths[item])
    return bins


class _BinCapacityTree:
    """Max segment tree that indexes bins by remaining capacity. Leaf r stores r if a bin has that capacity left."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest_room = [0] * (2 * self._first_leaf)
        self._bins = defaultdict(list)

    def put(self, bin_items: list[int], remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_items)
            self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[list[int], int] | None:
        """Pop the best-fit bin for ``length`` and return it with its remaining capacity, or None if no bin fits."""
        if self._largest_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._largest_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._first_leaf
        bin_items = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_items, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._largest_room[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._largest_room[node] = max(
                self._largest_room[2 * node], self._largest_room[2 * node + 1]
            )


def _pack_shard(pieces: pa.Table, seq_len: int, pad_id: int, id_type: str) -> pa.Table:
    lengths = pieces["length"].to_pylist()
    token_ids = from_bytes(pieces["token_ids"])[0].view(id_type)
    piece_offsets = lengths_to_offsets(lengths)
    bins = best_fit_decreasing(lengths, seq_len)
    input_ids = np.full((len(bins), seq_len), pad_id, id_type)
    position_ids = np.zeros((len(bins), seq_len), id_type)
    cu_seqlens = [
        lengths_to_offsets([lengths[item] for item in bin_items]).tolist()
        for bin_items in bins
    ]
    for row, bin_items in enumerate(bins):
        for item, start, stop in zip(
            bin_items, cu_seqlens[row], cu_seqlens[row][1:], strict=False
        ):
            input_ids[row, start:stop] = token_ids[
                piece_offsets[item] : piece_offsets[item + 1]
            ]
            position_ids[row, start:stop] = np.arange(stop - start)
    segment_sources = pieces.select(["doc_id", "piece"]).take(np.concatenate(bins))
    row_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    return pa.table(
        {
            "shard": pa.repeat(pieces["shard"][0], len(bins)),
            "row": np.arange(len(bins), dtype=np.int32),
            "n_tokens": pa.array([offsets[-1] for offsets in cu_seqlens], pa.int32()),
            "id_type": pa.repeat(id_type, len(bins)),
            "input_ids": matrix_to_bytes(input_ids),
            "position_ids": matrix_to_bytes(position_ids),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets, segment_sources["doc_id"].combine_chunks()
            ),
            "pieces": pa.ListArray.from_arrays(
                row_offsets, segment_sources["piece"].combine_chunks()
            ),
        }
    )
