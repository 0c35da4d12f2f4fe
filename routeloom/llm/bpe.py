"""Byte-level byte-pair encoding (BPE) with a given table of merge ranks.

Text is pre-tokenized with a regex. Within each match, the adjacent pair whose concatenated bytes have the lowest rank
is merged repeatedly, with ties going to the leftmost. A segment tree over byte positions holds that pair at its root,
and each merge updates three leaves, so encoding n bytes takes O(n log n) regardless of match length.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    from_bytes,
    from_lists,
    lengths_to_offsets,
    ranges,
    rebatch_by_text_bytes,
    to_bytes,
    to_lists,
)
from routeloom.llm.frames import select_id_and_text, broadcast_per_worker
from routeloom.llm.word_cache import WordCache

# The GPT-2 pre-tokenization pattern, used to train the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

_NO_RANK = 2**31 - 1
_LEAVES_PER_BATCH = 2**15


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )
        self.vocabulary_size = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._cache = WordCache() if pattern == SPLIT_PATTERN else None
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.vocabulary_size)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = [
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_NO_RANK << 32 | _NO_RANK, _NO_RANK)]
        ).T.copy()

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return (
            self._cache.encode(texts, self._encode)
            if self._cache
            else self._encode(texts.to_pylist())
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. A partial text may decode to incomplete UTF-8 characters."""
        ids, id_offsets = from_lists(token_ids)
        if (ids >= self.vocabulary_size).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("an id is not in the vocabulary")
        data, byte_offsets = from_bytes(tokens)
        return to_bytes(data, byte_offsets[id_offsets])

    def _encode(self, texts: list[str]) -> pa.ListArray:
        matches_by_text = [self._split(text) for text in texts]
        pieces = [match.encode() for matches in matches_by_text for match in matches]
        data, offsets = from_bytes(pa.array(pieces, pa.binary()))
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Store each token id at the position of its first byte. Pieces already in the vocabulary skip merging.
        ids = np.full(len(data), _NO_RANK, np.int32)
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        ids[starts[lengths > 0]] = piece_ranks[lengths > 0]
        for piece_indices, width in _batches_by_width(
            np.where(piece_ranks == _NO_RANK, lengths, 0)
        ):
            positions = ranges(starts[piece_indices], lengths[piece_indices])
            is_filled = np.arange(width) < lengths[piece_indices, None]
            tokens = np.full(is_filled.shape, _NO_RANK)
            tokens[is_filled] = self._byte_ids[data[positions]]
            ids[positions] = self._merge(tokens)[is_filled]

        is_token = ids != _NO_RANK
        text_offsets = offsets[
            lengths_to_offsets([len(matches) for matches in matches_by_text])
        ]
        return to_lists(ids[is_token], lengths_to_offsets(is_token)[text_offsets])

    def _split(self, text: str) -> list[str]:
        if self._pattern.groups:
            return [match[0] for match in self._pattern.finditer(text)]
        return self._pattern.findall(text)

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Apply one merge per row per iteration until none remain. Vacated positions are set to ``_NO_RANK``."""
        n_rows, width = tokens.shape
        # The padding column is the sentinel neighbour at both ends: position ``width`` is also position -1.
        tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=_NO_RANK)
        next_pos = np.tile(np.arange(1, width + 2), (n_rows, 1))
        prev_pos = next_pos - 2
        trees = _RankSegmentTrees(self._rank(tokens[:, :-1], tokens[:, 1:]))
        rows = np.arange(n_rows)
        while True:
            rows, left, merged = trees.best_pairs(rows)
            if not len(rows):
                return tokens[:, :-1]
            previous = prev_pos[rows, left]
            right = next_pos[rows, left]
            following = next_pos[rows, right]
            tokens[rows, left], tokens[rows, right] = merged, _NO_RANK
            next_pos[rows, left], prev_pos[rows, following] = following, left
            trees.update(rows, right, _NO_RANK)
            trees.update(rows, left, self._rank(merged, tokens[rows, following]))
            trees.update(
                rows, previous % width, self._rank(tokens[rows, previous], merged)
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )


class _RankSegmentTrees:
    """One segment tree per row. Each node stores its subtree's minimum (rank, position), packed into one integer."""

    def __init__(self, ranks: np.ndarray):
        n_rows, self._width = ranks.shape
        nodes = np.zeros((n_rows, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << 32 | np.arange(self._width)
        size = self._width
        while size := size // 2:
            children = nodes[:, 2 * size : 4 * size]
            nodes[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        self._nodes = nodes.ravel()
        self._levels = np.arange(self._width.bit_length())[:, None]

    def best_pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``rows`` that can still be merged, with the position and rank of each row's best pair."""
        roots = self._nodes[rows * (2 * self._width) + 1]
        has_pair = roots < _NO_RANK << 32
        roots = roots[has_pair]
        return rows[has_pair], roots & 0xFFFFFFFF, roots >> 32

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as a running minimum of it and the siblings on its path."""
        tree_starts = rows * (2 * self._width)
        path = tree_starts + ((positions + self._width) >> self._levels)
        values = np.empty_like(path)
        values[0], values[1:] = ranks << 32 | positions, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


def _batches_by_width(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(indices, width)`` batches of pieces with at least two bytes, grouped by segment tree leaf count."""
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for depth in np.unique(depths[depths > 0]).tolist():
        piece_indices = np.flatnonzero(depths == depth)
        batch_size = max(1, _LEAVES_PER_BATCH >> depth)
        for start in range(0, len(piece_indices), batch_size):
            yield piece_indices[start : start + batch_size], 1 << depth


def encode_documents(
    documents: DataFrame, bpe: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full text of each document without a shuffle.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``n_tokens`` and ``token_ids``
    (packed little-endian uint32 values). Null or empty text produces no tokens. If ``round_trip`` is set, the ids are
    also decoded in the same pass into the binary column ``decoded``. Empty input returns an empty DataFrame.
    """
    get_bpe = broadcast_per_worker(documents.sparkSession, bpe)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            token_ids = get_bpe().encode(batch["text"])
            ids, offsets = from_lists(token_ids)
            encoded = {
                "n_tokens": np.diff(offsets),
                "token_ids": to_bytes(ids.astype(ID_TYPE), offsets),
            }
            decoded = {"decoded": get_bpe().decode(token_ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"]} | encoded | decoded)

    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. Nulls become empty bytes; unknown ids raise an error."""
    get_bpe = broadcast_per_worker(encoded.sparkSession, bpe)

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        data, offsets = from_bytes(token_ids)
        return get_bpe().decode(
            to_lists(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)
        )

    return encoded.select("doc_id", decode("token_ids").alias("decoded"))
