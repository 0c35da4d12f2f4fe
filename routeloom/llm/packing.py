"""Assign documents to training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeloom.llm.tokenizing import (
    Tokenizer,
    group_by_shard,
    sort_pieces,
    tokenize_into_pieces,
)
from routeloom.sources.stages import staged

SHARD_PIECES = 20_000

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PLAN_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    capacity: int,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack documents densely into sequences of at most ``capacity`` tokens, splitting only those that exceed it.

    Returns the pieces from ``tokenize_into_pieces``, each with its ``sequence_id`` and ``offset`` in that sequence.
    Null or empty text produces a single-token piece. Duplicate rows and rows with null IDs are all packed, and empty
    input produces no pieces. Pieces of equal length are taken in ID order. A literal special token in the text, such
    as ``<|endoftext|>``, is encoded as its token ID if the tokenizer parses it as special.

    Only lengths are shuffled. They are hash-partitioned into shards of about ``shard_pieces`` pieces. Each shard is
    packed independently, at a cost of about one partially filled sequence per shard.
    """
    pieces = staged(tokenize_into_pieces(documents, tokenizer, eos_token_id, capacity))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = sort_pieces(shard)
        lengths = shard["length"].to_numpy()
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        for seq_id, indices in enumerate(
            best_two_fit(lengths.tolist(), capacity), shard["shard"][0].as_py() << 32
        ):
            sequence_ids[indices] = seq_id
            offsets[indices] = np.cumsum(lengths[indices]) - lengths[indices]
        plan = {name: shard[name] for name in _PIECE_COLUMNS}
        return pa.table(plan | {"sequence_id": sequence_ids, "offset": offsets})

    return group_by_shard(pieces, ceil(pieces.count() / shard_pieces)).applyInArrow(
        pack_shard, _PLAN_SCHEMA
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. Every length must be between 1 and ``capacity``.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then repeatedly swapped for the
    two unpacked items that best fill the available space, as long as this makes the bin fuller. An item alone in its
    bin is never swapped out, because it would still need its own bin later.
    """
    remaining = _RemainingItems(lengths, capacity)
    while remaining.longest(capacity):
        bin_items, free_space = [], capacity
        while length := remaining.longest(free_space):
            bin_items.append(remaining.take(length))
            free_space -= length
        while free_space and len(bin_items) > 1:
            smallest = min(bin_items, key=lengths.__getitem__)
            pair_capacity = free_space + lengths[smallest]
            pair = remaining.fullest_pair(pair_capacity)
            if sum(pair) <= lengths[smallest]:
                break
            bin_items.remove(smallest)
            bin_items += map(remaining.take, pair)
            remaining.put(smallest, lengths[smallest])
            free_space = pair_capacity - sum(pair)
        yield bin_items


class _RemainingItems:
    """Unpacked items indexed by length. Lookup cost scales with the number of distinct lengths, not the item count."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._items = defaultdict(list)
        self._lengths = [0]
        self._counts = np.zeros(capacity + 1, np.int32)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self._lengths, length)
        self._items[length].append(item)
        self._counts[length] += 1

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self._lengths[bisect_right(self._lengths, length) - 1]
        self._counts[length] -= 1
        return self._items[length].pop()

    def longest(self, capacity: int) -> int:
        """Return the largest remaining length that fits in ``capacity``, or 0 if none does."""
        return self._lengths[bisect_right(self._lengths, capacity) - 1]

    def fullest_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits in ``capacity``, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves short items for later bins.
        """
        lengths = np.flatnonzero(self._counts[:capacity])
        shorter = lengths[2 * lengths <= capacity][::-1]
        longer = lengths[lengths.searchsorted(capacity - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        best_idx = sums.argmax()
        return int(longer[best_idx]), int(shorter[best_idx])
