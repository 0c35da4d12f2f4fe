"""Count and locate line, word or character boundaries in UTF-8 using broadword rank/select (Vigna, 2008).

The buffer is viewed as 64-bit words, and word-level arithmetic sets the high bit of every byte that ends a unit.
A prefix sum of popcounts locates the word containing the n-th boundary, and one multiplication locates its byte.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np

from routeloom.llm.arrays import lengths_to_offsets

Unit = Literal["line", "word", "character"]

_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)
_LOW_BITS = ~_HIGH_BITS


class UnitBoundaries:
    """Index of unit boundaries in concatenated texts delimited by ``offsets``. The end of a text is also a boundary."""

    def __init__(self, utf8: np.ndarray, offsets: np.ndarray, unit: Unit):
        words = np.zeros(len(utf8) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(utf8)] = utf8
        self._marks = BOUNDARY_MARKERS[unit](words)
        word_idx, byte_idx = np.divmod(offsets[offsets > 0].astype(np.uint64) - 1, 8)
        np.bitwise_or.at(self._marks, word_idx, 0x80 << 8 * byte_idx)
        self._before = lengths_to_offsets(np.bitwise_count(self._marks))

    def count_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of units that end before each byte offset (rank)."""
        word_idx, byte_idx = np.divmod(positions.astype(np.uint64), 8)
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & (1 << 8 * byte_idx) - 1
        )

    def position_after(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte offset just past the n-th unit for each n in ``counts`` (select)."""
        word_idx = np.searchsorted(self._before[1:], counts)
        rank_in_word = (counts - self._before[word_idx]).astype(np.uint64)
        prefix_sums = (self._marks[word_idx] >> 7) * _ONES
        reached_mask = (prefix_sums | _HIGH_BITS) - rank_in_word * _ONES & _HIGH_BITS
        return np.where(
            counts > 0, 8 * word_idx + 9 - np.bitwise_count(reached_mask), 0
        )


def _mark_line_ends(words: np.ndarray) -> np.ndarray:
    return _bytes_equal(words, ord("\n"))


def _mark_word_ends(words: np.ndarray) -> np.ndarray:
    """Mark word ends, treating trailing spaces, tabs and line breaks as part of the word."""
    whitespace_mask = np.bitwise_or.reduce(
        [_bytes_equal(words, byte) for byte in b" \t\r\n"]
    )
    return whitespace_mask & ~_next_bytes(whitespace_mask)


def _mark_character_ends(words: np.ndarray) -> np.ndarray:
    """Mark bytes that are not followed by a UTF-8 continuation byte (``10xxxxxx``)."""
    return ~_next_bytes(words & ~(words << 1)) & _HIGH_BITS


def _bytes_equal(words: np.ndarray, byte: int) -> np.ndarray:
    """Mark bytes equal to ``byte``. Adding only the low seven bits prevents carries between adjacent bytes."""
    differences = words ^ _ONES * byte
    return ~((differences & _LOW_BITS) + _LOW_BITS | differences) & _HIGH_BITS


def _next_bytes(words: np.ndarray) -> np.ndarray:
    """Shift the buffer so that each position holds the following byte."""
    shifted = words >> 8
    shifted[:-1] |= words[1:] << 56
    return shifted


BOUNDARY_MARKERS: dict[Unit, Callable[[np.ndarray], np.ndarray]] = {
    "line": _mark_line_ends,
    "word": _mark_word_ends,
    "character": _mark_character_ends,
}
