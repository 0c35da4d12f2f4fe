"""Word-level token id cache for tokenizers that never merge across word boundaries."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeloom.llm.arrays import (
    from_bytes,
    from_lists,
    slice_texts_by_bytes,
    to_bytes,
    to_lists,
)

CACHE_BYTES = 48 * 2**20

WordEncoder = Callable[[list[str]], pa.ListArray]

_BYTES_PER_CALL = 2**16
_MAX_CHUNKS = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

_BLANK, _UNSURE, _OTHER, _LETTER, _STOP = range(5)


def _build_byte_classes() -> bytes:
    classes = np.full(256, _OTHER, np.uint8)
    # Control characters and the UTF-8 lead bytes of Unicode whitespace.
    classes[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
    classes[list(b" \t\n")] = _BLANK
    classes[list(string.ascii_letters.encode())] = _LETTER
    classes[list(b".,;:!?")] = _STOP
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the last whitespace character preceding a word, and between a letter and trailing punctuation.

    Returns the words, which concatenate to the original texts, and each text's offset into the word array.
    """
    data, offsets = from_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (classes[:-1] == _BLANK) & (classes[1:] > _UNSURE)
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_bytes(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Cache of token ids per word, limited to roughly ``max_bytes``. Cache size affects speed but never the output."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array, encode_words: WordEncoder) -> pa.ListArray:
        """Return the token ids for each text, calling ``encode_words`` only for cache misses."""
        words, word_offsets = split_into_words(texts)
        dict_array = words.dictionary_encode()
        ids, id_offsets = from_lists(
            self._ids_of(dict_array.dictionary, encode_words).take(dict_array.indices)
        )
        return to_lists(ids, id_offsets[word_offsets])

    def _ids_of(self, words: pa.Array, encode_words: WordEncoder) -> pa.ListArray:
        # Probe the input words with the cache, not the reverse, so the hash table is built on the smaller side.
        indices = pc.index_in(self._known["word"], words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_words = words.take(misses)
        new_ids = [
            encode_words(new_words[span].to_pylist())
            for span in slice_texts_by_bytes(new_words, _BYTES_PER_CALL)
        ]
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": pa.chunked_array(new_ids, _TOKEN_IDS_TYPE).combine_chunks(),
            }
        )
        working_set = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        ).combine_chunks()

        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > self._max_bytes:
            self._known = working_set
        elif self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return (
            working_set["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )
