import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeloom.llm import queries
from routeloom.llm.bpe import ByteBpe, decode_documents, encode_documents
from routeloom.llm.tokenizing import JsonTokenizer
from routeloom.llm.word_cache import WordCache
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    load_tiktoken_encoding,
    generate_words,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
TRICKY_TEXTS = st.lists(
    st.text("aAbsté漢Σ🙂\u0301 \t\n\r\u00a0\u2003\x1f.,'!1²", max_size=40), max_size=6
)


def encode(encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_pylist()


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    bpe = ByteBpe(SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"bcd": 259})
    assert encode(bpe, ["abc", "aaa", "aaaaa", "abcd"]) == [
        [97, 256],
        [258, 97],
        [258, 258, 97],
        [97, 259],
    ]


def test_pretoken_in_vocabulary_encodes_as_one_token_without_merge_path():
    assert encode(ByteBpe(SINGLE_BYTES | {b"xyz": 256}), ["xyz", "xyzx"]) == [
        [256],
        list(b"xyzx"),
    ]


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(bpe, library_bpe, texts):
    token_ids = bpe.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        library_bpe.encode_ordinary(text) for text in texts
    ]
    assert bpe.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_long_pretokens_match_tiktoken(bpe, library_bpe):
    texts = [
        "a" * 20_001,
        generate_words(1, 4000).replace(" ", ""),
        " " * 4097,
        "漢字" * 1000,
    ]
    assert encode(bpe, texts) == [library_bpe.encode_ordinary(text) for text in texts]


def test_uses_custom_split_pattern(tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.BYTE_RANKS_FILE}"
    pattern = r"([^\n])+|\n"
    texts = [text for text in EDGE_CASE_TEXTS if text]
    reference = load_tiktoken_encoding(path, pattern)
    assert encode(ByteBpe.load(path, pattern), texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_rejects_incomplete_vocabulary_and_unknown_token_ids(bpe):
    with pytest.raises(ValueError, match="single byte"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.decode(pa.array([[bpe.vocabulary_size]]))


def test_word_cache_returns_same_token_ids_when_full():
    def to_code_points(words: list[str]) -> pa.Array:
        return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))

    cache = WordCache(max_bytes=300)
    for seed in (1, 2, 1, 3):
        texts = [generate_words(seed, 40), "", generate_words(seed + 1, 5)]
        assert cache.encode(pa.array(texts), to_code_points) == to_code_points(texts)


@pytest.fixture(scope="module")
def by_word(tokenizer_dir) -> JsonTokenizer:
    return JsonTokenizer(f"{tokenizer_dir}/{queries.WORD_TOKENIZER_FILE}", by_word=True)


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS)
def test_per_word_tokenization_matches_full_text_tokenization(
    by_word, library_word_tokenizer, texts
):
    expected = library_word_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode(by_word, texts) == [encoding.ids for encoding in expected]


def test_encodes_and_decodes_every_edge_case_row(spark, bpe, library_bpe):
    encoded_df = encode_documents(make_documents_df(spark, make_edge_case_rows()), bpe)
    expected = [
        (doc_id, library_bpe.encode_ordinary(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )
    decoded = decode_documents(encoded_df, bpe).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    )


def test_replaces_invalid_utf8_and_decodes_null_token_ids_as_empty(spark, bpe):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text, CAST(NULL AS BINARY) AS token_ids"
    )
    assert (
        encode_documents(corrupt_df, bpe, round_trip=True).first().decoded
        == "a�b".encode()
    )
    assert decode_documents(corrupt_df, bpe).first().decoded == b""


def test_empty_input_returns_no_rows(spark, bpe):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), bpe), bpe
        ).collect()
        == []
    )


def test_sample_document_digests_match_tiktoken(spark, sample_dir, library_bpe):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = library_bpe.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), (text or "").encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
