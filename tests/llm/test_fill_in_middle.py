import hashlib
import re
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routeloom.llm.arrays import from_bytes, lengths_to_offsets
from routeloom.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from routeloom.llm.unit_ends import UnitBoundaries
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_words,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t\r\n]*[ \t\r\n]+|[^ \t\r\n]+",
    "character": r"(?s).",
}


def reference_fim_transform(
    doc_id, text, unit, fim_percent, spm_percent, sentinels: Sentinels
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or hash_values[2] % 100 >= fim_percent
        or any(sentinel in text for sentinel in astuple(sentinels))
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    fim_format = "spm" if hash_values[3] % 100 < spm_percent else "psm"
    segments = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(map(segments.get, fim_format)),
        text,
    )


@given(
    st.lists(st.text("a \n\n\r\t\x0b\x00\x8aéĊ漢🙂"), min_size=1),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_unit_boundary_offsets_and_counts_match_regex(texts, unit):
    boundaries = UnitBoundaries(*from_bytes(pa.array(texts)), unit)
    expected = lengths_to_offsets(
        [
            len(match.encode())
            for text in texts
            for match in re.findall(UNIT_PATTERNS[unit], text)
        ]
    )
    positions = np.arange(expected[-1] + 1)
    np.testing.assert_array_equal(
        boundaries.position_after(np.arange(len(expected))), expected
    )
    np.testing.assert_array_equal(
        boundaries.count_before(positions),
        np.searchsorted(expected, positions, "right") - 1,
    )


@pytest.mark.parametrize(
    "options",
    [
        ("line", 100, 50, Sentinels()),
        ("word", 60, 0, Sentinels("<|prefix|>", "<|middle|>", "<|endoftext|>")),
        ("character", 100, 70, Sentinels()),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, options):
    boundary_cases = [
        "has <P> in it",
        "<S>",
        "a\n<M>\n",
        "<\nP>\n<S\n>\n<<\nM>>\n<M",
        "\n" * 70,
        "é\n" * 400_000,
    ]
    rows = [
        *make_edge_case_rows(),
        *[(-n, text) for text in boundary_cases for n in range(4)],
    ]
    rows += [(100 + n, generate_words(n, n, "ab\né漢🙂")) for n in range(150)]
    result_df = fill_in_middle(make_documents_df(spark, rows), *options).withColumn(
        "restored", restore_text(options[-1])
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        reference_fim_transform(*row, *options) for row in rows
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, CAST(X'80610AFF' AS STRING) AS text")
    assert fill_in_middle(corrupt_df).select("n_units", restore_text()).first() == (
        2,
        "�a\n�",
    )


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    assert fill_in_middle(make_documents_df(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(
        fill_in_middle(make_documents_df(spark, [(1, "text")]))
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("", "<M>", "<S>"),
        ("<P>", "<P>", "<S>"),
        ("|p|", "|m|", "|s|"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
