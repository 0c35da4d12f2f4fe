import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routeloom.llm import queries
from routeloom.llm.packing import best_two_fit, pack_documents
from routeloom.llm.tokenizing import JsonTokenizer
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    generate_words,
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> JsonTokenizer:
    return JsonTokenizer(f"{tokenizer_dir}/{queries.WORD_TOKENIZER_FILE}")


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths), []
    while remaining:
        bin_items = []
        while candidates := [
            length for length in remaining if length <= capacity - sum(bin_items)
        ]:
            bin_items.append(max(candidates))
            remaining.remove(max(candidates))
        while len(bin_items) > 1:
            smallest = min(bin_items)
            available_capacity = capacity - sum(bin_items) + smallest
            swap_pairs = [
                pair
                for pair in combinations(remaining, 2)
                if smallest < sum(pair) <= available_capacity
            ]
            if not swap_pairs:
                break
            for length in max(swap_pairs, key=lambda pair: (sum(pair), min(pair))):
                remaining.remove(length)
                bin_items.append(length)
            bin_items.remove(smallest)
            remaining.append(smallest)
        bins.append(sorted(bin_items))
    return bins


def expected_pieces(rows, library_tokenizer, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1
    return pieces


def count_gapless_sequences(plan: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in plan:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@given(st.lists(st.integers(1, 40), max_size=30))
def test_best_two_fit_matches_brute_force(lengths):
    bins = list(best_two_fit(lengths, 40))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert [
        sorted(lengths[item] for item in bin_items) for bin_items in bins
    ] == reference_best_two_fit(lengths, 40)


def test_packs_all_edge_case_rows_and_splits_only_oversized_documents(
    spark, library_word_tokenizer
):
    rows = [*make_edge_case_rows(), (30, "a " * 4095), (31, "a " * 4096)]
    plan = queries.pack_word_tokens(make_documents_df(spark, rows)).collect()
    assert Counter(row[:5] for row in plan) == expected_pieces(
        rows, library_word_tokenizer, 4096
    )
    boundary_pieces = sorted(
        (row.doc_id, row.length) for row in plan if row.doc_id in (30, 31)
    )
    assert boundary_pieces == [(30, 4096), (31, 1), (31, 4096)]
    count_gapless_sequences(plan, 4096)


def test_packing_is_independent_of_partitioning_and_row_order(spark, tokenizer):
    rows = [(doc_id, generate_words(doc_id, 1 + doc_id % 17)) for doc_id in range(300)]
    plan = pack_documents(
        make_documents_df(spark, rows), tokenizer, 1, 64, shard_pieces=70
    ).collect()
    repartitioned_plan = pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(5),
        tokenizer,
        1,
        64,
        shard_pieces=70,
    ).collect()
    assert sorted(plan) == sorted(repartitioned_plan)
    count_gapless_sequences(plan, 64)


def test_duplicate_rows_do_not_skew_shards(spark, tokenizer):
    plan = pack_documents(
        make_documents_df(spark, [(7, "same")] * 1200),
        tokenizer,
        1,
        64,
        shard_pieces=200,
    ).collect()
    assert len(plan) == 1200
    assert max(Counter(row.sequence_id >> 32 for row in plan).values()) < 300


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer, 1, 64).collect() == []
    )


def test_sample_documents_pack_within_one_sequence_of_lower_bound(
    spark, sample_dir, library_word_tokenizer
):
    plan = queries.packed_sequences(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in plan) == expected_pieces(
        rows, library_word_tokenizer, 4096
    )
    assert (
        count_gapless_sequences(plan, 4096)
        <= ceil(sum(row.length for row in plan) / 4096) + 1
    )
