import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from routeloom.llm import queries
from routeloom.llm.components import find_roots
from routeloom.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    sentences,
    reference_connected_components,
    read_table_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 128), (2, 128), (2, 4), (3, 16)]
)
def test_blocking_finds_all_near_duplicate_pairs_despite_skewed_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(1)
    fingerprints = set()
    for center in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            flipped = center ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.add(flipped - 2**64 * (flipped >= 2**63))
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame([(value,) for value in fingerprints], "node long"),
        max_distance,
        bucket_rows,
    )
    assert set(pairs_df.collect()) == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    }


def test_find_roots_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-100, 100), 200)
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(200, 900)),
        *random_edges,
        *random_edges[:9],
        (5000, 5000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_roots(
        spark.createDataFrame([*edges, (None, 7)], "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_every_edge_case_row_is_assigned_a_group(spark):
    rows = make_edge_case_rows()
    first_id_by_fingerprint = {
        reference_fingerprint(text): doc_id for doc_id, text in reversed(rows)
    }
    actual = group_near_duplicates(make_documents_df(spark, rows)).collect()
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            first_id_by_fingerprint[reference_fingerprint(text)],
        )
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = sentences("original", 400)
    other_texts = [sentences(seed, 5) for seed in range(4)]
    expected_rows = [
        (1, text),
        (5, None),
        (8, other_texts[0]),
        (8, other_texts[1]),
        (None, other_texts[2]),
        (None, other_texts[3]),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (3, text + " Added."),
        (None, text),
        (8, text),
        (6, " "),
        (None, other_texts[2]),
    ]
    documents_df = make_documents_df(
        spark,
        [
            *duplicate_rows,
            *expected_rows,
            *((doc_id, other_texts[0]) for doc_id in range(100, 400)),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(deduplicated_df.collect()) == Counter(
        make_documents_df(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
