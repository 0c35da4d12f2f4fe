import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeloom.llm.numbering import add_global_row_number
from routeloom.llm.resampling import (
    HashedNgrams,
    filter_sampled_documents,
    resample_to_target,
)
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_words
from tests.metering import metered


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text: str | None, features: HashedNgrams) -> list[int]:
    words = tokenize_words(text)
    ngram_sizes = range(features.shortest, features.longest + 1)
    ngrams = [
        " ".join(words[start : start + n])
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(ngram.encode()) % features.n_buckets for ngram in ngrams]


def reference_sample(
    rows: list[tuple],
    target_texts: list[str | None],
    features: HashedNgrams,
    percent: int,
    min_words: int,
):
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    source_size, target_size = (
        counts.total() + features.n_buckets for counts in (source_counts, target_counts)
    )
    scored_rows = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text, features)
        ratios = [
            (target_counts[b] + 1)
            * source_size
            / ((source_counts[b] + 1) * target_size)
            for b in buckets
        ]
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored_rows.append(
            [doc_id, len(buckets), log_weight, score, None, len(tokenize_words(text))]
        )
    eligible_rows = [row for row in scored_rows if row[5] >= min_words]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[5]))
    for rank, row in enumerate(eligible_rows[: percent * len(eligible_rows) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


def make_target_df(spark, texts):
    return make_documents_df(spark, [(None, text) for text in texts]).drop("doc_id")


@given(st.text("aZ09 _\n.`{:/é İ🙂\x00\x7f"), st.integers(1, 3), st.integers(0, 2))
def test_scan_matches_reference_ngram_hashes(text, min_n, extra_n):
    features = HashedNgrams(min_n, min_n + extra_n, 1000)
    n_words, buckets = features.scan(text.encode())
    assert (n_words, buckets.tolist()) == (
        len(tokenize_words(text)),
        hash_ngrams(text, features),
    )


@pytest.mark.parametrize(
    ("features", "percent", "min_words"),
    [
        (HashedNgrams(1, 1), 10, 20),
        (HashedNgrams(1, 3, 97), 100, 0),
        (HashedNgrams(2, 2, 1), 55, 2),
    ],
)
def test_edge_case_weights_and_sample_match_brute_force(
    spark, features, percent, min_words
):
    rows = [
        *make_edge_case_rows(),
        (-7, "x" * 1_000_000),
        *[(100 + n, generate_words(n, 15 + n % 10, "abcd")) for n in range(80)],
    ]
    target_texts = [generate_words("target", 300, "abc"), None, ""]
    resampled_df = resample_to_target(
        make_documents_df(spark, rows),
        make_target_df(spark, target_texts),
        features,
        percent,
        min_words,
    )
    assert Counter(map(tuple, resampled_df.collect())) == reference_sample(
        rows, target_texts, features, percent, min_words
    )


def test_empty_target_is_uniform_and_empty_input_returns_no_rows(spark):
    rows = [(n, generate_words(n, 30)) for n in range(20)]
    resampled_df = resample_to_target(
        make_documents_df(spark, rows), make_target_df(spark, [])
    )
    assert Counter(map(tuple, resampled_df.collect())) == reference_sample(
        rows, [], HashedNgrams(), 10, 20
    )
    assert (
        resample_to_target(
            make_documents_df(spark, []), make_target_df(spark, ["some words"])
        ).collect()
        == []
    )


def test_sampled_documents_resemble_target(spark):
    documents_df = make_documents_df(
        spark,
        [(n, generate_words(n, 40, "ab" if n % 5 == 0 else "xy")) for n in range(200)],
    )
    sampled_df = filter_sampled_documents(
        documents_df,
        resample_to_target(
            documents_df, make_target_df(spark, [generate_words("target", 5000, "ab")])
        ),
    )
    assert sampled_df.columns == documents_df.columns
    assert [row.doc_id % 5 for row in sampled_df.collect()] == [0] * 20


def test_ranking_duplicate_rows_does_not_skew_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents_df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "if(id < 6000, 0, id) AS doc_id", "'a b c' AS text"
    )
    with metered(spark) as metrics:
        resampled_df = resample_to_target(
            documents_df, make_target_df(spark, ["a"]), percent=100, min_words=1
        )
        assert sorted(row.rank for row in resampled_df.collect()) == list(
            range(1, 12_001)
        )
    assert max(metrics.shuffled_rows) < 3000


def test_global_row_number_follows_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_global_row_number(
        spark.range(500).withColumns({"part": F.lit("x")}), "number", F.desc("id")
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n, "x", 500 - n) for n in range(500)
    ]


def test_invalid_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="shortest"):
        HashedNgrams(2, 1)
    with pytest.raises(ValueError, match="percent"):
        resample_to_target(
            make_documents_df(spark, []), make_target_df(spark, []), percent=101
        )
