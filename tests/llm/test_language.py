import zlib
from collections import Counter, defaultdict
from math import exp, log
from statistics import fmean

import pytest
import regex

from routeloom.llm import queries
from routeloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    generate_words,
)

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "klmnopé𐐨"}
TRAINING_ROWS = [
    (None, generate_words(lang, 400, letters), lang)
    for lang, letters in ALPHABETS.items()
]
MIN_FREQUENCY = 0.001


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "aa"), (2, "1 2 3", "dd"), (3, "xyz xyz", None)]
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows),
        max_order=3,
        min_frequency=MIN_FREQUENCY,
    )


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predictions(
    texts: list[str], min_frequency: float
) -> list[tuple[str, float]]:
    log_probs = defaultdict(dict)
    for _, text, lang in TRAINING_ROWS:
        for order in range(4):
            counts = Counter(
                feature
                for word in text.split()
                for feature in extract_ngrams(word, order)
            )
            for feature, count in counts.items():
                if count / counts.total() >= min_frequency:
                    log_probs[order, feature][lang] = log(count / counts.total())
    min_log_prob = (
        log(min_frequency)
        if min_frequency
        else min(min(by_lang.values()) for by_lang in log_probs.values())
    )

    def score_word(word: str, lang: str) -> float:
        for order in (0, 3, 2, 1):
            if matches := [
                log_probs[order, ngram]
                for ngram in extract_ngrams(word, order)
                if (order, ngram) in log_probs
            ]:
                return fmean(
                    by_lang.get(lang, min_log_prob - log(10)) for by_lang in matches
                )
        return 0

    predictions = []
    for text in texts:
        words = regex.findall(r"\p{L}+", text.lower())
        mean_scores = {
            lang: fmean(score_word(word, lang) for word in words) for lang in ALPHABETS
        }
        best_lang = max(mean_scores, key=mean_scores.get)
        coverage = fmean(score_word(word, "aa") != 0 for word in words)
        predictions.append(
            (
                best_lang,
                coverage
                * exp(mean_scores[best_lang])
                / sum(map(exp, mean_scores.values())),
            )
        )
    return predictions


@pytest.mark.parametrize("min_frequency", [MIN_FREQUENCY, 0])
def test_scoring_backs_off_to_shorter_ngrams(spark, model, min_frequency):
    model = (
        model
        if min_frequency
        else train_language_model(
            make_documents_df(spark, TRAINING_ROWS), 3, min_frequency
        )
    )
    known_word = TRAINING_ROWS[1][1].split()[0]
    texts = [known_word.upper(), "xax", "xyz", f"{known_word}, xyz 12", "É𐐀"]
    texts += [
        generate_words(seed, 1 + seed % 6, "abcdefghijklmnopé𐐨xyz")
        for seed in range(60)
    ]
    actual = sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    expected_languages, expected_scores = zip(
        *reference_predictions(texts, min_frequency), strict=True
    )
    assert [row.lang_pred for row in actual] == list(expected_languages)
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-5)


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_words(1, 20_000, ALPHABETS["aa"])
        + " "
        + generate_words(2, 60_000, ALPHABETS["cc"])
        + " "
        + "o" * 100_000
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, text, "aa")]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    actual = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, not regex.search(r"\p{L}", text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.lang_pred == "und") for row in actual) == Counter(
        expected
    )
    assert all(0 <= row.score <= (row.lang_pred in ALPHABETS) for row in actual)


def test_filter_keeps_only_known_languages(spark, model):
    valid_rows = [
        (doc_id, generate_words(doc_id, 30, letters))
        for doc_id, letters in enumerate(ALPHABETS.values())
    ]
    documents_df = make_documents_df(
        spark, [*valid_rows, (7, None), (8, "12 + 34"), (9, "совсем другой алфавит")]
    )
    assert sorted(filter_by_language_score(documents_df, model).collect()) == sorted(
        make_documents_df(spark, valid_rows).collect()
    )


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    documents_df = make_documents_df(spark, [(1, "some words"), (2, "123")])
    assert sorted(identify_languages(documents_df, empty_model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(documents_df, empty_model).collect()
    ] == [1]
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_words(n, 9),
            "held out" if zlib.crc32(str(n).encode()) % 5 == 0 else "seen",
        )
        for n in range(40)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, lang == "held out", "seen") for doc_id, _, lang in rows
    ]


def test_model_storage_is_sparse_across_languages(spark):
    rows = [
        (
            n,
            generate_words(
                n, 60, "".join(chr(0x4E00 + 9 * n + offset) for offset in range(9))
            ),
            f"l{n}",
        )
        for n in range(300)
    ]
    multilingual_model = train_language_model(make_documents_df(spark, rows))
    assert (
        sum(
            table.gains.nbytes + table.languages.nbytes
            for table in multilingual_model.tables
        )
        < 2_000_000
    )
    actual = identify_languages(
        make_documents_df(spark, rows), multilingual_model
    ).collect()
    assert sorted(row[:2] for row in actual) == [row[::2] for row in rows]


@pytest.mark.parametrize("options", [{}, {"min_frequency": 0}])
def test_high_accuracy_on_held_out_sample_documents(spark, sample_dir, options):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    actual = queries.document_languages(spark, sample_dir, **options).collect()
    assert len(actual) == len(labels)
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id]
            for row in actual
            if row.held_out and row.lang_pred != "und"
        )
        > 0.98
    )
