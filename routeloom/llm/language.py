"""Language identification using word frequencies with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word backs
off to the mean score of its known character n-grams, at the highest order that has a match. A text's score is the
mean over all its words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    slice_texts_by_bytes,
)
from routeloom.llm.frames import broadcast_per_worker, sanitized_text
from routeloom.sources.stages import staging

UNDETERMINED = "und"
MAX_ORDER = 4
MIN_FREQUENCY = 1e-6
MIN_SCORE = 0.5
MAX_MODEL_BYTES = 2**30

_BYTES_PER_ENTRY = 32
_FEATURES_PER_BATCH = 2**14
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse feature-by-language table for words, or for n-grams of one order.

    ``offsets`` delimits each feature's entries, one per language that has the feature. ``gains`` holds the log ratio of
    each entry's frequency to the frequency assumed for unseen features.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def find(self, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``features`` and return the input positions of the matches and their ids in the table."""
        feature_ids = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        return np.flatnonzero(feature_ids >= 0), feature_ids[feature_ids >= 0]

    def add_gains(
        self, feature_ids: np.ndarray, scores: np.ndarray, columns: np.ndarray
    ) -> None:
        """Add each feature's gains in place to ``scores`` (one row per language), at its entry in ``columns``."""
        for start in range(0, len(feature_ids), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            sizes = (
                self.offsets[feature_ids[batch] + 1] - self.offsets[feature_ids[batch]]
            )
            entries = ranges(self.offsets[feature_ids[batch]], sizes)
            np.add.at(
                scores,
                (self.languages[entries], columns[batch].repeat(sizes)),
                self.gains[entries],
            )


@dataclass(frozen=True)
class LanguageModel:
    """Frequency tables for the sorted ``languages``: ``tables[0]`` holds words and ``tables[n]`` holds n-grams."""

    languages: Sequence[str]
    tables: Sequence[FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its score. Texts must be lowercase, single-spaced words."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_words = pc.binary_length(texts).to_numpy() > 0
        if self.languages and has_words.any():
            words = pc.split_pattern(texts.filter(has_words), " ")
            n_words = pc.list_value_length(words).to_numpy()
            encoded = words.flatten().dictionary_encode()
            word_scores, is_scored = self._score_words(encoded.dictionary)
            text_idx = lengths_to_parent_indices(n_words)
            word_ids = encoded.indices.to_numpy()
            mean_scores = (
                _sum_by_group(word_scores, word_ids, text_idx, len(words)) / n_words
            )
            top_probability = 1 / np.exp(mean_scores - mean_scores.max(axis=0)).sum(
                axis=0
            )
            labels[has_words] = np.array(self.languages, object)[
                mean_scores.argmax(axis=0)
            ]
            scores[has_words] = (
                top_probability * np.bincount(text_idx, is_scored[word_ids]) / n_words
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores and a mask of words with a known feature. Other words score 0 everywhere."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        n_known = np.zeros(len(words), np.float32)
        known_idx, feature_ids = self.tables[_WHOLE_WORD_ORDER].find(words)
        self.tables[_WHOLE_WORD_ORDER].add_gains(feature_ids, scores, known_idx)
        n_known[known_idx] = 1
        for order in range(len(self.tables) - 1, 0, -1):
            unscored_idx = np.flatnonzero(n_known == 0)
            padded = [
                _boundary_padding(order) + word + _boundary_padding(order)
                for word in words.take(unscored_idx).to_pylist()
            ]
            ngrams = [
                word[start : start + order]
                for word in padded
                for start in range(len(word) - order + 1)
            ]
            known_idx, feature_ids = self.tables[order].find(
                pa.array(ngrams, pa.string())
            )
            word_idx = unscored_idx[
                lengths_to_parent_indices(
                    [max(0, len(word) - order + 1) for word in padded]
                )[known_idx]
            ]
            self.tables[order].add_gains(feature_ids, scores, word_idx)
            n_known += np.bincount(word_idx, minlength=len(words))
        return scores / np.maximum(n_known, 1), n_known > 0


def train_language_model(
    documents: DataFrame,
    max_order: int = MAX_ORDER,
    min_frequency: float = MIN_FREQUENCY,
) -> LanguageModel:
    """Train a model by counting words and character n-grams up to ``max_order`` in texts with a non-null ``lang``.

    Features are kept if their relative frequency among a language's words, or its n-grams of one order, is at least
    ``min_frequency``. This caps the model at 1 / ``min_frequency`` entries per language and order, regardless of corpus
    size. A value of 0 disables pruning. Unseen features are assigned a tenth of ``min_frequency`` or, if that is 0, a
    tenth of the lowest frequency in the model.

    Duplicate rows are counted each time. With no labelled words, as in an empty table, the model has no languages.
    """
    if not 0 <= min_frequency <= 1:
        raise ValueError("min_frequency must lie between 0 and 1")
    labelled_df = documents.filter(F.isnotnull("lang"))
    words = labelled_df.select(
        F.col("lang").cast("string"), F.explode(_extract_words()).alias("feature")
    )
    with staging(documents.sparkSession) as stage:
        word_counts = stage(
            words.groupBy(
                "lang", F.lit(_WHOLE_WORD_ORDER).alias("order"), "feature"
            ).count()
        )
        ngrams = reduce(
            DataFrame.union,
            (_explode_ngrams(word_counts, order) for order in range(1, max_order + 1)),
        )
        counts = word_counts.union(
            stage(
                ngrams.groupBy("lang", "order", "feature").agg(
                    F.sum("count").alias("count")
                )
            )
        )
        totals = stage(
            counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        )
        frequencies = counts.join(totals, ["lang", "order"]).withColumn(
            "frequency", F.col("count") / F.col("total")
        )
        frequent_features = stage(
            frequencies.filter(F.col("frequency") >= min_frequency).drop(
                "count", "total"
            )
        )
        entry_bytes = (
            F.octet_length("feature") + F.octet_length("lang") + _BYTES_PER_ENTRY
        )
        if (
            frequent_features.agg(F.sum(entry_bytes)).first()[0] or 0
        ) > MAX_MODEL_BYTES:
            raise ValueError(
                "the model would be too large to broadcast: raise min_frequency"
            )
        return _build_model(frequent_features.toArrow(), max_order, min_frequency)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language independently from its full text, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and ``score`` for every input row, regardless of its id. The score ranges from 0
    to 1: the top language's per-word likelihood normalized over all languages, times the fraction of words with a known
    feature. Ties go to the first language by name. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Empty input produces empty output.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` for one of the model's languages, preserving all columns.

    Texts with no letters are always dropped. A model with no languages cannot score the rest, so they are all kept.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    if not model.languages:
        return documents.filter(sanitized_text().rlike(_WORD_PATTERN))
    return documents.filter(
        _predict_language(documents.sparkSession, model)["score"] >= min_score
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitized_text()), F.lit(_WORD_PATTERN), 0)


def _boundary_padding(order: int) -> str:
    """Return the word boundary marker. Unigrams are not padded because the marker alone carries no information."""
    return " " if order > 1 else ""


def _explode_ngrams(word_counts: DataFrame, order: int) -> DataFrame:
    padded = F.concat(
        F.lit(_boundary_padding(order)), "feature", F.lit(_boundary_padding(order))
    )
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order}}}))."), 1)
    return word_counts.select(
        "lang", F.lit(order).alias("order"), F.explode(ngrams).alias("feature"), "count"
    )


def _build_model(
    entries: pa.Table, max_order: int, min_frequency: float
) -> LanguageModel:
    languages = entries["lang"].unique().sort()
    unseen_frequency = (
        min_frequency or entries["frequency"].to_numpy().min(initial=1)
    ) / 10
    tables = []
    for order in range(max_order + 1):
        order_entries = entries.filter(pc.field("order") == order)
        encoded = order_entries["feature"].combine_chunks().dictionary_encode()
        order_entries = order_entries.take(pc.sort_indices(encoded.indices))
        offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy())).astype(
            np.int32
        )
        gains = np.log(order_entries["frequency"].to_numpy() / unseen_frequency).astype(
            np.float32
        )
        tables.append(
            FrequencyTable(
                encoded.dictionary,
                offsets,
                pc.index_in(order_entries["lang"], languages).to_numpy(),
                gains,
            )
        )
    return LanguageModel(languages.to_pylist(), tables)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    get_model = broadcast_per_worker(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_model().predict(texts[batch]) for batch in slice_texts_by_bytes(texts)]
        )

    return predict(F.array_join(_extract_words(), " "))


def _sum_by_group(
    matrix: np.ndarray, columns: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the given columns of ``matrix`` by group, one language at a time to limit memory usage."""
    return np.array([np.bincount(group_ids, row[columns], n_groups) for row in matrix])
