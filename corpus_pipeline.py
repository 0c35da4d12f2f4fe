"""Corpus pipeline from raw documents to training sequences: language filtering, two deduplication passes, and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes texts of any length without truncation. All but the last
preserve the input columns, including extra columns with arbitrary names. Empty input produces empty output.
"""

import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import overridden
from routeloom.llm.frames import unique_column_name
from routeloom.llm.language import (
    MIN_FREQUENCY,
    filter_by_language_score,
    train_language_model,
)
from routeloom.llm.queries import is_held_out, pack_word_tokens, read_documents
from routeloom.llm.sentence_spans import remove_repeated_spans
from routeloom.llm.simhash import drop_near_duplicates
from routeloom.sources.stages import is_finished, mark_finished, write_stage
from routeloom.sources.storage import resolve_output_layout

log = logging.getLogger(__name__)

# Each task holds several off-heap copies of a text batch, and the heap has reached its maximum by the later stages.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def in_small_batches(stage: Callable) -> Callable:
    """Decorate a stage to apply ``SMALL_ARROW_BATCH_CONF``.

    The config is not restored, because the result is evaluated lazily when the caller writes it.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        for setting in SMALL_ARROW_BATCH_CONF.items():
            spark.conf.set(*setting)
        return stage(spark, *args, **kwargs)

    return wrapper


@in_small_batches
def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_frequency: float = MIN_FREQUENCY,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a labelled language.

    If there are no labelled training documents, all texts with a letter are kept. Duplicate rows are kept or dropped
    together.
    """
    return filter_by_language_score(
        docs,
        train_language_model(docs.filter(~is_held_out()), min_frequency=min_frequency),
    )


@in_small_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per group. Also deduplicates identical rows and blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified rows. Other rows are unchanged, including those with a null text or id.
    """
    removed_col = unique_column_name(docs, "removed")
    is_modified = F.size(removed_col) > 0
    cleaned = remove_repeated_spans(docs, removed_col=removed_col).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned.drop(removed_col)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per chunk. Null text is treated as empty."""
    return pack_word_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[tuple[str, Callable]] = STAGES,
) -> DataFrame:
    """Run the stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next.

    Output goes under ``output_dir``, by default a new subdirectory of the shared directory. Rerunning with the same
    directory resumes from the first incomplete stage, so use a new directory for new input.
    """
    layout = resolve_output_layout(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    is_resuming = True
    log.info("the stages are kept in %s", layout.root)
    with overridden(spark, SMALL_ARROW_BATCH_CONF):
        for name, stage in stages:
            path = layout.stage(name)
            if not (is_resuming := is_resuming and is_finished(spark, path)):
                write_stage(stage(spark, docs, sf_dir), path)
                mark_finished(spark, path)
            docs = spark.read.parquet(path)
    return docs
