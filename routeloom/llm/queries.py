"""Predefined corpus jobs over a directory with the Parquet tables ``documents``, ``embeddings`` and ``benchmark``.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.bpe import ByteBpe, encode_documents
from routeloom.llm.embedding_dedup import group_similar_embeddings
from routeloom.llm.exact_search import build_block_index, search_exact_top_k
from routeloom.llm.fill_in_middle import fill_in_middle, restore_text
from routeloom.llm.language import (
    MIN_FREQUENCY,
    identify_languages,
    train_language_model,
)
from routeloom.llm.licenses import scan_licenses
from routeloom.llm.packing import pack_documents
from routeloom.llm.permutation_index import build_index, search
from routeloom.llm.preferences import format_preferences
from routeloom.llm.resampling import HashedNgrams, resample_to_target
from routeloom.llm.sentence_spans import remove_repeated_spans
from routeloom.llm.simhash import group_near_duplicates
from routeloom.llm.token_matrices import pack_token_matrices, write_token_matrices
from routeloom.llm.tokenizing import JsonTokenizer
from routeloom.sources.storage import resolve_output_layout
from routeloom.sources.tables import table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_LENGTH = 4096
N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
N_FOLDS = 5


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, hashing both outputs for comparison across runs and tokenizers."""
    encoded = encode_documents(
        read_documents(spark, data_dir), _load_byte_bpe(tokenizer_dir), round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at a cosine similarity threshold of 0.95 and flag the one to keep per group."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the permissions they grant."""
    return scan_licenses(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report the removed character count and ranges."""
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), removed_col="removed"
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id", "text", n_removed.alias("n_removed_chars"), "removed"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_embeddings(spark, data_dir)
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
        N_NEIGHBOURS,
    )


def preference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt and two masked completions per conversation from the ``chosen`` and ``rejected`` turn tables."""
    return format_preferences(
        *(
            spark.read.parquet(table_path(data_dir, name))
            for name in ("chosen", "rejected")
        )
    )


def document_languages(
    spark: SparkSession, data_dir: str, min_frequency: float = MIN_FREQUENCY
) -> DataFrame:
    """Train a language classifier, holding out 20% of the documents for evaluation, and predict on all documents.

    Set ``min_frequency`` to 0 to disable pruning of rare words.
    """
    documents = read_documents(spark, data_dir)
    model = train_language_model(
        documents.filter(~is_held_out()), min_frequency=min_frequency
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed byte-level BPE ids and return the saved rows. EOS is the first unused id."""
    bpe = _load_byte_bpe(tokenizer_dir)
    packed = pack_token_matrices(
        read_documents(spark, data_dir), bpe, bpe.vocabulary_size, SEQUENCE_LENGTH
    )
    return write_token_matrices(
        packed, resolve_output_layout(spark, output_dir).result("token_matrices")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    return pack_word_tokens(read_documents(spark, data_dir), tokenizer_dir)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its unigram similarity to the benchmark and take a weighted 10% sample."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return resample_to_target(
        read_documents(spark, data_dir), benchmark, HashedNgrams(shortest=1, longest=1)
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and invert a line-level fill-in-the-middle transform, hashing both texts for comparison across runs."""
    return fill_in_middle(read_documents(spark, data_dir), "line").select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 inner product search over all vectors for each vector whose id is divisible by 50."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return search_exact_top_k(build_block_index(embeddings), queries, N_NEIGHBOURS)


def pack_word_tokens(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the given documents with the same tokenizer and settings as ``packed_sequences``."""
    tokenizer = JsonTokenizer(
        _vocabulary_path(tokenizer_dir, WORD_TOKENIZER_FILE), by_word=True
    )
    return pack_documents(documents, tokenizer, WORD_END_ID, SEQUENCE_LENGTH)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, based on the CRC-32 of its id. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0,
        F.lit(True),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def _load_byte_bpe(tokenizer_dir: str | None) -> ByteBpe:
    return ByteBpe.load(_vocabulary_path(tokenizer_dir, BYTE_RANKS_FILE))


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
