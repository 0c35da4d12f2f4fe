"""Synthetic data and reference implementations shared by the corpus tests."""

import base64
import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.bpe import SPLIT_PATTERN

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "identity",
    "checksum",
    "covered",
    "result",
    "removed",
    "fingerprint",
    "component_id",
    "node",
    "root",
    "score",
    "prediction",
    "feature",
    "count",
    "order",
    "shard",
    "piece",
    "length",
    "digest",
    "rank",
    "side",
    "part",
    "first",
    "sequence",
    "licenses",
    "token_ids",
    "permutation",
    "n_links",
    "Cut_Id",
    "dotted.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "It's 12,345.6  o'clock,we'll SEE...  \n\n  done \n",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße e\u0301 \u0301x \u00a0 \u2003y \u3000 \x85z \x1c\x1f\x00",
    "漢字かな交じり文。🙂👩\u200d👩\u200d👧 ٣٤ ²½",
    "before<|endoftext|>after <|startoftext|>, <|ENDOFTEXT|>",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [np.nan],
    [1.0] * 7 + [-np.inf],
]


def generate_words(
    seed: Hashable, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)
    )


def sentences(seed: Hashable, count: int, words_per_sentence: int = 9) -> str:
    return " ".join(
        generate_words(f"{seed}/{i}", words_per_sentence).capitalize() + "."
        for i in range(count)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    )


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[Sequence], dtype: pa.DataType = pa.float32()
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(dtype)})
    records = [
        {"vec_id": vec_id, "embedding": None if vector is None else list(vector)}
        for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, sentences("long", 6000)),
        (21, sentences("twice", 5)),
    ]
    return [
        *rows,
        rows[-1],
        (21, sentences("same id", 5)),
        (None, sentences("no id", 5)),
        (None, None),
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def load_tiktoken_encoding(
    path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities in float64, with -inf on the diagonal to exclude self-matches."""
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
