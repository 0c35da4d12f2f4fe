"""Embedding validation and exact cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import collect_bounded
from routeloom.llm.arrays import matrix_from_lists

MAX_DISTINCT_DIMENSIONS = 100_000


def is_valid_embedding() -> Column:
    """Return whether ``embedding`` is non-null, nonzero and free of null, NaN or infinite values. Never returns null."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists("embedding", lambda component: component != 0),
        F.lit(False),
    )


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count vectors per dimension. Cosine similarity requires equal dimensions, so each is a separate population."""
    return dict(
        sorted(
            collect_bounded(
                vectors.groupBy(F.size("embedding")).count(),
                MAX_DISTINCT_DIMENSIONS,
                "vector lengths",
            )
        )
    )


def hash_sample(df: DataFrame, size: int, salt: str) -> DataFrame:
    """Deterministically sample up to ``size`` rows, regardless of partitioning. Each salt gives an independent sample."""
    return df.orderBy(F.xxhash64(F.lit(salt), *df.columns)).limit(size)


@dataclass(frozen=True)
class Vectors:
    """Double-precision vectors and their L2 norms."""

    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array | pa.ChunkedArray) -> "Vectors":
        rows = matrix_from_lists(embeddings).astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        return cls(rows, np.sqrt((rows * rows).sum(axis=1)))

    def __getitem__(self, index: int | slice | np.ndarray) -> "Vectors":
        return Vectors(self.rows[index], self.norms[index])

    def directions(self) -> np.ndarray:
        return self.rows / self.norms[:, None]

    def cosines(self, other: "Vectors") -> np.ndarray:
        """Compute cosine similarity row-wise or against a single vector.

        Unlike a matrix product, this guarantees identical results for identical rows.
        """
        return (self.rows * other.rows).sum(axis=-1) / (self.norms * other.norms)
