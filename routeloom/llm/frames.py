"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import overridden
from routeloom.sources.stages import Stage, staged

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def doc_id_hashes(seed: int) -> list[Column]:
    """Split the SHA-256 of ``seed:doc_id`` into eight unsigned 32-bit integers. A null id is treated as empty."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, start + 1, 8), 16, 10).cast("long")
        for start in range(0, 64, 8)
    ]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def settled(rows: DataFrame, stage: Stage = staged) -> DataFrame:
    """Stage ``rows`` and have Spark delete the upstream shuffle files immediately instead of at garbage collection."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows)


def broadcast_per_worker[T](spark: SparkSession, obj: T) -> Callable[[], T]:
    """Broadcast a large object, such as a model, and return a function that gets the current Python worker's copy.

    The copy, including anything it has cached, is reused across the tasks of a job.
    """
    state_bc = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(obj)})

    def get_worker_copy():
        state = state_bc.value
        if "tool" not in state:
            state["tool"] = pickle.loads(state.pop("pickled"))
        return state["tool"]

    return get_worker_copy
