"""Read and write stages, the intermediate tables passed between jobs."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from queue import Empty, SimpleQueue
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.functions.logic import alias_columns, quoted
from routeloom.functions.periods import Period, in_periods
from routeloom.sources.storage import (
    exists,
    list_names,
    get_modification_time,
    new_scratch_path,
    temporary_folder,
    touch,
)

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]

FINISHED_MARKER = "_FINISHED"
METRICS_PATIENCE_SECONDS = 120

# CSV options for exported stages: UTF-8 with a header row and a pipe as the escape character.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": "|",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
CSV_ROWS_PER_FILE = 1_000_000


def write_stage(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing stage, and read the result back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_stage(rows.sparkSession, path, rows.schema)


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet stage with the columns of ``schema``, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def staged(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table, by default in shared storage so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        stage_ids = count()
        yield lambda rows: staged(rows, f"{temp_dir}/{next(stage_ids)}")


def write_with_metrics[T](
    write_fn: Callable[[DataFrame], T], rows: DataFrame, **metrics: Column
) -> tuple[T, Row]:
    """Return the result of ``write_fn`` and the metrics observed on ``rows`` during the write, avoiding a second scan.

    Spark delivers observed metrics through a listener event that may be dropped under load. On timeout, the metrics
    are recomputed with a separate aggregation.
    """
    observation = Observation()
    metrics_queue = SimpleQueue()
    result = write_fn(rows.observe(observation, *alias_columns(metrics)))
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return result, Row(**metrics_queue.get(timeout=METRICS_PATIENCE_SECONDS))
    except Empty:
        return result, rows.agg(*alias_columns(metrics)).first()


def write_report(findings_df: DataFrame, path: str) -> None:
    """Write a report of non-fatal findings, and log a warning with its path if it is not empty."""
    if not write_stage(findings_df, path).isEmpty():
        log.warning("see the findings in %s", path)


def write_csv_stage(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as CSV, overwriting any existing stage, and read the result back."""
    rows.write.mode("overwrite").options(
        **CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE
    ).csv(path)
    return read_csv_stage(rows.sparkSession, path, rows.schema)


def read_csv_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV stage. Empty strings become null, and a header or value that does not match the schema is an error."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)


def read_feature_csv(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read a CSV using its header for column names. All columns except the ID and ``top_carrier`` must be numeric.

    A missing ID becomes an empty string. Other empty fields and NaN values become null.
    """
    raw_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)

    def parse_column(name: str) -> Column:
        column = F.col(quoted(name))
        if name == id_column:
            return F.coalesce(column, F.lit(""))
        return (
            column
            if name == "top_carrier"
            else F.nanvl(column.cast("double"), F.lit(None))
        )

    return raw_df.select(*[parse_column(name).alias(name) for name in raw_df.columns])


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def replace_periods(
    rows: DataFrame, path: str, periods: Iterable[Period], columns: Sequence[str]
) -> DataFrame:
    """Overwrite the given quarterly partitions with ``rows`` and read those partitions back.

    Unlike a plain dynamic partition overwrite, this also truncates quarters that no longer have any rows.
    """
    spark = rows.sparkSession
    partition_dirs = {
        period: f"{path}/{columns[0]}={period[0]}/{columns[1]}={period[1]}"
        for period in periods
    }
    files_before = {
        folder: list_names(spark, folder) for folder in partition_dirs.values()
    }
    overwrite_partitions(rows, path, columns)
    for folder, files in files_before.items():
        if files and files == list_names(spark, folder):
            write_stage(rows.drop(*columns).limit(0), folder)
    return read_stage(spark, path, rows.schema).filter(
        in_periods(partition_dirs, columns)
    )


def mark_finished(spark: SparkSession, path: str) -> None:
    """Mark the stage at ``path`` as complete and validated. Overwriting the stage removes the marker."""
    touch(spark, f"{path}/{FINISHED_MARKER}")


def is_finished(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{FINISHED_MARKER}")


def get_completion_time(spark: SparkSession, path: str) -> int:
    """Return when the stage at ``path`` was marked finished, in epoch milliseconds, or 0 if it has no marker."""
    return (
        get_modification_time(spark, f"{path}/{FINISHED_MARKER}")
        if is_finished(spark, path)
        else 0
    )
