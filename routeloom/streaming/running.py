"""Helpers for reading tables as streams and starting streaming queries."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routeloom.execution import overridden, task_count
from routeloom.schemas import TABLE_SCHEMAS
from routeloom.sources.storage import OutputLayout, new_scratch_path
from routeloom.sources.tables import read_table, table_path

MIN_REPLAY_FILE_ROWS = 100_000

# Keep unbounded state on executor disks with RocksDB, and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, as in a backfill.

    The file source consumes whole files, so a table with too few is first split into more files in a scratch directory.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < max(2, n_batches):
        path = new_scratch_path(spark)
        rows_per_batch = ceil(df.count() / n_batches)
        rows_per_file = ceil(
            rows_per_batch / task_count(spark, rows_per_batch, MIN_REPLAY_FILE_ROWS)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, table_name, ceil(len(df.inputFiles()) / n_batches)
    )


def start(
    writer: DataStreamWriter, layout: OutputLayout, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query from its checkpoint. Trigger every ``interval``, or if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", layout.progress(name))
        .trigger(**trigger)
        .start()
    )


def override_state_store_conf(
    spark: SparkSession, n_partitions: int, on_disk: bool = False
) -> AbstractContextManager:
    """Configure the state store for queries started in this context, restoring the session config on exit.

    Otherwise a query permanently keeps one state store per session shuffle partition, however small its state is.
    """
    overrides = {"spark.sql.shuffle.partitions": str(n_partitions)} | (
        ROCKSDB_STATE_STORE_CONF if on_disk else {}
    )
    return overridden(spark, overrides)
