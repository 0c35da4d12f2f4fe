"""Collect per-task input and shuffle row counts from Spark's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class JobMetrics:
    """Per-task counts of rows read from storage (``scanned_rows``) and from shuffles (``shuffled_rows``).

    ``shuffles`` holds the number of rows written to each shuffle, with one entry per shuffle rather than per task.
    """

    scanned_rows: list[int] = field(default_factory=list)
    shuffled_rows: list[int] = field(default_factory=list)
    shuffles: list[int] = field(default_factory=list)
    shuffled_bytes: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a ``JobMetrics`` for the jobs run in the block. It is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    _record(spark, job_group, metrics)


def collect_stream_metrics(spark: SparkSession, query: StreamingQuery) -> JobMetrics:
    """Wait for the streaming query to terminate and return the metrics for that run."""
    query.awaitTermination()
    metrics = JobMetrics()
    _record(spark, str(query.runId), metrics)
    return metrics


def _record(spark: SparkSession, job_group: str, metrics: JobMetrics) -> None:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 2**31 - 1).iterator()
        n_written = 0
        while tasks.hasNext():
            if (task_metrics := tasks.next().taskMetrics()).isDefined():
                metrics.scanned_rows.append(
                    task_metrics.get().inputMetrics().recordsRead()
                )
                metrics.shuffled_rows.append(
                    task_metrics.get().shuffleReadMetrics().recordsRead()
                )
                n_written += task_metrics.get().shuffleWriteMetrics().recordsWritten()
                metrics.shuffled_bytes += (
                    task_metrics.get().shuffleWriteMetrics().bytesWritten()
                )
        if n_written:
            metrics.shuffles.append(n_written)
