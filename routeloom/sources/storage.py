"""Path utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from routeloom.execution import get_checkpoint_dir


@dataclass(frozen=True)
class OutputLayout:
    """Directory layout for job outputs under a single root."""

    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def stage(self, name: str) -> str:
        return f"{self.root}/stages/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def result(self, name: str, k: int | None = None) -> str:
        """Return the path of a clustering result. Each cluster count ``k`` has its own subdirectory."""
        return f"{self.root}/results/{name}" + ("" if k is None else f"/k={k}")

    def progress(self, name: str) -> str:
        """Return the path of a job's recovery state: a streaming checkpoint or a record of completed work."""
        return f"{self.root}/progress/{name}"


def resolve_output_layout(spark: SparkSession, output_dir: str | None) -> OutputLayout:
    """Return the layout rooted at ``output_dir``, defaulting to a new scratch directory."""
    return OutputLayout(output_dir or new_scratch_path(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared checkpoint directory, which all executors can access."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/routeloom-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory when the context exits."""
    temp_dir = new_scratch_path(spark)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in epoch milliseconds, according to the file system's clock."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
