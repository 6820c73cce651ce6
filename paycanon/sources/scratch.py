"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. This module also holds the library's only call that
deletes, and it deletes nothing but folders that the same object created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from paycanon.errors import JobError
from paycanon.session import is_local
from paycanon.sources import filesystem
from paycanon.sources.tables import PARQUET_OPTIONS, read_table

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each SparkContext with an active ``leaving_nothing`` block to the parent of its work folders.
_job_folders: dict[int, str | None] = {}


def library_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the session's checkpoint folder.

    If none is configured, only local sessions fall back to a temporary folder, deleted on process exit.
    """
    sc = spark.sparkContext
    if not (
        folder := spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    ):
        if not is_local(spark):
            raise JobError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_get_process_temp_dir().name)
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/paycanon"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="paycanon-", ignore_cleanup_errors=True)


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is only cleaned up if requested within :func:`leaving_nothing`."""
    parent = _job_folders.get(id(spark.sparkContext)) or library_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new folder and read it back.

    This truncates its lineage and gives the planner accurate size statistics: in a join, the table
    is broadcast if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise.
    """
    spark = df.sparkSession
    path = path or work_folder(spark, "step")
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return read_table(spark, path, df.schema)


class RunFolderTracker:
    """Tracks the folders created by a run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> str:
        """Create and track a folder. Pre-existing folders are not tracked."""
        fs, hadoop_path = filesystem.get_fs_and_path(self._spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._created.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete the folder only if this run created it."""
        if path in self._created:
            fs, hadoop_path = filesystem.get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._created.remove(path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new work folder and delete it on exit. DataFrames that read from it are only valid inside the block."""
    tracker = RunFolderTracker(spark)
    path = tracker.create(work_folder(spark, label))
    try:
        yield path
    finally:
        tracker.release(path)


@contextmanager
def leaving_nothing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables that the application's operators wrote inside the block.

    DataFrames returned by operators may depend on these tables, so write or show them inside the block.
    """
    context_id = id(spark.sparkContext)
    previous_folder = _job_folders.get(context_id)
    with temporary_folder(spark, "job") as folder:
        _job_folders[context_id] = folder
        try:
            yield
        finally:
            _job_folders[context_id] = previous_folder
