"""Scratch space in shared storage for a corpus operator's intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paycanon.session import temporary_defaults, apply_performance_defaults
from paycanon.sources.scratch import materialize, temporary_folder

_WORKSPACE_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class Workspace:
    """Shared scratch directory for one operator. Materialized steps survive executor loss."""

    folder: str

    def path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table that is deleted with the workspace."""
        return materialize(df, self.path())

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize the operator's output outside the workspace so that it survives cleanup."""
        return materialize(df)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    with temporary_folder(
        apply_performance_defaults(spark), label
    ) as scratch_dir, temporary_defaults(spark, _WORKSPACE_SPARK_CONF):
        yield Workspace(scratch_dir)
