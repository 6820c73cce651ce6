"""Base classes for materialized views maintained by streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paycanon.errors import JobError
from paycanon.sources.keyed_table import KeyedTable
from paycanon.streaming import runtime


class StreamingView(ABC):
    """A keyed table updated by a streaming query. The table and checkpoint must stay together in one folder."""

    keys: ClassVar[tuple[str, ...]]
    columns: ClassVar[str]
    version: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = StructType.fromDDL(self.columns)
        self.table = KeyedTable(
            spark, f"{folder}/table", schema, self.keys, self.version
        )

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on ``source_df``. Without a trigger interval, process the available input and stop."""
        checkpoint = f"{self.folder}/checkpoint"
        if self.table.has_batch(0) and not runtime.has_started(
            source_df.sparkSession, checkpoint
        ):
            raise JobError(
                f"{self.folder} has a table but no checkpoint, so new batches would pass for old ones"
            )
        return runtime.start(self.follow(source_df), self.apply, checkpoint, every)

    def read(self) -> DataFrame:
        """Read the view as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def follow(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, one per key."""
        return batch_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch into the table."""
        if self.table.has_batch(batch_id):
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self.changed_rows(batch_df), batch_id)


class RunningTotals(StreamingView):
    """A view that accumulates each batch into its ``sums`` columns. Intended for low-cardinality keys such as dates."""

    sums: ClassVar[tuple[str, ...]]

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        increments_df = batch_df.selectExpr(*self.keys, *self.sums, "true AS changed")
        existing_df = self.table.read().selectExpr(
            *self.keys, *self.sums, "false AS changed"
        )
        return (
            increments_df.unionByName(existing_df)
            .groupBy(*self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in self.sums),
                bool_or("changed").alias("changed"),
            )
            .filter("changed")
        )
