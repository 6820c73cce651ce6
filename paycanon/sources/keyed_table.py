"""A merge-on-read Parquet table for streaming upserts.

Rewriting a large table for every micro-batch would cost more than processing the batch. Instead,
each batch writes its changed rows to a new folder, and readers select the latest row per key. By
default, every 16 batches are compacted into one folder, every 16 of those are compacted again, and
so on. This keeps both the rewrites per row and the folders per read logarithmic in the batch count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from paycanon.operators.relational import deduplicate_by_key
from paycanon.session import apply_performance_defaults
from paycanon.sources import filesystem
from paycanon.sources.scratch import RunFolderTracker
from paycanon.sources.tables import empty_table

_BATCH_COLUMN = "_batch"

# The first and last batch IDs stored in one folder, inclusive.
_BatchRange = tuple[int, int]


class KeyedTable:
    """A table with one current row per key, written in batches whose IDs increase from 0.

    Rows are deduplicated by key, keeping the highest ``version`` if the table has a version column
    and the row from the latest batch otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: str | None = None,
        fan_in: int = 16,
    ) -> None:
        self.spark = apply_performance_defaults(spark)
        self.path = path
        self.schema = schema
        self.keys = tuple(keys)
        self._version = version or _BATCH_COLUMN
        self._fan_in = fan_in
        self._own = RunFolderTracker(spark)

    def read(self) -> DataFrame:
        return self._current(_drop_nested_ranges(self._complete())).drop(_BATCH_COLUMN)

    def has_batch(self, batch_id: int) -> bool:
        return _contains_batch(self._complete(), batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Does nothing if the batch is already committed."""
        if _contains_batch(committed_ranges := self._complete(), batch_id):
            return
        batch_df = df.to(self.schema).withColumn(
            _BATCH_COLUMN, lit(batch_id).cast("bigint")
        )
        self._write(batch_df, (batch_id, batch_id))
        num_batches = 1
        while (batch_id + 1) % (num_batches * self._fan_in) == 0:
            num_batches *= self._fan_in
        if num_batches > 1:
            self._fold(
                (batch_id + 1 - num_batches, batch_id),
                [*committed_ranges, (batch_id, batch_id)],
            )

    def superseded(self) -> list[str]:
        """Return the folders superseded by compaction. Those from earlier runs must be deleted manually."""
        return self._superseded(self._complete())

    def _superseded(self, ranges: Sequence[_BatchRange]) -> list[str]:
        return [
            self._folder(batch_range)
            for batch_range in sorted(set(ranges) - set(_drop_nested_ranges(ranges)))
        ]

    def _fold(
        self, target_range: _BatchRange, committed_ranges: Sequence[_BatchRange]
    ) -> None:
        # Cleanup from the previous compaction is deferred until now to give readers time to finish.
        for folder in self._superseded(committed_ranges):
            self._own.release(folder)
        input_ranges = [
            bounds
            for bounds in _drop_nested_ranges(committed_ranges)
            if bounds[0] >= target_range[0]
        ]
        self._write(self._current(input_ranges), target_range)

    def _current(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not ranges:
            return empty_table(self.spark, schema)
        folders = [
            filesystem.literal(self._folder(batch_range)) for batch_range in ranges
        ]
        df = self.spark.read.schema(schema).parquet(*folders)
        return (
            df
            if len(ranges) == 1
            else deduplicate_by_key(df, self.keys, greatest=[self._version])
        )

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> None:
        df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._own.create(self._folder(batch_range)))

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batches-{batch_range[0]:09d}-{batch_range[1]:09d}"

    def _complete(self) -> list[_BatchRange]:
        markers = filesystem.glob_paths(self.spark, self.path, "batches-*/_SUCCESS")
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        return [(int(first), int(last)) for _, first, last in name_parts]


def _contains_batch(ranges: Sequence[_BatchRange], batch_id: int) -> bool:
    return any(first <= batch_id <= last for first, last in ranges)


def _drop_nested_ranges(ranges: Sequence[_BatchRange]) -> list[_BatchRange]:
    """Return the batch ranges that are not contained in another range."""
    outer_ranges: list[_BatchRange] = []
    for first, last in sorted(ranges, key=lambda bounds: (bounds[0], -bounds[1])):
        if not outer_ranges or last > outer_ranges[-1][1]:
            outer_ranges.append((first, last))
    return outer_ranges
