"""Bucketed grouping of records too numerous and small to be individual Spark rows, such as one per shingle.

Each task buffers its records and emits one row of arrays per bucket. Spark shuffles those rows,
and each bucket is then processed as a whole. Callers should use enough buckets to keep each one
small, and distribute the skewed keys returned by :func:`find_heavy_keys`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from paycanon.llm.arrays import from_lists, run_offsets, stable_argsort, to_lists

MAX_HEAVY_KEYS = 1 << 20

_BUNDLE_BYTES = 16 << 20
# Approximate number of times a key spread thinly across tasks is sampled before it reaches the heavy-key threshold.
_REPORTS_PER_HEAVY_KEY = 16

KeySource = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
Producer = Callable[[pa.RecordBatch], Iterable[pa.Table]]
Reducer = Callable[[pa.Table], pa.Table]


def bundle_by_bucket(
    df: DataFrame, produce: Producer, fields: str, combine: Reducer | None = None
) -> DataFrame:
    """Pack records into rows with a ``bucket`` id and one array column for each of the ``fields``.

    ``produce`` maps an input batch to tables of records containing ``bucket`` and the ``fields``.
    ``combine`` is an optional map-side combiner that reduces a task's records before the shuffle.
    """
    record_schema = StructType.fromDDL(fields)
    array_fields = (
        StructField(field.name, ArrayType(field.dataType)) for field in record_schema
    )
    bundle_schema = StructType([StructField("bucket", IntegerType()), *array_fields])
    arrow_schema = to_arrow_schema(record_schema)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _buffer_tables(
            (table for batch in batches for table in produce(batch)), combine
        ):
            buckets = records["bucket"].to_numpy()
            order = stable_argsort(buckets)
            offsets = run_offsets(buckets[order])
            columns = (
                records.select(arrow_schema.names)
                .cast(arrow_schema)
                .take(order)
                .columns
            )
            list_columns = [
                to_lists(column.combine_chunks(), offsets) for column in columns
            ]
            yield pa.record_batch(
                [buckets[order[offsets[:-1]]].astype(np.int32), *list_columns],
                names=bundle_schema.names,
            )

    return df.mapInArrow(bundle_partition, bundle_schema)


def reduce_buckets(bundles: DataFrame, reduce: Reducer, schema: str) -> DataFrame:
    """Apply ``reduce`` to all records of each bucket."""
    fields = bundles.drop("bucket").columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_bucket(bucket_rows: pa.Table) -> pa.Table:
        return reduce(
            pa.table({name: from_lists(bucket_rows[name])[0] for name in fields})
        ).cast(arrow_schema)

    return bundles.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket by its high 32 bits, leaving the low 32 to distinguish keys within the bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def count_keys(df: DataFrame, extract_keys: KeySource, unit: int = 1) -> DataFrame:
    """Return the count ``n`` of each 64-bit hash ``key``: exact by default, an unbiased estimate if ``unit > 1``.

    Uses threshold sampling (Duffield, Lund and Thorup, 2005): each task rounds a count below ``unit`` up
    to ``unit`` or drops it, preserving its expected value. Most rare keys are therefore never shuffled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        tables = (
            pa.table({"key": keys.view(np.int64)})
            for batch in batches
            for keys in extract_keys(batch)
        )
        for table in _buffer_tables(tables):
            keys, counts = np.unique(table["key"].to_numpy(), return_counts=True)
            is_sampled = counts > rng.integers(unit, size=len(keys), dtype=np.int32)
            yield pa.record_batch(
                {"key": keys[is_sampled], "n": np.maximum(counts[is_sampled], unit)}
            )

    return (
        df.mapInArrow(count_partition, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def find_heavy_keys(
    df: DataFrame, extract_keys: KeySource, min_count: int
) -> Broadcast[np.ndarray]:
    """Broadcast a sorted array of the hashes that are frequent enough to cause bucket skew.

    Keeps at most the ``MAX_HEAVY_KEYS`` most frequent, using an estimate that also detects keys that are
    rare per task but frequent overall. The keys affect only how work is distributed, never the results.
    """
    counts = count_keys(
        df, extract_keys, max(min_count // _REPORTS_PER_HEAVY_KEY, 1)
    ).where(col("n") >= min_count)
    top_keys = counts.orderBy(desc("n"), "key").limit(MAX_HEAVY_KEYS).toArrow()
    return df.sparkSession.sparkContext.broadcast(
        np.sort(top_keys["key"].to_numpy().view(np.uint64))
    )


def _buffer_tables(
    tables: Iterable[pa.Table], combine: Reducer | None = None
) -> Iterator[pa.Table]:
    """Concatenate tables up to a size limit, deferring the flush if ``combine`` shrinks them below half of it."""
    combine = combine or (lambda table: table)
    buffer: list[pa.Table] = []
    buffered_bytes = 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BUNDLE_BYTES:
            buffer = [combine(pa.concat_tables(buffer))]
            buffered_bytes = buffer[0].nbytes
            if 2 * buffered_bytes >= _BUNDLE_BYTES:
                yield buffer.pop()
                buffered_bytes = 0
    if buffered_bytes:
        yield combine(pa.concat_tables(buffer))
