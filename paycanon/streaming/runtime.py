"""Shared streaming utilities: file sources, deduplication and query startup."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paycanon.schema import CHANGE_MESSAGE, STORED_EVENT
from paycanon.session import is_local, temporary_defaults, apply_performance_defaults
from paycanon.sources import filesystem
from paycanon.sources.store import PARTITION_COLUMNS

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A cluster may have only a few executors registered when a stream starts.
_MIN_STATE_PARTITIONS_ON_A_CLUSTER = 32


def stream_events(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream events from an event store or unpartitioned folder. Rewritten files are read as new rows."""
    # Spark puts partition columns last. Matching that order lets a stream start on an empty store.
    column_names = [
        *(name for name in STORED_EVENT.names if name not in PARTITION_COLUMNS),
        *PARTITION_COLUMNS,
    ]
    stream = _stream_files(
        spark,
        folder,
        StructType([STORED_EVENT[name] for name in column_names]),
        files_per_batch,
    )
    return stream.fillna("", "payment_type")


def stream_changes(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream change messages from Parquet files added to a folder."""
    return _stream_files(spark, folder, CHANGE_MESSAGE, files_per_batch)


def _stream_files(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    reader = (
        apply_performance_defaults(spark)
        .readStream.schema(schema)
        .options(**filesystem.file_stream_options(files_per_batch))
    )
    return reader.parquet(filesystem.literal(folder))


def deduplicate_stream(
    stream: DataFrame,
    key_columns: Sequence[str],
    known_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all copies of a hot key to one task. An aggregation combines
    them before the shuffle: a key is new if it has appeared only in the current batch.
    Keys in the ``known_keys_df`` stream are treated as already seen.
    """
    keys_df = stream.selectExpr(
        *key_columns, "unix_micros(current_timestamp()) AS _batch_time"
    )
    if known_keys_df is not None:
        keys_df = keys_df.unionByName(
            known_keys_df.selectExpr(*key_columns, "0L AS _batch_time")
        )
    is_new = expr(
        "min(_batch_time) = max(_batch_time) AND min(_batch_time) > 0 AS _is_new"
    )
    return keys_df.groupBy(*key_columns).agg(is_new).filter("_is_new").drop("_is_new")


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether any batch has been started with this checkpoint."""
    return filesystem.has_match(spark, checkpoint, "offsets/[0-9]*")


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch.

    ``every`` is a trigger interval such as ``"30 seconds"``; None processes the available input and stops.
    On restart Spark may replay the last batch with the same id, so ``write_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    # The shuffle partition count on the first start permanently sets the number of state partitions.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(cores, _MIN_STATE_PARTITIONS_ON_A_CLUSTER)
    )
    with temporary_defaults(
        spark, _STATE_STORE | {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return writer.option("checkpointLocation", checkpoint).start()
