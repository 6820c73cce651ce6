"""Streaming ingestion of the squads' CSV files, deduplicated by event id.

Deduplication uses Spark's state store, which holds only ids, so the cost of a batch scales with the
batch size rather than the event store size. The state is seeded with the ids in the event store
on the first start. Events that other jobs write later are not tracked.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paycanon.adapters import SQUADS, Registry
from paycanon.operators import intake
from paycanon.operators.duplicates import latest_per_event
from paycanon.plans.ingest import IngestPaths, report_counts
from paycanon.schema import EVENT
from paycanon.session import run_concurrently
from paycanon.sources import filesystem
from paycanon.sources.feeds import stream_feeds
from paycanon.sources.keyed_table import KeyedTable
from paycanon.sources.quarantine import write_run
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.store import EventStore
from paycanon.sources.tables import read_table
from paycanon.streaming import runtime

_COUNTS_SCHEMA = "batch BIGINT, squad STRING, valid BIGINT, quarantined BIGINT"


class FeedIngest:
    """Streams files from ``folders.feeds``, storing its checkpoint and ``counts`` table in ``state_folder``.

    Events use the batch timestamp as their ingestion time unless a fixed ``run_time`` is given. The
    checkpoint pins the list of squads: to add one, start with a new ``state_folder``. A file with
    an invalid header does not fail the stream: all its rows are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: IngestPaths,
        state_folder: str,
        run_time: datetime | None = None,
        registry: Registry = SQUADS,
    ) -> None:
        self.spark = spark
        self.folders = folders
        self.state_folder = state_folder
        self.run_time = run_time
        self.registry = registry
        self.store = EventStore(spark, folders.store)
        self.counts = KeyedTable(
            spark,
            f"{state_folder}/counts",
            StructType.fromDDL(_COUNTS_SCHEMA),
            ["batch", "squad"],
        )
        self._checkpoint = f"{state_folder}/checkpoint"
        self._may_repeat_a_batch = True

    def start(
        self, every: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, process the available files and stop."""
        feeds = stream_feeds(
            self.spark, self.folders.feeds, self.registry, files_per_batch
        )
        validated_df = intake.validate_feeds(feeds, self.run_time, self.registry)
        new_ids_df = runtime.deduplicate_stream(
            intake.select_valid(validated_df), ["event_id"], self._ids_at_first_start()
        )
        self._may_repeat_a_batch = True
        combined_df = validated_df.unionByName(
            new_ids_df.toDF("unseen_id"), allowMissingColumns=True
        )
        return runtime.start(combined_df, self._write_batch, self._checkpoint, every)

    def _ids_at_first_start(self) -> DataFrame:
        """Return a stream that emits the previously stored event ids in its first batch only."""
        path = f"{self.state_folder}/initial-ids"
        schema = StructType([EVENT["event_id"]])
        if not runtime.has_started(self.spark, self._checkpoint):
            self.store.read(missing_ok=True).select("event_id").write.mode(
                "overwrite"
            ).parquet(path)
        return self.spark.readStream.schema(schema).parquet(filesystem.literal(path))

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark, "feed-batch") as staging_dir:
            # Materializing the batch runs the stateful plan once for all three outputs. The rows are then
            # read back in a session with adaptive query execution, which stateful streaming disables.
            materialize(batch_df, f"{staging_dir}/rows")
            staged_df = read_table(self.spark, f"{staging_dir}/rows", batch_df.schema)
            validated_df = staged_df.filter("unseen_id IS NULL")
            new_ids_df = staged_df.filter("unseen_id IS NOT NULL").selectExpr(
                "unseen_id AS event_id"
            )
            writes = [
                partial(self._append, intake.select_valid(validated_df), new_ids_df),
                partial(self._record, validated_df, batch_id),
            ]
            run_concurrently(self.spark, writes)
        self._may_repeat_a_batch = False

    def _record(self, validated_df: DataFrame, batch_id: int) -> None:
        """Write the batch's quarantine run and counts. A replayed batch keeps its original timestamp."""
        if timestamp_row := validated_df.selectExpr(
            "unix_seconds(ingested_at)"
        ).first():
            batch_time = datetime.fromtimestamp(timestamp_row[0], timezone.utc)
            counts = report_counts(validated_df, self.registry)
            write_run(
                intake.select_rejected(validated_df),
                self.folders.quarantine,
                batch_time,
                counts,
                batch_id,
            )
        self.counts.upsert(
            intake.count_by_squad(validated_df).withColumn("batch", lit(batch_id)),
            batch_id,
        )

    def _append(self, events_df: DataFrame, new_ids_df: DataFrame) -> None:
        new_events_df = latest_per_event(events_df).join(
            new_ids_df, "event_id", "left_semi"
        )
        if self._may_repeat_a_batch:
            # The first batch after a start may already be partially written. A replay selects the same
            # rows, so only this batch's partitions need to be checked for duplicates.
            existing_df = self.store.read_partitions(
                self.store.partitions_of(events_df)
            )
            new_events_df = new_events_df.join(
                existing_df.select("event_id").distinct(), "event_id", "left_anti"
            )
        self.store.append(new_events_df)
