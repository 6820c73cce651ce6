"""Ingestion jobs for squad exports: full refresh, date range backfill and upsert by event ID."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, inline, struct

from paycanon.adapters import SQUADS, Registry
from paycanon.errors import FeedError
from paycanon.functions.ids import row_digest
from paycanon.operators import intake
from paycanon.operators.duplicates import latest_per_event
from paycanon.operators.relational import split_by_candidate_keys, prefiltered_anti_join
from paycanon.schema import BAD_HEADER, STORED_EVENT
from paycanon.sources.feeds import read_feeds
from paycanon.sources.quarantine import write_run
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.store import PARTITION_COLUMNS, EventStore, event_compression
from paycanon.sources.tables import Partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestPaths:
    """Paths to the input feeds, the event store and the quarantine."""

    feeds: str
    store: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> IngestPaths:
        return cls(f"{root}/feeds", f"{root}/store", f"{root}/quarantine")


class IngestCounts(NamedTuple):
    """Valid and quarantined row counts for one squad."""

    valid: int = 0
    quarantined: int = 0


class ValidationResult(NamedTuple):
    """A run's valid events, not yet published, and its row counts per squad."""

    events: DataFrame
    counts: dict[str, IngestCounts]


@contextmanager
def screened_feeds(
    spark: SparkSession,
    folders: IngestPaths,
    run_time: datetime,
    registry: Registry = SQUADS,
) -> Iterator[ValidationResult]:
    """Read the exports once, validate them and quarantine invalid rows. This is the first stage of every load.

    Raises:
        FeedError: A feed or a required column is missing, or a header is invalid. Nothing has been written.
    """
    rows = intake.validate_feeds(
        read_feeds(spark, folders.feeds, registry), run_time, registry
    )
    with temporary_folder(spark, "intake") as temp_dir:
        # Unlike caching, writing to storage does not compete with the shuffle for memory and survives executor loss.
        with event_compression(spark):
            validated = materialize(rows, f"{temp_dir}/vetted")
        if (
            bad_header := validated.filter(col("error_kind") == BAD_HEADER)
            .select("error_text", "raw_payload")
            .first()
        ):
            raise FeedError(
                f"{json.loads(bad_header.raw_payload)['_file']}: {bad_header.error_text}"
            )
        counts = report_counts(validated, registry)
        write_run(
            intake.select_rejected(validated), folders.quarantine, run_time, counts
        )
        yield ValidationResult(intake.select_valid(validated), counts)


def report_counts(results: DataFrame, registry: Registry) -> dict[str, IngestCounts]:
    """Log and return the valid and quarantined row counts for every registered squad."""
    counts = dict.fromkeys(registry.squads, IngestCounts())
    counts |= {
        row.squad: IngestCounts(row.valid, row.quarantined)
        for row in intake.count_by_squad(results).collect()
    }
    for squad, (valid, quarantined) in counts.items():
        log.info("%s: %d rows accepted, %d quarantined", squad, valid, quarantined)
    return counts


def ingest(
    spark: SparkSession,
    folders: IngestPaths,
    run_time: datetime,
    registry: Registry = SQUADS,
) -> dict[str, IngestCounts]:
    """Overwrite the whole store with the exports' valid rows, including duplicates.

    The store is published last, so an interrupted run leaves the previous version intact. Retrying
    with the same ``run_time`` does not duplicate quarantine records.
    """
    with screened_feeds(spark, folders, run_time, registry) as result:
        EventStore(spark, folders.store).replace(result.events)
    return result.counts


def backfill(
    spark: SparkSession,
    folders: IngestPaths,
    run_time: datetime,
    start_date: date,
    end_date: date,
    registry: Registry = SQUADS,
) -> set[Partition]:
    """Overwrite and return the partitions in the inclusive date range for which the exports have events."""
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    store = EventStore(spark, folders.store)
    with screened_feeds(spark, folders, run_time, registry) as result:
        incoming = result.events.filter(col("event_date").between(start_date, end_date))
        store.replace_partitions(incoming)
        return store.partitions_of(incoming)


def merge(
    spark: SparkSession,
    folders: IngestPaths,
    run_time: datetime,
    registry: Registry = SQUADS,
) -> DataFrame:
    """Upsert the exports into the store; see :func:`upsert_events`."""
    with screened_feeds(spark, folders, run_time, registry) as result:
        return upsert_events(EventStore(spark, folders.store), result.events)


def upsert_events(store: EventStore, events: DataFrame) -> DataFrame:
    """Upsert events, replacing all stored rows with the same event ID across all partitions.

    The full store scan reads only IDs and ingestion times. An event identical to its only stored row is a
    no-op. Only partitions with deleted rows are rewritten; those with only inserts keep their existing
    files. Returns ``event_id`` and ``action``: ``updated`` if the ID already existed, otherwise ``inserted``.

    IDs determine which rows need ranking or joining; all others are shuffled only once, into their partitions.
    ``events`` is evaluated several times and must be deterministic, such as a materialized table.
    """
    with store.rewriting() as rewrite, temporary_folder(
        store.spark, "merge"
    ) as temp_dir:
        ids = materialize(_classify_incoming_ids(store, events), f"{temp_dir}/ids")
        unique, possible_duplicates = split_by_candidate_keys(
            events, ids.filter("versions > 1"), ["event_id"]
        )
        incoming = unique.unionByName(
            materialize(latest_per_event(possible_duplicates), f"{temp_dir}/chosen")
        )
        matched = ids.filter("action = 'updated'")

        rows_to_write, ids_to_replace = incoming, matched
        if (
            unchanged_ids := _find_unchanged_ids(
                store, incoming, matched, f"{temp_dir}/same"
            )
        ) is not None:
            rows_to_write = prefiltered_anti_join(incoming, unchanged_ids, ["event_id"])
            ids_to_replace = materialize(
                matched.join(unchanged_ids, "event_id", "left_anti"),
                f"{temp_dir}/leaving",
            )
        existing_rows = rewrite.take(ids_to_replace.select(inline("places")))
        rewrite.add(
            prefiltered_anti_join(
                existing_rows, ids_to_replace, ["event_id"]
            ).unionByName(rows_to_write)
        )
        return materialize(ids.select("event_id", "action"))


def _classify_incoming_ids(store: EventStore, events: DataFrame) -> DataFrame:
    """Return one row per incoming ID with its ``action``, incoming ``versions``, stored ``copies`` and ``places``."""
    incoming = events.groupBy("event_id").agg(
        count("*").alias("versions"), F.max("ingested_at").alias("ingested_at")
    )
    _, candidates = split_by_candidate_keys(
        store.read(missing_ok=True), events, ["event_id"]
    )
    # On each side, the deduplicating aggregation and the join share a single shuffle.
    stored = candidates.groupBy("event_id").agg(
        count("*").alias("copies"),
        F.max("ingested_at").alias("stored_at"),
        collect_set(struct(*PARTITION_COLUMNS)).alias("places"),
    )
    return incoming.join(stored, "event_id", "left").withColumn(
        "action", expr("nvl2(copies, 'updated', 'inserted')")
    )


def _find_unchanged_ids(
    store: EventStore, incoming: DataFrame, matched: DataFrame, path: str
) -> DataFrame | None:
    """Return the IDs of events identical to their only stored row, or None if no ingestion time matches."""
    candidates = matched.filter("copies = 1 AND stored_at = ingested_at")
    if not (partitions := store.partitions_of(candidates.select(inline("places")))):
        return None
    digests = ["event_id", row_digest(STORED_EVENT).alias("digest")]
    stored = (
        store.read_partitions(partitions)
        .select(*digests)
        .join(candidates, "event_id", "left_semi")
    )
    return materialize(
        incoming.select(*digests)
        .join(stored, ["event_id", "digest"], "left_semi")
        .drop("digest"),
        path,
    )
