"""Store validation and repair jobs. Jobs that modify rows write a new store and leave the source unchanged."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit

from paycanon.adapters import SQUADS, Registry
from paycanon.errors import IntegrityError
from paycanon.functions.times import utc_date
from paycanon.operators import intake, payloads
from paycanon.operators.duplicates import latest_per_event, find_duplicate_ids
from paycanon.operators.rejections import revalidate_records
from paycanon.operators.validation import count_validity
from paycanon.plans.ingest import report_counts
from paycanon.sources.filesystem import require_disjoint_paths
from paycanon.sources.quarantine import write_run
from paycanon.sources.scratch import materialize
from paycanon.sources.store import PARTITION_COLUMNS, EventStore
from paycanon.sources.tables import Partition


def revalidate(store: EventStore, registry: Registry = SQUADS) -> DataFrame:
    """Validate each stored file against the current schema and return one row of valid and invalid event counts."""
    counts = reduce(
        DataFrame.union,
        (count_validity(events, registry) for events in store.read_as_found()),
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))


def deduplicate(source: EventStore, target: EventStore) -> DataFrame:
    """Write one row per event ID to ``target`` and return the written rows with their source count in ``copies``.

    Duplicates are detected from the ID column alone. Only duplicate rows are ranked; all others pass through.
    """
    require_disjoint_paths(source.spark, source.path, target.path)
    events = source.read()
    duplicate_ids = materialize(find_duplicate_ids(events))
    latest_events = latest_per_event(
        events.join(duplicate_ids, "event_id", "left_semi")
    )
    target.replace(
        events.join(duplicate_ids, "event_id", "left_anti").unionByName(latest_events)
    )
    return target.read().join(duplicate_ids, "event_id", "left").fillna(1, "copies")


def repartition_by_utc_date(source: EventStore, target: EventStore) -> DataFrame:
    """Write all events to ``target`` partitioned by UTC date, so date filters can safely prune partitions.

    Returns one row per new partition, where ``moved_in`` counts the events moved from another date.

    Raises:
        IntegrityError: A written partition's row count does not match the expected count.
    """
    require_disjoint_paths(source.spark, source.path, target.path)
    with_utc_date = source.read().withColumns(
        {"filed_under": col("event_date"), "event_date": utc_date("event_timestamp")}
    )
    target.replace(with_utc_date)

    expected = with_utc_date.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("sent"),
        expr("count_if(NOT filed_under <=> event_date) AS moved_in"),
    )
    actual = (
        target.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("events"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )
    summary = materialize(actual.join(expected, list(PARTITION_COLUMNS), "full_outer"))
    if mismatch := summary.filter("NOT events <=> sent").first():
        raise IntegrityError(
            f"{mismatch.sent} rows were sent to {mismatch[:2]}, but it holds {mismatch.events}"
        )
    return summary.select(
        *PARTITION_COLUMNS, "events", "moved_in", "first_event_at", "last_event_at"
    )


def repair_from_payloads(
    source: EventStore, target: EventStore, registry: Registry = SQUADS
) -> None:
    """Write all events to ``target``, rebuilding from the raw payload any that an earlier load parsed incorrectly."""
    require_disjoint_paths(source.spark, source.path, target.path)
    target.replace(payloads.repair_events(source.read(), registry))


def compact(
    store: EventStore, max_small_files: int = 2, small_bytes: int = 64 * 2**20
) -> set[Partition]:
    """Compact in place and return the partitions with more than ``max_small_files`` files under ``small_bytes``.

    Row contents are unchanged. Stop any streaming query first: the store supports only one writer at a time.
    """
    # Target files of twice ``small_bytes``, and always reduce the file count. If the merged files
    # compress enough to count as small again, another pass follows.
    num_files = greatest(
        least(expr(f"sum(bytes) div {2 * small_bytes}"), count("*") - 1), lit(1)
    )
    rewritten: set[Partition] = set()
    while True:
        with store.rewriting() as rewrite:
            fragmented = (
                store.files()
                .groupBy(*PARTITION_COLUMNS)
                .agg(
                    count_if(col("bytes") < small_bytes).alias("small"),
                    num_files.cast("int").alias("files"),
                )
                .filter(col("small") > max(max_small_files, 1))
            )
            if not (
                compacted := store.partitions_of(rewrite.add(rewrite.take(fragmented)))
            ):
                return rewritten
        rewritten |= compacted


def replay_quarantine(
    records: DataFrame,
    recovery_store: EventStore,
    quarantine_folder: str,
    run_time: datetime,
    registry: Registry = SQUADS,
) -> DataFrame:
    """Reprocess each distinct quarantined row once with the current adapters.

    Rows that are now valid overwrite ``recovery_store``, from which ``upsert_events`` can merge them
    into the main store. The rest are written as a new quarantine run with their current errors.
    Returns the validation results for all rows.
    """
    validated = materialize(revalidate_records(records, run_time, registry))
    write_run(
        intake.select_rejected(validated),
        quarantine_folder,
        run_time,
        report_counts(validated, registry),
    )
    recovery_store.replace(intake.select_valid(validated))
    return validated
