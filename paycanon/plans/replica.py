"""Incrementally replicate the event store for disaster recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, conv, count, expr, struct, substring

from paycanon.errors import IntegrityError, JobError
from paycanon.functions.ids import row_digest
from paycanon.schema import EVENT
from paycanon.sources.filesystem import require_disjoint_paths
from paycanon.sources.scratch import materialize
from paycanon.sources.store import PARTITION_COLUMNS, EventStore


def sync_replica(primary: EventStore, replica: EventStore) -> DataFrame:
    """Add, overwrite or clear only the replica partitions whose rows differ from the primary.

    The comparison scans each store once and does not shuffle event rows. An interrupted sync is safe to
    rerun. Returns each partition's ``action`` and the replica's ``rows_before`` and ``rows_after``.

    Raises:
        JobError: The primary has an incomplete rewrite.
        IntegrityError: A written partition's checksum does not match the primary.
    """
    require_disjoint_paths(primary.spark, primary.path, replica.path)
    if primary.unfinished():
        raise JobError(
            f"{primary.path} is being rewritten; let that job finish, or recover the store"
        )
    replica.recover()
    primary_checksums = _compute_partition_checksums(primary.read(), "wanted")
    replica_checksums = _compute_partition_checksums(
        replica.read(missing_ok=True), "before"
    )
    action_sql = """CASE WHEN before IS NULL THEN 'added' WHEN wanted IS NULL THEN 'removed'
                     WHEN before = wanted THEN 'unchanged' ELSE 'replaced' END"""
    sync_plan = materialize(
        primary_checksums.join(
            replica_checksums, list(PARTITION_COLUMNS), "full"
        ).withColumn("action", expr(action_sql))
    )

    changes = sync_plan.filter("action <> 'unchanged'")
    if partitions := replica.partitions_of(changes):
        replica.replace_partitions(primary.read_partitions(partitions), partitions)
        written_checksums = _compute_partition_checksums(
            replica.read_partitions(partitions), "after"
        )
        if (
            mismatch := changes.join(written_checksums, list(PARTITION_COLUMNS), "left")
            .filter("NOT after <=> wanted")
            .first()
        ):
            raise IntegrityError(
                f"{replica.path} still differs from the primary in {mismatch[:2]}"
            )
    summary = sync_plan.selectExpr(
        *PARTITION_COLUMNS,
        "action",
        "before.rows rows_before",
        "wanted.rows rows_after",
    )
    return summary.fillna(0)


def _compute_partition_checksums(events: DataFrame, output_col: str) -> DataFrame:
    """Compute a checksum per partition from its row count and digest sums, independent of row and file order."""
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16)
    ]
    checksum = struct(
        count("*").alias("rows"), array(*map(F.sum, digest_chunks)).alias("sums")
    )
    return (
        events.withColumn("digest", row_digest(EVENT))
        .groupBy(*PARTITION_COLUMNS)
        .agg(checksum.alias(output_col))
    )
