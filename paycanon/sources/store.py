"""The canonical store: events in Parquet, partitioned by ``event_date`` and ``payment_type``."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from paycanon.schema import STORED_EVENT
from paycanon.session import run_concurrently, temporary_defaults
from paycanon.sources import filesystem
from paycanon.sources.scratch import RunFolderTracker, materialize
from paycanon.sources.tables import Partition, PartitionedTable, empty_table, read_table

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("event_date", "payment_type")

# Spark's readers skip names that start with an underscore.
_JOURNAL_DIR = "_journal"
_READY_MARKER = "READY"
_APPLIED_MARKER = "APPLIED"

_REPLACED_PARTITIONS_SCHEMA = StructType(
    [
        *(STORED_EVENT[name] for name in PARTITION_COLUMNS),
        StructField("files", IntegerType()),
    ]
)


def event_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with zstd, which compresses IDs and JSON well, unless the session sets a codec."""
    return temporary_defaults(spark, {"spark.sql.parquet.compression.codec": "zstd"})


class EventStore(PartitionedTable):
    """The partitioned event table, with a write-ahead journal that makes overwrites and rewrites recoverable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORED_EVENT, PARTITION_COLUMNS)

    def read_as_found(self) -> list[DataFrame]:
        """Read all rows, returning one DataFrame per schema inferred from the files.

        Schemas are merged on the cluster. File groups with conflicting types or unknown columns are
        bisected to isolate the offending files, so a valid store needs only one read of each footer.
        """
        if (events_df := self.read()).isEmpty():
            return [events_df]
        paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
        pending = [[self.path]]
        while pending:
            path_groups, pending = pending, []
            schemas = run_concurrently(
                self.spark,
                [partial(self._common_schema, paths) for paths in path_groups],
            )
            for paths, schema in zip(path_groups, schemas):
                is_valid = schema is not None and set(schema.names) <= set(
                    self.schema.names
                )
                if (
                    not is_valid
                    and paths == [self.path]
                    and len(files := filesystem.input_files(events_df)) > 1
                ):
                    paths = files
                if is_valid or len(paths) == 1:
                    paths_by_schema[schema] += paths
                else:
                    pending += [paths[: len(paths) // 2], paths[len(paths) // 2 :]]
        return [
            self._scan(self.spark.read.schema(schema), paths)
            for schema, paths in paths_by_schema.items()
        ]

    def _common_schema(self, paths: Sequence[str]) -> StructType | None:
        try:
            return self._scan(
                self.spark.read.option("mergeSchema", "true"), paths
            ).schema
        except (AnalysisException, Py4JJavaError) as exc:
            if "CANNOT_MERGE" in str(exc):
                return None
            raise

    def _scan(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(filesystem.literal, paths))

    def append(self, rows: DataFrame) -> None:
        self.recover()
        super().append(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the store with ``rows``. After a crash, :meth:`recover` leaves all the old rows or all the new."""
        self.recover()
        if self.partitions():
            with self.rewriting() as transaction:
                transaction.add(rows)
            return
        # With no existing rows to protect, write directly. Applying the empty journal entry rolls the write back.
        tracker, entry_path = self._new_entry()
        self._mark_ready(entry_path)
        try:
            super().append(rows)
        except Exception:
            self._apply(entry_path)
            raise
        self._mark_applied(entry_path)
        tracker.release(entry_path)

    def replace_partitions(
        self, rows: DataFrame, extra_partitions: Collection[Partition] = ()
    ) -> None:
        self.recover()
        super().replace_partitions(rows, extra_partitions)

    @contextmanager
    def rewriting(self) -> Iterator[RewriteTransaction]:
        """Yield a transaction that stages new data for some or all partitions, and commit it on exit.

        Overwriting a partition deletes its old files, which hold the only copy of the retained rows.
        The new data is therefore journaled first, so :meth:`recover` can finish an interrupted commit.
        """
        self.recover()
        tracker, entry_path = self._new_entry()
        try:
            yield RewriteTransaction(self, entry_path)
        except BaseException:
            tracker.release(entry_path)
            raise
        self._mark_ready(entry_path)
        self._apply(entry_path)
        tracker.release(entry_path)

    def unfinished(self) -> set[str]:
        """Return the journal entries of interrupted or in-progress writes."""
        return self._marked(_READY_MARKER) - self._marked(_APPLIED_MARKER)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Called before every write."""
        for entry_path in self.unfinished():
            log.warning("finishing the interrupted rewrite %s", entry_path)
            self._apply(entry_path, resumed=True)

    def _write(self, rows: DataFrame, replace: bool) -> None:
        with event_compression(rows.sparkSession):
            super()._write(rows, replace)

    def _new_entry(self) -> tuple[RunFolderTracker, str]:
        self.require_partitioned()
        tracker = RunFolderTracker(self.spark)
        return tracker, tracker.create(f"{self.path}/{_JOURNAL_DIR}/{uuid.uuid4().hex}")

    def _apply(self, entry_path: str, resumed: bool = False) -> None:
        paths = [
            filesystem.literal(path)
            for path in filesystem.glob_paths(self.spark, entry_path, "rows-*")
        ]
        rows = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )
        if filesystem.exists(self.spark, f"{entry_path}/partitions"):
            self._publish(
                rows,
                read_table(
                    self.spark, f"{entry_path}/partitions", _REPLACED_PARTITIONS_SCHEMA
                ),
                resumed,
            )
        else:
            super().replace_partitions(rows, self.partitions())
        self._mark_applied(entry_path)

    def _publish(self, rows: DataFrame, targets_df: DataFrame, resumed: bool) -> None:
        """Overwrite the partitions listed in ``targets_df``, and append rows that belong to other partitions."""
        to_overwrite = self.partitions_of(targets_df)
        staged_partitions = self.partitions_of(rows)
        overwrite_df = rows.filter(self.is_among(to_overwrite))
        new_df = rows.filter(~self.is_among(to_overwrite))
        if not targets_df.filter("files IS NOT NULL").isEmpty():
            self.replace_files(overwrite_df, targets_df)
        elif to_overwrite:
            super().replace_partitions(overwrite_df, to_overwrite - staged_partitions)
        if to_append := staged_partitions - to_overwrite:
            if resumed:
                # These IDs were new, so any already in the store were written by the interrupted attempt.
                new_df = new_df.join(
                    self.read_partitions(to_append).select("event_id").distinct(),
                    "event_id",
                    "left_anti",
                )
            super().append(new_df)

    def _mark_ready(self, entry_path: str) -> None:
        filesystem.write_bytes(self.spark, f"{entry_path}/{_READY_MARKER}", b"")

    def _mark_applied(self, entry_path: str) -> None:
        """Rename the ready marker to applied, so a partially deleted entry can never appear ready again."""
        filesystem.move(
            self.spark,
            f"{entry_path}/{_READY_MARKER}",
            f"{entry_path}/{_APPLIED_MARKER}",
        )

    def _marked(self, marker_name: str) -> set[str]:
        markers = filesystem.glob_paths(
            self.spark, self.path, f"{_JOURNAL_DIR}/*/{marker_name}"
        )
        return {marker.rpartition("/")[0] for marker in markers}


@dataclass(frozen=True)
class RewriteTransaction:
    """An uncommitted journal entry. Overwrites the partitions passed to ``take``, or all if it is never called.

    Rows for other partitions are appended, and their event IDs must not already exist in those partitions.
    """

    store: EventStore
    entry: str

    def take(self, partitions_df: DataFrame) -> DataFrame:
        """Register the partitions to overwrite and return their current rows. Call at most once.

        An optional ``files`` column caps each partition's file count. If set, every partition must receive rows.
        """
        targets_df = materialize(
            partitions_df.to(_REPLACED_PARTITIONS_SCHEMA).distinct(),
            f"{self.entry}/partitions",
        )
        return self.store.read_partitions(self.store.partitions_of(targets_df))

    def add(self, rows: DataFrame) -> DataFrame:
        """Stage rows in the journal and return a DataFrame backed by the staged files."""
        with event_compression(rows.sparkSession):
            return materialize(
                rows.selectExpr(*STORED_EVENT.names),
                f"{self.entry}/rows-{uuid.uuid4().hex}",
            )
