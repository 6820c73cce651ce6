"""Unpartitioned and partitioned Parquet tables, always read with an explicit schema."""

from __future__ import annotations

import random
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructType

from paycanon.errors import JobError
from paycanon.session import (
    run_concurrently,
    temporary_defaults,
    apply_performance_defaults,
)
from paycanon.sources import filesystem

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]

# The partition value that Spark writes for an empty string and reads back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# These event fields are nearly unique, so Parquet dictionary encoding only slows down writes.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (
        "event_id",
        "source_event_id",
        "correlation_id",
        "idempotency_key",
        "raw_payload",
    )
}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder, with columns in schema order."""
    return (
        apply_performance_defaults(spark)
        .read.schema(schema)
        .parquet(filesystem.literal(path))
        .selectExpr(*schema.names)
    )


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` in an output folder, and read it back."""
    spark = apply_performance_defaults(frame.sparkSession)
    frame.write.mode("overwrite").parquet(f"{folder}/{name}")
    return read_table(spark, f"{folder}/{name}", frame.schema)


def write_tables(frames: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with :func:`write_table`."""
    spark = next(iter(frames.values())).sparkSession
    write_tasks = [
        partial(write_table, frame, folder, name) for name, frame in frames.items()
    ]
    return dict(zip(frames, run_concurrently(spark, write_tasks)))


def write_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    kind: str,
    replace: bool,
    **options: str,
) -> None:
    """Append rows to their partitions, or overwrite those partitions, using the file format ``kind``."""
    writer = rows.write.format(kind).options(**options).partitionBy(*columns)
    if replace and filesystem.has_match(rows.sparkSession, path, f"{columns[0]}=*"):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        # A new attempt ID prevents the commit from picking up task files left by a crashed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = writer.mode("append").option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
    # Per-file overhead dominates small writes, so they also benefit from running on all cores.
    with temporary_defaults(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        writer.save(path)


def rebalance_for_write(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per partition. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *columns)


class PartitionedTable:
    """A single-writer Parquet table with Hive-style ``column=value`` partitions.

    Spark stages new files and swaps a partition only after the whole write succeeds, so a failed
    write leaves the table unchanged. Files outside partition folders are never modified.
    Tables with only a few partitions can disable the pre-write ``shuffle``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        columns: Sequence[str],
        shuffle: bool = True,
    ) -> None:
        self.spark = apply_performance_defaults(spark)
        self.path = path
        self.schema = schema
        self.columns = tuple(columns)
        self.shuffle = shuffle

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read all rows. For reads, the path may also point to an unpartitioned copy of the table."""
        if missing_ok and not filesystem.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        rows = read_table(self.spark, self.path, self.schema)
        is_partitioned = filesystem.has_match(
            self.spark, self.path, f"{self.columns[0]}=*"
        )
        return self._with_empty_values(rows) if is_partitioned else rows

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        folders = [
            filesystem.literal(path)
            for key, path in self._folders().items()
            if key in partitions
        ]
        if not folders:
            return empty_table(self.spark, self.schema)
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return self._with_empty_values(rows.selectExpr(*self.schema.names))

    def files(self) -> DataFrame:
        """Return one row per non-empty data file, with its partition values, ``path`` and size in ``bytes``."""
        rows = self.spark.read.schema(self.schema).parquet(
            filesystem.literal(self.path)
        )
        metadata_df = rows.selectExpr(
            *self.columns, "_metadata.file_path AS path", "_metadata.file_size AS bytes"
        )
        return self._with_empty_values(metadata_df.distinct())

    def has_rows(self) -> bool:
        return not self.read(missing_ok=True).isEmpty()

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``rows``. Only one tuple per partition reaches the driver."""
        return set(
            map(
                tuple,
                rows.select(*self.columns)
                .distinct()
                .select(*self._as_text())
                .collect(),
            )
        )

    def is_among(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return concat_ws("/", *self._as_text()).isin(
            ["/".join(partition) for partition in partitions]
        )

    def partitions(self) -> set[Partition]:
        """Return all partitions that have a folder, including those with no rows."""
        return set(self._folders())

    def append(self, rows: DataFrame) -> None:
        self._write(self._arranged(rows), replace=False)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace_partitions(rows, self.partitions())

    def replace_partitions(
        self, rows: DataFrame, extra_partitions: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any ``extra_partitions`` that receive no rows."""
        to_truncate = (
            set(extra_partitions) - self.partitions_of(rows)
            if extra_partitions
            else set()
        )
        self._write(self._arranged(rows), replace=True)
        if to_truncate:
            self._vacate(to_truncate)

    def replace_files(self, rows: DataFrame, targets_df: DataFrame) -> None:
        """Overwrite partitions, capping the file count of each at its ``files`` value in ``targets_df``."""
        joined_df = rows.join(targets_df, list(self.columns))
        self._write(
            joined_df.repartition(
                *self.columns, pmod(xxhash64(*self.schema.names), "files")
            ),
            replace=True,
        )

    def require_partitioned(self) -> None:
        if filesystem.has_match(self.spark, self.path, "*.parquet"):
            raise JobError(
                f"{self.path} holds a flat table, whose rows partition folders would hide"
            )

    def _vacate(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions in one job by overwriting the non-empty ones with a marker file that readers skip."""
        non_empty_df = self.read_partitions(partitions).select(*self.columns).distinct()
        markers_df = non_empty_df.withColumn(
            "note", lit("A later write left this partition without rows.")
        )
        write_partitions(
            markers_df,
            self.path,
            self.columns,
            "text",
            True,
            **{"mapreduce.output.basename": "_vacated"},
        )

    def _as_text(self) -> list[Column]:
        return [coalesce(col(name).cast("string"), lit("")) for name in self.columns]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            rebalance_for_write(rows.selectExpr(*self.schema.names), self.columns)
            if self.shuffle
            else rows
        )

    def _write(self, rows: DataFrame, replace: bool) -> None:
        self.require_partitioned()
        rows = rows.selectExpr(*self.schema.names)
        write_partitions(
            rows, self.path, self.columns, "parquet", replace, **PARQUET_OPTIONS
        )

    def _folders(self) -> dict[Partition, str]:
        folders = {}
        for path in filesystem.glob_paths(
            self.spark, self.path, "/".join(f"{name}=*" for name in self.columns)
        ):
            values = (
                name.partition("=")[2] for name in path.split("/")[-len(self.columns) :]
            )
            folders[
                tuple(
                    "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
                    for value in values
                )
            ] = path
        return folders

    def _with_empty_values(self, rows: DataFrame) -> DataFrame:
        string_columns = [
            name for name in self.columns if self.schema[name].dataType == StringType()
        ]
        return rows.fillna("", string_columns) if string_columns else rows
