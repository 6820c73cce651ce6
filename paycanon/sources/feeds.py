"""Read and write squad CSV exports: ``<folder>/<squad>.csv``, or any number of files in ``<folder>/<squad>/``.

Files follow RFC 4180, are UTF-8 encoded and may be compressed. Values are read as untrimmed strings.
Batch and streaming jobs share a reader that parses each file once using its own header, so a squad
may add, drop or reorder columns between files. Quoted values may contain line breaks, so each file
is read by a single task. Split large exports into multiple files for parallelism.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from paycanon.adapters import SQUADS, Adapter, Registry
from paycanon.errors import FeedError
from paycanon.sources import filesystem
from paycanon.sources.csv_records import RECORD_SCHEMA, parse_files
from paycanon.workers import prepare_workers

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Spark's split size is at least openCostInBytes, so a huge value prevents splitting. Tasks get as many files as fit.
_WHOLE_FILE_CONF = {
    "spark.sql.files.openCostInBytes": 2**38,
    "spark.sql.files.maxPartitionBytes": 4 * 2**38,
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    # This option defaults to the NUL character, which the writer would then treat specially.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_feeds(
    spark: SparkSession, folder: str, registry: Registry = SQUADS
) -> list[tuple[str, DataFrame]]:
    """Read each registered squad's feed and return ``(squad, DataFrame)`` pairs.

    Raises:
        FeedError: A squad has no export, or only empty files.
    """
    reader = whole_file_session(spark).read.options(**_TEXT_READ_OPTIONS)

    def read_feed(adapter: Adapter) -> tuple[str, DataFrame]:
        candidate_paths = (f"{folder}/{adapter.squad}", f"{folder}/{adapter.squad}.csv")
        paths = [
            filesystem.literal(path)
            for path in candidate_paths
            if filesystem.exists(spark, path)
        ]
        if not paths or (lines_df := reader.text(paths)).isEmpty():
            raise FeedError(f"no export of squad {adapter.squad} in {folder}")
        return adapter.squad, _parse_feed_lines(spark, lines_df, adapter)

    return list(map(read_feed, registry))


def stream_feeds(
    spark: SparkSession,
    folder: str,
    registry: Registry = SQUADS,
    files_per_batch: int = 1000,
) -> list[tuple[str, DataFrame]]:
    """Return a ``(squad, streaming DataFrame)`` pair for the files arriving in each registered squad's folder."""
    reader = whole_file_session(spark).readStream.options(
        **_TEXT_READ_OPTIONS, **filesystem.file_stream_options(files_per_batch)
    )

    def stream_feed(adapter: Adapter) -> tuple[str, DataFrame]:
        if not filesystem.exists(spark, path := f"{folder}/{adapter.squad}"):
            raise FeedError(f"no folder of squad {adapter.squad} in {folder}")
        return adapter.squad, _parse_feed_lines(
            spark, reader.text(filesystem.literal(path)), adapter
        )

    return list(map(stream_feed, registry))


def write_feed(
    rows: DataFrame,
    path: str,
    rows_per_file: int = 100_000,
    compression: str | None = None,
) -> None:
    """Write a DataFrame of string columns to a new folder, in the CSV dialect that this module reads."""
    rows.write.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, compression=compression
    )


def whole_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session with file splitting disabled. A scan keeps the config of the session that created it."""
    new_session = prepare_workers(spark).newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
        | _WHOLE_FILE_CONF
    ).items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def _parse_feed_lines(
    spark: SparkSession, lines_df: DataFrame, adapter: Adapter
) -> DataFrame:
    """Parse lines scanned by the cloned session into a DataFrame bound to the caller's session."""
    is_first_split = col("_metadata.file_block_start") == 0
    file_path = when(is_first_split, col("_metadata.file_path")).otherwise(
        raise_error("a CSV file was split among tasks")
    )
    view_name = f"lines_{uuid.uuid4().hex}"
    lines_df.select(
        file_path.alias("file"), col("value").cast("binary").alias("line")
    ).createGlobalTempView(view_name)
    try:
        shared_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return shared_df.mapInArrow(
            partial(parse_files, required=adapter.required), RECORD_SCHEMA
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
