"""Read and write rejected rows, stored in one folder per run, e.g. ``2026-04-26T23-04-13Z``.

This library writes JSON Lines under ``<run>/squad=cards/``. It also reads the ``<run>/cards.json``
layout used by single-machine loaders: objects with ``raw`` and ``error`` fields, as a JSON array or
JSON Lines. Earlier runs are retained, and every run has a folder even if it rejected no rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    inline,
    lead,
    length,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    reverse,
    row_number,
    split,
    substr,
    to_json,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from paycanon.functions.json_text import decode_array, is_object
from paycanon.functions.times import (
    MICROS_PER_SECOND,
    to_utc,
    micros_since_midnight,
    utc_date,
)
from paycanon.session import apply_performance_defaults
from paycanon.sources import filesystem
from paycanon.sources.feeds import whole_file_session
from paycanon.sources.json_arrays import ARRAY_SCHEMA, CHUNK_DELIMITER, split_files
from paycanon.sources.scratch import RunFolderTracker
from paycanon.sources.tables import (
    HIVE_DEFAULT_PARTITION,
    rebalance_for_write,
    empty_table,
)

_RECORD = ("raw_json", "error_text", "source_event_id", "error_kind", "bad_fields")
_FILED = StructType(
    [StructField(name, StringType()) for name in (*_RECORD, "raw", "error")]
)
_COUNTS = "_counts.json"

# Run folders created by a partitioned write have this prefix.
_RUN_PREFIX = "run="
_ANY_RUN = f"{{,{_RUN_PREFIX}}}[0-9]*"
_RUN_TIME = "try_to_timestamp(left(run_name, 20), \"yyyy-MM-dd'T'HH-mm-ssX\")"


def write_run(
    records: DataFrame,
    folder: str,
    run_time: datetime,
    counts: Mapping[str, tuple[int, int]],
    batch_id: int | None = None,
) -> None:
    """Write a run's rejected rows, partitioned by ``squad``, and each squad's valid and quarantined ``counts``.

    Rewriting a run overwrites it entirely, so a restart creates no duplicates and a corrected feed
    leaves no stale records. Streaming jobs pass ``batch_id`` to store each batch as a separate run.
    """
    run_path = f"{folder}/{to_utc(run_time):%Y-%m-%dT%H-%M-%SZ}" + (
        "" if batch_id is None else f"-{batch_id:06d}"
    )
    writer = rebalance_for_write(
        _select_output_columns(records), ["squad"]
    ).write.partitionBy("squad")
    writer.option("partitionOverwriteMode", "static").json(run_path, mode="overwrite")
    squad_counts = {
        squad: {"valid": valid, "quarantined": rejected}
        for squad, (valid, rejected) in counts.items()
    }
    filesystem.write_bytes(
        records.sparkSession, f"{run_path}/{_COUNTS}", json.dumps(squad_counts).encode()
    )


def add_runs(records: DataFrame, folder: str) -> None:
    """Write records from multiple runs, partitioned by ``run_ts`` and ``squad``. Existing runs are skipped."""
    output_df = _select_output_columns(records, _run_name().alias("run"))
    with _stage_runs(records.sparkSession, folder) as staging_path:
        rebalance_for_write(output_df, ["run", "squad"]).write.partitionBy(
            "run", "squad"
        ).json(staging_path)


def add_runs_as_arrays(records: DataFrame, folder: str) -> None:
    """Like :func:`add_runs`, but write one JSON array per run and squad, for tools that require that layout."""
    spark = records.sparkSession

    def to_json_string(name: str) -> Column:
        json_array = to_json(array(name))
        return substr(json_array, lit(2), length(json_array) - 2)

    raw = when(is_object("raw_json"), col("raw_json")).otherwise(
        to_json_string("raw_json")
    )
    entry = format_string(
        '  {\n    "raw": %s,\n    "error": %s\n  }', raw, to_json_string("error_text")
    )
    file_window = Window.partitionBy("run", "squad").orderBy("entry")
    prefix = when(row_number().over(file_window) == 1, "[\n")
    suffix = when(lead("entry").over(file_window).isNull(), "\n]").otherwise(",")
    entries_df = records.select(_run_name().alias("run"), "squad", entry.alias("entry"))
    with _stage_runs(spark, folder) as staging_path:
        entries_df.select(
            "run", "squad", concat_ws("", prefix, "entry", suffix)
        ).write.partitionBy("run", "squad").option("maxRecordsPerFile", 0).text(
            staging_path
        )
        for part_file in filesystem.glob_paths(
            spark, staging_path, "run=*/squad=*/part-*"
        ):
            run_path, squad, _ = part_file.rsplit("/", 2)
            filesystem.move(
                spark,
                part_file,
                f"{run_path}/{_escape_hidden_name(squad.removeprefix('squad='))}.json",
            )


def read_quarantine(
    spark: SparkSession, folder: str, latest_only: bool = False
) -> DataFrame:
    """Read all runs, or only the latest, deriving ``run_name``, ``run_ts`` and ``squad`` from the file paths.

    A missing or empty folder yields no records. A malformed file raises an error when the result is evaluated.
    """
    run_glob = _ANY_RUN
    if latest_only and (run_names := list_run_names(spark, folder)):
        run_glob = f"{{,{_RUN_PREFIX}}}{filesystem.literal(run_names[-1])}"
    reader = apply_performance_defaults(spark).read.option(
        "recursiveFileLookup", "true"
    )
    parts = reverse(split("_metadata.file_path", "/"))

    df = empty_table(spark, _FILED).withColumns({"run": lit(""), "squad": lit("")})
    if filesystem.has_match(spark, folder, pattern := f"{run_glob}/squad=*"):
        lines_df = reader.json(
            f"{filesystem.literal(folder)}/{pattern}", _FILED, mode="FAILFAST"
        )
        df = df.union(
            lines_df.select("*", parts[2], regexp_replace(parts[1], "^squad=", ""))
        )
    if filesystem.has_match(spark, folder, pattern := f"{run_glob}/[^_.]*.json"):
        chunks_df = _read_json_chunks(
            spark,
            f"{filesystem.literal(folder)}/{pattern}",
            ~parts[1].startswith("squad="),
        )
        parts = reverse(split("file", "/"))
        df = df.union(
            chunks_df.select(
                inline(_parse_chunk_entries()),
                parts[1],
                regexp_replace(parts[0], r"\.json\z", ""),
            )
        )

    # Decode twice: the squad name is escaped in the file name, and the path is then URL-encoded.
    squad = coalesce(
        nullif(_url_decode(_url_decode(col("squad"))), lit(HIVE_DEFAULT_PARTITION)),
        lit(""),
    )
    normalized_df = df.withColumns(
        {
            "run_name": regexp_replace("run", f"^{_RUN_PREFIX}", ""),
            "squad": squad,
            "raw_json": coalesce("raw_json", "raw"),
            "error_text": coalesce("error_text", "error"),
        }
    )
    return normalized_df.selectExpr(
        "run_name", f"{_RUN_TIME} AS run_ts", "squad", *_RECORD
    )


def list_run_names(spark: SparkSession, folder: str) -> list[str]:
    """Return all run names, oldest first."""
    paths = filesystem.glob_paths(spark, folder, _ANY_RUN)
    return sorted(path.rpartition("/")[2].removeprefix(_RUN_PREFIX) for path in paths)


def read_run_counts(
    spark: SparkSession, folder: str, run_name: str
) -> dict[str, dict[str, int]] | None:
    """Return a run's ``valid`` and ``quarantined`` row counts per squad, or None if they were not recorded."""
    path = f"{folder}/{run_name}/{_COUNTS}"
    return (
        json.loads(filesystem.read_bytes(spark, path))
        if filesystem.exists(spark, path)
        else None
    )


def _select_output_columns(records: DataFrame, *extra_columns: Column) -> DataFrame:
    return records.select(
        *(name for name in _RECORD if name in records.columns), *extra_columns, "squad"
    )


def _run_name() -> Column:
    second_of_day = floor(micros_since_midnight("run_ts") / MICROS_PER_SECOND)
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%sT%02d-%02d-%02dZ", utc_date("run_ts").cast("string"), *time_parts
    )


@contextmanager
def _stage_runs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for a write partitioned by ``run``, then move each new run folder into place."""
    tracker = RunFolderTracker(spark)
    staging_path = tracker.create(f"{folder}/_incoming-{uuid.uuid4().hex}")
    try:
        yield f"{staging_path}/runs"
        for name in set(list_run_names(spark, f"{staging_path}/runs")) - set(
            list_run_names(spark, folder)
        ):
            filesystem.move(
                spark, f"{staging_path}/runs/{_RUN_PREFIX}{name}", f"{folder}/{name}"
            )
    finally:
        tracker.release(staging_path)


def _read_json_chunks(
    spark: SparkSession, pattern: str, is_wanted: Column
) -> DataFrame:
    """Read matching files as small JSON arrays distributed across the cluster, never buffering a whole file."""
    chunks_df = (
        whole_file_session(spark)
        .read.text(pattern, lineSep=CHUNK_DELIMITER)
        .filter(is_wanted)
    )
    is_unsplit = col("_metadata.file_block_start") == 0
    path = when(is_unsplit, col("_metadata.file_path")).otherwise(
        raise_error("a JSON file was split among tasks")
    )
    chunks_df = chunks_df.select(
        path, "_metadata.file_size", col("value").cast("binary")
    ).toDF("file", "size", "piece")
    chunks_df.createGlobalTempView(view_name := f"pieces_{uuid.uuid4().hex}")
    try:
        view_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return view_df.mapInArrow(split_files, ARRAY_SCHEMA).hint("rebalance")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _parse_chunk_entries() -> Column:
    """Parse a JSON array chunk into records, raising an error if it is malformed."""
    error_message = concat(lit("unreadable quarantine file "), "file")
    return coalesce(
        decode_array(col("value").cast("string"), _FILED), raise_error(error_message)
    )


def _escape_hidden_name(name: str) -> str:
    """Percent-encode a leading underscore or dot so that Spark does not treat the file as hidden."""
    return f"%{ord(name[0]):02X}{name[1:]}" if name.startswith(("_", ".")) else name


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
