"""File and directory utilities built on the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from paycanon.errors import JobError


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in a path so readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether :func:`glob_paths` would match anything, without fetching the paths."""
    fs, hadoop_path = get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise JobError(f"cannot move {source} to {target}")


def input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's sorted input file paths, reusing Spark's existing file listing."""
    return sorted(map(unquote, df.inputFiles()))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty, non-hidden files without opening them."""
    return spark.read.load(
        literal(path), "binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def file_stream_options(files_per_batch: int) -> dict[str, str | int]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest one."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``JobError`` if the source and target paths are equal or one contains the other."""
    shorter_path, longer_path = sorted(
        (_qualify_path(spark, source), _qualify_path(spark, target)), key=len
    )
    if longer_path.startswith(shorter_path):
        raise JobError(f"the output {target} must lie apart from the source {source}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
