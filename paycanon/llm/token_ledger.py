"""Token totals by source, language and tokenizer version, updated incrementally without recounting the corpus."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import StructType

from paycanon.llm.tokenizer import Tokenizer
from paycanon.llm.workspace import workspace
from paycanon.session import apply_performance_defaults
from paycanon.sources import filesystem
from paycanon.sources.scratch import materialize
from paycanon.sources.tables import empty_table

GROUP_KEYS = ("source", "lang", "tokenizer_version")

_MEASURES = ("n_documents", "n_tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizer_files: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens`` for each row and version.

    ``tokenizer_files`` maps each version to its file. No special tokens are added, and null text has 0 tokens.
    """
    tokenizers = [
        Tokenizer.load(docs.sparkSession, path) for path in tokenizer_files.values()
    ]

    @arrow_udf("array<bigint>")
    def count_tokens_udf(text: pa.Array) -> pa.Array:
        counts = np.stack(
            [np.diff(tokenizer.encode(text)[1]) for tokenizer in tokenizers], axis=1
        )
        return pa.FixedSizeListArray.from_arrays(counts.ravel(), len(tokenizers)).cast(
            pa.list_(pa.int64())
        )

    counts_by_version = map_from_arrays(
        lit(list(tokenizer_files)), count_tokens_udf("text")
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
    )


class _Commit(NamedTuple):
    folder: str
    batch_id: str


class TokenLedger:
    """A file-based log of signed token count deltas and their running totals. Supports one writer at a time.

    Each batch writes its deltas and the updated totals to a new directory, then commits by creating an
    empty marker file. A batch that fails before that point has no effect and is safe to retry.

    Updates must look up the counts they replace. Every ``fold_after`` batches, the history is compacted
    into a snapshot of the current counts, so the lookup cost does not grow with the number of commits.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 16) -> None:
        if fold_after < 1:
            raise ValueError("fold_after must be at least 1")
        self.spark = apply_performance_defaults(spark)
        self.path = path
        self._fold_after = fold_after

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Returns False, and does nothing, if ``batch_id`` is already committed.

        Args:
            counts: Rows in the :func:`count_tokens` schema, upserted by ``doc_id`` and ``tokenizer_version``.
                An update replaces the count, source and language. All rows for a key are counted, including
                duplicates. Null is a valid id, source or language, and a null count is treated as 0.
            deleted: The ``doc_id`` of documents to delete across all versions, before ``counts`` is applied.
                Unknown ids are ignored.
        """
        commits = self._commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        if len(paths := self._history(commits)) > self._fold_after:
            paths = [self._fold(paths, len(commits))]
        history = self._read(paths, _DELTAS_SCHEMA)
        with workspace(self.spark, "token-ledger") as work:
            upserts = (
                history.limit(0)
                if counts is None
                else counts.withColumn("n_documents", lit(1))
            )
            upserts = work.step(
                _sum_deltas(upserts.to(history.schema), "doc_id", *GROUP_KEYS)
            )
            retractions = _join_changed_keys(
                history, upserts, ["doc_id", "tokenizer_version"]
            )
            if deleted is not None:
                retractions = _join_changed_keys(
                    retractions, deleted, ["doc_id"], "anti"
                ).union(_join_changed_keys(history, deleted, ["doc_id"]))
            retractions = retractions.withColumns(
                {name: -col(name) for name in _MEASURES}
            )
            return self.commit_deltas(batch_id, upserts.unionByName(retractions))

    def commit_deltas(self, batch_id: str, deltas: DataFrame) -> bool:
        """Like :meth:`commit`, but for precomputed signed deltas of ``n_documents`` and ``n_tokens``.

        Callers that know the previous counts, such as a change feed, can use this to skip the history
        lookup: only the batch and the latest totals are read.
        """
        commits = self._commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        attempt_id = _new_attempt_id(len(commits))
        batch_dir = f"{self.path}/batches/{attempt_id}"
        deltas = materialize(
            _sum_deltas(
                deltas.to(StructType.fromDDL(_DELTAS_SCHEMA)), "doc_id", *GROUP_KEYS
            ),
            f"{batch_dir}/deltas",
        )
        previous_totals = self._read(
            _table_paths(commits[-1:], "totals"), _TOTALS_SCHEMA
        )
        materialize(
            _sum_deltas(
                previous_totals.unionByName(deltas.drop("doc_id")), *GROUP_KEYS
            ),
            f"{batch_dir}/totals",
        )
        filesystem.write_bytes(
            self.spark,
            f"{self.path}/commits/{attempt_id}={quote(batch_id, safe='')}",
            b"",
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group, as of the latest commit."""
        return self._read(_table_paths(self._commits()[-1:], "totals"), _TOTALS_SCHEMA)

    def deltas(self, batch_id: str) -> DataFrame:
        """Return a batch's deltas by document and group. No-op updates are omitted."""
        commits = [commit for commit in self._commits() if commit.batch_id == batch_id]
        return self._read(_table_paths(commits, "deltas"), _DELTAS_SCHEMA)

    def batch_ids(self) -> list[str]:
        return [commit.batch_id for commit in self._commits()]

    def _commits(self) -> list[_Commit]:
        names = (
            marker.rpartition("/")[2]
            for marker in filesystem.glob_paths(
                self.spark, self.path, "commits/[0-9]*=*"
            )
        )
        parts = (name.split("=") for name in names)
        return [
            _Commit(f"{self.path}/batches/{attempt_id}", unquote(batch_id))
            for attempt_id, batch_id in parts
        ]

    def _history(self, commits: list[_Commit]) -> list[str]:
        """Return the paths of the latest snapshot and subsequent deltas, which sum to each document's counts."""
        if not (
            markers := filesystem.glob_paths(
                self.spark, self.path, "snapshots/*.complete"
            )
        ):
            return _table_paths(commits, "deltas")
        snapshot_id = markers[-1].rpartition("/")[2].removesuffix(".complete")
        return [
            f"{self.path}/snapshots/{snapshot_id}",
            *_table_paths(commits[int(snapshot_id.partition("-")[0]) :], "deltas"),
        ]

    def _fold(self, paths: list[str], n_commits: int) -> str:
        snapshot_path = f"{self.path}/snapshots/{_new_attempt_id(n_commits)}"
        materialize(
            _sum_deltas(self._read(paths, _DELTAS_SCHEMA), "doc_id", *GROUP_KEYS),
            snapshot_path,
        )
        filesystem.write_bytes(self.spark, f"{snapshot_path}.complete", b"")
        return snapshot_path

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return empty_table(self.spark, StructType.fromDDL(schema))
        return self.spark.read.schema(schema).parquet(*map(filesystem.literal, paths))


def _new_attempt_id(n_commits: int) -> str:
    return f"{n_commits:012d}-{uuid.uuid4().hex}"


def _table_paths(commits: list[_Commit], name: str) -> list[str]:
    return [f"{commit.folder}/{name}" for commit in commits]


def _join_changed_keys(
    entries: DataFrame, changes: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    changed_keys = changes.select(
        *(col(key).alias(f"changed_{key}") for key in keys)
    ).distinct()
    return entries.join(
        changed_keys, [col(key).eqNullSafe(col(f"changed_{key}")) for key in keys], how
    )


def _sum_deltas(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _MEASURES)
    )
    return sums.filter("n_documents <> 0 OR n_tokens <> 0")
