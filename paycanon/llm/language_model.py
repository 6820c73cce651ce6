"""Train a maximum-entropy language model on a corpus and score documents with it.

Texts are tokenized on ASCII whitespace, A-Z is lowercased, and tokens are identified by 64-bit hashes.
An end token is appended to each text, so a null or empty text consists of that token only.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from paycanon.llm import arrays
from paycanon.llm.columns import DOCUMENT_KEY, document_key, join_results, alias_columns
from paycanon.llm.maxent import MaxEntModel, ModelShape
from paycanon.llm.postings import count_keys
from paycanon.llm.texts import SPLIT_AT_SPACE, Texts, iter_blocks
from paycanon.llm.workspace import workspace
from paycanon.sources import filesystem
from paycanon.workers import prepare_workers

SMOOTHING = 0.1

_END_TOKEN = np.uint64(0)
_ROWS_PER_BLOCK = 2048
_LEAVES_PER_BLOCK = 4096
_WEIGHT_UPDATE_SCHEMA = "block int, uses binary, change binary"


@dataclass(frozen=True)
class _FrequentTokens:
    """Hashes and counts of the most frequent tokens, by descending count, plus the full vocabulary size."""

    hashes: np.ndarray
    counts: np.ndarray
    distinct: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not a frequent token."""
        return self._index.get_indexer(hashes)

    def leaves(self, hashes: np.ndarray) -> np.ndarray:
        """Map frequent tokens to leaves by rank, and hash the rest into the vocabulary's remaining leaves."""
        leaves = self.ranks(hashes)
        unranked = np.flatnonzero(leaves < 0)
        leaves[unranked] = len(self.hashes) + hashes[unranked].view(np.int64) % max(
            self.distinct - len(self.hashes), 1
        )
        return leaves


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Weights and leaf priors are broadcast; the full token counts stay in a DataFrame."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: Broadcast[_FrequentTokens]
    maxent: Broadcast[MaxEntModel]

    def save(self, path: str) -> None:
        """Write the model to a new directory that any later session can read with :meth:`load`."""
        self.counts.write.parquet(f"{path}/counts")
        np.savez_compressed(
            buffer := io.BytesIO(),
            shape=json.dumps(astuple(self.maxent.value.shape)),
            totals=[self.train_tokens, self.distinct_tokens],
            hashes=self.frequent.value.hashes,
            counts=self.frequent.value.counts,
            priors=np.concatenate(self.maxent.value.priors),
            level_ends=np.cumsum([len(level) for level in self.maxent.value.priors]),
            weights=self.maxent.value.weights,
        )
        filesystem.write_bytes(
            self.counts.sparkSession, f"{path}/weights.npz", buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        saved = np.load(io.BytesIO(filesystem.read_bytes(spark, f"{path}/weights.npz")))
        contexts, *sizes = json.loads(saved["shape"].item())
        shape = ModelShape(tuple(map(tuple, contexts)), *sizes)
        n_tokens, vocab_size = saved["totals"].tolist()
        frequent = _FrequentTokens(saved["hashes"], saved["counts"], vocab_size)
        counts = spark.read.parquet(filesystem.literal(f"{path}/counts"))
        model = MaxEntModel(
            shape, np.split(saved["priors"], saved["level_ends"][:-1]), saved["weights"]
        )
        broadcast = prepare_workers(spark).sparkContext.broadcast
        return cls(counts, n_tokens, vocab_size, broadcast(frequent), broadcast(model))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a unigram
        model with ``SMOOTHING`` added to each count. Both map all out-of-vocabulary (OOV) tokens to one type.
        """
        frequent_bc, model_bc = self.frequent, self.maxent
        total = _smoothed_total(self.train_tokens, self.distinct_tokens)

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            log_ratios = np.append(
                np.log10((frequent_bc.value.counts + SMOOTHING) / SMOOTHING), 0
            )
            for block in (
                batch[rows] for batch in batches for rows in iter_blocks(batch["text"])
            ):
                hashes, offsets = _hash_tokens(block["text"])
                ranks = frequent_bc.value.ranks(hashes)
                unranked = np.flatnonzero(ranks < 0)
                unranked_offsets = np.searchsorted(unranked, offsets)
                # Score unranked tokens as OOV. If the join matches one, its lift corrects the gain to its own leaf's.
                leaves = np.where(ranks < 0, frequent_bc.value.distinct, ranks)
                features = model_bc.value.features(hashes, offsets)
                lifts = model_bc.value.token_gains(
                    frequent_bc.value.leaves(hashes[unranked]), features[:, unranked]
                )
                lifts -= model_bc.value.token_gains(
                    leaves[unranked], features[:, unranked]
                )
                results = {
                    "n_tokens": np.diff(offsets),
                    "above_unseen": arrays.row_sums(log_ratios[ranks], offsets),
                    "gain": model_bc.value.gains(leaves, offsets, features),
                    "others": arrays.to_lists(
                        hashes[unranked].view(np.int64), unranked_offsets
                    ),
                    "lifts": arrays.to_lists(lifts, unranked_offsets),
                }
                yield pa.record_batch(
                    {name: block[name] for name in DOCUMENT_KEY} | results
                )

        join_key = document_key() | {"doc_id": col("doc_id").cast("bigint")}
        scored = docs.select(*alias_columns(join_key), "text").mapInArrow(
            score_blocks,
            "doc_id bigint, text_hash bigint, n_tokens bigint, above_unseen double, gain double, "
            "others array<bigint>, lifts array<double>",
        )
        with workspace(docs.sparkSession, "scoring") as work:
            scored = work.step(
                scored.withColumn("serial", monotonically_increasing_id())
            )
            rare_token_stats = (
                scored.select(
                    "serial", inline(arrays_zip("others", "lifts")).alias("key", "lift")
                )
                .join(self.counts, "key")
                .groupBy("serial")
                .agg(
                    count("*").alias("n_rare"),
                    F.sum(log10(col("n") / SMOOTHING + 1)).alias("rare_above"),
                    F.sum("lift").alias("rare_gain"),
                )
            )
            base = col("n_tokens") * np.log10(SMOOTHING / total) + expr(
                "above_unseen + coalesce(rare_above, 0)"
            )
            doc_scores = (
                scored.select("*", F.size("others").alias("n_others"))
                .join(rare_token_stats, "serial", "left")
                .groupBy(*DOCUMENT_KEY)
                .agg(
                    F.max("n_tokens").alias("n_tokens"),
                    expr("max(n_tokens - n_others + coalesce(n_rare, 0)) AS n_known"),
                    F.max(base).alias("base_score"),
                    F.max(base + expr("gain + coalesce(rare_gain, 0)")).alias("score"),
                )
            )
            return join_results(docs, work.result(doc_scores), join_key)


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    steps: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.7,
    broadcast_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens in the corpus, then train on each row once per epoch. Rows are not deduplicated.

    Each epoch hash-partitions the rows into ``steps`` shards. In each step, every task starts from the same
    weights and runs SGD on its partition of the shard. Spark then averages the tasks' updates, weighted
    by how often each task used a feature (McDonald, Hall and Mann, NAACL 2010). The weights therefore
    depend slightly on the input partitioning. If the corpus is empty, every score is 0.

    Args:
        broadcast_tokens: Maximum number of token counts to broadcast. The remaining tokens are assigned
            to leaves by hash, and scoring looks up their counts with a join.
    """
    spark = prepare_workers(docs.sparkSession)
    broadcast = spark.sparkContext.broadcast

    def iter_token_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _hash_tokens(batch["text"][rows])[0] for rows in iter_blocks(batch["text"])
        )

    with workspace(spark, "training") as work:
        counts = work.result(count_keys(docs.select("text"), iter_token_hashes))
        n_tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        # Filter first to bound the sort: only a limited number of tokens can reach this frequency.
        top_tokens = counts.where(
            col("n") >= n_tokens // (32 * broadcast_tokens)
        ).orderBy(desc("n"), "key")
        top_tokens = top_tokens.limit(broadcast_tokens).toArrow()
        frequent = _FrequentTokens(
            top_tokens["key"].to_numpy().view(np.uint64),
            top_tokens["n"].to_numpy(),
            vocab_size,
        )
        frequent_bc = broadcast(frequent)

        model = _unigram_model(shape, counts, frequent, n_tokens)
        for step in range(epochs * steps):
            shard = docs.where(
                pmod(xxhash64("doc_id"), lit(steps)) == step % steps
            ).select("text")
            model_bc = broadcast(model)
            for update in (
                _mean_weight_updates(shard, frequent_bc, model_bc, learning_rate)
                .toArrow()
                .to_pylist()
            ):
                indices = update["block"] * _ROWS_PER_BLOCK + np.flatnonzero(
                    np.frombuffer(update["uses"], np.float32)
                )
                model.weights[indices] += np.frombuffer(
                    update["change"], np.float16
                ).reshape(len(indices), -1)
            model_bc.destroy()
    return LanguageModel(counts, n_tokens, vocab_size, frequent_bc, broadcast(model))


def _unigram_model(
    shape: ModelShape, counts: DataFrame, frequent: _FrequentTokens, n_tokens: int
) -> MaxEntModel:
    mass = np.zeros(frequent.distinct)
    n_ranked = len(frequent.counts)
    mass[:n_ranked] = frequent.counts + SMOOTHING
    if n_ranked < frequent.distinct:
        leaf_blocks = _hashed_mass(counts, frequent).toArrow()
        for start, packed in zip(leaf_blocks["first"].to_pylist(), leaf_blocks["mass"]):
            mass[n_ranked + start : n_ranked + start + _LEAVES_PER_BLOCK] = (
                np.frombuffer(packed.as_py(), np.float32)
            )
    mass /= _smoothed_total(n_tokens, frequent.distinct)
    return MaxEntModel.unigram(shape, mass)


def _hashed_mass(counts: DataFrame, frequent: _FrequentTokens) -> DataFrame:
    """Return the first leaf index and per-leaf smoothed counts for each block of hash-assigned leaves."""
    n_leaves = frequent.distinct - len(frequent.counts)
    if len(frequent.counts):
        cutoff_count = int(frequent.counts[-1])
        cutoff_key = int(frequent.hashes.view(np.int64)[-1])
        counts = counts.where(
            (col("n") < cutoff_count)
            | (col("n") == cutoff_count) & (col("key") > cutoff_key)
        )

    def sum_leaf_mass(rows: pa.Table) -> pa.Table:
        start = rows["first"][0].as_py()
        size = min(_LEAVES_PER_BLOCK, n_leaves - start)
        mass = np.bincount(
            rows["leaf"].to_numpy() - start, rows["n"].to_numpy() + SMOOTHING, size
        )
        return pa.table({"first": [start], "mass": [mass.astype(np.float32).tobytes()]})

    leaf = pmod("key", lit(n_leaves))
    leaf_counts = counts.select(
        "n", leaf.alias("leaf"), (leaf - leaf % _LEAVES_PER_BLOCK).alias("first")
    )
    return leaf_counts.groupBy("first").applyInArrow(
        sum_leaf_mass, "first bigint, mass binary"
    )


def _smoothed_total(n_tokens: int, vocab_size: int) -> float:
    return n_tokens + SMOOTHING * (vocab_size + 1)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(texts).words(SPLIT_AT_SPACE)
    return np.insert(
        words.hashes(), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(words.bounds))


def _mean_weight_updates(
    texts: DataFrame,
    frequent_bc: Broadcast[_FrequentTokens],
    model_bc: Broadcast[MaxEntModel],
    learning_rate: float,
) -> DataFrame:
    """For each block of weight rows, return the usage counts and the weighted mean update of each used row."""

    def encode_update(
        block: int, usage: np.ndarray, delta: np.ndarray
    ) -> pa.RecordBatch:
        payloads = {
            "uses": [usage.astype(np.float32).tobytes()],
            "change": [delta.astype(np.float16).tobytes()],
        }
        return pa.record_batch({"block": pa.array([block], pa.int32())} | payloads)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(model_bc.value, weights=model_bc.value.weights.copy())
        usage = np.zeros(len(model.weights), np.int64)
        for text in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_blocks(batch["text"])
        ):
            hashes, offsets = _hash_tokens(text)
            model.learn(
                frequent_bc.value.leaves(hashes),
                model.features(hashes, offsets),
                usage,
                learning_rate,
            )
        for block, start in enumerate(range(0, len(usage), _ROWS_PER_BLOCK)):
            block_usage = usage[start : start + _ROWS_PER_BLOCK]
            if len(indices := start + np.flatnonzero(block_usage)):
                yield encode_update(
                    block,
                    block_usage,
                    model.weights[indices] - model_bc.value.weights[indices],
                )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_usage, weighted = 0.0, 0.0
        for row in (row for batch in batches for row in batch.to_pylist()):
            usage = np.frombuffer(row["uses"], np.float32).astype(np.float64)
            sparse_delta = np.frombuffer(row["change"], np.float16).reshape(
                np.count_nonzero(usage), -1
            )
            delta = np.zeros((len(usage), sparse_delta.shape[1]))
            delta[usage > 0] = sparse_delta
            total_usage = total_usage + usage
            weighted = weighted + usage[:, None] * delta
        yield encode_update(
            row["block"],
            total_usage,
            weighted[total_usage > 0] / total_usage[total_usage > 0, None],
        )

    return (
        texts.mapInArrow(train_partition, _WEIGHT_UPDATE_SCHEMA)
        .groupBy("block")
        .applyInArrow(average_updates, _WEIGHT_UPDATE_SCHEMA)
    )
