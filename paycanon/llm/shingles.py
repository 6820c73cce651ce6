"""Shingling and prefix filtering, which group texts so that every similar pair lies within one neighbourhood.

Nearly all pairs of texts share no shingle and are therefore at the maximum distance. Pivots cannot
distinguish such texts, so they are separated first. With shingles ordered by ascending frequency, two
similar sets must share one among the first few of each, their *prefix* (Chaudhuri, Ganti and
Kaushik, ICDE 2006). A neighbourhood is a connected component of texts with overlapping prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, sort_array, struct

from paycanon.llm import arrays
from paycanon.llm.postings import (
    hash_to_bucket,
    bundle_by_bucket,
    find_heavy_keys,
    reduce_buckets,
)
from paycanon.llm.texts import SPLIT_AT_SPACE, Texts, iter_blocks, ngram_hashes
from paycanon.llm.workspace import Workspace
from paycanon.operators.components import connected_components
from paycanon.operators.relational import skew_aware_join

_SHINGLES_PER_BUCKET = 1 << 18
_BYTES_PER_WORD = 6


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``size`` words form one shingle."""
    words = Texts.of(texts).words(SPLIT_AT_SPACE)
    word_counts = np.diff(words.bounds)
    padded_offsets = arrays.counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, size), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        words.hashes()
    )
    hashes, offsets = ngram_hashes(padded_hashes, padded_offsets, size)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    unique_indices = arrays.run_offsets(hashes, arrays.offsets_to_row_indices(offsets))[
        :-1
    ]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def build_prefix_index(
    texts: DataFrame,
    size: int,
    threshold: Fraction,
    min_heavy_count: int,
    work: Workspace,
) -> DataFrame:
    """Return ``n_shingles``, the prefix ``hubs`` and, if it has hubs, the ``shingles`` of each ``text_id``.

    Shingles with identical posting lists are interchangeable, so a single hub represents them all.
    The ``n_private`` shingles unique to a text sort first and need no hub, so most texts have no hubs.
    """

    def extract_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            shingle_sets(batch["text"][rows], size)[0]
            for rows in iter_blocks(batch["text"])
        )

    heavy = find_heavy_keys(texts.select("text"), extract_hashes, min_heavy_count)
    n_buckets = (texts.agg(F.sum("n_bytes")).first()[0] or 0) // (
        _BYTES_PER_WORD * _SHINGLES_PER_BUCKET
    ) + 1

    def emit_postings(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for rows in iter_blocks(batch["text"]):
            hashes, offsets = shingle_sets(batch["text"][rows], size)
            not_heavy = ~arrays.is_among(hashes, heavy.value)
            hashes = hashes[not_heavy]
            text_ids = np.repeat(batch["text_id"][rows].to_numpy(), np.diff(offsets))[
                not_heavy
            ]
            yield pa.table(
                {
                    "bucket": hash_to_bucket(hashes, n_buckets),
                    "tag": hashes.astype(np.int32),
                    "text_id": text_ids,
                }
            )

    bundles = bundle_by_bucket(
        texts.select("text_id", "text"), emit_postings, "tag int, text_id bigint"
    )
    hub_counts = reduce_buckets(
        bundles, _count_hubs_in_bucket, "text_id bigint, holders int, hub bigint, n int"
    )
    shared_hubs = work.step(
        hub_counts.groupBy("text_id", "holders", "hub")
        .agg(F.sum("n").alias("n"))
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("holders", "hub", "n"))).alias("shared"))
    )
    return (
        texts.select("text_id", "text")
        .join(shared_hubs, "text_id", "left")
        .mapInArrow(
            partial(_compute_prefixes, size=size, threshold=threshold, heavy=heavy),
            "text_id bigint, n_shingles bigint, n_private bigint, hubs array<bigint>, shingles array<bigint>",
        )
    )


def assign_neighbourhoods(prefix_index: DataFrame, work: Workspace) -> DataFrame:
    """Return ``text_id`` and ``neighbourhood`` for each indexed text that shares a hub with another."""
    text_hubs = prefix_index.select("text_id", explode("hubs").alias("hub"))
    representatives = text_hubs.groupBy("hub").agg(F.min("text_id").alias("centre"))
    edges = skew_aware_join(text_hubs, representatives, ["hub"]).selectExpr(
        "text_id AS a", "centre AS b"
    )
    return connected_components(edges, work.path()).toDF("text_id", "neighbourhood")


def _count_hubs_in_bucket(postings: pa.Table) -> pa.Table:
    """Count each text's shingles per hub. Tag collisions only inflate a hub's document frequency."""
    tags = postings["tag"].to_numpy()
    order = arrays.stable_argsort(tags)
    doc_freqs = np.diff(arrays.run_offsets(tags[order]))
    text_ids = postings["text_id"].to_numpy()[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    hubs = arrays.row_sums(
        arrays.mix64(~text_ids.view(np.uint64)), arrays.counts_to_offsets(doc_freqs)
    ).view(np.int64)
    entries = pa.table(
        {
            "text_id": text_ids,
            "holders": np.repeat(doc_freqs, doc_freqs),
            "hub": np.repeat(hubs, doc_freqs),
        }
    )
    hub_counts = entries.group_by(entries.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return hub_counts.rename_columns({"count_all": "n"})


def _compute_prefixes(
    batches: Iterator[pa.RecordBatch],
    size: int,
    threshold: Fraction,
    heavy: Broadcast[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_blocks(batch["text"])
    ):
        hashes, offsets = shingle_sets(block["text"], size)
        set_sizes = np.diff(offsets)
        is_heavy = arrays.is_among(hashes, heavy.value)
        heavy_counts = arrays.row_sums(is_heavy, offsets)
        shared_hubs, hub_offsets = arrays.from_lists(block["shared"])
        hub_rows = arrays.offsets_to_row_indices(hub_offsets)
        cum_counts = arrays.counts_to_offsets(shared_hubs.field("n").to_numpy())

        # A shingle is in the prefix if it and the shingles after it could still reach the minimum overlap.
        # Heavy shingles sort last, and each is its own hub.
        min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
        hub_in_prefix = (
            cum_counts[hub_offsets[1:]][hub_rows]
            - cum_counts[:-1]
            + heavy_counts[hub_rows]
            >= min_overlap[hub_rows]
        )
        n_heavy_in_prefix = np.minimum(
            heavy_counts, np.maximum(heavy_counts - min_overlap + 1, 0)
        )
        heavy_hubs = hashes[is_heavy][
            arrays.concat_ranges(
                arrays.counts_to_offsets(heavy_counts)[:-1], n_heavy_in_prefix
            )
        ]
        hubs = np.concatenate(
            [
                shared_hubs.field("hub").to_numpy()[hub_in_prefix],
                heavy_hubs.view(np.int64),
            ]
        )
        rows = np.concatenate(
            [
                hub_rows[hub_in_prefix],
                np.repeat(np.arange(len(block)), n_heavy_in_prefix),
            ]
        )
        hub_counts = np.bincount(rows, minlength=len(block))
        candidate_sizes = np.where(hub_counts > 0, set_sizes, 0)
        candidate_shingles = hashes.view(np.int64)[
            arrays.concat_ranges(offsets[:-1], candidate_sizes)
        ]
        yield pa.record_batch(
            {
                "text_id": block["text_id"],
                "n_shingles": set_sizes,
                "n_private": set_sizes
                - heavy_counts
                - np.diff(cum_counts[hub_offsets]),
                "hubs": arrays.to_lists(
                    hubs[arrays.stable_argsort(rows)],
                    arrays.counts_to_offsets(hub_counts),
                ),
                "shingles": arrays.to_lists(
                    candidate_shingles, arrays.counts_to_offsets(candidate_sizes)
                ),
            }
        )
