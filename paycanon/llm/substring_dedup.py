"""Exact substring deduplication across documents, using a sharded suffix array.

Building a single suffix array would shuffle many times the size of the corpus. Instead, suffixes are
sharded by an *anchor*: a substring of the suffix's prefix that depends only on that prefix
(a mod-minimizer; Groot Koerkamp and Pibiri, WABI 2024). No matches are lost, because suffixes with a
long common prefix have the same anchor, and the shuffle shrinks in two ways. Adjacent suffixes usually
share an anchor, so they are shuffled together as one short excerpt. Suffixes whose anchor occurs in
only one text cannot match any other text, so they are filtered out before the shuffle.

Each shard then sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes
byte for byte: in one task if it fits (``suffix_array``), and across the cluster if it does not
(``cluster_suffixes``). Hashes are only used for routing, so collisions never affect what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    when,
)

from paycanon.llm import arrays
from paycanon.llm.cluster_suffixes import repeated_windows
from paycanon.llm.columns import total, with_struct_fields
from paycanon.llm.copies import distinct_texts, join_text_results
from paycanon.llm.postings import (
    hash_to_bucket,
    bundle_by_bucket,
    find_heavy_keys,
    reduce_buckets,
)
from paycanon.llm.suffix_array import suffix_array
from paycanon.llm.texts import Texts
from paycanon.llm.workspace import Workspace, workspace
from paycanon.workers import prepare_workers

_SEED_BYTES = 7
_WINDOWS_AT_ONCE = 1 << 16
_EXCERPTS_AT_ONCE = 1 << 13
_ANCHORS_PER_BUCKET = 1 << 18
_SEED_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SPAN_COLUMNS = ("text_id", "start", "end")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 19,
    heavy_count: int = 1 << 14,
    task_bytes: int = 1 << 23,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller doc_id.

    Texts are UTF-8. Matches never cross document boundaries, may overlap, and are computed on the original
    input. Adds ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept_bytes``, which is binary
    because a span may end inside a multi-byte character.

    Null text is treated as empty, and a text shorter than ``min_bytes`` is kept even if it is a duplicate.
    Rows with the same id are not deduplicated against each other. Rows with a null id are left intact and
    do not affect other rows.

    Args:
        shard_bytes: Target number of bytes to suffix-sort per shard.
        heavy_count: Frequency at which an anchor counts as a heavy hitter. To limit skew, its suffixes
            are sharded by their full ``min_bytes`` prefix instead.
        task_bytes: Maximum bytes sorted in one task. Larger shards use a much more expensive distributed sort.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    with workspace(prepare_workers(docs.sparkSession), "substring-dedup") as work:
        texts = distinct_texts(
            docs.filter(
                col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
            ),
            work,
        )
        shared_runs = _find_shared_anchor_runs(texts, min_bytes, heavy_count)
        shared_runs = work.step(
            shared_runs.groupBy("text_id").agg(
                collect_list(struct("start", "windows", "tag", "heavy")).alias(
                    "stretches"
                ),
                F.sum(col("windows") + (min_bytes - 1)).alias("excerpt_bytes"),
            )
        )
        shards = (
            shared_runs.agg(F.sum("excerpt_bytes")).first()[0] or 0
        ) // shard_bytes + 1
        bundles = bundle_by_bucket(
            texts.join(shared_runs, "text_id").select(
                "text_id", "first_id", "text", "stretches"
            ),
            partial(_shard_excerpts, width=min_bytes, shards=shards),
            "text_id bigint, first_id bigint, start int, end int, excerpt binary",
            combine=partial(_dedupe_excerpts, shards=shards),
        )
        # Materializing the excerpts releases the texts' shuffle files, freeing disk for the excerpt shuffle.
        repeats = _find_repeats(work.step(bundles), min_bytes, task_bytes, work)
        spans = repeats.groupBy("text_id").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        matches = struct("first_id", "n_bytes", "spans").alias("removed_spans")
        annotated = join_text_results(
            docs, texts.join(spans, "text_id", "left").select("digest", matches), work
        )

    matches = col("removed_spans")
    full_span = array(struct(lit(0).alias("start"), matches["n_bytes"].alias("end")))
    to_remove = when(col("doc_id") > matches["first_id"], full_span)
    to_remove = to_remove.when(col("doc_id") == matches["first_id"], matches["spans"])
    remove_spans_udf = arrow_udf(
        _remove_spans, f"removed_spans {arrays.SPANS_TYPE}, kept_bytes binary"
    )
    return with_struct_fields(annotated, remove_spans_udf("text", to_remove))


def _find_anchor_runs(
    texts: Texts, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Find runs of consecutive ``width``-byte windows that share an anchor.

    Yields each run's anchor hash, text index, start offset and window count. A window's anchor starts
    or ends with its minimum seed, whichever fits inside the window.
    """
    half = (width - _SEED_BYTES + 1) // 2
    uint64_view = texts.eights()
    for offset in range(0, len(texts.data) - width + 1, _WINDOWS_AT_ONCE):
        count = min(_WINDOWS_AT_ONCE, len(texts.data) - width + 1 - offset)
        positions = np.arange(offset, offset + count + 2 * half - 1)
        seeds = (
            uint64_view[offset : positions[-1] + 1] & np.uint64(256**_SEED_BYTES - 1)
        ) * _SEED_MULTIPLIER
        min_positions = (
            _sliding_minimum(seeds.view(np.int64) & ~0xFFFFFFFF | positions, 2 * half)
            & 0xFFFFFFFF
        )
        anchors = min_positions - half * (min_positions - positions[:count] >= half)

        # Also split runs at the start of each text and after its last complete window.
        is_boundary = np.ones(count + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        text_bounds = (
            texts.bounds[
                slice(*np.searchsorted(texts.bounds, [offset, offset + count + width]))
            ]
            - offset
        )
        is_boundary[
            np.concatenate([text_bounds, text_bounds - width + 1]).clip(0, count)
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        starts = offset + run_bounds[:-1]
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        in_bounds = starts + width <= texts.bounds[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        hashes = _hash_bytes(uint64_view, anchors[starts - offset], width - half + 1)
        yield hashes, rows, starts - texts.bounds[rows], np.diff(run_bounds)[in_bounds]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _chunk_offsets(length: int) -> list[int]:
    """Return the offsets of 8-byte reads that cover exactly ``length`` bytes. The last read may overlap."""
    return [*range(0, length - 8, 8), length - 8]


def _hash_bytes(uint64_view: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _chunk_offsets(length):
        hashes = arrays.mix64(hashes + uint64_view[starts + offset])
    return hashes


def _passthrough_buckets(
    text_ids: np.ndarray, starts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Distribute pass-through records evenly across buckets."""
    return hash_to_bucket(
        arrays.mix64(
            arrays.mix64(text_ids.view(np.uint64)) + (starts >> 12).astype(np.uint64)
        ),
        n_buckets,
    )


def _find_shared_anchor_runs(
    texts: DataFrame, width: int, heavy_count: int
) -> DataFrame:
    """Return the runs whose anchor is a heavy hitter or occurs in another text. ``tag`` is a 32-bit anchor hash."""
    estimated_anchors = (
        3 * (texts.agg(F.sum("n_bytes")).first()[0] or 0) // (width - _SEED_BYTES + 2)
    )
    n_buckets = estimated_anchors // _ANCHORS_PER_BUCKET + 1

    def iter_anchor_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            hashes for hashes, *_ in _find_anchor_runs(Texts.of(batch["text"]), width)
        )

    heavy_keys = find_heavy_keys(texts.select("text"), iter_anchor_hashes, heavy_count)

    def emit_anchor_runs(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for hashes, rows, starts, windows in _find_anchor_runs(
            Texts.of(batch["text"]), width
        ):
            text_ids = batch["text_id"].to_numpy()[rows]
            is_heavy = arrays.is_among(hashes, heavy_keys.value)
            yield pa.table(
                {
                    "bucket": np.where(
                        is_heavy,
                        _passthrough_buckets(text_ids, starts, n_buckets),
                        hash_to_bucket(hashes, n_buckets),
                    ),
                    "text_id": text_ids,
                    "start": starts.astype(np.int32),
                    "windows": windows.astype(np.int16),
                    "tag": hashes.astype(np.int32),
                    "heavy": is_heavy,
                }
            )

    def filter_shared_runs(records: pa.Table) -> pa.Table:
        tags = records["tag"].to_numpy()
        order = arrays.stable_argsort(tags)
        tag_offsets = arrays.run_offsets(tags[order])
        text_ids = records["text_id"].to_numpy()[order]
        is_shared = np.minimum.reduceat(
            text_ids, tag_offsets[:-1]
        ) != np.maximum.reduceat(text_ids, tag_offsets[:-1])
        keep_mask = records["heavy"].to_numpy().copy()
        keep_mask[order[np.repeat(is_shared, np.diff(tag_offsets))]] = True
        return records.filter(keep_mask)

    schema = "text_id bigint, start int, windows smallint, tag int, heavy boolean"
    return reduce_buckets(
        bundle_by_bucket(texts.select("text_id", "text"), emit_anchor_runs, schema),
        filter_shared_runs,
        schema,
    )


def _shard_excerpts(
    batch: pa.RecordBatch, width: int, shards: int
) -> Iterator[pa.Table]:
    """Extract each run's bytes and assign them to a shard. Heavy-hitter runs yield one excerpt per window."""
    texts = Texts.of(batch["text"])
    uint64_view = texts.eights()
    runs, offsets = arrays.from_lists(batch["stretches"])
    columns = [
        arrays.offsets_to_row_indices(offsets),
        *(column.to_numpy(zero_copy_only=False) for column in runs.flatten()),
    ]
    for chunk_start in range(0, len(runs), _EXCERPTS_AT_ONCE):
        rows, starts, windows, tags, is_heavy = (
            column[chunk_start : chunk_start + _EXCERPTS_AT_ONCE] for column in columns
        )
        n_excerpts = np.where(is_heavy, windows, 1)
        starts = arrays.concat_ranges(starts, n_excerpts)
        rows, windows, tags, is_heavy = (
            np.repeat(column, n_excerpts) for column in (rows, windows, tags, is_heavy)
        )
        positions = texts.bounds[rows] + starts
        lengths = np.where(is_heavy, 1, windows).astype(np.int64) + width - 1
        shard_keys = tags.astype(np.uint64) << np.uint64(32)
        shard_keys[is_heavy] = _hash_bytes(uint64_view, positions[is_heavy], width)
        yield pa.table(
            {
                "bucket": hash_to_bucket(shard_keys, shards),
                "text_id": batch["text_id"].take(rows),
                "first_id": batch["first_id"].take(rows),
                "start": starts,
                "end": starts + lengths,
                "excerpt": texts.excerpts(positions, lengths).to_arrow(),
            }
        )


def _distinct_excerpts(
    records: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct excerpts, their minimum doc ids, each record's excerpt index, and a duplicate mask.

    A record is a duplicate, and its whole span is removed, if an earlier document has the same excerpt.
    A null excerpt marks a record already identified as a duplicate upstream.
    """
    encoded = (
        records["excerpt"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    indices = encoded.indices.to_numpy()
    doc_ids = records["first_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, indices, doc_ids)
    return (
        encoded.dictionary,
        min_doc_ids,
        indices,
        (doc_ids > min_doc_ids[indices]) | records["excerpt"].is_null().to_numpy(),
    )


def _dedupe_excerpts(records: pa.Table, shards: int) -> pa.Table:
    """Deduplicate excerpts map-side, so that only the spans of duplicates are shuffled and not their bytes."""
    *_, is_duplicate = _distinct_excerpts(records)
    text_ids, starts, ends = arrays.merge_spans(
        *(records[name].to_numpy()[is_duplicate] for name in _SPAN_COLUMNS)
    )
    columns = [
        _passthrough_buckets(text_ids, starts, shards),
        text_ids,
        np.zeros_like(text_ids),
        starts,
        ends,
    ]
    spans = pa.table(
        [*columns, pa.nulls(len(starts), pa.binary())], schema=records.schema
    )
    return pa.concat_tables([records.filter(~is_duplicate), spans])


def _find_repeats(
    bundles: DataFrame, width: int, task_bytes: int, work: Workspace
) -> DataFrame:
    """Return ``text_id``, ``start`` and ``end`` of the repeated spans in all shards. Spans may overlap."""

    def reduce_shards(shards: DataFrame) -> DataFrame:
        return reduce_buckets(
            shards,
            partial(_find_repeats_in_shard, width=width),
            "text_id bigint, start int, end int",
        )

    size = total(transform(array_compact("excerpt"), F.length))
    large_shards = (
        bundles.groupBy("bucket")
        .agg(F.sum(size).alias("size"))
        .filter(col("size") > task_bytes)
    )
    if large_shards.isEmpty():
        return reduce_shards(bundles)
    large_shards = work.step(large_shards)
    records = bundles.join(large_shards, "bucket", "left_semi").select(
        inline(arrays_zip(*bundles.drop("bucket").columns))
    )
    small_shards = bundles.join(large_shards, "bucket", "left_anti")
    return reduce_shards(small_shards).union(
        _find_repeats_distributed(records, width, task_bytes, work)
    )


def _find_repeats_distributed(
    records: DataFrame, width: int, task_bytes: int, work: Workspace
) -> DataFrame:
    excerpts = (
        records.filter("excerpt IS NOT NULL")
        .groupBy("excerpt")
        .agg(F.min("first_id").alias("document"))
    )
    excerpts = work.step(
        excerpts.withColumn("excerpt_id", monotonically_increasing_id())
    )
    repeated = excerpts.join(
        repeated_windows(excerpts, width, task_bytes, work), "excerpt_id"
    )
    windows = records.join(repeated, "excerpt").withColumn("offset", explode("offsets"))
    known_duplicates = records.filter("excerpt IS NULL").select(*_SPAN_COLUMNS)
    return known_duplicates.union(
        windows.selectExpr("text_id", "start + offset", f"start + offset + {width}")
    )


def _find_repeats_in_shard(records: pa.Table, width: int) -> pa.Table:
    distinct, min_doc_ids, excerpt_indices, is_duplicate = _distinct_excerpts(records)
    excerpts = Texts.of(distinct)
    span_excerpt_indices, starts, ends = _find_repeated_spans(
        excerpts, min_doc_ids, width
    )

    text_ids, record_starts, record_ends = (
        records[name].to_numpy() for name in _SPAN_COLUMNS
    )
    span_offsets = np.searchsorted(span_excerpt_indices, np.arange(len(excerpts) + 1))
    counts = np.where(is_duplicate, 0, np.diff(span_offsets)[excerpt_indices])
    span_indices = arrays.concat_ranges(span_offsets[excerpt_indices], counts)
    rows = np.repeat(np.arange(len(excerpt_indices)), counts)
    return pa.table(
        {
            "text_id": np.concatenate([text_ids[is_duplicate], text_ids[rows]]),
            "start": np.concatenate(
                [
                    record_starts[is_duplicate],
                    record_starts[rows] + starts[span_indices],
                ]
            ),
            "end": np.concatenate(
                [record_ends[is_duplicate], record_starts[rows] + ends[span_indices]]
            ),
        }
    )


def _find_repeated_spans(
    excerpts: Texts, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpt index, start and end of each span whose windows also occur under a smaller doc id."""
    rows = arrays.offsets_to_row_indices(excerpts.bounds)
    has_window = np.arange(len(rows)) + width <= excerpts.bounds[rows + 1]
    suffixes = suffix_array(excerpts.data)
    suffixes = suffixes[has_window[suffixes]]

    # Suffixes with a common prefix are adjacent after sorting.
    uint64_view = excerpts.eights()
    runs = arrays.run_offsets(
        *(uint64_view[suffixes + offset] for offset in _chunk_offsets(width))
    )
    suffix_doc_ids = doc_ids[rows[suffixes]]
    duplicates = np.sort(
        suffixes[
            suffix_doc_ids
            > np.repeat(np.minimum.reduceat(suffix_doc_ids, runs[:-1]), np.diff(runs))
        ]
    )
    span_offsets = arrays.run_offsets(duplicates - np.arange(len(duplicates)))
    first_starts = duplicates[span_offsets[:-1]]
    last_starts = duplicates[span_offsets[1:] - 1]
    excerpt_starts = excerpts.bounds[rows[first_starts]]
    return (
        rows[first_starts],
        first_starts - excerpt_starts,
        last_starts + width - excerpt_starts,
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    flat_spans, offsets = arrays.from_lists(spans)
    merged = arrays.merge_spans(
        arrays.offsets_to_row_indices(offsets),
        *(column.to_numpy() for column in flat_spans.flatten()),
    )
    columns = [
        arrays.to_span_lists(*merged, len(text)),
        Texts.of(text).without(*merged).to_arrow(),
    ]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])
