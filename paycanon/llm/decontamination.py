"""Detect and remove benchmark contamination using a suffix automaton built from the test items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from paycanon.llm import arrays
from paycanon.llm.columns import with_struct_fields
from paycanon.llm.suffix_automaton import SuffixAutomaton
from paycanon.llm.texts import SPLIT_AT_PUNCTUATION, Texts, Words
from paycanon.llm.workspace import workspace
from paycanon.workers import prepare_workers

_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {arrays.SPANS_TYPE}, "
    "hit_items array<string>, kept_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Find word n-gram overlaps between each document and the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared exactly. An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Adds:

    - ``n_words``, ``n_hit`` and ``hit_spans`` (0-based word indices, end exclusive);
    - ``longest_match``: the most consecutive words shared with one item and ending in a matched n-gram, or 0;
    - ``hit_items``: the distinct ids of the items with an n-gram in the document, sorted as strings;
    - ``kept_text``: the text with the hit spans removed;
    - ``contaminated``: whether any words match and they make up at least ``max_hit_percent`` of all words.

    A null text has no words and stays null. An item with no words matches nothing. An item with a null id
    still matches but is omitted from ``hit_items``.

    Args:
        automaton_bytes: Approximate limit on the item text in each broadcast automaton. A larger
            benchmark is split into shards, each requiring one pass over the documents.
    """
    spark = prepare_workers(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    num_shards = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // automaton_bytes + 1
    annotated = docs.withColumns(
        {
            "longest_match": lit(0).cast("bigint"),
            "hit_spans": array().cast(arrays.SPANS_TYPE),
            "hit_items": array().cast("array<string>"),
        }
    )
    with workspace(spark, "decontamination") as work:
        for shard in range(num_shards):
            if shard:
                annotated = (
                    work.result(annotated)
                    if shard == num_shards - 1
                    else work.step(annotated)
                )
            shard_items = items.filter(
                (col("text") != "")
                & (pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
            )
            annotated = with_struct_fields(
                annotated,
                _find_overlaps(
                    spark.sparkContext.broadcast(
                        _BenchmarkIndex(shard_items.toArrow(), window)
                    )
                ),
            )

    has_hits = col("n_hit") > 0
    return annotated.withColumns(
        {
            "hit_items": sort_array(array_distinct(array_compact("hit_items"))),
            "kept_text": when(has_hits, col("kept_text")).otherwise(col("text")),
            "contaminated": has_hits
            & (100 * col("n_hit") >= max_hit_percent * col("n_words")),
        }
    )


class _BenchmarkIndex:
    """The item ids, vocabulary and word-level suffix automaton for one benchmark shard."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Texts.of(items["text"].combine_chunks()).words(SPLIT_AT_PUNCTUATION)
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = words.to_arrow().unique()
        sequences = np.split(words.codes(self._vocabulary), words.bounds[1:-1])
        self._automaton = SuffixAutomaton(
            [sequence.tolist() for sequence in sequences], window
        )

    def scan(
        self,
        text: pa.Array,
        longest_match: pa.Array,
        spans: pa.Array,
        item_ids: pa.Array,
    ) -> pa.StructArray:
        """Match texts against this shard and merge the results with those of previous shards."""
        texts = Texts.of(text)
        words = texts.words(SPLIT_AT_PUNCTUATION)
        states, lengths = self._automaton.match(
            words.codes(self._vocabulary), words.bounds
        )
        positions, widths, windows = self._automaton.windows(states, lengths)
        rows = np.searchsorted(words.bounds, positions, "right") - 1

        longest_match = longest_match.to_numpy().copy()
        np.maximum.at(longest_match, rows, lengths[positions])
        previous_spans, offsets = arrays.from_lists(spans)
        ends = positions + 1 - words.bounds[rows]
        span_rows, starts, ends = arrays.merge_spans(
            np.concatenate([arrays.offsets_to_row_indices(offsets), rows]),
            np.concatenate([previous_spans.field("start").to_numpy(), ends - widths]),
            np.concatenate([previous_spans.field("end").to_numpy(), ends]),
        )
        results = {
            "n_words": np.diff(words.bounds),
            "n_hit": np.bincount(span_rows, ends - starts, len(texts)).astype(np.int64),
            "longest_match": longest_match,
            "hit_spans": arrays.to_span_lists(span_rows, starts, ends, len(texts)),
            "hit_items": self._with_holders(item_ids, rows, windows),
            "kept_text": _remove_word_spans(texts, words, span_rows, starts, ends),
        }
        return pa.record_batch(results).to_struct_array()

    def _with_holders(
        self, item_ids: pa.Array, rows: np.ndarray, windows: np.ndarray
    ) -> pa.ListArray:
        rows, windows = np.unique(np.stack([rows, windows]), axis=1)
        item_indices, counts = self._automaton.holders(windows)
        rows, item_indices = np.unique(
            np.stack([np.repeat(rows, counts), item_indices]), axis=1
        )
        previous_ids, offsets = arrays.from_lists(item_ids)
        order = arrays.stable_argsort(
            np.concatenate([arrays.offsets_to_row_indices(offsets), rows])
        )
        merged_ids = pa.concat_arrays(
            [previous_ids, self._ids.take(item_indices)]
        ).take(order)
        return arrays.to_lists(
            merged_ids, offsets + np.searchsorted(rows, np.arange(len(offsets)))
        )


def _find_overlaps(index: Broadcast[_BenchmarkIndex]) -> Column:
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (index.value.scan(*columns) for columns in batches)

    return arrow_udf(scan, _OVERLAP_SCHEMA)(
        "text", "longest_match", "hit_spans", "hit_items"
    )


def _remove_word_spans(
    texts: Texts,
    words: Words,
    span_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove word spans from texts. Return null for unchanged texts to avoid sending them back to the JVM."""
    first_word = words.bounds[span_rows]
    first_byte = texts.bounds[span_rows]
    byte_starts = words.starts[first_word + starts]
    byte_ends = words.ends[first_word + ends - 1]
    cleaned = texts.without(
        span_rows, byte_starts - first_byte, byte_ends - first_byte
    ).to_arrow()
    is_unchanged = np.bincount(span_rows, minlength=len(texts)) == 0
    return cleaned.take(pa.array(np.arange(len(texts)), mask=is_unchanged)).view(
        pa.string()
    )
