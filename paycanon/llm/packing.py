"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paycanon.llm import arrays
from paycanon.llm.packing_plan import Layout, plan_sequences
from paycanon.llm.texts import Texts
from paycanon.llm.tokenizer import Tokenizer
from paycanon.llm.workspace import workspace

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of ``capacity`` tokens. The first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Other input columns are dropped. A null or empty text yields one piece containing
    only ``eos_id``. Rows are split independently, so duplicate rows are duplicated in the training data.
    """
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = tokenizer.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), counts)
            pieces = arrays.concat_ranges(np.zeros_like(counts), counts)
            ends = doc_lengths[rows] - capacity * (counts[rows] - 1 - pieces)
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Texts(
                        ids_with_eos.view(np.uint8),
                        4 * arrays.counts_to_offsets(lengths),
                    ).to_arrow(),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 256,
    small_ratio: float = 0.25,
) -> DataFrame:
    """Add a 0-based ``sequence_id`` and a contiguous ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Only the length histogram is collected to the driver. The resulting plan assigns slots to rank ranges
    within each length, and Spark ranks the pieces and joins them to their slots. Pieces of equal length
    are assigned in a deterministic, pseudo-random order. Duplicate rows each get their own slot.

    Args:
        n_groups: Number of equal-count groups for the large pieces. More groups reduce length rounding.
        small_ratio: Pieces up to this fraction of the capacity skip grouping and are packed last using best fit.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    with workspace(spark, "packing") as work:
        pieces = work.result(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slots(
        spark,
        plan_sequences(length_counts, capacity, n_groups, int(small_ratio * capacity)),
    )

    # All full pieces have the same length. To avoid skew, rank within shards and add each shard's offset.
    shard = pmod(
        xxhash64("doc_id", "piece"),
        lit(max(64, max(length_counts.values(), default=0) >> 18)),
    )
    sharded = pieces.select(struct("*").alias("row"), "length", shard.alias("shard"))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shards = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    ranked = sharded.join(shards, ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )

    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (rank - first_rank) div per_sequence AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    )


def packing_manifest(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048
) -> DataFrame:
    """Split and pack documents, replacing each piece's token IDs with an ``ids_crc32`` checksum."""
    pieces = split_into_pieces(docs, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
            "parts"
        )
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _build_slots(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build the slot lookup table, with one row per layout and piece length.

    A layout is split only when a length or a group is exhausted, so there are only a few layouts per
    possible length, regardless of the number of pieces. This bounds the broadcast size.
    """
    rows, next_rank, first_sequence = [], {}, 0
    for n_sequences, length_counts in layouts:
        offset = 0
        for length, per_sequence in length_counts:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_sequences * per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
