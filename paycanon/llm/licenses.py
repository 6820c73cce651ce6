"""License detection using k-gram matching and diagonal voting.

Each k-gram shared by a document and a template votes for a diagonal: its position in the document
minus its position in the template. A copy of the template concentrates votes on one diagonal, and an
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged
into a candidate span, which is verified by word-level alignment with the template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lag,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from paycanon.llm import arrays
from paycanon.llm.columns import DOCUMENT_KEY, document_key, join_results, alias_columns
from paycanon.llm.license_templates import TEMPLATES, Template
from paycanon.llm.texts import SPLIT_AT_PUNCTUATION, Texts, iter_blocks, ngram_hashes
from paycanon.llm.workspace import workspace
from paycanon.workers import prepare_workers

# Limits the size of the template broadcast. The entire SPDX license list fits within it.
MAX_TEMPLATE_WORDS = 2_000_000

_MATCHES_TYPE = (
    "array<struct<start:bigint,end:bigint,template:int,label:string,score:double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 4,
    max_drift: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``license_matches`` (all verified template matches, sorted by start position).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match has
    ``start`` and ``end`` (0-based word positions, end exclusive), ``template`` (index into ``templates``),
    ``label`` and ``score`` (the template's confidence times the fraction of aligned words). Each row's
    full text is scanned independently. A null or empty text has no matches.

    Args:
        gram_words: Words per k-gram. Templates shorter than this use the shortest template's length as k.
        max_drift: Maximum gap between merged diagonals. None are merged if the template allows no edits.
    """
    spark = prepare_workers(docs.sparkSession)
    index_bc = spark.sparkContext.broadcast(_TemplateIndex(templates, gram_words))

    @arrow_udf("binary")
    def encode(text: pa.Array) -> pa.Array:
        return index_bc.value.encode(text)

    @arrow_udf(_MATCHES_TYPE)
    def verify(codes: pa.Array, spans: pa.Array) -> pa.Array:
        return index_bc.value.verify(codes, spans)

    with workspace(spark, "licenses") as work:
        # Assign a unique row ID so that votes from duplicate rows do not accumulate in one window partition.
        row_id = monotonically_increasing_id().alias("serial")
        encoded = work.step(
            docs.select(
                *alias_columns(document_key()), encode("text").alias("codes")
            ).select("*", row_id)
        )
        ngrams = (
            encoded.select("serial", "codes")
            .mapInArrow(
                lambda batches: index_bc.value.grams(batches),
                "serial bigint, grams array<bigint>",
            )
            .select("serial", posexplode("grams").alias("place", "gram"))
        )
        votes = ngrams.join(
            broadcast(index_bc.value.positions(spark, max_drift)), "gram"
        )
        doc_matches = encoded.join(_candidate_spans(votes), "serial", "left").select(
            *DOCUMENT_KEY,
            (octet_length("codes") / 4).cast("bigint").alias("n_words"),
            sort_array(
                verify(when(col("spans").isNotNull(), col("codes")), "spans")
            ).alias("license_matches"),
        )
        return join_results(docs, work.result(doc_matches.distinct()), document_key())


def _candidate_spans(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into candidate ``spans`` for each row ID (``serial``)."""
    diagonals = votes.groupBy(
        "serial",
        "template",
        "drift",
        "min_votes",
        (col("place") - col("template_place")).alias("diagonal"),
    ).agg(
        count("*").alias("votes"),
        F.min("place").alias("start"),
        F.max(col("place") + col("k")).alias("end"),
    )
    diagonal_window = Window.partitionBy("serial", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("serial", "template", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(struct("start", "diagonal"))["diagonal"].alias("first_diagonal"),
            F.max(struct("end", "diagonal"))["diagonal"].alias("last_diagonal"),
        )
        .filter("votes >= min_votes")
        .groupBy("serial")
        .agg(
            collect_list(struct("template", "first_diagonal", "last_diagonal")).alias(
                "spans"
            )
        )
    )


class _TemplateIndex:
    """Dictionary-encoded templates. Documents use the same encoding, with 0 for out-of-vocabulary words.

    Matching on codes is equivalent to matching on words, and the codes compress to a fraction of the text size.
    """

    def __init__(self, templates: Sequence[Template], gram_words: int) -> None:
        words = Texts.of(
            pa.array([template.text for template in templates], pa.string())
        ).words(SPLIT_AT_PUNCTUATION)
        lengths = np.diff(words.bounds)
        if not templates or lengths.min() == 0 or lengths.sum() > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"there must be templates, each with words and with at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._templates = list(templates)
        self._vocabulary = words.to_arrow().unique()
        self._codes = np.split(words.codes(self._vocabulary) + 1, words.bounds[1:-1])
        self._sizes = np.where(
            lengths >= gram_words, gram_words, lengths.min()
        ).tolist()

    def encode(self, text: pa.Array) -> pa.Array:
        words = Texts.of(text).words(SPLIT_AT_PUNCTUATION)
        return Texts(
            (words.codes(self._vocabulary) + 1).view(np.uint8), 4 * words.bounds
        ).to_arrow()

    def positions(self, spark: SparkSession, max_drift: int) -> DataFrame:
        """Return one row per template k-gram, with its position and the template's voting parameters."""
        rows = []
        for template_id, (template, codes, k) in enumerate(
            zip(self._templates, self._codes, self._sizes)
        ):
            ngrams, _ = _hash_ngrams(codes, np.array([0, len(codes)]), k)
            # A single-word edit invalidates at most k k-grams and shifts the diagonal by at most one.
            max_edits = int(len(codes) * (1 / template.min_similarity - 1))
            drift, min_votes = min(max_drift, max_edits, len(codes) // 2), max(
                len(ngrams) - 2 * k * max_edits, 1
            )
            rows += [
                (ngram, template_id, pos, k, drift, min_votes)
                for pos, ngram in enumerate(ngrams.tolist())
            ]
        column_names = ["gram", "template", "template_place", "k", "drift", "min_votes"]
        return spark.createDataFrame(pa.table(list(np.array(rows).T), column_names))

    def grams(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in iter_blocks(batch["codes"])
        ):
            codes = Texts.of(block["codes"])
            for k in set(self._sizes):
                ngrams = arrays.to_lists(
                    *_hash_ngrams(codes.data.view(np.int32), codes.bounds // 4, k)
                )
                yield pa.record_batch({"serial": block["serial"], "grams": ngrams})

    def verify(self, codes: pa.Array, spans: pa.Array) -> pa.Array:
        documents = Texts.of(codes)
        candidates, offsets = arrays.from_lists(spans)
        matches: list[list[dict]] = [[] for _ in range(len(codes))]
        for row, span in zip(
            arrays.offsets_to_row_indices(offsets), candidates.to_pylist()
        ):
            words = documents.data[
                documents.bounds[row] : documents.bounds[row + 1]
            ].view(np.int32)
            matches[row] += self._align(words, **span)
        fields = {
            "start": pa.int64(),
            "end": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
        }
        return pa.array(matches, pa.list_(pa.struct(fields | {"score": pa.float64()})))

    def _align(
        self, words: np.ndarray, template: int, first_diagonal: int, last_diagonal: int
    ) -> Iterator[dict]:
        """Align the template with the span implied by the two diagonals, and yield a match if similar enough."""
        template_codes = self._codes[template].tolist()
        template_spec = self._templates[template]
        span_start = max(first_diagonal, 0)
        span_codes = words[span_start : last_diagonal + len(template_codes)].tolist()
        *runs, _ = SequenceMatcher(
            None, span_codes, template_codes, autojunk=False
        ).get_matching_blocks()
        if runs:
            start = span_start + runs[0].a
            end = span_start + runs[-1].a + runs[-1].size
            similarity = sum(run.size for run in runs) / max(
                len(template_codes), end - start
            )
            if similarity >= template_spec.min_similarity:
                score = template_spec.confidence * similarity
                yield {
                    "start": start,
                    "end": end,
                    "template": template,
                    "label": template_spec.label,
                    "score": score,
                }


def _hash_ngrams(
    codes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = ngram_hashes(
        arrays.mix64(codes.astype(np.uint64) + np.uint64(1)), offsets, k
    )
    return hashes.view(np.int64), offsets
