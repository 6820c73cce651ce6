"""Queries that apply each corpus operator to the full ``documents`` table of a data directory.

The results are audit reports: counts, flags, and digests in place of long texts. Reports that can be
expressed in SQL are followed by a reference query, which the tests run in DuckDB for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from paycanon.llm import inputs
from paycanon.llm.columns import total, text_or_empty
from paycanon.llm.decontamination import find_contamination
from paycanon.llm.jaccard_join import group_near_duplicates
from paycanon.llm.language_model import train_language_model
from paycanon.llm.license_templates import CORE_NAME_TEMPLATES, TEMPLATES
from paycanon.llm.licenses import scan_licenses
from paycanon.llm.line_dedup import drop_repeated_lines
from paycanon.llm.packing import packing_manifest
from paycanon.llm.pii import CORE_RECOGNIZERS, detect_pii
from paycanon.llm.quality import judge_quality
from paycanon.llm.substring_dedup import remove_repeated_passages

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, per-source boilerplate counts, and whether it passes the filter."""
    return judge_quality(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _count("boilerplate_lines").alias("n_boilerplate_lines"),
        "n_boilerplate_words",
    )


QUALITY_VERDICTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_SPACED_WORD}) AS words,
           string_split(body, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
           unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(len(words) - 4)]) AS phrase
    FROM docs),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, regexp_extract_all(line, {_SPACED_WORD}) AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, host_documents, unnest(parts) AS line FROM docs) WHERE len(words) > 0),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS n,
           n > 20 OR (n >= 5 AND 2 * n > host_documents) AS frequent
    FROM lines),
per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies, count(*) FILTER (frequent) AS lost_lines,
           sum(len(words)) FILTER (frequent) AS lost_words
    FROM counted GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost_words >= 10 AND 5 * (n_words - lost_words) >= n_words, true) AS kept,
       coalesce(lost_lines, 0) AS n_boilerplate_lines, coalesce(lost_words, 0)::BIGINT AS n_boilerplate_words
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN per_document USING (doc_id)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of emails, IP addresses, cards and phone numbers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return detect_pii(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in core_kinds),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as 50-byte substrings of earlier documents, and a digest of the rest."""
    return remove_repeated_passages(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total(
            transform("removed_spans", lambda span: span["end"] - span["start"])
        ).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, and the positions of MIT, Apache or GPL mentions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("license_matches")
    core_matches = F.filter(
        matches,
        lambda match: match["template"].isin(
            *map(TEMPLATES.index, CORE_NAME_TEMPLATES)
        ),
    )
    return scan_licenses(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(core_matches).alias("n_base"),
        array_min(core_matches["start"]).alias("first_word"),
        array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, and a Jaccard similarity of 0.8 or more."""
    return group_near_duplicates(inputs.read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_SPACED_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position after packing into as few 2048-token sequences as can be found."""
    return packing_manifest(
        inputs.read_documents(spark, data_dir), inputs.tokenizer_file()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    return find_contamination(
        inputs.read_documents(spark, data_dir), inputs.read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("hit_items").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a model trained on a 90% split, selected by id hash.

    Documents with a null id are held out.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = inputs.read_documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts of lines dropped for occurring in 10+ documents, and a digest of the rest."""
    return drop_repeated_lines(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _count("dropped_lines").alias("n_dropped"),
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place,
           regexp_replace(unnest(string_split({_LOWERED}, chr(10))),
                          '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS normalised
    FROM documents),
judged AS (
    SELECT *, normalised <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY normalised) >= 10 AS dropped FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _count(values: Column | str) -> Column:
    return size(values).cast("bigint")
