"""Quality filtering based on per-document text metrics and per-host boilerplate detection.

Uses only built-in Spark functions; no Python runs on executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from paycanon.functions.text import lower
from paycanon.llm.columns import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    document_key,
    join_results,
    let,
    split_lines,
    alias_columns,
    total,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from paycanon.llm.lines import (
    count_documents,
    line_hash,
    positions_or_empty,
    remove_lines,
)
from paycanon.llm.workspace import Workspace, workspace

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`judge_quality`.

    Attributes:
        min_words: Minimum word count of a document, both before and after boilerplate removal.
        repeat_window: N-gram size. Words in an n-gram that occurs more than once in the text count as repeated.
        max_repeat_percent: Maximum percentage of a document's words that may be repeated.
        max_line_documents: A line found in more than this many of a host's documents is boilerplate.
        max_line_percent: A line in more than this percentage of them is also boilerplate (catches small hosts).
        min_line_documents: Minimum number of documents containing a line for ``max_line_percent`` to apply.
        min_kept_percent: Minimum percentage of a document's words that must remain after boilerplate removal.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 20
    max_line_percent: int = 50
    min_line_documents: int = 5
    min_kept_percent: int = 20


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove each host's boilerplate lines, and flag documents that are short, repetitive or left too small.

    Lines are compared after lowercasing, collapsing whitespace and replacing each number with 0. Blank
    lines are never boilerplate. Adds the fields of :func:`compute_text_metrics`, and:

    - ``base_failed``: the original text has too few words or too much repetition;
    - ``boilerplate_lines`` (sorted positions), ``n_boilerplate_words``, and ``kept_text`` (boilerplate removed);
    - ``depleted``: boilerplate was removed and too few words remain;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Documents with a null host are grouped as one host. A null or empty text has no words and fails.
    Duplicate rows count once, so they cannot turn their own lines into boilerplate.
    """
    join_key = document_key(col(host))
    with workspace(docs.sparkSession, "quality") as work:
        lines = work.step(
            _hashed_lines(
                docs.select(
                    *alias_columns(join_key), xxhash64(host).alias("host"), "text"
                )
            )
        )
        boilerplate = work.result(_boilerplate_per_document(lines, rules, work))

    docs_with_metrics = with_struct_fields(
        docs, compute_text_metrics(text_or_empty(), rules.repeat_window)
    )
    n_words = col("n_words")
    n_removed = coalesce("n_boilerplate_words", lit(0))
    positions = positions_or_empty(col("boilerplate_lines"))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    n_remaining = n_words - n_removed
    depleted = (n_removed > 0) & (
        (n_remaining < rules.min_words)
        | (100 * n_remaining < rules.min_kept_percent * n_words)
    )
    return join_results(docs_with_metrics, boilerplate, join_key).withColumns(
        {
            "base_failed": base_failed,
            "boilerplate_lines": positions,
            "n_boilerplate_words": n_removed,
            "kept_text": remove_lines(positions),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def compute_text_metrics(text: Column, repeat_window: int = 5) -> Column:
    """Return a struct of count metrics computed over the full text.

    The fields are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters among
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by n-grams that occur more than once, including the first occurrence).
    """
    lines = F.filter(
        split_lines(text), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(lit(width), start - get(starts, i - 1))
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        # Fast path: distinct hashes rule out repeats in most texts. Otherwise, compare the n-grams themselves.
        may_repeat = size(
            array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))
        ) < size(ngrams)
        indexed = transform(
            ngrams,
            lambda ngram, i: struct(
                xxhash64(ngram), ngram.alias("window"), i.alias("start")
            ),
        )
        return when(
            may_repeat,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngrams = arrays_zip(
        *(
            F.slice(words, 1 + shift, size(words) - (width - 1))
            for shift in range(width)
        )
    )
    return when(size(words) > width, let(ngrams, count_from_ngrams)).otherwise(0)


def _hashed_lines(docs: DataFrame) -> DataFrame:
    line = col("line")
    normalised = regexp_replace(lower(line), "[0-9]+", "0")
    n_words = when(line == "", 0).otherwise(
        octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    )
    return (
        docs.select(
            *DOCUMENT_KEY,
            "host",
            posexplode(split_lines(text_or_empty())).alias("position", "line"),
        )
        .withColumn("line", trim(regexp_replace(line, _IRREGULAR_WHITESPACE, " ")))
        .select(
            *DOCUMENT_KEY,
            "host",
            "position",
            line_hash(normalised).alias("line_hash"),
            n_words.alias("words"),
        )
    )


def _boilerplate_per_document(
    lines: DataFrame, rules: QualityRules, work: Workspace
) -> DataFrame:
    doc_count = col("documents")
    exceeds_max = doc_count > rules.max_line_documents
    meets_min = doc_count >= rules.min_line_documents
    host_counts = work.step(
        count_documents(lines.filter("position = 0"), ["host"], "host_documents")
    )
    frequent_lines = work.step(
        count_documents(lines.filter("words > 0"), ["host", "line_hash"], "documents")
        .filter(exceeds_max | meets_min)
        .join(host_counts, "host")
        .filter(
            exceeds_max
            | (100 * doc_count > rules.max_line_percent * col("host_documents"))
        )
        .select("host", "line_hash")
    )
    return (
        lines.join(frequent_lines, ["host", "line_hash"], "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("position", "words")).alias("lost"))
        .select(
            *DOCUMENT_KEY,
            sort_array("lost.position").alias("boilerplate_lines"),
            total(col("lost.words")).alias("n_boilerplate_words"),
        )
    )
