"""Line-level deduplication: remove lines that appear in many documents of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    size,
    sort_array,
)

from paycanon.llm.columns import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    ascii_lower,
    document_key,
    join_results,
    split_lines,
    alias_columns,
    text_or_empty,
)
from paycanon.llm.lines import (
    count_documents,
    line_hash,
    positions_or_empty,
    remove_lines,
)
from paycanon.llm.workspace import workspace


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop all occurrences of lines whose dedup key appears in at least ``min_documents`` documents.

    Lines are split on ``\\n``. The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    Lines with keys shorter than ``min_length`` characters are never dropped. Counting shuffles only
    hashes and positions; the text is shuffled once, for the join with the dropped positions.

    Adds ``n_lines`` (before dropping), ``dropped_lines`` (sorted 0-based positions) and ``kept_text``.
    A null or empty text counts as one empty line and is unchanged. If all lines are dropped, the text
    becomes empty. Each line counts once per document, and duplicate rows count as one document.
    """
    lines = (
        docs.select(*alias_columns(document_key()), "text")
        .select(
            *DOCUMENT_KEY,
            posexplode(split_lines(text_or_empty())).alias("position", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .select(
            *DOCUMENT_KEY,
            "position",
            line_hash(ascii_lower(col("line"))).alias("line_hash"),
        )
    )
    with workspace(docs.sparkSession, "line-dedup") as work:
        lines = work.step(lines)
        doc_counts = count_documents(lines, ["line_hash"], "documents")
        repeated_hashes = work.step(
            doc_counts.filter(col("documents") >= min_documents).select("line_hash")
        )
        dropped_lines = work.result(
            lines.join(repeated_hashes, "line_hash", "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set("position")).alias("dropped_lines"))
        )
    positions = positions_or_empty(col("dropped_lines"))
    return join_results(docs, dropped_lines, document_key()).withColumns(
        {
            "n_lines": size(split_lines(text_or_empty())).cast("bigint"),
            "dropped_lines": positions,
            "kept_text": remove_lines(positions),
        }
    )
