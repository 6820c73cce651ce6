"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last return the filtered documents with their input columns and cleaned text.
See each stage's operator for how it handles null ids, null text, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from paycanon.llm import inputs
from paycanon.llm.decontamination import find_contamination
from paycanon.llm.jaccard_join import group_near_duplicates
from paycanon.llm.line_dedup import drop_repeated_lines
from paycanon.llm.packing import packing_manifest
from paycanon.llm.quality import judge_quality
from paycanon.llm.workspace import workspace
from paycanon.session import build_session
from paycanon.sources.scratch import leaving_nothing


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip per-source boilerplate lines from the rest."""
    return _apply_stage(docs, judge_quality, keep=col("kept"), text="kept_text")


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents left blank as a result."""
    has_content = (size("dropped_lines") == 0) | col("kept_text").rlike(r"\S")
    return _apply_stage(docs, drop_repeated_lines, keep=has_content, text="kept_text")


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return _apply_stage(
        docs, group_near_duplicates, keep=col("is_representative"), text="text"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with only minor overlap."""
    detect_contamination = partial(
        find_contamination, benchmark=inputs.read_benchmark(spark, sf_dir)
    )
    return _apply_stage(
        docs, detect_contamination, keep=~col("contaminated"), text="kept_text"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return packing_manifest(docs, inputs.tokenizer_file())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedupe_lines),
    ("jaccard_join", dedupe_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = inputs.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as work:
        for _, stage in cleaning_stages:
            docs = work.step(stage(spark, docs, sf_dir))
        return work.result(final_stage(spark, docs, sf_dir))


def _apply_stage(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], keep: Column, text: str
) -> DataFrame:
    """Run an operator and filter on ``keep``. Input columns are nested in a struct so it cannot overwrite them."""
    operator_cols = [
        name for name in ("doc_id", "text", "source") if name in docs.columns
    ]
    passthrough = struct(
        *(
            col(f"`{name.replace('`', '``')}`")
            for name in docs.columns
            if name != "text"
        )
    )
    filtered_df = operator(
        docs.select(*operator_cols, passthrough.alias("given"))
    ).filter(keep)
    output_cols = {name: col("given")[name] for name in docs.columns} | {
        "text": col(text)
    }
    if text != "text" and "n_chars" in output_cols:
        output_cols["n_chars"] = length(text).cast(docs.schema["n_chars"].dataType)
    return filtered_df.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of packed pieces")
    options = parser.parse_args()
    spark = build_session()
    with leaving_nothing(spark):
        run(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
