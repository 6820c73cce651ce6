"""Read the corpus tables from a data directory and locate the tokenizer used by the named queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paycanon.errors import JobError
from paycanon.session import apply_performance_defaults
from paycanon.sources import filesystem

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k"

_SMALL_TABLE_BYTES = 64 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A small table with few files is repartitioned to avoid running on a single core."""
    path = f"{data_dir}/documents.parquet"
    docs = apply_performance_defaults(spark).read.parquet(filesystem.literal(path))
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.get_size_bytes(spark, path) <= _SMALL_TABLE_BYTES
        and len(docs.inputFiles()) < parallelism
    )
    return docs.repartition(parallelism) if is_small else docs


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_performance_defaults(spark).read.parquet(
        filesystem.literal(f"{data_dir}/benchmark.parquet")
    )


def tokenizer_file(
    name: str = DEFAULT_TOKENIZER, tokenizer_dir: str | None = None
) -> str:
    """Return the path of a tokenizer's JSON file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not tokenizer_dir:
        raise JobError(f"set {TOKENIZER_ENV_VAR} to the folder that holds {name}.json")
    return f"{tokenizer_dir}/{name}.json"
