from __future__ import annotations

import pytest
import tokenizers

from paycanon.llm import inputs


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use three shuffle partitions to limit Python task startup overhead while still splitting the corpus."""
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def plain_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(inputs.tokenizer_file())
