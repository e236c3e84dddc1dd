"""Fixtures for the corpus tests. TOKENIZER_DIR points to the directory of tokenizer files."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rotorwatch.llm.queries import TOKENIZER_FILE
from tests.support import settings


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts text to token IDs in a single tokenizer call."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def many_tasks(spark):
    """Keep even small inputs split across multiple tasks and Arrow batches."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, conf):
        yield
