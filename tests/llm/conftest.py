from __future__ import annotations

import os

import pytest

from lexwake.llm import queries


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no tokenizer folder"
    )


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir) -> str:
    return queries.tokenizer_path(tokenizer_dir)


@pytest.fixture(autouse=True)
def small_batches(configured):
    """Use a few partitions and small Arrow batches so even tiny inputs cross their boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with configured(settings):
        yield
