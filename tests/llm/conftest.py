import os
from pathlib import Path

import pytest
import tokenizers

from caregauge.llm.bpe import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(autouse=True)
def tiny_batches(settings):
    """Use small Arrow batches so that groups and texts fall on batch boundaries."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.shuffle.partitions": "3",
        }
    )
