import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a dataset with a few hundred documents, pages and embeddings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
