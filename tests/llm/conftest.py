import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from tallylake.llm.vocabulary import DEFAULT_TOKENIZER

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=300
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path) -> str:
    """Sample corpus directory with 200 documents covering every document type."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> list[str]:
    """Sample corpus texts ordered by ``doc_id``, which is sequential from 0."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
