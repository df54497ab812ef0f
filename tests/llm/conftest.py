"""Shared fixtures for the sample corpus and the tokenizer."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterhouse.llm.queries import TOKENIZER
from meterhouse.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path: str):
    """A function that encodes text to token IDs using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
