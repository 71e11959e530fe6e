"""Fixtures for the sample corpus and the public tokenizer files."""

from __future__ import annotations

import pandas as pd
import pytest

from perdiem.llm import queries


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> pd.DataFrame:
    """The 1,000 sample documents indexed by ``doc_id``, with labels where available."""
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{table}.parquet").set_index("doc_id")
        for table in ("documents", "labels")
    )
    return documents.join(labels)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)
