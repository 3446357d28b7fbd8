"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from ratewright.llm import tiles
from ratewright.operators import joins


@pytest.fixture(scope="session")
def delivered_rows(delivered):
    """Return ``(doc_id, text, lang, source)`` tuples from the smallest documents table."""
    table = pq.read_table(
        f"{delivered}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.sort_by("doc_id").to_pylist()]


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-input code paths: salted joins instead of broadcasts, and many blocks per group."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(tiles, "BLOCK_SETS", 7)
