"""Shared fixtures for the corpus operator tests."""

import pytest

from shoptrail.llm import frames


@pytest.fixture(autouse=True)
def ranges_for_small_tables(monkeypatch):
    """Force small test tables to be range-partitioned like a full-size corpus."""
    monkeypatch.setattr(frames, "ROWS_OF_ONE_RANGE", 10)
