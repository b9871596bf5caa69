"""Shared fixtures for the corpus tests."""

import pytest

from driftwatch.llm import blocks


@pytest.fixture(autouse=True)
def small_readings(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the read size so shards read their input in multiple batches, as on a large corpus."""
    monkeypatch.setattr(blocks, "READ_AT_ONCE_BYTES", 4_000)
