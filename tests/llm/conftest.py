"""Small made-up documents for the text operators."""

from __future__ import annotations

import numpy as np
import pytest

SCHEMA = "doc_id bigint, text string, digest string, score int"     # the last two clash with result names


@pytest.fixture(scope="session")
def sentence():
    """A made-up sentence of n words for a seed."""
    def make(seed: int, n: int) -> str:
        letters = np.random.default_rng(seed).integers(97, 123, (n, 7)).astype(np.uint8)
        return " ".join(bytes(w).decode() for w in letters)
    return make


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows: dict | list) -> object:
        pairs = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "x", 0) for i, t in pairs], SCHEMA)
    return make
