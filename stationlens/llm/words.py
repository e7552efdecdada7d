"""Helpers that the text operators share: word hashes, sorted groups, bounded broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.lineage import freeze
from stationlens.session import scratch_path

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Letters, digits, underscore and every non-ASCII byte belong to words.
_BYTE_CODE = np.array([b + 1 if b >= 128 or chr(b).isalnum() or b == 95 else 0
                       for b in range(256)], np.uint64)
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(1 << 16, 2 * n)
        back = np.uint64(pow(int(_PRIME), -1, 1 << 64))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _PRIME)], dtype=np.uint64)
        _inverse = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, back)], dtype=np.uint64)
    return _powers, _inverse


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word of the lower-cased text, in order.

    Words are runs of letters, digits, underscores and non-ASCII characters. All
    words are hashed at once from a running polynomial over the bytes. Null
    and empty texts have none.
    """
    if not text:
        return np.zeros(0, np.uint64)
    code = _BYTE_CODE[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    inside = np.zeros(len(code) + 2, np.int8)
    inside[1:-1] = code != 0
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    powers, inverse = _power_tables(len(code) + 1)
    running = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers[:len(code)], out=running[1:])
    return mix((running[end] - running[start]) * inverse[start])


def text_parts(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Cut an array of texts into slices of at most ``most_bytes``, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of batches that is sorted by integer ``keys`` into one frame per key.

    Only one group is held at a time, besides the current batch.
    """
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(batch)]):
            key = tuple(values[start])
            if held and key != last:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
            last = key
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting only if it has at most ``most_rows`` rows.

    The rows are stored first, so they are counted and used without being
    computed twice; a larger table is joined by a shuffle.
    """
    stored = freeze(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a compact table in the shared folder, for several uses."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
