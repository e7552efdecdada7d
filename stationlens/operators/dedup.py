"""Removing re-delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Keep one row per key where rows sharing the key are known to be copies.

    Because copies are identical in every column, DISTINCT over the selected
    columns gives the same result as keeping the first row per key, while
    staying a hash aggregation (keeping a first value of text columns would
    force a sort-based aggregation). Rows are hash-partitioned on the key
    only, which spreads evenly even when one station carries a large share of
    the rows and already satisfies the DISTINCT's distribution, so there is a
    single exchange. Each task holds its distinct rows in memory; for large
    inputs ``tasks`` sets how many tasks share them.
    """
    return (df.repartition(tasks, *keys) if tasks else df.repartition(*keys)).distinct()
