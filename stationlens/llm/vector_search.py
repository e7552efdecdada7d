"""Nearest vectors by inner product, found by counting collisions of projections.

Each vector is projected on random lines, and every line keeps its projections
sorted. A query opens a window around its own projection on each line; a vector
that falls into enough windows is a candidate and is compared exactly. Windows
that give too few good candidates are widened and searched again, which has the
effect of hashing anew with wider buckets.

Largest inner products become smallest distances by one more dimension that
brings all vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stationlens.llm.words import sorted_groups
from stationlens.session import ship_package

LINES = 24               # projections
WIDTH = 1.1              # first half window, as a share of the longest vector
GROWTH = 1.2             # of the windows from one round to the next
SHARE = 0.62             # of the windows that a candidate must be in
REACH = 1.0              # last half window, in distances to the k-th best
ROWS, QUERIES = 8192, 4096


def usable(vector: F.Column) -> F.Column:
    """Not null, not zero and without null or non-finite components."""
    v = vector.cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(v, lambda x: x != 0), F.lit(False))


def _search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            length: float, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, row ids, inner products) of each query's best k rows."""
    lines = np.random.default_rng(3).normal(size=(LINES, rows.shape[1] + 1))
    norms = (rows ** 2).sum(1)
    lift = np.sqrt(np.maximum(length ** 2 - norms, 0))
    places = (np.c_[rows, lift] @ lines.T).T
    order = np.argsort(places, axis=1, kind="stable")
    sorted_places = np.take_along_axis(places, order, 1)
    rank = np.empty(order.shape, np.uint16)          # of each row on each line
    np.put_along_axis(rank, order, np.arange(len(rows), dtype=np.uint16)[None, :], 1)
    rough = rows.astype(np.float32)
    for query_id, query in zip(query_ids, queries):
        unit = length / np.sqrt((query ** 2).sum())
        centre = lines[:, :-1] @ (query * unit)
        scores = np.full(len(rows), -np.inf)
        half = WIDTH * length
        while True:
            window = np.array([np.searchsorted(line, (c - half, c + half))
                               for line, c in zip(sorted_places, centre)])
            first, size = window[:, :1].astype(np.uint16), np.diff(window, axis=1).astype(np.uint16)
            hits = np.add.reduce(((rank - first) < size).view(np.uint8), axis=0, dtype=np.uint8)
            new = np.flatnonzero((hits >= SHARE * LINES) & (scores == -np.inf))
            new = new[ids[new] != query_id]
            scores[new] = rough[new] @ query.astype(np.float32)
            if (size == len(rows)).all():
                break
            if (scores > -np.inf).sum() >= k:
                # On the lifted vectors, windows must reach as far as the k-th best.
                kth = np.partition(scores, -k)[-k] * unit
                if half >= REACH * np.sqrt(max(2 * length ** 2 - 2 * kth, 0)):
                    break
            half *= GROWTH
        some = np.flatnonzero(scores > -np.inf)
        if len(some) > k:
            some = some[scores[some] >= np.partition(scores[some], -k)[-k] - 1e-4 * length / unit * length]
        exact = (rows[some] * query).sum(1)           # the same for equal vectors, unlike a matrix product
        best = np.lexsort((ids[some], -exact))[:k]
        yield query_id, ids[some[best]], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows nearest to each query, best first.

    Both tables have vec_id and embedding, all of one dimension. Rows with the query's own id are no
    candidates; equal scores go by the smaller vec_id. ``score`` is the
    inner product in double precision. Unusable vectors (see ``usable``) and
    rows without an id take no part; repeated rows count once. The rows are searched in blocks of
    ``ROWS`` for blocks of ``QUERIES``; the best of all blocks are merged.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")
        ).dropDuplicates(["vec_id"])

    rows, asked = clean(vectors), clean(queries)
    n, length = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    parts, blocks = -(-max(n, 1) // ROWS), -(-max(asked.count(), 1) // QUERIES)
    place = F.xxhash64("vec_id")
    units = (rows.withColumn("part", F.pmod(place, F.lit(parts).cast("bigint")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False))
             .unionByName(asked.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int"))
                          .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
                          .withColumn("asks", F.lit(True))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in sorted_groups(batches, ["part", "block"]):
            asks = unit["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, data = unit["vec_id"].to_numpy(), np.stack(unit["v"].to_numpy())
            for query_id, best, scores in _search(ids[~asks], data[~asks], ids[asks], data[asks], length, k):
                yield pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores})

    found = (units.repartition(max(parts * blocks, 1), "part", "block").sortWithinPartitions("part", "block")
             .mapInPandas(search, "query_id bigint, vec_id bigint, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
