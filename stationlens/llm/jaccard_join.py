"""Similarity join of texts on word n-grams, with Bayesian candidate pruning.

Texts are sets of word n-grams. MinHash bands bring likely pairs together;
each pair's MinHash values are then compared a few at a time, and the pair is
dropped as soon as the posterior probability that its Jaccard similarity
reaches the threshold falls below a tolerance. Whatever survives is verified on
the full sets.

Texts with the same set are one entry with a count, so copies are never
paired. A crowded band is cut into blocks, and each pair of blocks is one unit of
work; only counts and one link per text leave it, never a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.components import connected_components
from stationlens.llm.words import broadcast_if_small, mix, sorted_groups, word_hashes
from stationlens.operators.lineage import freeze
from stationlens.session import ship_package

BANDS, ROWS = 25, 4          # a pair at 0.8 shares no band with a chance of 2 in a million
STEP = 20                    # MinHash values compared between two looks at the posterior
BLOCK = 256                  # texts of a band that are compared with one another at once
BROADCAST_ROWS = 300_000

_HASHES = BANDS * ROWS
_SEEDS = np.random.default_rng(20).integers(1, 2**32, (2, _HASHES), dtype=np.uint32)
_FACTORS, _MASKS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram."""
    h = word_hashes(text)
    if not len(h):
        return h
    width = min(words, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + h[k:k + len(out)])
    return np.unique(out)


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    best = np.full(_HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        part = (low[None, start:start + 4096] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(best, part.min(1), out=best)
    return best


def band_keys(signature: np.ndarray) -> np.ndarray:
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key + signature[k::ROWS])
    return key


def _digest(grams: np.ndarray) -> str:
    both = mix(grams).sum(dtype=np.uint64), mix(grams ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)
    return f"{int(both[0]):016x}{int(both[1]):016x}"


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each count of compared values, the fewest agreements that keep a pair.

    With a uniform prior, the posterior chance that the similarity reaches the
    threshold after m agreements of n is P(Binomial(n + 1, threshold) <= m).
    """
    least = []
    for n in range(_HASHES + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams for every two sets of a unit."""
    grams, slot, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = seen > 1
    column = np.cumsum(common) - 1
    keep = common[slot]
    row, column = row[keep], column[slot[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        part = np.zeros((len(sets), min(8192, int(common.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _linked(texts: list[str], side: np.ndarray, band: int, words: int, threshold: float,
            least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar texts; pairs that an earlier band brings together are left to it."""
    sets = [shingles(t, words) for t in texts]
    signatures = np.array([minhashes(s) for s in sets])
    keys = np.array([band_keys(s) for s in signatures])
    a, b = np.triu_indices(len(texts), 1)
    if side.any():
        keep = side[a] != side[b]
        a, b = a[keep], b[keep]
    for earlier in range(band):
        keep = keys[a, earlier] != keys[b, earlier]
        a, b = a[keep], b[keep]
    agreed = np.zeros(len(a), np.int64)
    for start in range(0, _HASHES, STEP):
        part = signatures[:, start:start + STEP]
        agreed += (part[a] == part[b]).sum(1)
        keep = agreed >= least[start + part.shape[1]]
        a, b, agreed = a[keep], b[keep], agreed[keep]
    if not len(a):
        return a, b
    used, place = np.unique(np.r_[a, b], return_inverse=True)
    both = _overlaps([sets[i] for i in used])[place[:len(a)], place[len(a):]]
    size = np.array([len(s) for s in sets])
    keep = both >= threshold * (size[a] + size[b] - both) - 1e-9
    return a[keep], b[keep]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item that the pairs connect it with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def jaccard_join(documents: DataFrame, words: int = 5, threshold: float = 0.8,
                 tolerance: float = 1e-6) -> DataFrame:
    """Classes of similar texts: (doc_id, class_id, links), one row per input row.

    ``links`` counts the other rows whose word n-gram sets have a Jaccard
    similarity of at least ``threshold`` with this one's; ``class_id`` is the
    smallest doc_id that a chain of links reaches. Texts are compared in lower
    case without punctuation. Texts shorter than ``words`` are one n-gram; null,
    empty and wordless texts link to nothing and are their own class. Repeated rows
    link to one another. Rows without a doc_id take part through their copies
    that have one. Other columns are not looked at.
    """
    ship_package(documents.sparkSession)
    least = least_matches(threshold, tolerance)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, keys = [], []
            for text in batch["text"]:
                grams = shingles(text, words)
                digests.append(_digest(grams) if len(grams) else None)
                keys.append(band_keys(minhashes(grams)).view(np.int64) if len(grams) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests, "bands": keys})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in sorted_groups(batches, ["key", "low", "high"]):
            unit = unit.drop_duplicates("digest")
            side = (unit["block"] != unit["low"]).to_numpy()
            if unit["low"].iloc[0] != unit["high"].iloc[0] and not side.any():
                continue
            a, b = _linked(unit["text"].tolist(), side, int(unit["band"].iloc[0]), words,
                           threshold, least)
            if not len(a):
                continue
            copies, digest = unit["copies"].to_numpy(), unit["digest"].to_numpy()
            links = (np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit)))
            hit = np.flatnonzero(links)
            yield pd.DataFrame({"digest": digest[hit], "links": links[hit].astype(np.int64),
                                "root": digest[_roots(len(unit), a, b)[hit]]})

    sketches = freeze(documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        sketch, "doc_id bigint, digest string, bands array<bigint>"))
    entries = (sketches.where("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                    F.first("bands").alias("bands")))
    members = entries.select("digest", "first_id", "copies", F.posexplode("bands").alias("band", "key"))
    # Bands that gather the same texts are one; the earliest stands for all.
    crowded = (members.groupBy("key").agg(F.min("band").alias("band"), F.count(F.lit(1)).alias("size"),
                                          F.sum(F.xxhash64("digest").cast("decimal(20,0)")).alias("who"))
               .where("size > 1").groupBy("size", "who")
               .agg(F.min(F.struct("band", "key")).alias("b"))
               .select("b.key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    wanted = (members.join(broadcast_if_small(crowded, BROADCAST_ROWS), "key")
              .groupBy("first_id").agg(F.first("digest").alias("digest"), F.first("copies").alias("copies"),
                                       F.collect_list(F.struct("key", "band", "blocks")).alias("in")))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("first_id"), "text")
    units = (texts.join(broadcast_if_small(wanted, BROADCAST_ROWS), "first_id")
             .select("digest", "copies", "text", F.explode("in").alias("in"))
             .select("digest", "copies", "text", "in.*")
             .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "band", "digest", "copies", "text"))
    found = freeze(units.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                   .mapInPandas(compare, "digest string, links bigint, root string"))
    roots = connected_components(found.where("digest <> root").select(
        F.col("digest").alias("a"), F.col("root").alias("b")))
    classes = (entries.select("digest", "first_id", "copies")
               .join(roots.withColumnRenamed("node", "digest"), "digest", "left")
               .join(found.groupBy("digest").agg(F.sum("links").alias("near")), "digest", "left")
               .withColumn("root", F.coalesce("root", "digest")))
    first = classes.where("near is not null").groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = classes.join(first, "root", "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (sketches.select("doc_id", "digest").join(named, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
