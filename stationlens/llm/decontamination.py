"""Finding benchmark passages in training texts with spaced seeds.

A seed compares a few words at fixed distances and ignores the words between, so
it still fits where some of those were replaced. Seeds of the benchmark are
joined with those of the texts; around each hit, both are then compared word by
word. A text is contaminated if, in some stretch of words around a hit, most are
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import broadcast_if_small

MASKS = [(0, 1, 3, 6), (0, 2, 5, 6), (0, 1, 2, 3), (0, 3, 4, 7)]     # compared positions
STRETCH = 13             # words that are compared around a hit
SAME = 0.8               # share of them that must be equal
BROADCAST_ROWS = 1_000_000
WIDTH = max(m[-1] for m in MASKS) + 1    # words that a seed spans
# Texts with fewer words than that; the match gives up at the first word too many.
SHORT = rf"^[^\p{{L}}\p{{M}}\p{{N}}]*+(?:[\p{{L}}\p{{M}}\p{{N}}]++[^\p{{L}}\p{{M}}\p{{N}}]*+){{1,{WIDTH - 1}}}+$"


def _tokens(text: F.Column) -> F.Column:
    words = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """(key, at, seed) for every position and mask."""
    words = texts.where("text is not null").select(key, F.split(
        F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " ")), " ").alias("words"))
    at = words.where(F.size("words") >= WIDTH).select(
        key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - WIDTH)).alias("at"))
    seeds = [F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + k) for k in mask])
             for n, mask in enumerate(MASKS)]
    return at.select(key, "at", F.explode(F.array(*seeds)).alias("seed"))


def _whole_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Texts that are nothing but an item too short for seeds."""
    words = _tokens(F.col("text"))
    short = items.where(F.col("text").rlike(SHORT)).select("item_id", words.alias("words"))
    texts = documents.where("doc_id is not null").where(F.col("text").rlike(SHORT))
    return (texts.select("doc_id", words.alias("words")).join(broadcast_if_small(short, BROADCAST_ROWS), "words")
            .select("doc_id", "item_id", F.size("words").alias("same_words"), F.size("words").alias("item_words"))
            .distinct())


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, stretch: int = STRETCH,
                       same: float = SAME) -> DataFrame:
    """(doc_id, item_id, same_words, item_words) for each text that holds part of an item.

    ``same_words`` counts equal words in the best alignment. Case and punctuation do not
    matter. Items shorter than ``stretch`` must fit as a whole. Those under
    eight words are ordinary phrases within other texts, so they only count where they
    are the whole text. Null and
    empty texts overlap with nothing; rows without an id are not reported;
    repeated rows give one result.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null").distinct()
    known = _seeds(items, "item_id").select("item_id", F.col("at").alias("item_at"), "seed").distinct()
    hits = (_seeds(documents.where("doc_id is not null"), "doc_id")
            .join(broadcast_if_small(known, BROADCAST_ROWS), "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    aligned = (documents.select("doc_id", "text").join(broadcast_if_small(hits, BROADCAST_ROWS), "doc_id")
               .select("doc_id", "item_id", "shift", _tokens(F.col("text")).alias("words"))
               .join(items.select("item_id", _tokens(F.col("text")).alias("item")), "item_id"))
    equal = F.transform("item", lambda w, i: F.when(
        F.get("words", F.greatest(i + F.col("shift"), F.lit(-1))) == w, 1).otherwise(0))
    compared = aligned.select("doc_id", "item_id", F.size("item").alias("item_words"), equal.alias("equal"))
    length = F.least(F.lit(stretch), F.col("item_words"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.col("item_words") - length + 1),
        lambda s: F.aggregate(F.slice("equal", s, length), F.lit(0), lambda a, b: a + b)))
    return (compared.where(best >= F.ceil(length * same))
            .select("doc_id", "item_id", "item_words",
                    F.aggregate("equal", F.lit(0), lambda a, b: a + b).alias("same_words"))
            .groupBy("doc_id", "item_id").agg(F.max("same_words").alias("same_words"),
                                              F.max("item_words").alias("item_words"))
            .unionByName(_whole_matches(documents, items)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that ``benchmark_overlaps`` reports; rows without an id stay."""
    found = benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    return documents.join(broadcast_if_small(found, BROADCAST_ROWS), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in documents.columns])
