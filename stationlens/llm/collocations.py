"""Phrases whose words occur together more often than chance, per language.

Counting every word sequence of a corpus exactly takes room for all the rare ones.
Two passes avoid that. The first deals all sequences by hash into parts and keeps
a Misra-Gries summary of each part: a bounded table of counts that, when it is
full, lowers all of them alike. Its capacity exceeds the part's occurrences divided
by the wanted frequency, so every sequence that is frequent enough stays in it.
Summaries of different texts merge, in any order. The second pass counts exactly
those sequences that a summary holds. A bit table tells it which they are; where
that fills up it lets rare sequences pass too, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.words import mix, stored
from stationlens.session import ship_package

CHUNK_WORDS = 1_500_000       # words that one task counts at a time
PART_BYTES = 64_000_000       # text per part of the sequences' hashes
TABLE_BITS = 29               # the bit table has at most 2^29 bits, 64 MB
RANKING_BUCKETS = 64

_BREAK = b"\xff"              # does not occur in UTF-8
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r",
                        b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_SLOTS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)      # odd factors, one per bit of a sequence


class _Numbers(dict):
    """Words numbered in the order of their first occurrence; 0 marks the end of a stretch."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _word_numbers(text: bytes, numbers: _Numbers, step: int = 1 << 22) -> list[np.ndarray]:
    """The text's words by number, with a 0 at each punctuation mark, line break and the end."""
    text = text.translate(_FOLD).replace(_BREAK, b" \xff ") + b" \xff"
    out, start = [], 0
    while start < len(text):
        end = text.find(b" ", start + step) if start + step < len(text) else -1
        end = len(text) if end < 0 else end
        out.append(np.fromiter(map(numbers.__getitem__, text[start:end].split()), np.int32))
        start = end
    return out


def _chunks(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[tuple[_Numbers, dict[str, np.ndarray]]]:
    """Whole texts (lang, text), about ``most_words`` words at a time, as word numbers per language."""
    numbers, held, words = _Numbers({_BREAK: 0}), {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts = _word_numbers(text, numbers)
            held.setdefault(lang, []).extend(parts)
            words += sum(map(len, parts))
            if words >= most_words:
                yield numbers, {k: np.concatenate(v) for k, v in held.items()}
                numbers, held, words = _Numbers({_BREAK: 0}), {}, 0
    if held:
        yield numbers, {k: np.concatenate(v) for k, v in held.items()}


def _sequences(words: np.ndarray, vocabulary: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(sequences, counts) for each length from 1.

    A sequence is the place of its beginning among those one word shorter, times
    2^32, plus its last word. Equal ones thus have equal numbers, without hashing.
    """
    counts = np.bincount(words, minlength=vocabulary)
    counts[0] = 0
    yield np.arange(vocabulary), counts
    at = np.flatnonzero(words)
    place = words[at].astype(np.int64)
    words = np.append(words, np.int32(0))
    for length in range(1, longest):
        inside = words[at + length] != 0
        at, place = at[inside], place[inside]
        key = (place << 32) | words[at + length]
        if length < longest - 1:
            found, place, counts = np.unique(key, return_inverse=True, return_counts=True)
        else:
            found, counts = np.unique(key, return_counts=True)
        yield found, counts


def _hashes(lang: str, sequences: list[np.ndarray], word_hash: np.ndarray) -> list[np.ndarray]:
    """A 64-bit hash of each sequence with its language, for each length."""
    level = [word_hash]
    for found in sequences[1:]:
        level.append(mix(level[-1][found >> 32] * np.uint64(3) + word_hash[found & 0xFFFFFFFF]))
    seed = np.uint64(xxhash.xxh64_intdigest(lang))
    return [mix(h ^ seed) for h in level]


def _counted(batches: Iterator[pa.RecordBatch], longest: int, chunk_words: int):
    """(lang, words in order of their numbers, sequences, counts, hashes) per chunk and language."""
    for numbers, texts in _chunks(batches, chunk_words):
        vocabulary = list(numbers)
        word_hash = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)
        for lang, words in texts.items():
            sequences, counts = zip(*_sequences(words, len(vocabulary), longest))
            yield lang, vocabulary, sequences, counts, _hashes(lang, list(sequences), word_hash)


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash, times 2^32, plus its place there."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return (part << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _expand(packed: bytes, kind: type, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


class FrequentKeys:
    """A Misra-Gries summary of integer keys, fed with counted keys in any order and portions.

    Keys that occur at least ``least`` times among ``occurrences`` in all are certain
    to be among ``frequent()``; some rarer ones may be too.
    """

    def __init__(self, occurrences: int, least: int):
        self.capacity, self.least = occurrences // least + 1, least
        self.lowered = 0          # how much too low a count can be
        self._keys, self._counts, self._held = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts)
        self._held += len(keys)
        if self._held > 2 * self.capacity:
            self._merge()

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _sum_equal(np.concatenate([np.zeros(0, np.uint32), *self._keys]),
                                  np.concatenate([np.zeros(0, np.int64), *self._counts]))
        if len(keys) > self.capacity:
            excess = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lowered += excess
            keys, counts = keys[counts > excess], counts[counts > excess] - excess
        self._keys, self._counts, self._held = [keys], [counts], len(keys)
        return keys, counts

    def frequent(self) -> np.ndarray:
        keys, counts = self._merge()
        return keys[counts + self.lowered >= self.least]


def _bits(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The places in a part's bit table that stand for each key."""
    for factor in _SLOTS:
        yield (keys.astype(np.uint32) * np.uint32(factor)) >> np.uint32(32 - bits)


def _frequent_table(texts: DataFrame, least: int, longest: int, chunk_words: int, part_bytes: int):
    """(parts, bits per part, bit table) of the sequences that the summaries hold."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    bits = max(3, min(23, TABLE_BITS - (parts - 1).bit_length()))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, counts, hashes in _counted(batches, longest, chunk_words):
            times = np.concatenate(counts)
            keys, times = _sum_equal(_places(np.concatenate(hashes)[times > 0], parts), times[times > 0])
            part = (keys >> np.uint64(32)).astype(np.int64)
            for start, end in zip(*_runs(part)):
                own, n = keys[start:end].astype(np.uint32), times[start:end]
                yield pa.RecordBatch.from_pydict({
                    "part": [part[start]], "entries": [end - start], "occurrences": [int(n.sum())],
                    "keys": [_squeeze(np.diff(own, prepend=np.uint32(0)))], "counts": [_squeeze(n.astype(np.uint32))]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for part, group in groupby(rows, lambda r: r["part"]):
            summary = None
            for row in group:
                summary = summary or FrequentKeys(row["total"], least)
                summary.add(np.cumsum(_expand(row["keys"], np.uint32, row["entries"]), dtype=np.uint32),
                            _expand(row["counts"], np.uint32, row["entries"]).astype(np.int64))
            table = np.zeros(1 << bits, bool)
            for places in _bits(summary.frequent(), bits):
                table[places] = True
            yield pa.RecordBatch.from_pydict({"part": [part], "table": [_squeeze(np.packbits(table))]})

    summaries = stored(texts.mapInArrow(
        summarise, "part bigint, entries bigint, occurrences bigint, keys binary, counts binary"), "phrase-summaries")
    totals = summaries.groupBy("part").agg(F.sum("occurrences").alias("total"))
    merged = (summaries.join(totals, "part").select("part", "entries", "total", "keys", "counts")
              .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part bigint, table binary"))
    table = np.zeros((parts, 1 << (bits - 3)), np.uint8)
    for row in merged.toLocalIterator():
        table[row["part"]] = _expand(row["table"], np.uint8, table.shape[1])
    return parts, bits, table


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    if not len(values):
        return values, values
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, cuts], np.r_[cuts, len(values)]


def phrase_counts(documents: DataFrame, least: int = 10, longest: int = 3, chunk_words: int = CHUNK_WORDS,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """(lang, phrase, n): exact counts of all phrases of 1 to ``longest`` words that occur ``least`` times.

    The row with a null phrase holds the language's number of words. See
    ``collocations`` for what a phrase is.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts, bits, table = _frequent_table(texts, least, longest, chunk_words, part_bytes)
    shared = spark.sparkContext.broadcast(table)

    def held(hashes: np.ndarray) -> np.ndarray:
        """Where the hashes are of sequences that a summary holds."""
        places = _places(hashes, parts)
        part, found = (places >> np.uint64(32)).astype(np.int64), np.arange(len(places))
        for bit in _bits(places, bits):
            bit = bit[found]
            inside = shared.value[part[found], bit >> 3] & (128 >> (bit & 7)).astype(np.uint8)
            found = found[inside != 0]
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, sequences, counts, hashes in _counted(batches, longest, chunk_words):
            phrases, times = [None], [np.array([counts[0].sum()])]
            for length, (n, h) in enumerate(zip(counts, hashes)):
                place = held(h)
                place = place[n[place] > 0]
                times.append(n[place])
                ends = []
                for level in range(length, 0, -1):
                    key = sequences[level][place]
                    ends.append((key & 0xFFFFFFFF).tolist())
                    place = key >> 32
                columns = [map(words.__getitem__, c) for c in [place.tolist(), *reversed(ends)]]
                phrases += map(b" ".join, zip(*columns))
            times = np.concatenate(times)
            for start in range(0, len(phrases), 50_000):
                part = pa.array(phrases[start:start + 50_000], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), part, pa.array(times[start:start + 50_000], pa.int64())],
                    ["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(f"n >= {least} or phrase is null")


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, inside_share: int = 50,
                 top: int = 2000, **sizes: int) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    Words end at spaces and tabs, and phrases do not cross ``.,;:!?`` or line
    breaks. A to Z count as lower case. ``a`` is the phrase's number of occurrences,
    at least ``least``; ``l`` and ``r`` are those of its two parts, cut where they
    explain it best, and the score is a million times a*a / (l*r), rounded down. A
    phrase is left out if a longer one holds it in at least ``inside_share`` percent of its
    occurrences. ``n`` is the language's number of words. A null language counts as
    ``und``, a null text as empty; repeated rows count each time.
    """
    counts = stored(phrase_counts(documents, least, longest, **sizes), "phrase-counts")
    parts = counts.where("phrase is not null")
    phrases = parts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    def piece(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    def inner(length):
        return F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda s: piece(s, length))

    around = (phrases.where("size(words) > 2")
              .select("lang", F.col("n").alias("longer"), F.explode(F.flatten(F.transform(
                  F.sequence(F.lit(2), F.size("words") - 1), inner))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    own = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_share * F.col("n")))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "words",
                      F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"),
        piece(F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ranking within buckets first leaves few rows for the last sort of a large language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BUCKETS))
    best = scored.withColumn("bucket", bucket).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
