"""How much a text resembles a target domain: cross-entropy difference.

Two bigram models, of the target texts and of the whole corpus, share one
vocabulary, one order and one smoothing. The corpus counts are thinned to the
target's size, as if only so many words had been drawn from the whole corpus, so
both models lack rare words alike. Each word's loss under the target model minus its loss under the
corpus model, averaged over the text, is the score: the lower, the more it
resembles the target. A text's own words are taken out of both models first, so
that target texts gain nothing from having been counted.

Every word and word pair of the corpus has its own count. The models are never in
one place: the texts are dealt into groups, each group asks for the counts of its
distinct words and pairs, and these are summed range by range of their hashes. A
frequent word thus costs one row per group, not one per text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import mix, word_hashes
from stationlens.session import ship_package

PRIOR = 5.0              # weight of the single-word model in the pair model
GROUP_WORDS = 2_000_000  # words in a group of texts, about
THINNED_TERMS = 250_000  # counts that are drawn together
_DRAW = np.uint64(0x5DEECE66D)
_COUNTS = "group int, range int, hashes binary, corpus binary, target binary"


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's n - 1 word pairs, given those of its n words."""
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _terms(text: str | None) -> np.ndarray:
    """Hashes of the text's n words, then of its n - 1 word pairs."""
    words = word_hashes(text)
    return np.concatenate([words, _pairs(words)])


def _pack(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.int64)


def thinned(expected: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """How often a sample holds each term, given the mean: a Poisson draw that is fixed per term.

    From 50 on the mean itself is taken, as chance hardly matters there.
    """
    count = np.where(expected < 50, 0, expected)
    at = np.flatnonzero((expected > 0) & (expected < 50))
    mean, draw = expected[at], (mix(terms[at] ^ _DRAW) >> np.uint64(11)) * 2.0 ** -53
    chance = np.exp(-mean)
    below = chance.copy()
    for k in range(1, 150):
        more = draw > below
        at, mean, draw, chance, below = at[more], mean[more], draw[more], chance[more], below[more]
        if not len(at):
            break
        count[at] += 1
        chance *= mean / k
        below += chance
    return count


def other_counts(terms: np.ndarray, lengths: np.ndarray, targets: np.ndarray, counts: np.ndarray,
                 scale: float) -> np.ndarray:
    """For every term, its thinned corpus count and its target count in all texts but the term's own.

    ``terms`` holds the words of texts with these ``lengths`` in a row, then their
    pairs; ``counts`` the corpus and target counts of the distinct terms in order.
    Terms are sorted once, which brings those of one text together.
    """
    text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    text = np.concatenate([text, text[1:][text[1:] == text[:-1]]])
    order = np.argsort(terms, kind="stable")
    ordered, text = terms[order], text[order]
    differs = np.ones(len(terms), bool)
    differs[1:] = ordered[1:] != ordered[:-1]
    first = differs.copy()
    first[1:] |= text[1:] != text[:-1]
    start = np.flatnonzero(first)
    times = np.diff(start, append=len(terms))
    found = (np.cumsum(differs, dtype=np.int32) - 1)[start]
    place = np.empty(len(terms), np.int32)
    place[order] = np.cumsum(first, dtype=np.int32) - 1
    del order, differs, first
    rest = np.empty((2, len(start)))
    for at in range(0, len(start), THINNED_TERMS):      # in parts, as intermediate results take memory
        some = slice(at, at + THINNED_TERMS)
        own = np.stack([times[some], times[some] * targets[text[start[some]]]])
        rest[:, some] = np.maximum(counts[:, found[some]] - own, 0)
        rest[0, some] = thinned(rest[0, some] * scale, ordered[start[some]])
    del ordered, text, start, times, found
    return rest.take(place, axis=1)


def _tally(terms: list[np.ndarray], targets: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms in order, and their counts in all texts and in target texts."""
    none = np.zeros(0, np.uint64)
    distinct, corpus = np.unique(np.concatenate([none, *terms]), return_counts=True)
    found, times = np.unique(np.concatenate([none, *(t for t, is_target in zip(terms, targets) if is_target)]),
                             return_counts=True)
    target = np.zeros(len(distinct), np.int64)
    target[np.searchsorted(distinct, found)] = times
    return distinct, corpus, target


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, corpus, target = _tally([word_hashes(t) for t in batch["text"].to_pylist()],
                                       batch["target"].to_pylist())
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "corpus": corpus, "target": target})


def _ask(texts: pa.Table, ranges: int) -> pa.Table:
    """A group's own counts, one row per range of hashes."""
    distinct, corpus, target = _tally([_terms(t) for t in texts["text"].to_pylist()], texts["target"].to_pylist())
    place = ((distinct >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    used, start = np.unique(place, return_index=True)
    cuts = [slice(a, b) for a, b in zip(start, [*start[1:], len(distinct)])]
    return pa.table({
        "group": pa.array([texts["group"][0].as_py()] * len(used), pa.int32()), "range": used.astype(np.int32),
        "hashes": pa.array([distinct[c].tobytes() for c in cuts], pa.binary()),
        "corpus": pa.array([_pack(corpus[c]) for c in cuts], pa.binary()),
        "target": pa.array([_pack(target[c]) for c in cuts], pa.binary())})


def _answer(asked: pa.Table) -> pa.Table:
    """The same rows with the counts of all groups, without the hashes."""
    hashes = [np.frombuffer(b, np.uint64) for b in asked["hashes"].to_pylist()]
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    out = {"group": asked["group"], "range": asked["range"]}
    for name in ("corpus", "target"):
        own = np.concatenate([_unpack(b) for b in asked[name].to_pylist()])
        total = np.bincount(place, own)[place]
        out[name] = pa.array([_pack(part) for part in np.split(total, cuts)], pa.binary())
    return pa.table(out)


def domain_scores(documents: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(doc_id, words, target_loss, corpus_loss, score) for documents (doc_id, text, target).

    ``target`` is a boolean; null counts as false. All texts are counted and
    scored. Texts without words, null ones included, have null losses and score;
    without any target text every score is about 0. Repeated rows count each time.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    vocabulary, corpus_size, size = (
        texts.select("text", "target").mapInArrow(_vocabulary, "word bigint, corpus bigint, target bigint")
        .groupBy("word").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("corpus"), F.lit(0)), F.coalesce(F.sum("target"), F.lit(0))).first())
    scale = size / max(corpus_size, 1)
    groups = corpus_size // group_words + 1

    def losses(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words = [word_hashes(t) for t in texts["text"].to_pylist()]
        lengths = np.array([len(w) for w in words])
        terms = np.concatenate([*words, *map(_pairs, words)])
        order = np.argsort(answers["range"].to_numpy())
        del words
        counts = np.stack([np.concatenate([np.zeros(0, np.int64), *(_unpack(answers[name][i].as_py()) for i in order)])
                           for name in ("corpus", "target")])
        rest = other_counts(terms, lengths, texts["target"].to_numpy(), counts, scale)
        del terms, counts
        single, pairs = rest[:, :lengths.sum()], rest[:, lengths.sum():]
        ends = np.cumsum(lengths)
        later = np.ones(single.shape[1], bool)
        later[(ends - lengths)[lengths > 0]] = False
        later = np.flatnonzero(later)
        loss = np.empty_like(single)
        for counted, paired, chance in zip(single, pairs, loss):
            chance[:] = (counted + 1) / (size + vocabulary)
            chance[later] = (paired + PRIOR * chance[later]) / np.maximum(counted[later - 1] + PRIOR, paired + PRIOR)
            np.negative(np.log(chance, out=chance), out=chance)
        out = []
        for n, end in zip(lengths.tolist(), ends.tolist()):
            corpus, target = loss[:, end - n:end].mean(1).tolist() if n else (None, None)
            out.append((n, target, corpus))
        words, target, corpus = zip(*out)
        return pa.table({"doc_id": texts["doc_id"], "words": pa.array(words, pa.int64()),
                         "target_loss": pa.array(target, pa.float64()), "corpus_loss": pa.array(corpus, pa.float64())})

    dealt = texts.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))
    asked = dealt.groupBy("group").applyInArrow(lambda t: _ask(t, groups), _COUNTS)
    answers = asked.groupBy("range").applyInArrow(_answer, "group int, range int, corpus binary, target binary")
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        losses, f"doc_id {doc_id}, words bigint, target_loss double, corpus_loss double").withColumn(
        "score", F.col("target_loss") - F.col("corpus_loss"))
