"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from stationlens.llm.collocations import FrequentKeys, collocations, phrase_counts


def plain_counts(rows, longest):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1)
                          for i in range(len(words) - k + 1))
    return counts, totals


def plain_collocations(rows, least, longest, top):
    counts, totals = plain_counts(rows, longest)
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    dropped = set()
    for (lang, words), n in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if 100 * n >= 50 * counts[lang, words[i:i + k]]:
                    dropped.add((lang, words[i:i + k]))
    out = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in dropped:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            left, right = min(parts, key=lambda p: 10**6 * a * a // (p[0] * p[1]))
            out.append((lang, 10**6 * a * a // (left * right), a, " ".join(words), left, right))
    out.sort(key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))
    ranks = Counter()
    rows = []
    for lang, score, a, phrase, left, right in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase, a, left, right, totals[lang], score))
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = ["The", "cat", "sat", "ÉTÉ", "a\x00b", "new", "york", "\x1c", "city", "of", "中文", "on"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", " ! "]
    texts = ["".join(words[min(int(rng.exponential(3)), 11)] + ends[rng.integers(10)] for _ in range(60))
             for _ in range(60)]
    rows = [("en" if i % 3 else None, t) for i, t in enumerate(texts)]
    return rows + [("en", None), ("de", ""), ("fr", " ., \n"), ("it", "new york city " * 30), ("und", "the cat")]


@pytest.mark.parametrize("longest, sizes", [(3, {}), (4, {"chunk_words": 100, "part_bytes": 500})])
def test_collocations_equal_a_plain_count(spark, rows, longest, sizes):
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int")
    got = collocations(documents, 5, longest, top=40, **sizes).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, 5, longest, 40)


def test_counts_of_frequent_phrases_are_exact(spark, rows):
    counts, totals = plain_counts(rows, 3)
    documents = spark.createDataFrame(rows, "lang string, text string")
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(documents, 4, 3, chunk_words=50, part_bytes=100).collect()}
    want = {(lang, " ".join(words)): n for (lang, words), n in counts.items() if n >= 4}
    assert got == want | {(lang, None): n for lang, n in totals.items()}


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    draws = (rng.zipf(1.3, 40_000) % 100_000).astype(np.uint32)
    keys, counts = np.unique(draws, return_counts=True)
    summary = FrequentKeys(len(draws), 50)
    for part in np.array_split(draws, 90):
        summary.add(*np.unique(part, return_counts=True))
    found = summary.frequent()
    assert set(keys[counts >= 50]) <= set(found)
    assert summary.lowered < 50 and len(found) <= summary.capacity
