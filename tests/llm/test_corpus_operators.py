"""The corpus operators against brute force, round trips and expected values."""

from __future__ import annotations

import os
import re
import textwrap
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlens.llm.decontamination import benchmark_overlaps, drop_contaminated
from stationlens.llm.domain_score import domain_scores, other_counts, thinned
from stationlens.llm.jaccard_join import jaccard_join
from stationlens.llm.licences import LICENCES, licence_matches
from stationlens.llm.line_dedup import drop_repeated_lines
from stationlens.llm.packing import WordEncoder, binary_pieces, pack
from stationlens.llm.token_ledger import TokenLedger
from stationlens.llm.toxicity import fit_texts
from stationlens.llm.url_filter import Rule, Terms, read_terms, url_verdicts
from stationlens.llm.vector_search import nearest_vectors
from stationlens.llm.words import text_parts


def test_join_matches_brute_force(documents, sentence):
    base = sentence(1, 60).split()
    texts = {0: None, 1: "", 2: "a b", 3: "A, b!", 4: "?!", None: " ".join(base)}
    for i in range(5, 40):       # drifting copies: neighbours are similar, distant ones are not
        words = list(base)
        words[:i - 5] = [f"w{k}" for k in range(i - 5)]
        texts[i] = " ".join(words)
    texts[50] = texts[7]

    def grams(text):
        words = (text or "").replace(",", "").replace("!", "").replace("?", "").lower().split()
        width = min(5, len(words))
        return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    links = {i: sum(j != i and bool(s) and len(s & t) / len(s | t) >= 0.8 for j, t in sets.items())
             for i, s in sets.items()}
    got = {r.doc_id: r for r in jaccard_join(documents(texts)).collect()}
    assert {i: r.links for i, r in got.items()} == links
    assert {got[i].class_id for i in range(5, 40)} == {5} == {got[50].class_id, got[None].class_id}
    assert [got[i].class_id for i in range(5)] == [0, 1, 2, 2, 4]


def test_join_of_no_documents(documents):
    assert jaccard_join(documents({})).collect() == []


def test_repeated_passage_stays_only_where_it_is_first(documents, sentence):
    passage = ". ".join(sentence(k, 9) for k in range(6)) + ". "
    rows = {1: "Own start. " + passage + "own end.", 2: "Other start.\n" + passage + "other end.",
            3: None, 4: "", 5: "Clean text.\nIt has three lines.\nNothing repeats here."}
    out = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert out == rows | {2: "Other start.\nother end."}
    assert drop_repeated_lines(documents(rows)).columns == ["doc_id", "text", "digest", "score"]


def test_repeated_long_sentence_without_marks_goes(documents, sentence):
    rows = {k: f"{sentence(k, 8)} {sentence(99, 60)} {sentence(k + 50, 8)}" for k in (1, 2)}
    out = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert out[1] == rows[1]
    assert len(out[2]) < len(rows[2]) - 0.7 * 60 * 8
    assert out[2].startswith(sentence(2, 8)) and out[2].endswith(sentence(52, 8))


def test_repeated_run_of_short_lines_goes(documents, sentence):
    menu = "\n".join(sentence(7, 60).split())
    rows = {k: f"{sentence(k, 8)}.\n{menu}\n{sentence(k + 50, 8)}." for k in (1, 2)} | {3: "a\nb\nc\nd", 4: "a\nb\nc\ne"}
    out = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert out == rows | {2: f"{sentence(2, 8)}.\n{sentence(52, 8)}.", 4: "e"}


def test_a_single_repeated_sentence_stays(documents):
    # Made-up sentences.
    quoted = "The cat sat on the warm mat, and then it slept. "
    rows = {1: "It rained. " + quoted + "Nobody came.", 2: "A letter arrived. " + quoted + "It was short."}
    assert {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()} == rows


def plain_without_repeats(rows):
    """The rule of ``drop_repeated_lines`` on lists of lines that end in line breaks."""
    seen, out = set(), {}
    for doc_id, lines in sorted(rows.items()):
        covered = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            covered |= set(range(i, i + 3)) if window in seen else set()
            seen.add(window)
        out[doc_id] = "".join(f"{line}\n" for i, line in enumerate(lines) if i not in covered)
    return out


def test_repeated_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    rows = {i: [f"line {min(int(rng.exponential(4)), 30)}" for _ in range(rng.integers(40))] for i in range(200)}
    table = [(i, "".join(f"{line}\n" for line in lines), i) for i, lines in rows.items()] + [(None, "line 1\n" * 9, 0)]
    got = drop_repeated_lines(spark.createDataFrame(table, "doc_id int, text string, `a.b` int")).collect()
    assert {r.doc_id: r.text for r in got} == plain_without_repeats(rows) | {None: "line 1\n" * 9}
    assert all(r["a.b"] == (r.doc_id or 0) for r in got)


def test_leaks_with_replaced_words_are_found(spark, documents, sentence):
    item = sentence(3, 30)
    leaked = item.split()
    leaked[7] = leaked[15] = leaked[24] = "other"
    docs = documents({1: sentence(4, 50) + " " + " ".join(leaked), 2: sentence(5, 80), 3: None, 4: "",
                      5: " ".join(item.split()[:6]) + " " + sentence(6, 40), None: item})
    bench = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id int, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, bench).collect()] == [(1, 9, 27, 30)]
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {2, 3, 4, 5, None}


def test_short_items_count_as_whole_texts(documents):
    # Made-up questions.
    docs = documents({1: "What is the capital of France?", 2: "He asked: what is the capital of France?", 3: "", 4: None,
                      5: "WHAT is the capital, of France", 6: "What is the capital of Spain?", 7: "...", 8: "Why?"})
    items = [(1, "What is the capital of France?"), (2, "Why?"), (3, ""), (4, "one two three four five six seven")]
    bench = docs.sparkSession.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, benchmark_overlaps(docs, bench).collect())) == [(1, 1, 6, 6), (5, 1, 6, 6), (8, 2, 1, 1)]


def test_pieces_are_powers_of_two_without_gaps():
    for n in [*range(1, 70), 5000]:
        pieces = binary_pieces(n, 16)
        assert [s for s, _ in pieces] == np.cumsum([0] + [k for _, k in pieces[:-1]]).tolist()
        assert sum(k for _, k in pieces) == n and all(k in (1, 2, 4, 8, 16) for _, k in pieces)


def test_packed_ids_are_the_tokenizer_s(documents):
    from tokenizers import Tokenizer
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    texts = {1: "It's A test, naïve Σας\x1cx <|endoftext|>!\n\n42", 2: None, 3: "", 4: "word " * 3000}
    rows = pack(documents(texts), content).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_str(content)
    for i, text in texts.items():
        ids = b"".join(r.ids for r in rows if r.doc_id == i)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, "<u4").tolist() == want
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_word_by_word_ids_equal_those_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    # Made-up text with marks, capitals and joined forms that tokenizers treat apart.
    for text in ["dogs'. 's' %%%. or%%% a's' (a) a)b( _a_ a_b IT'S. re're'", "Übung!!! ßÉ. É. Ÿ ª º µ İo. ΑΣ. ΑΣ",
                 "<|endoftext|>. Hello.<|endoftext|>", "ABC123. 12. 1, 中文。x fin\x1c. y\u2028z\u00a0Z."]:
        for _ in range(2):       # unseen, then remembered
            want = encoder._tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_encoding_many_texts_takes_little_memory(sentence):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = pa.array([sentence(k % 50, 400) for k in range(2500)])       # 8 MB
    tracemalloc.start()
    try:
        counts = np.concatenate([n for _, n in encoder.encode_all(texts)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(counts) == 2500 and (counts[:50] == counts[-50:]).all()
    assert peak < 40 << 20


def test_text_parts_hold_every_text_once():
    texts = ["abc", None, "", "x" * 50, "é" * 4, "ab", "c", None]
    parts = [part.to_pylist() for part in text_parts(pa.array(["cut off", *texts])[1:], 10)]
    assert parts == [["abc", None, ""], ["x" * 50], ["é" * 4, "ab"], ["c", None]]
    assert list(text_parts(pa.array([], pa.string()), 10)) == []


def test_vocabulary_judges_unknown_addresses(spark):
    # Made-up addresses.
    bad = ["https://best-casino.example.org/", "http://x.example/free/PORN/1", "https://win.example.org/cash-jackpot",
           "http://example.net/?q=cheap+pills"]
    good = ["https://www.middlesex.example.org/", "http://example.org/analysis/free", "https://essexcountycouncil.example/",
            "http://example.org/scunthorpe?tracking=1", None, ""]
    rows = url_verdicts(spark.createDataFrame(list(enumerate(bad + good)), "page_id int, url string"), []).collect()
    assert [r.verdict for r in sorted(rows)] == ["block"] * len(bad) + ["allow"] * len(good)
    strict, soft = read_terms()
    assert not set(strict) & set(soft) and all(t == t.lower() and t.isalnum() for t in strict + soft)


def test_url_rules_then_terms(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    cases = {"http://WWW.example.com/en/1?q": "allow", "http://a.example.com/en/": "block", "http://b.com/x": "allow",
             "http://b.com": "allow", "https://casino.org/": "block", "https://casinos.org/": "allow",
             "https://cheap.org/pills": "block", "https://cheap.org/cheap": "allow", "no address": "allow",
             "": "allow", None: "allow"}
    rows = url_verdicts(spark.createDataFrame(list(enumerate(cases)), "page_id int, url string"), rules,
                        Terms(["casino"], ["cheap", "pills"])).collect()
    assert {u: r.verdict for u, r in zip(cases, sorted(rows))} == cases
    first = min(rows)
    assert (first.host, first.path, first.rule) == ("www.example.com", "/en/1", "www.example.com/en/")


def test_disguised_insults_are_recognised(sentence):
    # Made-up training texts; the insult is an invented word.
    clean = [sentence(k, 12) for k in range(400)]
    toxic = [sentence(1000 + k, 6) + " grumblefop " + sentence(2000 + k, 5) for k in range(100)]
    model = fit_texts(clean + toxic, [0] * 400 + [1] * 100)
    tests = [sentence(5000, 10) + f" {w}" for w in ("grumblefop", "grumb*lefop", "grumxblefop", "")] + ["", None]
    assert (model.predict(tests) >= 0.5).tolist() == [True, True, True, False, False, False]


def test_repeating_a_batch_changes_nothing(spark, tmp_dir):
    schema = "action string, source string, lang string, tokenizer string, tokens bigint, old_tokens bigint"
    ledger = TokenLedger(spark, f"{tmp_dir}/{uuid.uuid4().hex}")
    assert ledger.totals().collect() == []
    load = spark.createDataFrame([("insert", "s", "en", "v1", 10, None), ("insert", "s", "en", "v1", 5, None),
                                  ("insert", None, "en", "v1", None, None), ("other", "s", "en", "v1", 99, None)], schema)
    change = spark.createDataFrame([("delete", "s", "en", "v1", 5, None), ("revise", "s", "en", "v1", 12, 10)], schema)
    assert [ledger.apply("a", load), ledger.apply("b", change), ledger.apply("b", change)] == [True, True, False]
    assert {tuple(r) for r in ledger.totals().collect()} == {("s", "en", "v1", 1, 12), (None, "en", "v1", 1, 0)}


def test_licence_in_other_layout(documents):
    text = "The MIT Licence\n\nCopyright (c) 1999 Somebody\n\n" + LICENCES["MIT"].upper().replace(",", " ,")
    rows = licence_matches(documents({1: text, 2: text + " more", 3: None, 4: ""})).collect()
    assert {r.doc_id: r.licence for r in rows} == {1: "MIT", 2: None, 3: None, 4: None}


def test_licences_wrapped_at_any_width(documents):
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(LICENCES)

    def wrapped(text: str, width: int) -> str:
        """Paragraphs filled anew; the heading and copyright notices keep their lines."""
        head, *rest = text.strip("\n").split("\n\n")
        return "\n\n".join([head if len(head) < 200 else textwrap.fill(head, width, break_on_hyphens=False)] + [
            p if re.search(r"(?i)copyright\s+(\(c\)|[\[<])", p) else textwrap.fill(p, width, break_on_hyphens=False)
            for p in rest])

    cases = [(name, wrapped(text, width)) for name, text in LICENCES.items() for width in range(50, 100, 7)]
    rows = licence_matches(documents(dict(enumerate(text for _, text in cases)))).collect()
    assert {cases[r.doc_id][0] for r in rows if r.licence != cases[r.doc_id][0]} == set()


def test_target_like_texts_score_lower(documents, sentence):
    words = [sentence(k, 40).split() for k in (1, 2)]
    rng = np.random.default_rng(0)
    texts = {i: " ".join(rng.choice(words[i % 2], 50)) for i in range(60)} | {100: None, 101: ""}
    labelled = documents(texts).withColumn("target", (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 30))
    score = {r.doc_id: r.score for r in domain_scores(labelled).collect()}
    assert max(score[i] for i in range(30, 60, 2)) < min(score[i] for i in range(31, 60, 2))
    assert score[100] is None and score[101] is None
    assert {r.doc_id: r.score for r in domain_scores(labelled, group_words=100).collect()} == score


def test_counts_without_a_text_s_own_words_are_found_at_once():
    # Words a to e of four texts as numbers, then their pairs; the second text is empty.
    texts, targets = [[3, 1, 3], [], [2], [3, 1, 2, 2]], np.array([True, False, False, True])
    terms = [(t, [100 * a + b for a, b in zip(t, t[1:])]) for t in texts]
    corpus, target = Counter(), Counter()
    for (words, pairs), is_target in zip(terms, targets):
        corpus.update(words + pairs)
        target.update((words + pairs) * bool(is_target))
    want = [[count[x] - (words + pairs).count(x) * (row == 0 or bool(is_target))
             for part in (0, 1) for (words, pairs), is_target in zip(terms, targets) for x in (words, pairs)[part]]
            for row, count in enumerate((corpus, target))]
    flat = np.array([x for part in (0, 1) for t in terms for x in t[part]], np.uint64)
    counts = np.array([[float(c[x]) for x in sorted(corpus)] for c in (corpus, target)])
    # With a scale of 1000 nothing is left to chance.
    got = other_counts(flat, np.array([len(t) for t in texts]), targets, counts, scale=1000)
    assert got.tolist() == [[1000 * x for x in want[0]], want[1]]


def test_thinned_counts_keep_their_mean():
    terms = np.arange(1, 200_001, dtype=np.uint64)
    for mean in (0.0, 0.01, 0.7, 5.0, 49.0, 80.0):
        counts = thinned(np.full(len(terms), mean), terms)
        assert abs(counts.mean() - mean) < 0.01 * (1 + mean)
        assert mean >= 50 or abs((counts == 0).mean() - np.exp(-mean)) < 0.01
        assert (counts == thinned(np.full(len(terms), mean), terms)).all()


def test_texts_of_one_kind_score_about_zero(documents):
    rng = np.random.default_rng(3)
    texts = {i: " ".join(f"w{k}" for k in rng.zipf(1.3, 300) % 50_000) for i in range(300)}
    rows = domain_scores(documents(texts).withColumn("target", F.col("doc_id") < 60)).collect()
    for kind in (True, False):
        assert abs(np.mean([r.score for r in rows if (r.doc_id < 60) == kind])) < 0.05


@pytest.mark.parametrize("group_words", [300_000, 2_000_000])
def test_no_words_share_a_count(documents, group_words):
    words = np.char.add("w", np.arange(600_000).astype(str)).reshape(600, 1000)
    texts = {i: " ".join(line) for i, line in enumerate(words)} | {600: "unseen words only", 601: None}
    rows = domain_scores(documents(texts).withColumn("target", F.col("doc_id") < 300), group_words).collect()
    assert len(rows) == 602
    # Each word occurs once, so without the text's own words no model knows any of them.
    assert all(abs(r.score) < 1e-9 for r in rows if r.words)


def test_nearest_vectors_find_most_of_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    data[100:140] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, found in got.items():
        scores = (data * data[q]).sum(1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20].tolist()) & set(found))
    assert len(got) == 30 and hits / (20 * len(got)) >= 0.9
