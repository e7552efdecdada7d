"""Token files: round trips, and their searches against plain lists."""

from __future__ import annotations

import gc
import os
import uuid
import weakref

import numpy as np
import pyarrow as pa
import pytest

from stationlens.llm.packing import WordEncoder
from stationlens.llm.token_shards import (BLOCK, TokenShard, pack_tokens, read_token_shards, token_occurrences,
                                          write_token_shards)


@pytest.mark.parametrize("n, largest", [(1, 0), (700, 5), (BLOCK, 1), (2 * BLOCK + 77, 49_407), (5000, 100_000)])
def test_searches_equal_those_of_a_list(n, largest):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n) - 1, largest).astype(np.uint32)
    lengths = [n // 3, 0, n - n // 3]
    data = pack_tokens(ids, [5, None, -7], lengths)
    shard = TokenShard(lambda start, length: data[start:start + length])
    assert np.array_equal(shard.ids(), ids)
    assert shard.doc_ids == [5, None, -7] and np.diff(shard.starts).tolist() == lengths
    for at in {0, n // 2, n - 1}:
        assert shard.token(at) == ids[at]
    for token in {0, 1, 3, int(ids[-1]), largest + 1, 1 << 20}:
        places = np.flatnonzero(ids == token)
        assert shard.find(token).tolist() == places.tolist()
        assert shard.find(token, 1, 3).tolist() == places[1:3].tolist()
        assert shard.count(token) == len(places)
        assert shard.count(token, n // 4, n // 2) == np.count_nonzero(ids[n // 4:n // 2] == token)


def test_a_read_file_leaves_no_memory_behind():
    data = pack_tokens(np.arange(1000, dtype=np.uint32), [1], [1000])
    gc.disable()
    try:
        shard = TokenShard(lambda start, length: data[start:start + length])
        shard.ids()
        gone = weakref.ref(shard)
        del shard
        assert gone() is None
    finally:
        gc.enable()


def test_a_word_is_encoded_once_whatever_follows_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    # Made-up texts; the third holds one of the tokenizer's own marks, the last a letter with a loose accent.
    texts = ["Harbour, harbour. (HARBOUR) harbour's", None, "harbour <|endoftext|> x", "", "Élan! élan? e\u0301lan"]
    want = [encoder._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, counts = zip(*encoder.encode_all(pa.array(texts)))
    assert np.concatenate(ids).tolist() == [i for text in want for i in text]
    assert np.concatenate(counts).tolist() == [len(text) for text in want]
    assert [w for w in encoder._words if "harbour" in w.lower()] == ["harbour"]


def test_stored_corpus_reads_back(spark, documents, tmp_dir):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    rows = [(i, f"text number {i} " * (i % 7)) for i in range(50, 0, -1)] + [
        (None, "no id"), (None, None), (7, "again"), (7, "again"), (99, "long " * 5000)]
    folder = f"file:{tmp_dir}/{uuid.uuid4().hex}"
    write_token_shards(documents(rows), content, folder, shard_tokens=100)
    got = sorted(read_token_shards(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    tokenizer = Tokenizer.from_str(content)
    want = [(i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    stored = [(r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(stored) == sorted(want) and all(r.n_tokens * 4 == len(r.ids) for r in got)
    token = want[-1][1][0]
    places = [(i, k) for i, ids in want for k, t in enumerate(ids) if t == token]
    assert sorted((r.doc_id or 0, r.place) for r in token_occurrences(spark, folder, token).collect()) == sorted(places)


def test_empty_corpus(spark, documents, tmp_dir):
    folder = f"{tmp_dir}/{uuid.uuid4().hex}"
    write_token_shards(documents([]), "", folder)
    assert read_token_shards(spark, folder).collect() == []
