"""The tree of shared beginnings against a plain dictionary of all of them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from stationlens.llm.prefix_trie import Parentheses, prefix_nodes

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, key int, depth string"


def plain_nodes(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in conversations:
        turns = [("", "") if t is None else (t[0] or "", t[1] or "") for t in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(i)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ids = ",".join(map(str, sorted(ends[node])))
        rows[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      len(below), sum(r[5] for r in below) if below else 1, saved + sum(r[6] for r in below),
                      hashlib.sha256(ids.encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("shard_turns", [1, 3000, 1_000_000])
def test_nodes_equal_those_of_a_dictionary(spark, shard_turns):
    # Made-up chats; few different turns, so that many beginnings are shared.
    rng = np.random.default_rng(8)
    rows = [(int(i), [("user" if k % 2 else None, "çx" * int(min(rng.exponential(1), 3))) for k in range(rng.integers(7))])
            for i in rng.permutation(3000)]
    rows += [(9000 + i, [("user", "hello"), ("assistant", "how are you")]) for i in range(2500)]
    rows += [(5000, None), (5001, []), (5002, [None, ("", None)]), (5003, [("a", "long")] * 300), (7, [("user", "x")])]
    conversations = spark.createDataFrame([(*r, 0, "") for r in rows] + [(None, [("a", "b")], 0, "")], SCHEMA)
    got = prefix_nodes(conversations, shard_turns).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_closing_parentheses_equal_a_stack():
    rng = np.random.default_rng(2)
    for steps in (1, 40, 3000):
        text, depth = [], 0
        for up in rng.random(steps) < 0.6:
            up = up or not depth
            text.append(up)
            depth += 1 if up else -1
        opens = np.array([True, *text, *[False] * (depth + 1)])
        stack, want = [], {}
        for i, up in enumerate(opens):
            if up:
                stack.append(i)
            else:
                want[stack.pop()] = i
        at = np.flatnonzero(opens)
        assert Parentheses(opens).close(at).tolist() == [want[i] for i in at.tolist()]
