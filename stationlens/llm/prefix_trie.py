"""The tree of shared conversation beginnings, and what keeping each of them once would save.

Conversations are sorted by their turns, so that those with a common beginning stand
together, and cut into shards. Each shard's tree is written as balanced parentheses: "("
where a node begins, ")" where its subtree ends. The range minimum of open
parentheses per block, and over ever more blocks, leads from a node to its end, so its
subtree is a stretch: the pairs "()" in it are its leaves, and differences of running totals
give its conversations and savings.

Only the beginnings of a shard's first and last conversation can continue in
other shards. These spines are merged by a digest of their turns; their subtrees are
summed by doubling steps along the merged spines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import broadcast_if_small, stored
from stationlens.operators.lineage import freeze
from stationlens.session import ship_package

SHARD_TURNS = 1_000_000
BLOCK = 64
NO_IDS = hashlib.sha256(b"").hexdigest()

_NODE = ("spine boolean, key binary, parent_key binary, depth bigint, text_length bigint, conv_id bigint, "
         "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         "first_end bigint, ends binary, ends_sha256 string")


class Parentheses:
    """Balanced parentheses, given as an array that is true where one opens."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        rows = -(-len(opens) // BLOCK)
        padded = np.full(rows * BLOCK, np.iinfo(np.int64).max)
        padded[:len(opens)] = self.excess
        self._lowest = [padded.reshape(rows, BLOCK).min(1)]        # per block, then per 2, 4, 8, ... blocks
        while len(self._lowest[-1]) > 1:
            last = self._lowest[-1]
            self._lowest.append(np.minimum(last[::2], np.append(last[1::2], [np.iinfo(np.int64).max] * (len(last) % 2))))

    def _scan(self, at: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps from ``at`` to the end of its block; returns where each search stands and which ended."""
        at, found, active = at.copy(), np.zeros(len(at), bool), np.arange(len(at))
        while len(active):
            active = active[at[active] < len(self.opens)]
            hit = self.excess[at[active]] < below[active]
            found[active[hit]] = True
            active = active[~hit]
            at[active] += 1
            active = active[at[active] % BLOCK != 0]
        return at, found

    def close(self, at: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each one opened at ``at``."""
        below = self.excess[at]
        end, found = self._scan(at + 1, below)
        rest = np.flatnonzero(~found)
        block, level = end[rest] // BLOCK, np.zeros(len(rest), int)
        lowest = np.concatenate(self._lowest)
        offset = np.cumsum([0, *map(len, self._lowest)])
        going = np.arange(len(rest))                   # up while a range stays too high, with its right neighbour next
        while len(going):
            high = lowest[offset[level[going]] + block[going]] >= below[rest[going]]
            going = going[high]
            odd = block[going] % 2 == 1
            block[going] += 1
            up = going[odd]
            block[up] //= 2
            level[up] += 1
        while level.any():                             # and down again to the first block that is low enough
            down = np.flatnonzero(level)
            level[down] -= 1
            block[down] *= 2
            block[down] += lowest[offset[level[down]] + block[down]] >= below[rest[down]]
        end[rest], _ = self._scan(block * BLOCK, below[rest])
        return end


def _shard_nodes(conv_ids: np.ndarray, sizes: np.ndarray, turns: np.ndarray, lengths: np.ndarray) -> dict[str, list]:
    """Nodes of one shard: sorted conversations with their numbers of turns, and all turns' hashes and lengths."""
    first = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(turns)) - first[row]
    known = (row > 0) & (depth < sizes[row - 1])
    same = np.zeros(len(turns), bool)
    same[known] = (turns[known] == turns[(first[row - 1] + depth)[known]]).all(1)
    shared = sizes.copy()                              # turns in common with the conversation before
    np.minimum.at(shared, row[~same], depth[~same])
    new = depth >= shared[row]

    # Between two conversations, close what they do not share and open what is new.
    closed = np.r_[sizes[:-1] - shared[1:], sizes[-1] + 1]
    steps = np.stack([sizes - shared, closed], 1).ravel()
    tree = Parentheses(np.r_[True, np.repeat(np.tile([True, False], len(sizes)), steps)])
    opened = np.flatnonzero(tree.opens)
    closes = tree.close(opened)
    after = np.arange(len(opened)) + (closes - opened + 1) // 2        # the first node behind each subtree
    level = np.r_[0, depth[new] + 1]
    length = np.r_[0, lengths[new]]

    node_of = np.cumsum(sizes - shared)                # where each conversation ends
    ends = np.bincount(node_of, minlength=len(opened))
    total = np.r_[0, np.cumsum(ends)]
    n_convs = total[after] - total[:-1]

    spine = np.zeros(len(opened), bool)
    spine[(closes >= closes[node_of[0]]) & (opened <= opened[node_of[0]])] = True
    spine[(closes >= closes[node_of[-1]]) & (opened <= opened[node_of[-1]])] = True
    leaf = np.r_[0, np.cumsum((after == np.arange(len(opened)) + 1) & ~spine)]
    saving = np.r_[0, np.cumsum(np.where(spine, 0, (n_convs - 1) * length))]

    parent = np.zeros(len(opened), int)
    smallest = np.full(len(opened), np.iinfo(np.int64).max)
    np.minimum.at(smallest, node_of, conv_ids)
    by_level = np.argsort(level, kind="stable")
    cuts = np.searchsorted(level[by_level], np.arange(level.max() + 2))
    for d in range(1, len(cuts) - 1):
        above, here = by_level[cuts[d - 1]:cuts[d]], by_level[cuts[d]:cuts[d + 1]]
        parent[here] = above[np.searchsorted(above, here) - 1]
    for d in range(len(cuts) - 2, 0, -1):
        here = by_level[cuts[d]:cuts[d + 1]]
        np.minimum.at(smallest, parent[here], smallest[here])
    children = np.bincount(parent[1:][~spine[1:]], minlength=len(opened))

    def subtree(running: np.ndarray) -> np.ndarray:
        """Sums over subtrees; for spine nodes without the parts below the next spine node."""
        out = running[after] - running[:-1]
        inner = np.flatnonzero(spine)[1:]
        full = out.copy()
        np.subtract.at(out, parent[inner], full[inner])
        return out

    keys: dict[int, bytes] = {}
    for last, conversation in ((node_of[0], 0), (node_of[-1], len(sizes) - 1)):
        digest = hashlib.blake2b(digest_size=16)
        path = turns[first[conversation]:first[conversation] + sizes[conversation]]
        line = np.flatnonzero((closes >= closes[last]) & (opened <= opened[last]))
        keys[int(line[0])] = digest.digest()
        for node, turn in zip(line[1:].tolist(), path):
            digest.update(turn.tobytes())
            keys[node] = digest.digest()

    texts = np.char.mod("%d", conv_ids)
    order = np.cumsum(ends) - ends
    joined = [",".join(texts[a:a + n]).encode() if n else None for a, n in zip(order.tolist(), ends.tolist())]
    on_spine = spine.tolist()
    return {
        "spine": on_spine,
        "key": [keys.get(i) for i in range(len(opened))],
        "parent_key": [None, *(keys.get(p) for p in parent[1:].tolist())],
        "depth": level, "text_length": length, "conv_id": smallest,
        "parent_conv_id": [None, *(None if spine[p] else int(smallest[p]) for p in parent[1:])],
        "n_convs": n_convs, "n_children": children, "n_leaves": subtree(leaf), "saved_tokens": subtree(saving),
        "first_end": [int(conv_ids[a]) if n else None for a, n in zip(order, ends)],
        "ends": [j if s else None for j, s in zip(joined, on_spine)],
        "ends_sha256": [None if s else hashlib.sha256(j or b"").hexdigest() for j, s in zip(joined, on_spine)]}


def _spine_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per key of its ids, which come in order and in portions."""
    last, digest = None, None
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == last:
                digest.update(b"," + ends)
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [digest.hexdigest()]})
            last, digest = key, hashlib.sha256(ends)
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [digest.hexdigest()]})


def _merged_spines(parts: DataFrame) -> DataFrame:
    """One row per spine node, from the shards' rows."""
    parts = parts.withColumnRenamed("ends_sha256", "_own")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = parts.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent_key", "depth", "text_length")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in sums])
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("spines"))
    digests = (parts.where("ends is not null").select("key", "first_end", "ends").repartition("key")
               .sortWithinPartitions("key", "first_end").select("key", "ends")
               .mapInArrow(_spine_digests, "key binary, ends_sha256 string"))
    nodes = nodes.join(below, "key", "left").join(digests, "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("spines", F.lit(0)))
    nodes = freeze(nodes.withColumns({
        "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_IDS)),
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_length")}).drop("spines"))

    # After k steps each node holds the sum over its spine down to 2^k levels below.
    sums = nodes.select("key", F.col("parent_key").alias("up"), "n_leaves", "saved_tokens")
    while not sums.where("up is not null").isEmpty():
        lower = sums.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        above = sums.select(F.col("key").alias("up"), F.col("up").alias("next"))
        sums = freeze(sums.join(lower, "key", "left").join(above, "up", "left").select(
            "key", F.col("next").alias("up"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))
    return freeze(nodes.drop("n_leaves", "saved_tokens").join(sums.drop("up"), "key"))


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns array<struct<role, text>>).

    conv_id: smallest conversation that begins so; depth: number of turns;
    parent_conv_id: conv_id of the beginning one turn shorter, null for the empty one;
    n_convs: conversations that begin so; n_children: different next turns; n_leaves:
    beginnings in the subtree, itself included, that nothing continues; saved_tokens:
    characters saved by storing each turn of the subtree once; ends_sha256: digest of
    the ids, in order and joined by commas, of the conversations that end here.

    Null roles, texts and turns count as empty, a null array as no turns. Rows
    without a conv_id are left out; rows that share one count each time. Without
    conversations there are no nodes. A conversation's turn hashes are held as one array.
    """
    spark = conversations.sparkSession
    ship_package(spark)

    def part(turn: F.Column, name: str) -> F.Column:
        return F.coalesce(turn[name], F.lit(""))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.flatten(F.transform(turns, lambda t: F.array(
            F.xxhash64(part(t, "role"), part(t, "text")), F.xxhash64(part(t, "text"), F.lit(1), part(t, "role"))))
                  ).alias("path"),
        F.transform(turns, lambda t: F.length(part(t, "text"))).alias("lengths"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                held.append(batch.slice(start, 1000))
                size += len(held[-1]) + len(held[-1].column(1).flatten()) // 2
                if size >= shard_turns:
                    yield from nodes(held)
                    held, size = [], 0
        if held:
            yield from nodes(held)

    def nodes(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        path, lengths = table["path"].combine_chunks(), table["lengths"].combine_chunks()
        found = _shard_nodes(table["conv_id"].to_numpy(), np.diff(path.offsets.to_numpy()) // 2,
                             path.flatten().to_numpy().reshape(-1, 2), lengths.flatten().to_numpy().astype(np.int64))
        schema = pa.schema([(n, {"boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}.get(
            k, pa.int64())) for n, k in (c.split() for c in _NODE.split(", "))])
        yield from pa.table({n: found[n] for n in schema.names}, schema).to_batches(max_chunksize=50_000)

    # The id is part of the order, so that equal conversations can spread over several tasks.
    rows = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInArrow(encode, _NODE), "prefix-nodes")
    spines = _merged_spines(rows.where("spine"))
    heads = broadcast_if_small(spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("head")), 1_000_000)
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "head").alias("parent_conv_id"), "n_convs",
               "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = rows.where("not spine").join(heads, "parent_key", "left").select(*columns)
    return inner.union(spines.withColumn("parent_conv_id", F.lit(None).cast("bigint"))
                       .join(heads, "parent_key", "left").select(*columns))
