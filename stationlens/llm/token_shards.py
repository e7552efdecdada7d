"""A corpus as token ids in compressed files that can be searched without unpacking them.

Each file is a wavelet matrix: bit plane by bit plane, from the highest bit on, the ids
are parted into those with a 0 and those with a 1, keeping their order. Planes are
stored in compressed blocks, with the number of ones before each. Reading one token,
counting a token in any stretch and finding its occurrences thus take a few blocks
per plane, whatever the size of the file. Unpacked from the last plane to the first, the
same file gives back all ids in order.

Files are written by the tasks themselves, under names never used before, and
count only once a table that Spark commits lists them. A repeated task or an ended
run leaves files that no reader sees.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.llm.packing import shared_encoder
from stationlens.operators.ranking import prefix_totals
from stationlens.session import ship_package

SHARD_TOKENS = 1 << 24
BLOCK = 1 << 17                           # bits per block
_HEADER = struct.Struct("<8sQQQ5Q")       # mark, tokens, planes, documents, bytes of each section
_MARK = b"TOKENWM1"
_ROWS = 16 << 20                          # bytes of ids handed on at a time


def pack_tokens(ids: np.ndarray, doc_ids: list[int | None], lengths: Sequence[int]) -> bytes:
    """The content of a file for the ids of whole documents, given one after the other."""
    n, planes = len(ids), max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    starts = np.arange(0, n + BLOCK, BLOCK)
    ones, blocks = np.zeros((planes, len(starts)), np.uint64), []
    for plane in range(planes):
        bit = (ids >> (planes - 1 - plane) & 1).astype(bool)
        for i, start in enumerate(starts[:-1]):
            part = bit[start:start + BLOCK]
            ones[plane, i + 1] = ones[plane, i] + np.uint64(np.count_nonzero(part))
            blocks.append(pa.compress(np.packbits(part).tobytes(), "zstd", asbytes=True))
        ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
    known = np.array([d is not None for d in doc_ids], np.uint8)
    tables = [np.array([d or 0 for d in doc_ids], np.int64), known, np.cumsum(np.r_[0, lengths]).astype(np.uint64), ones,
              np.cumsum([0, *map(len, blocks)]).astype(np.uint64)]
    sections = [pa.compress(t.tobytes(), "zstd", asbytes=True) for t in tables]
    head = _HEADER.pack(_MARK, n, planes, len(doc_ids), *map(len, sections))
    return b"".join([head, *sections, *blocks])


class TokenShard:
    """Reads one file through ``read(start, length)``; only the blocks that a question needs."""

    def __init__(self, read: Callable[[int, int], bytes]):
        mark, self.tokens, self.planes, documents, *sizes = _HEADER.unpack(read(0, _HEADER.size))
        if mark != _MARK:
            raise ValueError("not a token file")
        blocks = -(-self.tokens // BLOCK)
        kinds = [(np.int64, documents), (np.uint8, documents), (np.int64, documents + 1),
                 (np.int64, self.planes * (blocks + 1)), (np.int64, self.planes * blocks + 1)]
        tables, place = [], _HEADER.size
        for (kind, n), size in zip(kinds, sizes):
            data = pa.decompress(read(place, size), n * np.dtype(kind).itemsize, "zstd", asbytes=True)
            tables.append(np.frombuffer(data, kind))
            place += size
        ids, known, self.starts, ones, ends = tables
        self.doc_ids = [int(d) if k else None for d, k in zip(ids, known)]
        self._ones = ones.reshape(self.planes, blocks + 1)
        self._zeros = self.tokens - self._ones[:, -1]

        tokens = self.tokens        # no reference to the shard itself, so that it is freed at once

        def block(plane: int, i: int) -> np.ndarray:
            at = plane * blocks + i
            bits = min(BLOCK, tokens - i * BLOCK)
            data = pa.decompress(read(place + int(ends[at]), int(ends[at + 1] - ends[at])), (bits + 7) // 8, "zstd",
                                 asbytes=True)
            return np.unpackbits(np.frombuffer(data, np.uint8), count=bits).view(bool)

        self._read_block = block
        self._block = lru_cache(maxsize=64)(block)

    def ids(self) -> np.ndarray:
        """All token ids in order."""
        ids = np.zeros(self.tokens, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in reversed(range(self.planes)):
            bit = np.concatenate([np.zeros(0, bool), *(self._read_block(plane, i) for i in range(self._ones.shape[1] - 1))])
            before = np.empty_like(ids)
            before[np.flatnonzero(~bit)] = ids[:self._zeros[plane]]
            before[np.flatnonzero(bit)] = ids[self._zeros[plane]:] | ids.dtype.type(1 << (self.planes - 1 - plane))
            ids = before
        return ids

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before a place."""
        i, rest = divmod(at, BLOCK)
        return int(self._ones[plane, i]) + (int(np.count_nonzero(self._block(plane, i)[:rest])) if rest else 0)

    def _below(self, plane: int, at: int, bit: bool) -> int:
        """Where the next plane continues a place of this one."""
        ones = self._rank(plane, at)
        return int(self._zeros[plane]) + ones if bit else at - ones

    def token(self, at: int) -> int:
        """The token id at a place of the file."""
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        value = 0
        for plane in range(self.planes):
            bit = bool(self._block(plane, at // BLOCK)[at % BLOCK])
            at = self._below(plane, at, bit)
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> self.planes:
            return 0, 0
        for plane in range(self.planes):
            bit = bool(token >> (self.planes - 1 - plane) & 1)
            start, end = self._below(plane, start, bit), self._below(plane, end, bit)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` up to, not including, ``end``."""
        first, last = self._range(token, start, self.tokens if end is None else end)
        return last - first

    def find(self, token: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Places of a token's occurrences, in order; optionally only the first-th to before the last-th."""
        start, end = self._range(token, 0, self.tokens)
        at = np.arange(start, end)[first:last]
        for plane in reversed(range(self.planes)):
            bit = bool(token >> (self.planes - 1 - plane) & 1)
            before = self._ones[plane] if bit else np.minimum(
                np.arange(self._ones.shape[1]) * BLOCK, self.tokens) - self._ones[plane]
            nth = at - self._zeros[plane] if bit else at
            within = np.searchsorted(before, nth, "right") - 1
            at = np.empty_like(nth)
            for i in np.unique(within):
                here = within == i
                at[here] = i * BLOCK + np.flatnonzero(self._block(plane, int(i)) == bit)[nth[here] - before[i]]
        return at


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The storage system and path of a folder given as a path or address."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def open_shard(folder: str, name: str) -> TokenShard:
    """The file ``name`` of a folder that ``write_token_shards`` filled."""
    system, path = _open(folder)
    file = system.open_input_file(f"{path}/{name}")
    return TokenShard(lambda start, length: file.read_at(length, start))


def write_token_shards(documents: DataFrame, tokenizer_json: str, folder: str, end_id: int = 2,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents (doc_id, text) and store them below ``folder``, a new one, in ascending doc_id order.

    ``tokenizer_json`` is the content of a tokenizer file (see ``packing.WordEncoder``).
    ``end_id`` closes each document; a null or empty text is just that. Rows without
    a doc_id come first; rows that share one follow each other. A file ends with the
    document that brings it to ``shard_tokens`` tokens.
    """
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json)
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        number = 0

        def save(doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(pack_tokens(ids, doc_ids, lengths))
            return pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "number": [number], "file": [name], "tokens": [len(ids)]})

        doc_ids, encoded, sizes, size = [], [], [], 0
        for batch in batches:
            names, done = batch.column(0).to_pylist(), 0
            for ids, lengths in encoder.encode_all(batch.column(1)):
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                while len(lengths):
                    # Up to the document that fills the file, if there is one.
                    ends = np.cumsum(lengths)
                    n = min(int(np.searchsorted(ends, shard_tokens - size)) + 1, len(lengths))
                    doc_ids += names[done:done + n]
                    encoded.append(ids[:ends[n - 1]].astype(np.uint32))
                    sizes.append(lengths[:n])
                    size, done = size + int(ends[n - 1]), done + n
                    ids, lengths = ids[ends[n - 1]:], lengths[n:]
                    if size >= shard_tokens:
                        yield save(doc_ids, np.concatenate(encoded), np.concatenate(sizes))
                        doc_ids, encoded, sizes, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield save(doc_ids, np.concatenate(encoded), np.concatenate(sizes))

    # Ordering by the text as well spreads rows that share a doc_id, or lack one, over several tasks.
    order = [F.col("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    files = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "part bigint, number bigint, file string, tokens bigint")
    files.write.parquet(f"{folder}/files")


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, start): the files of a folder and the number of tokens in those before."""
    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    placed = prefix_totals(files, [], ["part", "number"], "tokens", below="start")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.select("file", "start").repartition(tasks)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every stored document; ``start`` counts the tokens of all before.

    ``ids`` holds little-endian 32-bit integers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = open_shard(folder, row["file"])
            ids, starts = shard.ids(), shard.starts
            first = 0
            while first < len(shard.doc_ids):
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + _ROWS // 4, "right")) - 1)
                data = ids[starts[first]:starts[last]].astype("<u4").tobytes()
                cuts = ((starts[first:last + 1] - starts[first]) * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids[first:last], pa.int64()), pa.array(starts[first:last] + row["start"]),
                     pa.array(np.diff(starts[first:last + 1])),
                     pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = last

    return shard_files(spark, folder).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_occurrences(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """(doc_id, place): every occurrence of a token, counted from 0 within its document."""
    ship_package(spark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = open_shard(folder, row["file"])
            for first in range(0, shard.count(token), 1_000_000):
                at = shard.find(token, first, first + 1_000_000)
                document = np.searchsorted(shard.starts, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.doc_ids[d] for d in document], pa.int64()), pa.array(at - shard.starts[document])],
                    ["doc_id", "place"])

    return shard_files(spark, folder).mapInArrow(find, "doc_id bigint, place bigint")
