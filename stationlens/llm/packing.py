"""Packing tokenised documents into sequences whose lengths are powers of two.

Every document is cut by the binary digits of its length: full sequences first,
then one piece per remaining digit, longest first. A piece is a sequence of its
own, so no sequence holds two documents and none needs padding. Sequences of
one length form a bucket, from which equally shaped batches can be drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import ship_package

CACHED_WORDS = 250_000
RUN_BYTES = 1 << 20          # text encoded at a time, about; its arrays take some 20 times as much
LEARNED_WORDS = 4096         # new words given to the tokenizer at a time
LAST_LATIN = "\u00ff"        # beyond it, letters may be joined or parted when they are normalised
_OTHER, _SPACE, _LETTER, _MARK, _QUOTE = range(5)


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 127 or char.isdigit():
        return _OTHER
    if char in " \t\n\r\v\f":
        return _SPACE
    if char == "'":
        return _QUOTE
    return _LETTER if char.isalpha() else _MARK if byte > 32 else _OTHER


_KINDS = bytes(_kind(b) for b in range(256))
# Whether a text may be cut between bytes of two kinds. A quote and the letters after it can be one ending, as in "it's".
_CUTS = np.zeros((8, 8), bool)
_CUTS[_SPACE] = _CUTS[:, _SPACE] = True
_CUTS[_SPACE, _SPACE] = False
_CUTS[_LETTER, [_MARK, _QUOTE]] = _CUTS[_MARK, _LETTER] = True
_CUT_TABLE = _CUTS.tobytes().ljust(256, b"\0")      # by 8 times the first kind plus the second


class WordEncoder:
    """Token ids of texts, many texts at once, remembered per word.

    For tokenizers that drop white space, ignore case and never join characters
    across white space or letters with punctuation marks, so that a text's ids are
    its words' ids in a row. Texts are cut into words and marks, and each
    different one is encoded once.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._plain = Tokenizer(self._tokenizer.model)      # for lower-case words that need no other splitting
        self._plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._added = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        for tokenizer, some in ((self._plain, [w for w in letters if w.isascii()]),
                                (self._tokenizer, [w for w in letters if not w.isascii() and max(w) <= LAST_LATIN])):
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):      # else the tokenizer does not mark where words end
                data = ids.tobytes()
                self._words.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends], ends))
        for word in words:
            if word not in self._words:
                self._words[word] = self._ids(word)

    def _run(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts between ``bounds`` in UTF-8 ``data``, and how many each has."""
        part, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        content = part.tobytes().lower()
        if any(token in content for token in self._added):
            # Such tokens go before all other rules, so a text that may hold one is encoded as it is.
            if len(bounds) == 2:
                ids = np.frombuffer(self._ids(part.tobytes().decode()), "<u4")
                return ids, np.array([len(ids)])
            half = len(bounds) // 2
            ids, counts = zip(self._run(part, bounds[:half + 1]), self._run(part, bounds[half:]))
            return np.concatenate(ids), np.concatenate(counts)
        lower = np.frombuffer(content, np.uint8)
        kinds = np.frombuffer(bytearray(content.translate(_KINDS)), np.uint8)
        after = np.flatnonzero(lower[:-1] == 0xC3) + 1      # second bytes of Latin letters, but for two signs
        kinds[after[(lower[after] != 0x97) & (lower[after] != 0xB7)]] = _LETTER
        cut = np.zeros(len(lower) + 1, bool)
        cut[1:-1] = np.frombuffer((kinds[:-1] * 8 + kinds[1:]).tobytes().translate(_CUT_TABLE), bool)
        cut[bounds] = True
        at = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(content)).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        for i in range(0, len(new), LEARNED_WORDS):
            self._learn(new[i:i + LEARNED_WORDS])
        known = list(map(self._words.__getitem__, words))
        size = np.fromiter(map(len, known), np.int32, len(known)) // 4
        place = pieces.indices.to_numpy()
        sizes = size[place]
        ends = np.cumsum(sizes)
        shift = (np.cumsum(size) - size)[place] - (ends - sizes)
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shift, sizes) + np.arange(sizes.sum())]
        return ids, np.diff(np.r_[0, ends][np.searchsorted(at, bounds)])

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run by run of texts, their ids in a row and how many each text has; null texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, "right")) - 1)
            if bounds[last] > bounds[first]:
                yield self._run(data, bounds[first:last + 1])
            else:
                yield np.zeros(0, "<u4"), np.zeros(last - first, np.int64)
            first = last

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as little-endian 32-bit integers."""
        return b"".join(ids.tobytes() for ids, _ in self.encode_all(pa.array([text], pa.large_string())))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs in turn, with the words it has seen."""
    return WordEncoder(tokenizer_json)


def binary_pieces(length: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: whole sequences, then falling powers of two."""
    out = [(s, longest) for s in range(0, length - longest + 1, longest)]
    start = len(out) * longest
    size = longest // 2
    while size:
        if (length - start) & size:
            out.append((start, size))
            start += size
        size //= 2
    return out


def pack(documents: DataFrame, tokenizer_json: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket.

    ``tokenizer_json`` is the content of a tokenizer file (see ``WordEncoder``),
    ``longest`` a power of two. ``end_id`` closes each document; a null or empty
    text is just that. ``ids`` holds little-endian 32-bit integers. Each piece
    fills its sequence, so ``offset`` is 0; ``bucket`` is the sequence's length
    as a power of two. Rows that repeat, or lack a doc_id, are packed like any
    other. Write with ``partitionBy("bucket")`` to store equal lengths together.
    """
    spark = documents.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for tokens, counts in encoder.encode_all(batch.column(1)):
                rows, data, last = [], tokens.tobytes(), np.cumsum(counts) * 4
                for doc_id, total, stop in zip(islice(doc_ids, len(counts)), (counts + 1).tolist(), last.tolist()):
                    ids = data[stop - 4 * (total - 1):stop] + end
                    rows += [(doc_id, start, size, ids[4 * start:4 * (start + size)], total)
                             for start, size in binary_pieces(total, longest)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), fields.types)], schema=fields)
            del batch
            pa.default_memory_pool().release_unused()       # before the next batch comes

    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])
    pieces = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint")
    return pieces.select(
        "doc_id", "start", "length", "ids", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), F.log2("length").cast("int").alias("bucket"))
