"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern, and each piece starts as one token per byte;
the neighbouring pair whose joined bytes have the lowest rank merges, the
leftmost first, until no pair is in the vocabulary.  Pieces are merged many
at a time: those of similar length form the rows of a padded matrix, in every
round each row merges its one pair, and the rows that are done leave the
matrix.  Pair ranks come from an open-addressing hash table in numpy.  Each
distinct piece is merged once and remembered by the worker.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int32(2**31 - 1)
ROWS = 4096          # rows of a matrix at most
LONG = 256           # pieces of more bytes are merged one by one
REMEMBERED = 300_000  # pieces a worker remembers at most; then it starts afresh
BATCH_BYTES = 8 << 20


class Vocabulary:
    """Ranks of a rank file with the pairs that can merge."""

    def __init__(self, file: bytes):
        self.tokens: dict[int, bytes] = {}
        for line in file.splitlines():
            if line.strip():
                token, rank = line.split()
                self.tokens[int(rank)] = base64.b64decode(token)
        self.ranks = {t: r for r, t in self.tokens.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left, right)] = rank
        self.pairs = pairs
        self._hash(pairs)
        self.pieces: dict[str, np.ndarray] = {}

    def _hash(self, pairs: dict) -> None:
        """Place every pair in the first free slot from its hash on."""
        self.bits = max(4, (4 * len(pairs) + 1).bit_length())
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        values = np.array(list(pairs.values()), np.int32)
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.values = np.full(1 << self.bits, NONE)
        slot, waiting, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(waiting):
            free = self.values[slot[waiting]] == NONE
            _, first = np.unique(np.where(free, slot[waiting], -1 - np.arange(len(waiting))), return_index=True)
            placed = waiting[first[free[first]]]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slot[waiting] = (slot[waiting] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; NONE where it is not in the vocabulary."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.values[slot] != NONE))
        slot, keys = slot[open_], keys[open_]
        while len(open_):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            hit = self.keys[slot] == keys
            found[open_[hit]] = self.values[slot[hit]]
            on = ~hit & (self.values[slot] != NONE)
            open_, slot, keys = open_[on], slot[on], keys[on]
        return found

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list = [None] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        start = 0
        while start < len(order) and len(pieces[order[start]]) <= LONG:
            # Rows of a matrix differ in length by a quarter or a few bytes.
            most, end = len(pieces[order[start]]) * 5 // 4 + 2, start
            while end < len(order) and end - start < ROWS and len(pieces[order[end]]) <= min(most, LONG):
                end += 1
            for i, ids in zip(order[start:end], self._merge_rows([pieces[i] for i in order[start:end]])):
                out[i] = ids
            start = end
        for i in order[start:]:
            out[i] = self._merge_long(pieces[i])
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        out: list = [None] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            pairs = ids[:, 1:] >= 0
            ranks = np.full(pairs.shape, NONE)
            ranks[pairs] = self.lookup(ids[:, :-1][pairs], ids[:, 1:][pairs])
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), int)
            best = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), NONE)
            done = best == NONE
            for r in np.flatnonzero(done):
                out[row[r]] = ids[r][ids[r] >= 0]
            ids, row, at, best = ids[~done], row[~done], at[~done], best[~done]
            if len(row):
                ids[np.arange(len(row)), at] = best
                keep = np.arange(ids.shape[1]) != at[:, None] + 1
                ids = ids[keep].reshape(len(row), -1)
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, by a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := self.pairs.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else len(ids)
                if right < len(ids) and (r := self.pairs.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (r, left, ids[left], ids[right]))
        return np.array([t for t in ids if t >= 0], np.int32)

    def encode(self, texts: list[str], pattern) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [pattern.findall(t) for t in texts]
        new = list({p for pieces in split for p in pieces if p not in self.pieces})
        known = self.pieces
        known.update(zip(new, self.merge([p.encode("utf-8") for p in new])))
        out = [np.concatenate([known[p] for p in pieces]) if pieces else np.empty(0, np.int32) for pieces in split]
        if len(known) > REMEMBERED:
            known.clear()
        return out


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


def read_ranks(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Bytes of a rank file; by default ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id, ids)``: the token ids of every whole text, special tokens treated as text.

    A null or empty text has no ids.  Every row is encoded by itself, repeated
    ids included.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = rows.schema[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = _vocabulary(ranks), regex.compile(pattern)
        for batch in batches:
            for part in _portions(batch):
                ids = vocabulary.encode(part.column(1).to_pylist(), split)
                offsets = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[id_col, "ids"])

    return rows.mapInArrow(encode, f"`{key.name}` {key.dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """Add ``bytes``, the UTF-8 text that the ``ids`` stand for; null ids give none."""
    rows = encoded.select(id_col, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    key = rows.schema[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(ranks).tokens.__getitem__
        for batch in batches:
            column = batch.column(1)
            offsets, flat = column.offsets.to_numpy(), column.values.to_numpy()
            texts = [b"".join(map(token, flat[a:b].tolist())) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(texts, pa.binary())], names=[id_col, "ids", "bytes"])

    return rows.mapInArrow(decode, f"`{key.name}` {key.dataType.simpleString()}, ids array<int>, bytes binary")


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BATCH_BYTES of text each, one row at least."""
    sizes = pc.binary_length(batch.column(1)).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)
