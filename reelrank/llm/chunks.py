"""Texts in chunks of bounded size, and the exchange of hashes between chunks.

Jobs that look for passages shared between documents hash far more strings
than there are documents.  They work on chunks: a few megabytes of text, dealt
out by a hash, that one task reads at a time with numpy.  A chunk sends each
distinct hash once, packed into arrays by the bucket the hash falls into, so a
passage that a third of all documents contain costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
POWERS = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def in_chunks(docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """``(chunk, id, text)`` and ``keep_0``, ``keep_1``... for every row, and the number of chunks; null texts become empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = int(size // CHUNK_BYTES) + 1
    return docs.select(F.pmod(F.xxhash64(F.col(id_col), text), F.lit(chunks)).cast("int").alias("chunk"),
                       F.col(id_col).alias("id"), text.alias("text"),
                       *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]), chunks


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts and the last ends."""
    texts = column.cast(pa.large_binary()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up, out=up), np.multiply.accumulate(down, out=down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SubstringHash:
    """64-bit hashes of any substrings of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = _BYTES.copy()
        if fold_case:
            values[65:91] = values[97:123]
        # Powers are kept from chunk to chunk, so their number is rounded up.
        up, self.down = _powers(max(1, -(-(len(data) + 1) // POWERS)) * POWERS)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        sums = self.sums[1:]
        np.take(values, data, out=sums, mode="clip")
        sums *= up[:len(data)]
        np.cumsum(sums, out=sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to ``ends``."""
        hashes = self.sums[ends]
        hashes -= self.sums[starts]
        hashes *= self.down[starts]
        hashes += (ends - starts).astype(np.uint64)
        return mix(hashes)

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` bytes."""
        n = max(len(self.sums) - length, 0)
        hashes = self.sums[length:] - self.sums[:n]
        hashes *= self.down[:n]
        hashes += np.uint64(length)
        return mix(hashes)


def packed(chunk: int, buckets: int, columns: dict[str, np.ndarray], by: np.ndarray | None = None) -> pa.Table:
    """One row per bucket with the chunk's entries in it; ``by``, or else the first column, decides the bucket."""
    values = next(iter(columns.values())) if by is None else by
    bucket = (values % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(bucket))
    out = {"bucket": pa.array(bucket[starts], pa.int32()), "chunk": pa.array(np.full(len(starts), chunk, np.int32))}
    for name, column in columns.items():
        column = column[order]
        out[name] = pa.array([column[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.table(out)


def unpacked(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a packed column, and how many each row holds."""
    parts = [np.frombuffer(x.as_buffer() or b"", kind) for x in table.column(name)]
    return (np.concatenate(parts) if parts else np.empty(0, kind)), np.array([len(p) for p in parts], np.int64)


def first_of_group(*keys: np.ndarray) -> np.ndarray:
    """Marks the first row of each run of equal keys."""
    if not len(keys[0]):
        return np.zeros(0, bool)
    return np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
