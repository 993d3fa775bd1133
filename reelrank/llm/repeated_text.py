"""Removal of passages that an earlier document holds already.

Finds every 50-byte string that also starts in a document with a smaller id,
exactly, for texts of any total size.  Suffixes are cut at 50 bytes, as nothing
beyond decides, and an array of them is ordered by hash.  Each task keeps the
suffixes of one range of hashes in a family of such arrays: a new batch is
sorted, merge-scanned against every existing level, and becomes a level
itself; levels of similar size merge, so that their sizes grow geometrically
and every suffix is moved a logarithmic number of times.

Most suffixes are settled without being sent.  The smallest hash of the
28-byte substrings within a 50-byte string is its anchor, and neighbouring
strings mostly have the same one; such a run of strings is looked up as a
whole.

1. Anchors found in one chunk of text only can't belong to a shared string.
2. Runs with a shared anchor are looked up whole: a run that an earlier
   document holds is repeated throughout.
3. Only the strings of the runs left, at the edges of shared passages, are
   looked up one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.chunks import SubstringHash, first_of_group, in_chunks, packed, text_bytes, unpacked
from reelrank.plans.workspace import materialize

SHORTEST = 50
ANCHOR = 28
BATCH = 20_000
NO_ID = -(2**63)

_PACKED = "bucket int, chunk int, hashes binary, ids binary"
_PACKED_ANCHORS = "bucket int, chunk int, hashes binary"


class SuffixFamily:
    """Sorted arrays of suffix hashes, each with the smallest document id seen and the chunk it came from."""

    def __init__(self, report_winners: bool):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.report_winners = report_winners
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.tied: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # more chunks with the id that was the smallest

    def add(self, hashes: np.ndarray, ids: np.ndarray, chunks: np.ndarray) -> None:
        """Sort a batch, scan it against every level and keep it as a new level."""
        order = np.lexsort((ids, hashes))
        hashes, ids, chunks = hashes[order], ids[order], chunks[order]
        first = first_of_group(hashes)
        best = np.flatnonzero(first)[np.cumsum(first) - 1]
        self._report(hashes, chunks, ids, chunks[best], ids[best], ~first)
        hashes, ids, chunks = hashes[first], ids[first], chunks[first]
        for level, level_ids, level_chunks in self.levels:
            at = np.minimum(np.searchsorted(level, hashes), len(level) - 1)
            hit = level[at] == hashes
            i, at = np.flatnonzero(hit), at[hit]
            self._report(hashes[i], chunks[i], ids[i], level_chunks[at], level_ids[at], np.ones(len(i), bool))
            sooner = ids[i] < level_ids[at]
            level_ids[at[sooner]], level_chunks[at[sooner]] = ids[i[sooner]], chunks[i[sooner]]
            hashes, ids, chunks = hashes[~hit], ids[~hit], chunks[~hit]
        if len(hashes):
            self.levels.append((hashes, ids, chunks))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            merged = [np.concatenate(pair) for pair in zip(self.levels.pop(), self.levels.pop())]
            order = np.argsort(merged[0], kind="stable")
            self.levels.append(tuple(x[order] for x in merged))

    def _report(self, hashes, chunks, ids, other_chunks, other_ids, both) -> None:
        """Note for the chunk with the later document (or for both) that the other one holds the string."""
        later, sooner = both & (ids > other_ids), both & (ids < other_ids)
        if self.report_winners:
            later = sooner = both
        self.found.append((chunks[later], hashes[later]))
        self.found.append((other_chunks[sooner], hashes[sooner]))
        if not self.report_winners:
            tied = both & (ids == other_ids) & (ids != NO_ID)
            self.tied.append((hashes[tied], ids[tied], chunks[tied]))

    def settle(self) -> None:
        """Note strings for chunks whose document shared the smallest id until a smaller one came."""
        if not self.tied:
            return
        hashes, ids, chunks = (np.concatenate(x) for x in zip(*self.tied))
        for level, level_ids, _ in self.levels:
            at = np.minimum(np.searchsorted(level, hashes), len(level) - 1)
            later = (level[at] == hashes) & (ids > level_ids[at])
            self.found.append((chunks[later], hashes[later]))


def _look_up(sent: DataFrame, kind: str, buckets: int) -> DataFrame:
    """``(chunk, kind, hashes)``: hashes that other chunks hold; of runs and strings, only in earlier documents."""
    def look_up(table: pa.Table) -> pa.Table:
        family = SuffixFamily(report_winners=kind == "anchor")
        if kind == "anchor":
            hashes, sizes = unpacked(table, "hashes", np.uint32)
            hashes = hashes * np.uint64(buckets) + np.repeat(table.column("bucket").to_numpy(), sizes).astype(np.uint64)
            ids = np.zeros(len(hashes), np.int64)
        else:
            hashes, sizes = unpacked(table, "hashes", np.uint64)
            ids, _ = unpacked(table, "ids", np.int64)
        chunks = np.repeat(table.column("chunk").to_numpy(), sizes)
        for start in range(0, len(hashes), BATCH):
            part = slice(start, start + BATCH)
            family.add(hashes[part], ids[part], chunks[part])
        family.settle()
        chunks, hashes = (np.concatenate(x) for x in zip(*family.found)) if family.found else (np.empty(0, np.int32), np.empty(0, np.uint64))
        order = np.lexsort((hashes, chunks))
        chunks, hashes = chunks[order], hashes[order]
        new = first_of_group(chunks, hashes)
        chunks, hashes = chunks[new], hashes[new]
        starts = np.flatnonzero(first_of_group(chunks))
        return pa.table({"chunk": pa.array(chunks[starts], pa.int32()), "kind": pa.array([kind] * len(starts), pa.string()),
                         "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(hashes)))], pa.binary())})

    return materialize(sent.groupBy("bucket").applyInArrow(look_up, "chunk int, kind string, hashes binary"), "repeated-text")


class _Chunk:
    """The runs of a chunk's 50-byte strings and what is known about them."""

    def __init__(self, table: pa.Table, known: pa.Table | None, buckets: int):
        self.data, self.bounds = text_bytes(table.column("text"))
        self.ids = table.column("id").fill_null(NO_ID).to_numpy().astype(np.int64)
        self.hash = SubstringHash(self.data)
        self.known = {}
        for kind in ("anchor", "run", "string"):
            part = known.filter(pc.equal(known.column("kind"), kind)) if known is not None else None
            self.known[kind] = np.unique(unpacked(part, "hashes", np.uint64)[0]) if part is not None else np.empty(0, np.uint64)
        least = self.hash.every(ANCHOR)
        width, step = SHORTEST - ANCHOR + 1, 1
        while step < width:  # smallest hash of each window, by doubling
            step_by = min(step, width - step)
            least = np.minimum(least[:-step_by], least[step_by:]) if len(least) > step_by else least[:0]
            step += step_by
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.bounds))[:len(least)]
        first = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])[:len(least)]
        start = np.flatnonzero(first)
        self.start = start[start + SHORTEST <= self.bounds[1:][doc[start]]]
        # Anchors only choose what to look up, so their bucket and half of the quotient name them well enough.
        self.buckets = np.uint64(buckets)
        self.doc, self.anchor = doc[self.start], least[self.start]
        self.anchor = (self.anchor // self.buckets).astype(np.uint32) * self.buckets + self.anchor % self.buckets
        last = np.minimum(np.append(self.start[1:], len(self.data)), self.bounds[1:][self.doc] - SHORTEST + 1)
        self.length = last - self.start  # strings in each run

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The chunk's anchors, and the halves of their quotients, which are sent."""
        anchors = np.unique(self.anchor)
        return anchors, (anchors // self.buckets).astype(np.uint32)

    def narrow(self) -> None:
        """Keep the runs whose anchor another document of this chunk or another chunk holds."""
        order = np.lexsort((self.doc, self.anchor))
        anchor, doc = self.anchor[order], self.doc[order]
        more = (anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])
        here = np.unique(anchor[1:][more])
        keep = np.isin(self.anchor, np.union1d(here, self.known["anchor"]))
        self.start, self.doc, self.length = self.start[keep], self.doc[keep], self.length[keep]
        self.run = self.hash(self.start, self.start + self.length - 1 + SHORTEST)
        self.repeated = self._is_repeated(self.run, self.ids[self.doc], self.known["run"])

    @staticmethod
    def _is_repeated(hashes: np.ndarray, ids: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
        """Whether an earlier document of this chunk, or of another one, holds each string."""
        order = np.lexsort((ids, hashes))
        first = first_of_group(hashes[order])
        least = np.empty(len(ids), np.int64)
        if len(ids):
            least[order] = ids[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
        return (ids > least) | np.isin(hashes, elsewhere)

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and document of every string in the runs that aren't repeated as a whole."""
        left = ~self.repeated
        length = self.length[left]
        start = np.arange(length.sum())
        start += np.repeat(self.start[left] - np.cumsum(length) + length, length)
        return start, np.repeat(self.doc[left], length)


def _least_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, hashes))
    first = first_of_group(hashes[order])
    return hashes[order][first], ids[order][first]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (),
                   whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns the id, the columns named in ``keep``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept``, the remaining bytes joined.  Strings never cross documents and are
    judged on the given texts.  A null text counts as empty, texts under 50 bytes
    are kept.  A null id counts as the smallest; rows with the same id never
    remove anything from each other.  With ``whole_characters``, a character of
    which some bytes are removed goes as a whole.
    """
    texts, buckets = in_chunks(docs, id_col, text_col, keep)
    names = ["id", *(f"keep_{i}" for i in range(len(keep)))]
    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in names)

    def send_anchors(table: pa.Table) -> pa.Table:
        anchors, halves = _Chunk(table, None, buckets).anchors()
        return packed(table.column("chunk")[0].as_py(), buckets, {"hashes": halves}, by=anchors)

    def send_runs(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return packed(0, buckets, {"hashes": np.empty(0, np.uint64), "ids": np.empty(0, np.int64)})
        chunk = _Chunk(table, known, buckets)
        chunk.narrow()
        hashes, ids = _least_ids(chunk.run, chunk.ids[chunk.doc])
        return packed(table.column("chunk")[0].as_py(), buckets, {"hashes": hashes, "ids": ids})

    def send_strings(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return packed(0, buckets, {"hashes": np.empty(0, np.uint64), "ids": np.empty(0, np.int64)})
        chunk = _Chunk(table, known, buckets)
        chunk.narrow()
        start, doc = chunk.strings()
        hashes, ids = _least_ids(chunk.hash(start, start + SHORTEST), chunk.ids[doc])
        return packed(table.column("chunk")[0].as_py(), buckets, {"hashes": hashes, "ids": ids})

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        if table.num_rows:
            chunk = _Chunk(table, known, buckets)
            chunk.narrow()
            start, doc = chunk.strings()
            again = chunk._is_repeated(chunk.hash(start, start + SHORTEST), chunk.ids[doc], chunk.known["string"])
            begins = np.concatenate([chunk.start[chunk.repeated], start[again]])
            ends = np.concatenate([(chunk.start + chunk.length - 1)[chunk.repeated], start[again]]) + SHORTEST
            depth = np.bincount(begins, minlength=len(chunk.data) + 1) - np.bincount(ends, minlength=len(chunk.data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            bounds, data = chunk.bounds, chunk.data
            if whole_characters and gone.any():
                begins_character = (data & 0xC0) != 0x80
                begins_character[bounds[:-1][np.diff(bounds) > 0]] = True
                character = np.cumsum(begins_character) - 1
                gone = (np.bincount(character, gone) > 0)[character]
        else:
            bounds, data, gone = np.zeros(1, np.int64), np.zeros(0, np.uint8), np.zeros(0, bool)
        opens = gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]
        opens[bounds[:-1][np.diff(bounds) > 0]] = gone[bounds[:-1][np.diff(bounds) > 0]]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (gone, opens))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
        carried = {c: table.column(c) for c in names}
        return pa.table({**carried, "n_bytes": np.diff(bounds), "n_removed": removed.astype(np.int64),
                         "n_spans": spans.astype(np.int64), "kept": pa.array(kept, pa.binary())})

    by_chunk = texts.groupBy("chunk")
    known = _look_up(by_chunk.applyInArrow(send_anchors, _PACKED_ANCHORS), "anchor", buckets)
    known = known.union(_look_up(by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(send_runs, _PACKED), "run", buckets))
    known = known.union(_look_up(by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(send_strings, _PACKED), "string", buckets))
    found = by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(
        remove, f"{kinds}, n_bytes long, n_removed long, n_spans long, kept binary")
    results = ("n_bytes", "n_removed", "n_spans", "kept")
    return found.select(F.col("id").alias(id_col), *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], *results)
