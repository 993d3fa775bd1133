"""Exact similarity join of documents by the Jaccard overlap of their word shingles.

Jaccard distance is a metric, so pivots can divide the documents: each belongs
to the Voronoi region of its nearest pivot, and by the triangle inequality two
documents within distance r meet in a region if every document is also
replicated into the regions whose pivot is at most 2r farther than its own.
Regions are divided again in the same way until they are small or stop
shrinking, and their documents are then compared exactly.

In a large corpus nearly all documents are at distance 1 from any pivot, which
tells nothing.  The first division therefore uses single shingles as pivots: of
two documents within r, each holds one of the other's rarest shingles, so a
document visits the regions of the rarest part of its shingles only.  Shingle
frequencies are counted over all documents.  Regions that share documents
form a group, and groups are divided by document pivots as above.

Documents already known to be connected aren't compared again, so a large
group of near copies costs a few comparisons for each.  A group too large for
one task is connected and divided by pivots in the same way, in passes over it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.chunks import SubstringHash, first_of_group, in_chunks, mix, packed, text_bytes, unpacked
from reelrank.operators.components import connected_components
from reelrank.plans.workspace import materialize

WORDS = 5
PERCENT = 80
GROUP_SHINGLES = 4_000_000  # shingles that one task compares at once
SMALL = 32
PIVOTS = 8
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def shingle_sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the text each belongs to.

    Words are separated by ASCII white space, A-Z counts as a-z.  A text with
    fewer than five words has one shingle of all its words.
    """
    data, bounds = text_bytes(texts)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])[:len(word)]))
    end = np.flatnonzero(word & (edge[1:] | ~np.append(word[1:], False)[:len(word)])) + 1
    hashes = SubstringHash(data, fold_case=True)(start, end)
    doc = np.searchsorted(bounds, start, side="right") - 1
    words = np.bincount(doc, minlength=len(bounds) - 1)
    first = np.cumsum(words) - words
    length = np.minimum(words[doc], WORDS)
    within = np.arange(len(doc)) - first[doc]
    head = np.flatnonzero(within + length <= words[doc])
    shingle = length[head].astype(np.uint64)
    for k in range(WORDS):
        has = k < length[head]
        shingle = mix(shingle * np.uint64(31) + np.where(has, hashes[np.minimum(head + k, len(hashes) - 1)], np.uint64(k)))
    doc = doc[head]
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = first_of_group(doc, shingle)
    return shingle[new], doc[new]


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with so many common shingles overlap enough."""
    return 100 * common >= PERCENT * (a + b - common)


class _Sets:
    """Shingle sets of some documents, which are linked by comparing them."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        names, self.shingles = np.unique(shingles, return_inverse=True)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.mark = np.zeros(len(names), bool)
        self.part = np.arange(len(sizes))  # smallest position known to be connected

    def common(self, one: int, docs: np.ndarray) -> np.ndarray:
        """Shingles that ``one`` has in common with each of ``docs``; similar ones become connected."""
        own = self.shingles[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.mark[own] = True
        size = self.sizes[docs]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.starts[docs] - (ends - size), size)
        found = np.add.reduceat(self.mark[self.shingles[at]].astype(np.int64), ends - size)
        self.mark[own] = False
        parts = np.unique(self.part[np.append(docs[similar(found, size, self.sizes[one])], one)])
        if len(parts) > 1:
            self.part[np.isin(self.part, parts)] = parts[0]
        return found

    def connect(self, stars: pa.ChunkedArray) -> None:
        """Connect documents that are known to be connected by the same one."""
        known = np.flatnonzero(stars.is_valid().to_numpy())
        if len(known):
            _, first, star = np.unique(stars.drop_null().to_numpy(), return_index=True, return_inverse=True)
            self.part[known] = known[first[star]]

    def join(self, core: np.ndarray, guests: np.ndarray) -> None:
        """Connect all similar pairs within ``core`` and between ``core`` and ``guests``."""
        everyone = np.concatenate([core, guests])
        if len(core) == 0 or len(np.unique(self.part[everyone])) == 1:
            return
        if len(everyone) <= SMALL:
            return self._compare(core, guests)
        pivots = core[np.linspace(0, len(core) - 1, min(PIVOTS, len(core))).astype(int)]
        common = np.stack([self.common(p, everyone) for p in pivots])
        if len(np.unique(self.part[everyone])) == 1:
            return
        distance = 1 - common / (self.sizes[pivots][:, None] + self.sizes[everyone] - common)
        nearest = distance.argmin(0)
        reach = distance <= distance.min(0) + 2 * (1 - PERCENT / 100) + 1e-9
        regions = [(core[nearest[:len(core)] == k], everyone[reach[k] & ~((nearest == k) & (np.arange(len(everyone)) < len(core)))])
                   for k in range(len(pivots))]
        if sum(len(c) * (len(c) + len(g)) for c, g in regions) > 0.7 * len(core) * len(everyone):
            return self._compare(core, guests)  # the pivots don't tell these documents apart
        for region in regions:
            self.join(*region)

    def _compare(self, core: np.ndarray, guests: np.ndarray) -> None:
        """Compare one by one, leaving out those already connected or too different in size."""
        for i, one in enumerate(core):
            rest = np.concatenate([core[i + 1:], guests])
            size, own = self.sizes[rest], self.sizes[one]
            rest = rest[(self.part[rest] != self.part[one]) & (100 * np.minimum(size, own) >= PERCENT * np.maximum(size, own))]
            if len(rest):
                self.common(one, rest)


def _frequencies(texts: DataFrame, buckets: int) -> DataFrame:
    """``(chunk, hashes, counts)``: the shingles of each chunk that several documents have, and how many do."""
    def send(table: pa.Table) -> pa.Table:
        shingles, _ = _distinct(table)[:2]
        # The bucket and half of the quotient tell shingles apart well enough to order them.
        sent = packed(table.column("chunk")[0].as_py(), buckets, {"hashes": shingles})
        halves = [(np.frombuffer(x.as_buffer(), np.uint64) // np.uint64(buckets)).astype(np.uint32).tobytes() for x in sent.column("hashes")]
        return sent.set_column(2, "hashes", pa.array(halves, pa.binary()))

    def count(table: pa.Table) -> pa.Table:
        hashes, sizes = unpacked(table, "hashes", np.uint32)
        chunks = np.repeat(table.column("chunk").to_numpy(), sizes)
        order = np.lexsort((chunks, hashes))
        hashes, chunks = hashes[order], chunks[order]
        new = first_of_group(hashes)
        counts = np.diff(np.append(np.flatnonzero(new), len(hashes)))[np.cumsum(new) - 1]
        keep = first_of_group(hashes, chunks) & (counts > 1)
        order = np.argsort(chunks[keep], kind="stable")
        hashes, chunks, counts = hashes[keep][order], chunks[keep][order], counts[keep][order].astype(np.uint32)
        starts = np.flatnonzero(first_of_group(chunks))
        spans = list(zip(starts, np.append(starts[1:], len(chunks))))
        bucket = np.uint64(table.column("bucket")[0].as_py())
        full = hashes.astype(np.uint64) * np.uint64(buckets) + bucket
        return pa.table({"chunk": pa.array(chunks[starts], pa.int32()), "hashes": pa.array([full[a:b].tobytes() for a, b in spans], pa.binary()),
                         "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())})

    sent = texts.groupBy("chunk").applyInArrow(send, "bucket int, chunk int, hashes binary")
    return sent.groupBy("bucket").applyInArrow(count, "chunk int, hashes binary, counts binary")


def _distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets of a chunk without repeats of equal sets: shingles, document of each, set sizes, and the document that stands for each."""
    shingles, doc = shingle_sets(table.column("text"))
    n = table.num_rows
    sizes = np.bincount(doc, minlength=n)
    starts = np.minimum(np.cumsum(sizes) - sizes, max(len(shingles) - 1, 0))
    total = [np.where(sizes > 0, np.add.reduceat(h, starts), 0) if len(h) else np.zeros(n, np.uint64) for h in (shingles, mix(shingles))]
    ids, unnamed = table.column("id").fill_null(0).to_numpy(), table.column("id").is_null().to_numpy()
    order = np.lexsort((ids, unnamed, total[1], total[0], sizes))  # a row without an id, which has no links, stands for its like only
    new = first_of_group(sizes[order], total[0][order], total[1][order])
    stands = np.empty(n, np.int64)
    stands[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if n else []
    kept = stands[doc] == doc
    return shingles[kept], doc[kept], sizes, stands


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by an overlap of 80 % of their five-word shingles.

    Returns for every row the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links, its own included.  A text with fewer than five words has
    one shingle, one without words (or a null text) none, and links with nothing.
    Rows without an id link with nothing; rows that repeat an id count as one node.
    """
    texts, buckets = in_chunks(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()

    def choose(table: pa.Table, known: pa.Table) -> pa.Table:
        shingles, doc, sizes, stands = _distinct(table)
        common, _ = unpacked(known, "hashes", np.uint64)
        counts, _ = unpacked(known, "counts", np.uint32)
        order = np.argsort(common)
        common, counts = common[order], counts[order]
        # The same shortened name as where frequencies were counted.
        name = (shingles // np.uint64(buckets)).astype(np.uint32).astype(np.uint64) * np.uint64(buckets) + shingles % np.uint64(buckets)
        at = np.minimum(np.searchsorted(common, name), max(len(common) - 1, 0))
        count = np.where(common[at] == name, counts[at], 1) if len(common) else np.ones(len(name), np.int64)
        order = np.lexsort((name, count, doc))
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        # Two similar sets share one of the rarest n - ceil(0.8 n) + 1 shingles of either.
        rarest = place < (sizes - -(-PERCENT * sizes // 100) + 1)[doc]
        visits = order[rarest & (count[order] > 1)]
        regions = [[] for _ in range(table.num_rows)]
        for d, a, b in _spans(doc[visits]):
            regions[d] = name[visits[a:b]].view(np.int64)
        sets: list = [None] * table.num_rows
        for d, a, b in _spans(doc):
            if len(regions[d]):
                sets[d] = shingles[a:b].tobytes()
        ids = table.column("id").combine_chunks() if table.num_rows else pa.array([], table.schema.field("id").type)
        return pa.table({"id": ids, "n_shingles": sizes.astype(np.int64), "same": ids.take(pa.array(stands)),
                         "regions": pa.array(regions, pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})

    described = texts.groupBy("chunk").cogroup(_frequencies(texts, buckets).groupBy("chunk")).applyInArrow(
        choose, f"id {kind}, n_shingles long, same {kind}, regions array<long>, shingles binary")
    described = materialize(described, "shingles")
    visits = described.where("id is not null").select("id", F.explode("regions").alias("region"))
    hosts = visits.groupBy("region").agg(F.min("id").alias("host"))
    groups = connected_components(visits.join(hosts, "region").select("id", "host").distinct(), "id", "host")
    members = described.where("shingles is not null and id is not null").select("id", "shingles").join(
        groups.withColumnRenamed("node", "id"), "id").withColumnRenamed("component", "group")
    copies = described.where("n_shingles > 0 and id != same").select(F.col("id").alias("a"), F.col("same").alias("b"))
    parts = connected_components(_compare_groups(materialize(members, "shingle-groups"), kind).union(copies), "a", "b")
    return (described.select("id", "n_shingles").join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def _spans(keys: np.ndarray):
    """Key, start and end of each run of equal keys."""
    starts = np.flatnonzero(first_of_group(keys))
    return zip(keys[starts].tolist(), starts.tolist(), np.append(starts[1:], len(keys)).tolist())


def _compare_groups(members: DataFrame, kind: str) -> DataFrame:
    """Edges ``(a, b)`` that connect the similar documents of each group.

    In a group too large for one task, all documents are first compared with a
    few pivots.  Those that the pivots connect needn't be compared with each
    other any more; they stay as guests of the rest, which is divided into the
    pivots' regions.  This is repeated while it makes the groups smaller.
    """
    rows = members.select("id", "shingles", F.xxhash64("group").alias("group"), F.lit(True).alias("core"), F.lit(None).cast(kind).alias("star"))
    edges, before = [], None
    while True:
        sizes = _group_sizes(rows)
        if before is not None:
            sizes = sizes.join(before, "group", "left")
        else:
            sizes = sizes.withColumn("was", F.lit(None).cast("double"))
        # Pairs left to compare, by size; a group that hardly gets fewer is compared as it is.
        again = (F.col("total") > GROUP_SHINGLES) & (F.col("lead") > GROUP_SHINGLES / 4) & (F.col("was").isNull() | (F.col("lead") * F.col("total") < 0.7 * F.col("was")))
        sizes = materialize(sizes.withColumn("again", again), "shingle-group-sizes")
        edges.append(_compare_tasks(_in_tasks(rows, sizes.where("not again")), kind))
        large = sizes.where("again")
        if large.isEmpty():
            return reduce(DataFrame.union, edges)
        measured = materialize(_measure(rows, large, kind), "shingle-regions")
        edges.append(measured.where("star is not null and id != star").select(F.col("id").alias("a"), F.col("star").alias("b")))
        edges.append(measured.select("id", F.explode("links").alias("b")).where("id != b"))
        rows, before = _regions(measured, large)


def _group_sizes(rows: DataFrame) -> DataFrame:
    """Shingles of each group's core (``lead``) and of all its documents (``total``); groups without a core are done."""
    size = F.octet_length("shingles") / 8
    return rows.groupBy("group").agg(F.sum(F.when(F.col("core"), size).otherwise(0)).alias("lead"), F.sum(size).alias("total")).where("lead > 0")


def _in_tasks(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Documents dealt out for comparison, each task with ``GROUP_SHINGLES`` or so.

    Small groups share tasks.  A large one is cut into blocks: every block of
    its core meets every other block in a task that no other pair shares.
    """
    half = GROUP_SHINGLES / 2
    cut = F.col("total") > GROUP_SHINGLES
    sizes = sizes.select("group", F.when(cut, F.ceil(F.col("lead") / half)).otherwise(1).cast("int").alias("cores"),
                         F.when(cut, F.ceil((F.col("total") - F.col("lead")) / half)).otherwise(0).cast("int").alias("others"), "total")
    tasks = int((sizes.where("cores + others = 1").agg(F.sum("total")).first()[0] or 0) // (GROUP_SHINGLES // 4)) + 1
    spread = F.xxhash64("id", "shingles")
    block = F.when(F.col("core") | (F.col("others") == 0), F.pmod(spread, F.col("cores"))).otherwise(F.col("cores") + F.pmod(spread, F.greatest("others", F.lit(1))))
    met = F.when(F.col("core"), F.col("cores") + F.col("others")).otherwise(F.col("cores"))
    placed = (rows.join(sizes, "group").withColumn("block", block.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    pair = F.xxhash64("group", "low", "high")
    return placed.select("id", "shingles", "group", "star", "low", "high", (F.col("core") & (F.col("block") == F.col("low"))).alias("core"),
                         F.when(F.col("cores") + F.col("others") == 1, F.pmod(pair, F.lit(tasks))).otherwise(pair).alias("task"))


def _compare_tasks(placed: DataFrame, kind: str) -> DataFrame:
    """Edges that connect the similar documents of each task's groups."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        ids, core = table.column("id").to_numpy(), table.column("core").to_numpy()
        keys = [table.column(c).to_numpy() for c in ("group", "low", "high")]
        starts = np.flatnonzero(first_of_group(*keys))
        a, b = [], []
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            if end - start > 1:
                part = table.slice(start, end - start)
                sets = _Sets(*unpacked(part, "shingles", np.uint64))
                sets.connect(part.column("star"))
                sets.join(np.flatnonzero(core[start:end]), np.flatnonzero(~core[start:end]))
                a.append(ids[start:end])
                b.append(ids[start:end][sets.part])
        return pa.table({"a": np.concatenate(a) if a else np.empty(0, np.int64), "b": np.concatenate(b) if b else np.empty(0, np.int64)})

    return placed.groupBy("task").applyInArrow(compare, f"a {kind}, b {kind}").where("a != b")


def _measure(rows: DataFrame, large: DataFrame, kind: str) -> DataFrame:
    """Compare the documents of large groups with some pivots of their group's core, in one pass.

    Adds ``links`` (similar pivots), ``nearest`` (pivot whose region a document
    belongs to) and ``reach`` (pivots in whose regions it may have similar
    documents).  Documents connected to most of the pivots leave the core, and
    ``star`` names the pivot they are connected by.
    """
    rows = rows.join(large.select("group", F.ceil(F.col("total") * 4 / GROUP_SHINGLES).cast("int").alias("blocks")), "group")
    rows = rows.withColumn("draw", F.xxhash64("id", "shingles", "group"))
    drawn = rows.where("core").groupBy("group", F.pmod("draw", F.lit(PIVOTS)).alias("k")).agg(F.min("draw").alias("draw")).select("group", "draw")
    pivots = materialize(rows.where("core").join(drawn, ["group", "draw"]), "shingle-pivots")
    columns = ["group", "id", "shingles", "core", "star"]
    placed = rows.select(*columns, F.pmod("draw", F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("pivot")).union(
        pivots.select(*columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("pivot")))

    def measure(table: pa.Table) -> pa.Table:
        # Pivots come first and in the same order in every block, so that all blocks number them alike.
        table = table.sort_by([("pivot", "descending"), ("id", "ascending"), ("shingles", "ascending")])
        k = int(np.count_nonzero(table.column("pivot").to_numpy()))
        sets = _Sets(*unpacked(table, "shingles", np.uint64))
        everyone = np.arange(table.num_rows)
        common = np.stack([sets.common(p, everyone) for p in range(k)])
        a, b = sets.sizes[:k, None], sets.sizes[None, :]
        near, distance = similar(common, a, b), 1 - common / (a + b - common)
        part = np.arange(k)  # pivots connected by similar pivots
        for _ in range(k):
            part = np.array([part[near[:, p]].min() for p in range(k)])
        main = np.bincount(part).argmax()
        ids = table.column("id").to_numpy()
        docs = everyone[k:]
        starred = near[part == main].any(axis=0)[docs]
        known = table.column("star").combine_chunks().take(pa.array(docs))
        star = pa.array(np.full(len(docs), ids[main]), known.type, mask=~starred)
        reach = distance <= distance.min(axis=0) + 2 * (1 - PERCENT / 100) + 1e-9
        return pa.table({
            "group": table.column("group").take(pa.array(docs)), "id": ids[docs], "shingles": table.column("shingles").take(pa.array(docs)),
            "core": table.column("core").to_numpy()[docs] & ~starred, "star": pc.coalesce(star, known),
            "links": pa.array([ids[:k][near[:, d]] for d in docs], pa.list_(known.type)),
            "nearest": distance.argmin(axis=0)[docs].astype(np.int32),
            "reach": pa.array([np.flatnonzero(reach[:, d]).astype(np.int32) for d in docs], pa.list_(pa.int32()))})

    return placed.groupBy("group", "block").applyInArrow(
        measure, f"group long, id {kind}, shingles binary, core boolean, star {kind}, links array<{kind}>, nearest int, reach array<int>")


def _regions(measured: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents of each region that has a core, as groups of their own, and the pairs their group had.

    A group whose regions would hold nearly as many pairs as it has itself stays whole.
    """
    size = F.octet_length("shingles") / 8
    lead = F.sum(F.when(F.col("core"), size).otherwise(0))
    whole = measured.groupBy("group").agg((lead * F.sum(size)).alias("pairs")).where("pairs > 0")
    spread = measured.select("group", "core", "nearest", "shingles", F.explode("reach").alias("region"))
    each = spread.groupBy("group", "region").agg(
        F.sum(F.when(F.col("core") & (F.col("region") == F.col("nearest")), size).otherwise(0)).alias("lead"), F.sum(size).alias("total")).where("lead > 0")
    divided = each.groupBy("group").agg(F.sum(F.col("lead") * F.col("total")).alias("split"), F.collect_set("region").alias("regions"))
    plan = materialize(whole.join(divided, "group").join(large.select("group", (F.col("lead") * F.col("total")).alias("was")), "group").select(
        "group", "was", F.when(F.col("split") <= 0.7 * F.col("pairs"), F.col("regions")).otherwise(F.array(F.lit(-1))).alias("regions")), "shingle-region-plan")
    visited = F.when(F.col("regions")[0] == -1, F.col("regions")).otherwise(F.array_intersect("reach", "regions"))
    rows = measured.join(plan, "group").withColumn("region", F.explode(visited))
    group = F.xxhash64("group", "region")
    rows = rows.select("id", "shingles", group.alias("group"), (F.col("core") & F.col("region").isin(F.lit(-1), F.col("nearest"))).alias("core"), "star")
    return rows, plan.select(F.explode("regions").alias("region"), "group", "was").select(group.alias("group"), "was")
