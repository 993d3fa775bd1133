"""Near-duplicate embeddings by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) is followed by the nearest corner of the cross-polytope, that is,
the largest coordinate and its sign; a few such corners make a cell.  Every
vector also visits the next most likely cells, and in several independent
tables.  Vectors that meet in a cell are compared in double precision, so
every reported link is real; of the pairs just at a cosine of 0.9, more than
99 in 100 meet, and closer ones more surely.

Equal vectors are folded into one first.  A cell with very many vectors is
split into blocks that are compared two by two in tasks of their own.  A pair
is counted in the first cell that both vectors visit, and tasks return counts
and a spanning forest of their links rather than the pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.components import connected_components
from reelrank.plans.workspace import materialize

BLOCK = 1000           # vectors of one cell compared at once
ROWS_PER_TASK = 20_000
NEVER = np.int64(2**63 - 1)


def _rotate(x: np.ndarray, seed: int) -> np.ndarray:
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for s in signs:
        x, h = x * s, 1
        while h < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, h)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
            h *= 2
        x = x / math.sqrt(x.shape[1])
    return x


def visited_cells(vectors: np.ndarray, corners: int) -> np.ndarray:
    """Cells that each vector visits: ``3 + corners`` tables of ``2 ** corners`` cells, the likeliest first."""
    width = 1 << max(1, math.ceil(math.log2(vectors.shape[1])))
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    choices = list(itertools.product(range(min(4, width)), repeat=corners))
    tables = []
    for table in range(3 + corners):
        code, loss = np.zeros((len(x), len(choices)), np.int64), np.zeros((len(x), len(choices)))
        for k in range(corners):
            turned = _rotate(x, 1000 * table + k)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :4]
            size = np.take_along_axis(np.abs(turned), near, 1)
            corner = 2 * near + (np.take_along_axis(turned, near, 1) < 0)
            pick = [c[k] for c in choices]
            code = code * (2 * width) + corner[:, pick]
            loss += (size[:, :1] - size[:, pick]) ** 2
        best = np.argsort(loss, axis=1, kind="stable")[:, :2**corners]
        # The table goes into the high bits, so cells of different tables differ.
        tables.append(np.take_along_axis(code, best, 1) + (np.int64(table) << 57))
    return np.concatenate(tables, axis=1)


def link_embeddings(vectors: DataFrame, at_least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is ``at_least`` that.

    Returns for every row the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own).  Vectors that are null, empty or zero, hold
    a null or non-finite component, or have no id link with nothing; vectors of
    different length don't link.  Rows that repeat an id count as one node.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("v", lambda c: c != 0), F.lit(False))
    # Equal vectors become one row that remembers how many there are.
    alike = materialize(rows.where(usable).groupBy("v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "embeddings")
    total = alike.count()
    width = alike.agg(F.max(F.size("v"))).first()[0] or 1
    corners = 1
    while (2 * width) ** corners * 8 < total:
        corners += 1
    found = materialize(_compare(_placed(alike, corners), total, corners, at_least), "embedding-links")
    sets = connected_components(found.select("first", "to"), "first", "to").withColumnRenamed("node", "first")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    per_vector = (alike.join(links, "first", "left").join(sets, "first", "left")
                  .select(F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    known = rows.where(usable).join(per_vector, F.col("v") == F.col("w")).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).select(F.col("id").alias(id_col), F.col("n_links").cast("long").alias("n_links"), "component_id",
                                     F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _placed(alike: DataFrame, corners: int) -> DataFrame:
    """Each vector with the cells it visits."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0).to_pylist()
            cells: list = [None] * len(lists)
            for length in set(map(len, lists)):
                at = [i for i, v in enumerate(lists) if len(v) == length]
                for start in range(0, len(at), 2000):
                    part = at[start:start + 2000]
                    x = np.array([lists[i] for i in part], float)
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    for i, c in zip(part, visited_cells(x / np.linalg.norm(x, axis=1, keepdims=True), corners).tolist()):
                        cells[i] = c
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=["v", "first", "n", "cells"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in alike.schema)
    return materialize(alike.mapInArrow(place, f"{kinds}, cells array<long>"), "embedding-cells")


def _visits(placed: DataFrame, total: int, corners: int) -> DataFrame:
    """Vectors dealt out to the tasks that compare them, once for every cell they visit.

    A crowded cell is cut into blocks, and every two blocks meet in a task that no
    other pair shares.  The home of a vector is the first crowded cell it visits.
    Vectors with the same home lie next to each other in the later cells, where
    blocks that hold them only don't meet again.
    """
    size = F.size("v")
    visits = placed.select("*", size.alias("length"), F.explode("cells").alias("cell"))
    crowded = materialize(visits.groupBy("cell", "length").count().where(F.col("count") > BLOCK), "crowded-cells")
    tasks = max(1, total * (3 + corners) * 2**corners // ROWS_PER_TASK)
    columns = ["cell", "length", "low", "high", "block", "first", "n", "v", "cells"]
    alone = visits.join(crowded, ["cell", "length"], "left_anti").select(
        "*", *[F.lit(0).alias(c) for c in ("low", "high", "block")]).select(F.pmod(F.xxhash64("cell", "length"), F.lit(tasks)).alias("task"), *columns)
    if crowded.isEmpty():
        return alone

    key = F.xxhash64("first", "v")
    inside = visits.select("first", key.alias("key"), "length", "cell").join(crowded, ["cell", "length"])
    homes = materialize(inside.groupBy("first", "key", "length").agg(F.min("cell").alias("home"), F.collect_list("cell").alias("crowded")), "crowded-homes")
    before = Window.partitionBy("cell", "length").orderBy("home").rowsBetween(Window.unboundedPreceding, -1)
    counts = homes.select("length", "home", F.explode("crowded").alias("cell")).groupBy("cell", "length", "home").agg(F.count(F.lit(1)).alias("here"))
    # Up to 16 blocks are small ones, so that many tasks share the work; more would only add copies.
    per = F.greatest(F.lit(BLOCK), F.least(F.lit(ROWS_PER_TASK // 2), F.ceil(F.col("count") / 16)))
    ranges = (counts.withColumn("start", F.coalesce(F.sum("here").over(before), F.lit(0))).join(crowded, ["cell", "length"])
              .withColumn("per", per).withColumn("blocks", F.ceil(F.col("count") / F.col("per"))))
    end, later = F.col("start") + F.col("here"), F.col("home") != F.col("cell")
    ranges = ranges.select("cell", "length", "home", "start", "here", "per", "blocks",
                           F.when(later, F.ceil(F.col("start") / F.col("per"))).otherwise(0).alias("from"),
                           F.when(~later, 0).when(end == F.col("count"), F.col("blocks")).otherwise(F.floor(end / F.col("per"))).alias("until"))

    def met(block: Column) -> Column:
        """Whether a block holds only vectors with this home, which they met in before."""
        return (block >= F.col("from")) & (block < F.col("until"))

    dealt = (placed.withColumn("length", size).withColumn("key", key).join(homes, ["first", "key", "length"])
             .withColumn("cell", F.explode("crowded")).join(ranges, ["cell", "length", "home"])
             .withColumn("block", F.floor((F.col("start") + F.pmod("key", F.col("here"))) / F.col("per")).cast("int")))
    others = F.filter(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")), lambda other: ~(met(F.col("block")) & met(other)))
    dealt = (dealt.withColumn("other", F.explode(others))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return alone.union(dealt.select(F.xxhash64("cell", "length", "low", "high").alias("task"), *columns))


def _compare(placed: DataFrame, total: int, corners: int, at_least: float) -> DataFrame:
    """``(first, links, to)`` for vectors with links in some cell: how many, and one vector of the same component."""
    def compare(table: pa.Table) -> pa.Table:
        get = {c: table.column(c).to_numpy() for c in ("cell", "length", "low", "high", "block", "first", "n")}
        order = np.lexsort((get["first"], get["high"], get["low"], get["length"], get["cell"]))
        get = {c: x[order] for c, x in get.items()}
        starts = np.flatnonzero(np.concatenate([[True], np.any([get[c][1:] != get[c][:-1] for c in ("cell", "length", "low", "high")], axis=0)]))
        values, cells = (table.column(c).combine_chunks() for c in ("v", "cells"))
        v_at, v_all = values.offsets.to_numpy(), values.values.to_numpy(zero_copy_only=False)
        per = len(cells.values) // max(len(cells), 1)
        cells = cells.values.to_numpy().reshape(-1, per)[order]
        out = []
        for a, b in zip(starts, np.append(starts[1:], len(order))):
            if b - a < 2:
                continue
            length = int(get["length"][a])
            x = v_all[v_at[order[a:b]][:, None] + np.arange(length)].astype(float)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            first, n, places = get["first"][a:b], get["n"][a:b], np.arange(b - a)
            links, forest = np.zeros(b - a), []
            for s, t in itertools.combinations_with_replacement(range(0, b - a, 2 * BLOCK), 2):
                i, j = np.nonzero(x[s:s + 2 * BLOCK] @ x[t:t + 2 * BLOCK].T >= at_least)
                i, j = i + s, j + t
                wanted = i < j
                if get["low"][a] != get["high"][a]:  # two blocks: pairs inside one are compared elsewhere
                    wanted &= get["block"][a + i] != get["block"][a + j]
                i, j = i[wanted], j[wanted]
                if len(i):
                    own = np.concatenate([_first_meeting(cells[a + i[k:k + 20_000]], cells[a + j[k:k + 20_000]], corners) == get["cell"][a]
                                          for k in range(0, len(i), 20_000)])
                    i, j = i[own], j[own]
                    links += np.bincount(i, n[j], b - a) + np.bincount(j, n[i], b - a)
                    least = _least_reachable(places, i, j)
                    forest.append(np.stack([places, least])[:, least != places])
            linked = np.flatnonzero(links)
            if len(linked):
                # Rows are in order of their ids, so the first place has the smallest one.
                out.append((first[linked], links[linked].astype(np.int64), first[_least_reachable(places, *np.concatenate(forest, axis=1))[linked]]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table({"first": columns[0], "links": columns[1], "to": columns[2]})

    kind = placed.schema["first"].dataType.simpleString()
    return _visits(placed, total, corners).groupBy("task").applyInArrow(compare, f"first {kind}, links long, to {kind}")


def _first_meeting(a: np.ndarray, b: np.ndarray, corners: int) -> np.ndarray:
    """The first cell that both vectors of each pair visit."""
    a, b = (x.reshape(len(x), -1, 2**corners) for x in (a, b))
    met = np.where(a[:, :, :, None] == b[:, :, None, :], a[:, :, :, None], NEVER)
    return met.reshape(len(a), -1).min(axis=1)


def _least_reachable(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id that each vector reaches by the links ``i``-``j``."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        if (least == before).all():
            return least
