"""Connected components of a graph given as an edge table.

Alternates the two star contractions of Kiveris et al. ("Connected Components
in MapReduce and Beyond", 2014): a large star links every neighbour larger
than a node to the smallest node in its neighbourhood, a small star does the
same for the smaller neighbours.  The edge table never grows, and it settles
into one star per component after a logarithmic number of steps, however long
the chains are.  Every step is two partial aggregations and two equi-joins
on salted nodes, so a hub with very many neighbours is pre-aggregated before
its shuffle and joined by many tasks.  Each step's edges are
written to the shared checkpoint folder, which keeps the lineage one step
deep and lets the job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize

SALTS = 64


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node reachable.

    Edges are undirected; repeated edges are harmless.  An edge with a null
    end is ignored.  A node that occurs only in edges to itself is its own
    component.  An empty edge table gives an empty result.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    given = materialize(pairs.distinct(), "components")
    state = given.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        state = materialize(_small_star(_large_star(state)), "components")
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    roots = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges with ``m``, the smallest neighbour of their node ``a``.

    The edges of a node are dealt over ``SALTS`` keys by their other end, so a hub
    that holds most edges is joined by many tasks.  Its minimum is sent only to
    the keys that it has edges in, which is never more rows than edges.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    least = (salted.groupBy("a", "salt").agg(F.min("b").alias("m"))
             .groupBy("a").agg(F.min("m").alias("m"), F.collect_list("salt").alias("salts"))
             .select("a", "m", F.explode("salts").alias("salt")))
    return salted.join(least, ["a", "salt"]).select("a", "b", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than the node is linked to the neighbourhood's smallest node."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """The node and its smaller neighbours are linked to the smallest of them."""
    moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
    return _with_least(edges).select(moved.alias("a"), F.col("m").alias("b")).distinct()
