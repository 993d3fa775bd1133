"""Connected components against union-find on chains, hubs and random graphs."""

from __future__ import annotations

import random

from reelrank.operators import components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


def settled(spark, edges, monkeypatch=None):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in components.connected_components(df, "a", "b").collect()}


def test_long_chain_settles_in_few_steps(spark, monkeypatch):
    steps = []
    small_star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda e: steps.append(1) or small_star(e))
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    assert settled(spark, chain) == {i: 0 for i in ids}
    assert len(steps) <= 20


def test_random_graph_hub_loops_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges += [(7, 1000 + i) for i in range(300)] + edges[:20] + [(5000, 5000)]
    assert settled(spark, edges) == union_find(edges)


def test_nulls_and_empty(spark):
    assert settled(spark, [(None, 1), (2, None)]) == {}
    assert settled(spark, []) == {}
