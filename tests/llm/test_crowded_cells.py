"""Embeddings of which very many lie in the same cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import embedding_links


def test_crowded_cells_are_compared_once_in_bounded_tasks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    near = rng.normal(size=24) + 0.35 * rng.normal(size=(900, 24))
    x = np.concatenate([near, rng.normal(size=(300, 24))])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    seen, visits = [], embedding_links._visits
    monkeypatch.setattr(embedding_links, "BLOCK", 20)
    monkeypatch.setattr(embedding_links, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(embedding_links, "_visits", lambda *a: seen.append(visits(*a)) or seen[-1])
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.link_embeddings(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    part = np.arange(len(x))
    for _ in range(20):
        part = np.array([part[row].min() for row in linked])
    # Pairs just at the limit may miss each other's cells, so a few links in a hundred thousand may be absent.
    counts = np.array([got[i][0] for i in range(len(x))])
    assert (counts <= linked.sum(1) - 1).all() and counts.sum() >= 0.99 * (linked.sum() - len(x))
    assert np.mean([got[i][1] == part[i] for i in range(len(x))]) > 0.99
    tasks = seen[0].groupBy("task").count().agg(F.max("count"), F.sum("count")).first()
    print("largest task, all rows:", *tasks)
    assert tasks[0] < 3 * 200
