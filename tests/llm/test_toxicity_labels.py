"""Toxicity scores with few labels."""

from __future__ import annotations

import pytest

from reelrank.llm import toxicity


@pytest.mark.parametrize("labelled", [1, 2, 3, 6, 11, 20])
def test_any_number_of_labels_gives_scores(spark, labelled):
    # Made-up texts; every other one holds a made-up insult.
    rows = [(i, f"text {i} about you" + ", you zorgblat!" * (i % 2)) for i in range(30)] + [(None, None), (99, "")]
    docs = spark.createDataFrame([(*r, 3, "clash") for r in rows], "doc_id long, text string, label int, fold string")
    labels = spark.createDataFrame([(i, i % 2, "clash") for i in range(labelled)], "doc_id long, toxic int, text string")
    scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
