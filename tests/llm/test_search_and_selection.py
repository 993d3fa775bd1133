"""Lexical search, importance resampling and quality scores on small made-up rows, against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import importance, lexical_search, quality

SCHEMA = "doc_id long, text string, rank int, score string, id string, item int, hash int, n int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def made_up_rows():
    """Documents of few words, so that many tie; copies, repeated and missing ids, null, empty and very long texts."""
    rng = random.Random(5)
    words = ["a", "b", "C", "é", "É", "x1", "and", "的", "zz"]
    marks = [" ", " ", "\n", ", ", "\n\n", "\x7f"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([1, 2, 3, 8, 25, 40]))) for _ in range(120)]
    texts += [None, "", "\n \n", texts[0], texts[0], "A b, " * 30_000, "unlike anything"]
    ids = [*range(500, 500 - len(texts), -1)]
    ids[3], ids[7], ids[8] = ids[2], None, None
    return [(i, t, 1, "clash", "clash", 2, 3, 4) for i, t in zip(ids, texts)]


def last_if_none(i):
    return i is None, i


def test_search_ranks_like_a_plain_scan(spark, monkeypatch):
    rows = made_up_rows()
    items = [(1, "a B a 的"), (2, "zz x1 É"), (3, None), (4, ""), (5, "nowhere"), (2, "and and and unlike"), (None, "é"), (7, "a b c é É x1 and 的 zz")]
    bags = [(i, Counter(plain_terms(t))) for i, t, *_ in rows]
    number, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    want = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in plain_terms(text) if bag[t])
            if score > 0:
                scored.append((-score, last_if_none(doc)))
        want += [(item, k, doc[1], -s) for k, (s, doc) in enumerate(sorted(scored)[:10], 1)]

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    got = lexical_search.search_items(queries, docs)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    # Blocks of few items, and classes scored a few at a time, change nothing.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 4)
    monkeypatch.setattr(lexical_search, "SCORED_CELLS", 40)
    assert sorted(map(tuple, lexical_search.search_items(queries, docs).collect()), key=str) == sorted(want, key=str)
    assert lexical_search.search_items(queries, docs.limit(0)).isEmpty() and lexical_search.search_items(queries.limit(0), docs).isEmpty()


def test_scores_of_a_huge_item_stay_exact(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a " * 10_000_000)], "item_id long, text string")
    weight = math.floor(1000 * math.log(6 / 5))
    want = [10_000_000 * weight * (1_000_000_000 * tf // (1000 * tf + 8 * 100)) for tf in (2, 1)]
    assert [r.score for r in lexical_search.search_items(items, docs).orderBy("rank").collect()] == want


@pytest.mark.parametrize("most", [1, 3])
def test_resampling_equals_counting_text_by_text(spark, most):
    rows = made_up_rows()
    target = ["a b\nc", "的 zz zz", None]

    def runs(text):
        words = plain_terms(text)
        return [" ".join(words[i:i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)]

    def counts(texts):
        found = Counter(zlib.crc32(f.encode()) % 50 for t in texts for f in runs(t))
        return [found[b] for b in range(50)]

    s, t = counts(r[1] for r in rows), counts(target)
    gains = [math.floor(1000 * math.log((y + 1) * (sum(s) + 50) / ((x + 1) * (sum(t) + 50)))) for x, y in zip(s, t)]
    want, fit = [], []
    for doc, text, *_ in rows:
        features = runs(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 50] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([doc, len(features), weight, score, None])
        if len(plain_terms(text)) >= 20:
            fit.append(want[-1])
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[3], last_if_none(r[0])))[:len(fit) * 30 // 100], 1):
        row[4] = rank

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = importance.resample(docs, spark.createDataFrame([(x, 1) for x in target], "text string, doc_id int"), percent=30, most=most, buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)
    assert importance.resample(docs.limit(0), docs).isEmpty()
    assert importance.resample(docs, docs.limit(0)).count() == len(rows)


def quality_rows(n=240):
    """Made-up prose, and junk of three kinds."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(300)]

    def prose():
        return " ".join(rng.choices(words, k=rng.randint(5, 400))).capitalize() + "."

    junk = [lambda: " | ".join(rng.choices(words, k=80)), lambda: prose().upper().replace(" ", "!! "), lambda: " ".join(w + "%%%" for w in rng.choices(words, k=90))]
    return [(i, junk[i // 4 % 3]() if i % 4 == 0 else prose(), int(i % 4 > 0)) for i in range(n)]


def test_quality_is_told_on_texts_that_were_held_out(spark):
    rows = quality_rows()
    odd = [(1000, None, 1), (1001, "", 1), (None, "no id", 1), (1002, "\x00" * 600, 1), (1003, rows[1][1] * 500, 1), (1004, rows[4][1] * 500, 0)]
    docs = spark.createDataFrame([(i, t, 5, "clash", "clash") for i, t, _ in rows + odd], "doc_id long, text string, quality int, label string, chunks string")
    labels = spark.createDataFrame([(i, y, "clash") for i, _, y in rows if i % 5] + [(2000, 0, ""), (2001, None, "")], "doc_id long, quality int, text string")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    got = {r.doc_id: r.score for r in scores.collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(right) >= 0.95 * len(right) and got[1003] > 0.5 > got[1004]


def test_quality_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for known, score in ((labels, 1.0), (labels.limit(0), 0.5), (labels.select("doc_id", (F.col("quality") - 1).alias("quality")), 0.0)):
        assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, known)).collect()] == [score, score]
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, labels)).isEmpty()


def test_gradients_of_the_network_match_small_steps():
    rng = np.random.default_rng(2)
    model = quality.QualityModel.untrained(0.5, rng)
    for f in ("filters", "bias", "hidden", "hidden_bias", "out", "out_bias"):
        setattr(model, f, getattr(model, f).astype(np.float64))
    chunks, starts, labels = rng.integers(97, 110, (5, 2 * quality.HALF + quality.WIDTH)).astype(np.uint8), np.array([0, 2]), np.array([1.0, 0.0])

    def loss():
        highest = np.stack([np.maximum(quality._chunk_maxima(c.tobytes()[:2 * quality.HALF], quality._pair_tables(model.filters)) + model.bias, 0)[0] for c in chunks])
        score = model.combine(np.stack([highest[:2].mean(0), highest[2:].mean(0)]))[1]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    # Windows at the very end differ between the two paths only behind the chunk, so pad alike.
    chunks[:, 2 * quality.HALF:] = quality.PAD
    for w, g in zip(model.weights(), quality._gradients(model, chunks, starts, labels, 1.0)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, w[at] = w[at], w[at] + 1e-3
        up, w[at] = loss(), before - 1e-3
        down, w[at] = loss(), before
        assert (up - down) / 2e-3 == pytest.approx(g[at], rel=0.05)
