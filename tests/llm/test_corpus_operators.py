"""Corpus operators on small made-up rows, against plain checks and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (bpe, chunks, embedding_links, extraction, fingerprints, mixing, repeated_text, sharding,
                          shingle_links, toxicity, url_rules)
from reelrank.llm.labelled_pages import training_pages

SCHEMA = "doc_id long, text string, source string, size int, shard string, id string, chunk int"


def make_docs(seed=3, n=60):
    """Made-up documents: near copies, shared passages, and odd rows (null, empty, blank, one word, repeated)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    shared = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 150))) for _ in range(n)]
    for i in range(0, n, 6):
        texts[i] = texts[i][:40] + shared + texts[i][40:]
        texts[i + 1] = texts[i].upper() if i % 4 else texts[i] + " zz"
    odd = [None, "", " \n\t", "one", "one", "x" * 30_000, texts[2], texts[2]]
    rows = [(100 - i, t, f"s{i % 4}" if i % 5 else None) for i, t in enumerate(texts + odd)]
    return [(*r, 1, "clash", "clash", 7) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return make_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(docs, empty, rows):
    placed = sharding.shard_documents(docs, 7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(empty, 7).isEmpty()


@pytest.mark.parametrize("total", [1, 2, 7, 101, 5000])
def test_permutation_hits_every_number_once(spark, total):
    got = spark.range(total).select(sharding.permute(spark, F.col("id"), total, key=5)).toPandas().iloc[:, 0]
    assert sorted(got) == list(range(total))


def test_mix_reaches_targets(docs, empty, rows):
    mixed = {r.doc_id: r for r in mixing.mix_sources(docs, (3, 1, 2)).collect()}
    taken, longest = Counter(), max(r.size for r in mixed.values())
    for doc_id, text, source, *_ in rows:
        r = mixed[doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    for doc_id, _, source, *_ in rows:
        assert abs(taken[source] - mixed[doc_id].target) <= longest
    assert mixing.mix_sources(empty, (3, 1, 2)).isEmpty()


@pytest.mark.parametrize("chunk_bytes", [chunks.CHUNK_BYTES, 6000])
def test_repeats_match_brute_force(docs, empty, rows, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    first = {}
    for doc_id in sorted(texts):
        for i in range(len(texts[doc_id]) - 49):
            first.setdefault(texts[doc_id][i:i + 50], doc_id)
    for r in repeated_text.remove_repeats(docs, keep=["source", "id"]).collect():
        text = texts[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < r.doc_id:
                gone[i:i + 50] = b"\1" * 50
        assert (r.n_removed, bytes(r.kept)) == (sum(gone), bytes(b for b, g in zip(text, gone) if not g))
        assert r.n_spans == len(re.findall(rb"\x01+", gone))
    assert repeated_text.remove_repeats(empty).isEmpty()


@pytest.mark.parametrize("chunk_bytes", [chunks.CHUNK_BYTES, 6000])
def test_similar_documents_match_brute_force(docs, empty, rows, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    part = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and part[b] < part[a] and 100 * len(x & y) >= 80 * len(x | y):
                    part[a] = part[b]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_links.link_documents(docs).collect()}
    assert got == {d: (len(s), part[d]) for d, s in sets.items()}
    assert shingle_links.link_documents(empty).isEmpty()


def test_equal_texts_stay_linked_beside_one_without_id(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    df = spark.createDataFrame([(None, text), (5, text), (3, text), (9, text + " seventeen"), (None, text)], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in shingle_links.link_documents(df).collect()]
    assert sorted(got, key=str) == [(3, 3), (5, 3), (9, 3), (None, None), (None, None)]


def test_regions_find_all_links_of_a_large_group():
    rng = np.random.default_rng(4)
    sets = [np.unique(np.concatenate([np.arange(c * 1000, c * 1000 + 60), rng.integers(10**6, 10**7, rng.integers(0, 25))])).astype(np.uint64)
            for c in rng.integers(0, 12, 300)]
    joined = shingle_links._Sets(np.concatenate(sets), np.array([len(s) for s in sets]))
    joined.join(np.arange(len(sets)), np.empty(0, int))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert joined.part[i] == joined.part[j]


def test_large_groups_are_linked_in_bounded_tasks(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    made = [base[:k] + [f"v{k}x{i}" for i in range(120 - k)] for k in (120, 106, 90)]
    texts = []
    for i in range(500):  # near copies of one text, and some of two others that share a part of it
        words = list(made[0 if i % 10 else 1 + i % 20 // 10])
        words[rng.randrange(120)] = f"new{i}"
        texts.append(words)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    tasks, compare = [], shingle_links._compare_tasks
    monkeypatch.setattr(shingle_links, "GROUP_SHINGLES", 6000)
    monkeypatch.setattr(shingle_links, "_compare_tasks", lambda placed, kind: tasks.extend(
        placed.groupBy("task").agg(F.sum(F.octet_length("shingles") / 8).alias("n")).collect()) or compare(placed, kind))
    got = {r.doc_id: r.component_id for r in shingle_links.link_documents(df).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(116)} for w in texts]
    part = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if part[a] != part[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    assert got == dict(enumerate(part))
    assert max(t.n for t in tasks) < 2 * 6000 and sum(t.n for t in tasks) < 5 * 116 * len(texts)


def test_embeddings_link_as_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 24))
    x = np.concatenate([base, base[:20] + 0.2 * rng.normal(size=(20, 24)), base[:5], 3 * base[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in embedding_links.link_embeddings(df).collect()}
    assert [got[i].n_links for i in range(len(x))] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(got)))
    assert embedding_links.link_embeddings(df.limit(0)).isEmpty()


def test_tokens_round_trip_and_match_tiktoken(docs, empty, rows):
    import tiktoken

    ranks = bpe.read_ranks()
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe._vocabulary(ranks).ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in rows}
    for r in bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect():
        assert bytes(r.bytes).decode() == texts[r.doc_id]
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id])
    assert bpe.encode_documents(empty, ranks).isEmpty()


def test_fingerprints_follow_edits(docs, empty, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    for r in fingerprints.fingerprint_edits(docs).collect():
        text, other = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - third] + other[:third]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and (len(text) < 400 or " " not in text or r.near_edited > 0.2)
    assert fingerprints.fingerprint_edits(empty).isEmpty()


def test_toxicity_is_learned_from_labels(spark, docs, empty):
    # Made-up insults in otherwise plain text.
    rng = random.Random(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(200)]
    made = [(i, " ".join(rng.choices(words, k=40) + (rng.choices(["grunk", "blorf"], k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id < 600").select("doc_id", "toxic"))
    held = df.where("doc_id >= 600").join(toxicity.score_toxicity(df, model), "doc_id")
    assert held.where((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() <= 4
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    none = toxicity.fit_toxicity(empty, df.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(docs, none).agg(F.max("score")).first()[0] == 0


def test_main_text_of_new_pages(spark):
    labeller = extraction.train_labeller(training_pages())
    page = ('<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>'
            "<p>First  <b>bold</b>\n text goes here.<p>Second part<br>of it, as well.</article><footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_main_text(pages, labeller).collect()}
    assert got == {1: "A & B\n\nFirst bold text goes here.\n\nSecond part of it, as well.", 2: "", 3: ""}


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://bad.org/x", ""), (2, "http://a.org/1", link.format("http://bad.org/x")), (3, "http://b.org/2", link.format("http://a.org/1")),
        (4, "https://good.org/y", link.format("http://bad.org/z")), (5, "http://c.org/", ""), (6, None, None), (7, "nothing", "")],
        "page_id long, url string, html string")
    rules = [("bad.org", "/", "block"), ("good.org", "/", "allow")]
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, url_rules.declared_links(pages), rules).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
