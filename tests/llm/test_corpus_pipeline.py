"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import base64
import random

import pytest
import tiktoken

import corpus_pipeline
from reelrank.llm import bpe


def test_one_row_of_each_class_stays(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(7, text), (7, text), (9, text + " more"), (None, text), (None, other), (None, other), (4, third), (4, "something else"),
            (11, ""), (11, ""), (12, ""), (13, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(7, text), (None, other), (4, third), (4, "something else"), (11, ""), (12, ""), (13, None)], key=str)


def test_only_characters_cut_in_half_go_with_a_repeat(spark):
    # Made-up text with replacement characters of its own; the passage ends inside a character: é and è share their first byte.
    passage = "a passage that two documents have in common, to the letter, up to caf"
    rows = [(1, f"\ufffd {passage}é"), (2, f"x\ufffdy {passage}è z\ufffd")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, df, "").collect()} == {1: rows[0][1], 2: "x\ufffdy z\ufffd"}


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, scratch):
    """Made-up documents: clean and toxic ones (with a made-up insult), a copy, repeated and missing ids, null and empty texts."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)], k=60)) + ", you zorgblat!" * (i % 3 == 0) for i in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[1], "en", "s0", 1), (None, texts[3] + " too", "en", None, 1), (None, "clean, without an id", "en", None, 1), (3, "clean, with the id of another", "en", "s1", 1),
             (101, None, None, None, None), (102, "", "en", "s2", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return docs


def test_toxic_rows_go_by_their_own_text(spark, corpus, scratch):
    kept = corpus_pipeline.reject_toxic(spark, corpus, scratch)
    assert kept.schema == corpus.schema
    assert sorted(kept.collect(), key=str) == sorted((r for r in corpus.collect() if "zorgblat" not in (r.text or "")), key=str)


def test_all_stages_in_turn(spark, corpus, scratch):
    clean = [r for r in corpus.collect() if "zorgblat" not in (r.text or "")]
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in tokens} <= {r.doc_id for r in clean} - {100}
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    plain = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.text or "" for r in clean}
    assert all(r.n_tokens == len(r.ids) and plain.decode(r.ids) in texts for r in tokens)


def test_stages_on_an_empty_table(spark, corpus, scratch):
    docs = corpus.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).isEmpty()
