"""Importance resampling: documents drawn for their likeness to a target collection.

Word runs are hashed into buckets, and a bucket's gain is the log ratio of its
frequency in the target and in the corpus.  A document weighs the mean gain of its
features; Gumbel noise from a hash of its id turns the highest sums into a
weighted sample without replacement that every run repeats.

Much of a corpus is the same lines over and over, and a newline always ends a
word.  So texts are cut into lines, features of each distinct line are counted
once and multiplied by how often it occurs, and only runs that cross a line's end
are counted text by text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.terms import terms
from reelrank.operators.numbering import number_rows
from reelrank.plans.workspace import materialize

KNOWN = 500_000  # features whose gain a task remembers


def line_runs(words: list[bytes], most: int) -> list[bytes]:
    """All runs of 1 to ``most`` words of one line, joined by blanks."""
    runs = list(words)
    for k in range(2, most + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(k))))
    return runs


def crossing_runs(lines: list[list[bytes]], most: int) -> list[bytes]:
    """All runs of up to ``most`` words that begin in one line and end in a later one."""
    words = [w for line in lines for w in line]
    runs, begin, end = [], 0, 0
    for line in lines:
        begin, end = end, end + len(line)
        runs += [b" ".join(words[at:at + k]) for k in range(2, most + 1)
                 for at in range(max(begin, end - k + 1), min(end, len(words) - k + 1))]
    return runs


def feature_counts(texts: DataFrame, buckets: int, most: int = 1, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; null texts have none."""
    text = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    lines = text.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").count()

    def totals(found: Iterator[Counter]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(buckets, np.int64)
        for features in found:
            if features:
                np.add.at(table, [crc32(f) % buckets for f in features], list(features.values()))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(table[used])], names=["bucket", "n"])

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def count(batch: pa.RecordBatch) -> Counter:
            features: Counter = Counter()
            for line, n in zip(batch.column(0), batch.column(1).to_pylist()):
                runs = line_runs(terms(line.as_py()), most)
                if n == 1:
                    features.update(runs)
                else:
                    for run in runs:
                        features[run] += n
            return features
        return totals(map(count, batches))

    def of_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return totals(Counter(r for text in batch.column(0) for r in crossing_runs([terms(x) for x in text.as_py().split("\n")], most))
                      for batch in batches)

    counts = lines.mapInArrow(of_lines, "bucket int, n long")
    if most > 1:
        counts = counts.union(text.mapInArrow(of_crossings, "bucket int, n long"))
    table = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").sum("n").collect():  # at most one row per bucket
        table[row[0]] = row[1]
    return table


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's frequency in target and corpus, each count plus one."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())]


class _Gains(dict):
    """Gain of each feature met so far."""

    def __init__(self, gains: list[int]):
        super().__init__()
        self.gains = gains

    def __missing__(self, feature: bytes) -> int:
        gain = self.gains[crc32(feature) % len(self.gains)]
        if len(self) < KNOWN:
            self[feature] = gain
        return gain


def weigh_documents(docs: DataFrame, gains: list[int], most: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_features, weight)``: the floored mean gain of each text's features, 0 without any.

    A line that many texts of a batch share is looked up once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Gains(gains)
        for batch in batches:
            seen: dict[str, tuple[int, int, int]] = {}
            out = []
            for text in batch.column(1):
                lines = text.as_py().split("\n")
                words = features = total = 0
                for line in lines:
                    sums = seen.get(line)
                    if sums is None:
                        found = terms(line)
                        runs = line_runs(found, most) if most > 1 else found
                        sums = seen[line] = len(found), len(runs), sum(map(known.__getitem__, runs))
                    words, features, total = words + sums[0], features + sums[1], total + sums[2]
                if most > 1:
                    runs = crossing_runs([terms(x) for x in lines], most)
                    features, total = features + len(runs), total + sum(map(known.__getitem__, runs))
                out.append((words, features, total // features if features else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, f"id {rows.schema[0].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most: int = 1, buckets: int = 10_000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more words, favouring those like ``target``.

    Returns ``(id, n_features, weight, score, rank)`` for every row of ``docs``;
    ``rank`` counts the drawn ones from 1, highest score first, ties by ascending id,
    and is null for the others.  Null texts have no features.  Rows that share an id
    share their noise but are drawn by themselves; a null id gets noise as an empty one
    and comes last among equal scores.
    """
    gains = bucket_gains(feature_counts(docs, buckets, most, text_col), feature_counts(target, buckets, most, target_text_col))
    # A global sort looks at its input twice; written weights spare it the second reading of the texts.
    weighed = materialize(weigh_documents(docs, gains, most, id_col, text_col), "weights")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    fit = F.col("n_words") >= least_words
    placed = number_rows(weighed.withColumn("score", score), [fit.desc(), F.col("score").desc(), F.col("id").asc_nulls_last()], "place")
    wanted = placed.where(fit).count() * percent // 100
    rank = F.when(fit & (F.col("place") <= wanted), F.col("place"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
