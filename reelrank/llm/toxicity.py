"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents.  Features of a text are the density and weight of its
lexicon hits, how close they stand to a second-person pronoun, and the rates
of capitals, punctuation and obfuscated words.  Gradient-boosted trees turn
them into a margin and isotonic regression turns that into a probability.

The lexicon is cross-fitted: features of a labelled document come from word
counts without its own fold, so the trees see hits as they occur in unseen
texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize

FOLDS = 5
FEATURES = ("hits", "different", "density", "weight", "heaviest", "near_you", "you", "capitals", "shouted",
            "punctuation", "repeated_marks", "obfuscated", "length")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted tus".split())
# Characters that stand in for letters in obfuscated words.
STAND_INS = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_][\w@$!*]*")
_MARKS = re.compile(r"[!?.,;:%&*#$]")
_REPEATED = re.compile(r"[!?*#$%&]{2,}")
_INNER = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
NEAR = 5  # words
HEAVY = 2.0


@dataclass
class ToxicityModel:
    """Lexicon weights, trees and calibration; without trees every score is ``rate``."""

    lexicon: dict[str, float]
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _entries(text: str) -> set[str]:
    """Words of a text in lower case, and the beginnings of its longer words, marked with a dash."""
    words = {w.lower() for w in _WORD.findall(text)}
    words |= {w.translate(STAND_INS) for w in words if _INNER.search(w)}
    return words | {w[:n] + "-" for w in words for n in (4, 5, 6) if len(w) > n}


def _features(text: str, lexicon: dict[str, float], seen: dict[str, float]) -> list[float]:
    words = _WORD.findall(text)
    lower = text.lower()
    plain = _WORD.findall(lower) if words else []
    odd = 0
    hits: dict[str, float] = {}
    for w in set(plain):
        weight = seen.get(w)
        if weight is None:
            forms = [w, w.translate(STAND_INS)] if _INNER.search(w) else [w]
            weight = seen[w] = max(lexicon.get(k, 0.0) for f in forms for k in (f, f[:4] + "-", f[:5] + "-", f[:6] + "-"))
        if weight >= HEAVY:
            hits[w] = weight
    if _INNER.search(text):
        odd = sum(1 for w in plain if _INNER.search(w))
    count = near = you = 0
    if hits:
        last_you = last_hit = -10**9
        for i, w in enumerate(plain):
            if w in hits:
                count, last_hit = count + 1, i
                near += i - last_you <= NEAR
            elif w in SECOND_PERSON:
                you, last_you = you + 1, i
                near += i - last_hit <= NEAR
    n, chars = max(len(plain), 1), max(len(text), 1)
    return [math.log1p(count), float(len(hits)), 100 * count / n, math.log1p(sum(hits.values())), max(hits.values(), default=0.0),
            near / n * 100, you / n * 100, sum(map(str.isupper, text)) / chars, sum(len(w) > 2 and w.isupper() for w in words) / n,
            len(_MARKS.findall(text)) / chars, len(_REPEATED.findall(text)) / n, odd / n, math.log1p(n)]


def _with_features(docs: DataFrame, keep: list[str], lexicons: list[dict[str, float]]) -> DataFrame:
    """``keep`` and ``features`` of every ``text``; column ``fold`` picks the lexicon."""
    rows = docs.select("text", "fold", *keep)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[dict[str, float]] = [{} for _ in lexicons]
        for batch in batches:
            out = []
            for text, fold in zip(batch.column(0), batch.column(1).to_pylist()):
                if len(seen[fold]) > 200_000:
                    seen[fold].clear()
                out.append(_features(text.as_py(), lexicons[fold], seen[fold]))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(out, pa.list_(pa.float64()))], names=[*keep, "features"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[2:])
    return rows.mapInArrow(compute, f"{kinds}, features array<double>").withColumn("features", array_to_vector("features"))


def _learn_lexicons(labelled: DataFrame) -> list[dict[str, float]]:
    """One lexicon without each fold, then one from all: log odds of an entry in toxic against clean texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], Counter] = {}
            for text, fold, label in zip(batch.column("text"), batch.column("fold").to_pylist(), batch.column("label").to_pylist()):
                found.setdefault((fold, int(label)), Counter()).update(_entries(text.as_py()))
            for (fold, label), entries in found.items():
                n = len(entries)
                yield pa.RecordBatch.from_arrays([pa.array(list(entries)), pa.array([fold] * n, pa.int32()), pa.array([label] * n, pa.int32()),
                                                  pa.array(list(entries.values()), pa.int64())], names=["entry", "fold", "label", "n"])

    counts = labelled.select("text", "fold", "label").mapInArrow(count, "entry string, fold int, label int, n long")
    sums = [F.sum(F.when((F.col("fold") == f) & (F.col("label") == y), F.col("n")).otherwise(0)).alias(f"n{y}_{f}") for y in (0, 1) for f in range(FOLDS)]
    toxic, clean = (sum((F.col(f"n{y}_{f}") for f in range(FOLDS)), F.lit(0)) for y in (1, 0))
    # Entries of the bounded sample that are clearly more frequent in toxic texts: a few thousand.
    rows = counts.groupBy("entry").agg(*sums).where((toxic >= 3) & (toxic > clean)).collect()
    totals = {(r.fold, int(r.label)): r["count"] for r in labelled.groupBy("fold", "label").count().collect()}

    def lexicon(left_out: int | None) -> dict[str, float]:
        folds = [f for f in range(FOLDS) if f != left_out]
        size = [sum(totals.get((f, y), 0) for f in folds) for y in (0, 1)]
        weights = {}
        for r in rows:
            t, c = (sum(r[f"n{y}_{f}"] for f in folds) for y in (1, 0))
            if t >= 3:
                # Less one standard error, so that rare entries weigh little.
                odds = math.log((t + 0.5) / (size[1] + 1)) - math.log((c + 0.5) / (size[0] + 1))
                weights[r.entry] = odds - math.sqrt(1 / (t + 0.5) + 1 / (c + 0.5))
        return {k: w for k, w in weights.items() if w > HEAVY}

    return [lexicon(f) for f in (*range(FOLDS), None)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit lexicon, trees and calibration on documents with a 0/1 label.

    At most about ``most`` labelled documents are used, chosen by a hash of the
    id.  Null labels are ignored, null texts count as empty.  If only one class
    is labelled the model has no trees and scores every text alike (0 without any
    labels).  One fold in five is kept for calibration; with so few labels that it, or
    the others, lack a class, all labelled documents serve for both steps.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "label_id"), F.lit(1_000_000))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(draw < F.lit(int(share * 1_000_000))).withColumn("fold", (draw % FOLDS).cast("int"))
    labelled = materialize(rows.join(chosen, F.col("id") == F.col("label_id")).select("id", "text", "fold", "label"), "labelled")
    rate = labelled.agg(F.avg("label")).first()[0]
    if not rate or rate == 1.0:
        return ToxicityModel({}, rate or 0.0)
    lexicons = _learn_lexicons(labelled)
    rows = _with_features(labelled.withColumn("part", F.col("fold")), ["label", "part"], lexicons[:FOLDS])
    rows = materialize(rows, "features")
    enough = rows.select((F.col("part") > 0).alias("fitted"), "label").distinct().count() == 4
    fitted, kept = (rows.where("part > 0"), rows.where("part = 0")) if enough else (rows, rows)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(fitted)
    margins = trees.transform(kept).select("label", _margin().alias("margin"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="margin").fit(margins)
    return ToxicityModel(lexicons[-1], rate, trees, calibration)


def _margin() -> Column:
    return F.get(vector_to_array("rawPrediction"), F.lit(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: Sequence[str] | None = None) -> DataFrame:
    """``(id, score)``: the probability that each whole text is toxic; a null text counts as empty.

    With ``keep``, these columns come with the score instead of the id, so that rows can be
    filtered by it without a join.
    """
    kept = [id_col] if keep is None else list(keep)
    names = [f"keep_{i}" for i in range(len(kept))]
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(0).alias("fold"), *[F.col(c).alias(n) for c, n in zip(kept, names)])
    if model.trees is None:
        scores = rows.select(*names, F.lit(float(model.rate)).alias("score"))
    else:
        margins = model.trees.transform(_with_features(rows, names, [model.lexicon])).select(*names, _margin().alias("margin"))
        scores = model.calibration.transform(margins).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))))
    return scores.select(*[F.col(n).alias(c) for c, n in zip(kept, names)], "score")
