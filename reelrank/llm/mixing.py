"""Mix sources of a corpus to target weights by Pareto order sampling.

Each source gets a target in words.  Dividing it by the source's size gives
the copies that each document is due, tilted a little towards longer
documents: the whole part is taken for certain, the fraction is the
document's inclusion probability.  The fractions are drawn by Pareto order
sampling (Rosen, 1997): each document is ranked by its random odds divided by
its inclusion odds, and the first in rank order are taken until the words
still missing are filled.  That gives samples of a fixed size with unequal
probabilities, in one pass and without a draw that depends on others.

The cut is found from a histogram of the ranks, so only the one narrow bin in
which a source's target is reached is ever sorted; a source holding a third
of the corpus needs no more than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize

BINS = 4096
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size`` in words.

    Sources in code-point order, null last, take ``weights`` in turn.  Together
    the targets make ``share`` of all words; none exceeds ``most`` times its
    source's size, and what it can't take goes to the others by weight.
    """
    # One row per source: windows over all of them see no documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    # Filled in order of cap per weight, sources reach their cap one after another;
    # the level is what the others then get per unit of weight.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.lit(share) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.lit(most) * F.col("source_size")).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    capped = F.lit(most) * F.col("source_size")
    levels = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= capped)
    # Among the sources that stay below their cap, the first in this order has the highest level.
    settled = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return levels.withColumn("settled", settled).select(
        "source", "source_size",
        F.least(capped, F.coalesce(F.col("settled") * F.col("weight"), capped)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: int = 2,
                seed: int = 0, tilt: float = 0.2, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words of its
    source), ``copies`` (0 to ``most``) and ``taken`` (``copies`` times
    ``size``).  Draws depend on ``seed``, the id and the text only, so reruns
    agree.  ``tilt`` is how much longer documents are favoured; 0 treats all of
    a source alike.  A null text has size 0; documents without words are never
    taken.  Null sources form one source.  Rows that repeat an id are drawn one
    by one, equal rows in any order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_col), text).alias("draw"))
    # A few numbers per document, written once: the texts are read a single time.
    rows = materialize(rows, "mix")
    length = F.col("size") / (F.col("size") + 500.0)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * length).alias("tilted"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, float(most))
    # due = factor * (1 + slope * (length - mean length)) sums to the target and stays within 0 and most.
    factor, mean = F.col("target") / F.col("source_size"), F.col("tilted") / F.col("source_size")
    per_source = (targets.join(sizes.select(F.col("source").alias("s"), "tilted"), F.col("source").eqNullSafe(F.col("s")))
                  .where("source_size > 0")
                  .select("s", "source_size", "target", factor.alias("factor"), mean.alias("mean"),
                          F.greatest(F.lit(0.0), F.least(F.lit(tilt), F.try_divide(most / F.nullif(factor, F.lit(0.0)) - 1, 1 - mean))).alias("slope")))
    # Rounded, so that whole copies stay whole: else all documents of a source at its cap would fall into its cut bin.
    due = F.round(F.least(F.lit(float(most)), F.col("factor") * (1 + F.col("slope") * (length - F.col("mean")))), 9)
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(2**53)
    chance = F.col("due") - F.floor("due")
    drawn = (_join_source(rows, per_source)
             .withColumn("due", due).withColumn("certain", F.floor("due"))
             # Random odds over inclusion odds, as rank / (1 + rank): between 0 and 1, a half at the expected cut.
             .withColumn("odds", F.try_divide(uniform * (1 - chance), (1 - uniform) * chance))
             .withColumn("rank", F.when(chance > 0, F.col("odds") / (1 + F.col("odds"))).otherwise(F.lit(1.0)))
             .withColumn("bin", F.least(F.floor(F.col("rank") * BINS), F.lit(BINS - 1)).cast("int")))
    drawn = drawn.select("id", "source", "size", "draw", "source_size", "target", "certain", "rank", "bin")
    return _fill(drawn, most).select(F.col("id").alias(id_col), "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
                                     F.coalesce("target", F.lit(0.0)).alias("target"), "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def _join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources``, one row per source ``s``, to all rows of each source.

    Every source meets its row in many tasks, so one with a third of all
    documents is spread.
    """
    copies = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = rows["source"].eqNullSafe(F.col("s")) & (F.pmod(rows["draw"], F.lit(SALTS)) == F.col("salt"))
    return rows.join(copies, same, "left").drop("s", "salt")


def _fill(drawn: DataFrame, most: int) -> DataFrame:
    """Take documents in rank order until their source's missing words are filled."""
    bins = drawn.where("size > 0").groupBy("source", "bin").agg(
        F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"), F.first("target").alias("target"))
    # BINS rows per source at most.
    source = Window.partitionBy("source")
    below = F.coalesce(F.sum("words").over(source.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (bins.withColumn("missing", F.col("target") - F.sum("sure").over(source)).withColumn("below", below)
            .where("below < missing and missing <= below + words")
            .select(F.col("source").alias("s"), F.col("bin").alias("cut"), (F.col("missing") - F.col("below")).alias("rest")))
    placed = _join_source(drawn, cuts)
    # Only the documents of the cut bin are put in order.
    in_bin = Window.partitionBy("source").orderBy("rank", "draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (placed.where("bin = cut and size > 0")
           .withColumn("extra", (F.sum("size").over(in_bin) - F.col("size") / 2 <= F.col("rest")).cast("int")))
    others = placed.where("not coalesce(bin = cut and size > 0, false)").withColumn(
        "extra", F.coalesce((F.col("bin") < F.col("cut")).cast("int"), F.lit(0)))
    copies = F.when(F.col("size") > 0, F.least(F.col("certain") + F.col("extra"), F.lit(most))).otherwise(F.lit(0))
    return others.unionByName(cut).withColumn("copies", copies.cast("int"))
