"""Reproducible shuffle of a corpus into equal shards.

Every document gets a global row number, and a keyed Feistel network permutes
the numbers 0 to n-1.  The permuted number alone gives the shard (its
remainder) and the slot inside the shard (its quotient), so any reader can
compute where row i went without a lookup, and row counts of two shards differ
by one at most.

The network works on a grid of rows x columns just larger than n.  A number
that leaves the range 0 to n-1 walks on through the permutation until it is
back inside.  The grid exceeds n by fewer than sqrt(n) numbers; walking those
few first tells how many steps the longest walk takes, so every row is walked
to its end by one expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Row numbers are counted within this many hash ranges of the id: a fixed
# number, so the numbering is the same on every cluster.
RANGES = 8192
ROUNDS = 6


def shard_documents(docs: DataFrame, shards: int, key: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shuffle ``docs`` into ``shards`` shards whose row counts differ by one at most.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ("rows": the row count decides), ``shard`` and ``slot`` (0, 1, 2, ...
    without gaps in each shard).  The same rows and ``key`` give the same result
    on any cluster.  A null text counts as empty.  Rows that repeat an id, or
    have none, are kept and placed one by one.  No rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), _range(id_col).alias("range"))
    total = docs.count()
    # One row per range: RANGES rows at most, whatever the input.
    counts = docs.groupBy(_range(id_col).alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy("id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(starts), "range")
    shuffled = permute(docs.sparkSession, F.col("start") + F.col("place"), total, key)
    return numbered.select("id", "size", "text_crc32", shuffled.alias("at")).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("at", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("at") / F.lit(shards)).cast("long").alias("slot"))


def permute(spark: SparkSession, number: Column, total: int, key: int = 0) -> Column:
    """Where ``number`` (0 to total-1) goes in the keyed permutation of that range."""
    rows = max(1, math.isqrt(max(total, 1) - 1) + 1)
    columns = max(1, -(-total // rows))

    def step(x: Column) -> Column:
        return _feistel(x, rows, columns, key)

    def walk(x: Column, steps: int) -> Column:
        return F.aggregate(F.array_repeat(F.lit(0), steps), x, lambda y, _: F.when(y < total, y).otherwise(step(y)))

    # Follow the numbers outside the range until no more of them come back: what then
    # stays outside goes round in circles that no number of the range ever enters.
    steps, left = 0, rows * columns - total
    while left:
        outside = spark.range(total, rows * columns).where(walk(F.col("id"), steps + 1) >= total).count()
        if outside == left:
            break
        steps, left = steps + 1, outside
    return walk(step(number), steps) if steps else step(number)


def _feistel(x: Column, rows: int, columns: int, key: int) -> Column:
    """One pass of the network: row and column are shifted in turn by a hash of the other."""
    cell = F.struct(F.floor(x / F.lit(columns)).cast("long").alias("r"), F.pmod(x, F.lit(columns)).cast("long").alias("c"))

    def turn(s: Column, i: Column) -> Column:
        r = F.pmod(s.r + F.pmod(F.xxhash64(s.c, i), F.lit(rows)), F.lit(rows)).cast("long")
        c = F.pmod(s.c + F.pmod(F.xxhash64(s.r, i), F.lit(columns)), F.lit(columns)).cast("long")
        even = i % 2 == 0
        return F.struct(F.when(even, r).otherwise(s.r).alias("r"), F.when(even, s.c).otherwise(c).alias("c"))

    keys = F.array(*[F.lit(key * ROUNDS * 2 + i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(keys, cell, turn, lambda s: s.r * F.lit(columns) + s.c)


def _range(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(RANGES))
