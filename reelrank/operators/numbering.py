"""Row numbering that scales with skewed groups.

``row_number()`` over a window partitioned by genre sends every row of a genre
to one task, and one genre may hold a third of the catalog.  Full rankings
therefore use a global range-partitioned sort instead: the sort spreads a hot
genre over many partitions, each row learns its place inside its partition,
and per-partition row counts (one small row per partition) turn that into a
global position.  The sorted rows and their (partition, row) tags are
written once to the shared checkpoint folder, which pins the tags and cuts
the lineage, so the count pass and the numbering pass see the same rows
even if an executor is lost in between.

Bounded top-N uses the window form: Spark plans it with a partial group limit
before the shuffle, so a hot genre ships at most N rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans.workspace import fresh_dir

_PART = "__part"
_ROWID = "__rowid"
# Spark cuts groups before the shuffle up to this N (spark.sql.optimizer.windowGroupLimitThreshold);
# beyond it a window would send whole groups to one task.
GROUP_LIMIT = 1000


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` over the whole frame."""
    spark = df.sparkSession
    cols = df.columns
    tagged = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias(_PART),
                      F.monotonically_increasing_id().alias(_ROWID)))
    # Materialise the tags once in the shared folder: every later pass reads
    # the same values, whatever happens to the executors that computed them.
    path = fresh_dir(spark, "numbering")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: the bound is the partition count, not the data.
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    in_part = F.col(_ROWID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.join(F.broadcast(offsets), _PART).select(
        (F.col("__off") + in_part + F.lit(1)).cast("long").alias(name), *cols)


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def rank_within(df: DataFrame, key: str | list[str], order: list[Column],
                name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based place of each row inside its ``key`` group, ties distinct.

    Built on :func:`number_rows`, so a hot key is spread over many tasks.
    """
    keys = _keys(key)
    pos = "__pos"
    numbered = number_rows(df, [F.col(k).asc() for k in keys] + order, pos)
    starts = numbered.groupBy(*keys).agg(F.min(pos).alias("__start"))
    return (numbered.join(starts, keys)
            .select(*df.columns, (F.col(pos) - F.col("__start") + 1).cast("int").alias(name)))


def top_n_within(df: DataFrame, key: str | list[str], order: list[Column], n: int | None,
                 name: str = "rank") -> DataFrame:
    """First ``n`` rows of each ``key`` group with their 1-based rank.

    ``n`` of None keeps every row; ``n`` of zero or less keeps none.
    """
    if n is None:
        return rank_within(df, key, order, name)
    if n > GROUP_LIMIT:
        return rank_within(df, key, order, name).where(F.col(name) <= F.lit(n))
    if n <= 0:
        return df.where(F.lit(False)).withColumn(name, F.lit(0))
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))


def number_vocabulary(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Number the distinct values of ``key`` from 1 in ascending code-point order.

    The input is a vocabulary (one row per distinct genre), so the global
    window runs over a handful of rows.
    """
    distinct = keys.select(key).distinct()
    return distinct.select(key, F.row_number().over(Window.orderBy(key)).cast("int").alias(name))
