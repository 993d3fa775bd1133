"""Running totals of groups of any size.

A window per film adds up all rows of a film in one task, and one film may hold
a third of all votes.  The rows are therefore sorted by group and place over many
tasks; each task adds up its own stretch, and only one row per stretch is chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize


def running_totals(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """Adds ``<value>_before``, the sum over the group's earlier rows, and ``<value>_total``, the whole group's.

    ``key`` and ``order`` together name a row and aren't null; values aren't null either.
    """
    stretch = ["__stretch", key]
    rows = materialize(df.orderBy(key, order).withColumn("__stretch", F.spark_partition_id()), "running-totals")
    ends = rows.groupBy(*stretch).agg(*[F.sum(v).alias(v) for v in values])
    group = Window.partitionBy(key)
    earlier = group.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*stretch, *[F.sum(v).over(earlier).alias(f"{v}_start") for v in values],
                         *[F.sum(v).over(group).alias(f"{v}_total") for v in values])
    inside = Window.partitionBy(*stretch).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select("*", *[F.sum(v).over(inside).alias(f"{v}_inside") for v in values]).join(starts, stretch)
    before = [(F.coalesce(f"{v}_inside", F.lit(0)) + F.coalesce(f"{v}_start", F.lit(0))).alias(f"{v}_before") for v in values]
    return placed.select(*df.columns, *before, *[f"{v}_total" for v in values])
