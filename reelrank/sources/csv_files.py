"""Delivered CSV files read into the ``(file_name, line_no, line)`` line table.

Line numbers are what first-record-wins and quarantine reports refer to.  Spark
reads a large file in splits, in several tasks, none of which knows how many lines
come before its own.  So lines are counted per split, and a running total over the
splits of a file turns a line's place in its split into its number in the file.

The lines are written once to the shared folder: how files are cut into splits can
change with the number of executors, and both passes must see the same cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every CSV file under ``path`` (a file, a folder or a glob).

    Lines end at line feeds; a carriage return before one stays in the line.
    """
    # Ids rise by one from row to row within a task, so also within a split.
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    lines = materialize(read, "delivered-lines")
    splits = lines.groupBy("file_name", "split").agg(F.count("row").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_name", "split"]).select("file_name", (F.col("row") + F.col("shift") + 1).alias("line_no"), "line")
