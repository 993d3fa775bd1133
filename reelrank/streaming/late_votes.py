"""Votes that arrive much later than others cast on the same day.

Arrivals stream in, in any order, and each batch is written to a folder of its own.  What is
usual for a day may still change with every batch, so votes are judged when the report is
read, against all that has arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.timeutil import utc_date
from reelrank.operators.running import running_totals
from reelrank.streaming.sinks import read_batches

ARRIVED_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("day", T.DateType()),
])
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("votes", T.LongType()),
])


def start_arrival_log(arrivals: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every arrival with a vote time, and how many votes of each day arrived when."""

    def log(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts")).select(*ARRIVED_SCHEMA.names)
        rows.write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch_id={batch_id}")
        (rows.groupBy("day", "arrived_at").agg(F.count(F.lit(1)).alias("votes"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}"))

    writer = arrivals.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def usual_arrivals(counts: DataFrame) -> DataFrame:
    """``day, usual_arrival``: the earliest time by which half of a day's votes had arrived."""
    moments = counts.groupBy("day", "arrived_at").agg(F.sum("votes").alias("votes"))
    half = 2 * (F.col("votes_before") + F.col("votes")) >= F.col("votes_total")
    return running_totals(moments, "day", "arrived_at", ["votes"]).where(half).groupBy("day").agg(F.min("arrived_at").alias("usual_arrival"))


def current_late_votes(spark: SparkSession, out_dir: str, hours: int = 168) -> DataFrame:
    """Votes that arrived more than ``hours`` after the usual arrival of their day, by all that has arrived so far."""
    usual = usual_arrivals(read_batches(spark, f"{out_dir}/counts", COUNTS_SCHEMA))
    late = F.unix_micros("arrived_at") - F.unix_micros("usual_arrival") > F.lit(hours * 3_600_000_000)
    return (read_batches(spark, f"{out_dir}/arrivals", ARRIVED_SCHEMA).join(usual, "day").where(late)
            .select("arrival_id", "user_id", "movie_id", "ts", "arrived_at", "usual_arrival"))
