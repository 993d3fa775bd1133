"""Streaming ingest of ratings CSV lines as their files land.

Each micro-batch is split into typed votes and quarantined lines, written to
folders named after the batch.  The file source records in its checkpoint
which files were taken, so after a restart every file is processed exactly
once, and a replayed batch only rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources import csv_lines
from reelrank.streaming.sinks import read_batches

INGESTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def start_rating_ingest(lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Type valid ratings lines and quarantine malformed ones, per micro-batch."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        checked = csv_lines.checked_rating_lines(batch).persist()
        csv_lines.typed_votes(checked).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")
        checked.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch_id={batch_id}")
        checked.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested_votes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, INGESTED_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_batches(spark, quarantine_dir, QUARANTINE_SCHEMA).drop("batch_id")
