"""Stored tables: staging, the genre-partitioned catalog and CSV reports.

A plain Parquet overwrite deletes the old files before the new ones are
complete, so a failed refresh would leave no readable catalog.  The catalog
is therefore written as a new version folder, and only after that write has
committed is one row naming the version appended to a commit log next to it.
Readers follow the newest committed version, so they always see either the
previous catalog or the new one, never a partial one.  Every version is
partitioned by ``genre_key`` and sorted within each file in rank order, so a
search for a few genres reads only their folders.

Tables are always read back with a declared schema: a partition value such
as ``007`` stays the text it was, and an empty table reads as zero rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ordering import rank_order
from reelrank.sources.tables import CATALOG_SCHEMA

STAGED_FILMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
STAGED_MEANS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])
VOTE_SUMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("null_votes", T.LongType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_partitioned_catalog(catalog: DataFrame, path: str) -> None:
    """Replace ``path`` with the catalog partitioned by ``genre_key`` in rank order.

    Rows are clustered by genre key first, so each genre is written by as
    few tasks as the data needs and a hot genre is split by the range bounds.
    """
    ordered = catalog.repartitionByRange(F.col("genre_key"), *rank_order()).sortWithinPartitions(
        "genre_key", *rank_order())
    ordered.select(*[f.name for f in CATALOG_SCHEMA.fields]).write.mode("overwrite").partitionBy(
        "genre_key").parquet(path)


def read_partitioned_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog written by :func:`write_partitioned_catalog` with the declared schema."""
    return (spark.read.schema(CATALOG_SCHEMA).parquet(path)
            .select(*[f.name for f in CATALOG_SCHEMA.fields]))


class CatalogStore:
    """Versioned catalog under ``root``: ``versions/<id>`` plus an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def replace(self, catalog: DataFrame) -> str:
        """Write ``catalog`` as a new version, then commit it; returns the version id."""
        stamp = _dt.datetime.now(_dt.timezone.utc)
        version = f"{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = self.version_path(version)
        write_partitioned_catalog(catalog, path)
        rows = read_partitioned_catalog(self.spark, path).count()
        commit = self.spark.createDataFrame([(version, stamp, rows)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version

    def current_version(self) -> str | None:
        """The newest committed version, or None before the first commit."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
            latest = commits.agg(F.max("version").alias("v")).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return latest["v"] if latest else None

    def read(self) -> DataFrame:
        """The current catalog; fails when nothing has been committed yet."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no catalog has been committed under {self.root}")
        return read_partitioned_catalog(self.spark, self.version_path(version))


def write_report_csv(report: DataFrame, path: str, order: list[str]) -> None:
    """Write a bounded, ordered report as one CSV file with one header line.

    Fields holding commas, quotes or line breaks are quoted with inner quotes
    doubled; blanks around values are kept.  Reports are small (best N per
    genre), so they are gathered into a single file to keep one header.
    """
    single = report.repartition(1).sortWithinPartitions(*order).drop(*order)
    single.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with its declared schema."""
    # A missing value reads as null, a quoted empty one as an empty text.
    options = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(path)


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write report lines ``(line_no, line)`` as text files whose name order is line order.

    Lines are range-partitioned on ``line_no``, so a large report is written by
    many tasks and the part files, read in name order, give the report.
    """
    (lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))
