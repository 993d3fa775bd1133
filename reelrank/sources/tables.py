"""Readers for the delivered tables, always with a declared schema.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Declaring the schema avoids inference and keeps column pruning and
filter pushdown intact: a reader that selects two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("pos", T.LongType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEARCHES_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("regex", T.StringType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])

ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

VOTE_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("genre_key", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "searches": SEARCHES_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
    "vote_arrivals": VOTE_ARRIVALS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def read_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def read_movie_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_lines")


def read_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_lines")


def read_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "searches")


def read_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archives")


def read_vote_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vote_arrivals")
