"""Best-N-per-genre searches over the catalog.

A search filters catalog rows by year range and title pattern, ranks what is
left inside each genre key (filters first, then ranking), cuts each genre to
N rows and lays the hits out in blocks.  Without a genre list there is one
block per catalog genre key in ascending order; with a list, the typed tokens
are sorted by code point and each token is one block, so a repeated token
repeats its block and an unknown one stays empty.

All parameters become literals or tiny request tables, so unused filters are
absent from the plan, year bounds reach the Parquet scan and genre keys prune
a genre-partitioned catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.ordering import rank_order
from reelrank.functions.ratings import display_rating
from reelrank.functions.report import REPORT_HEADER, report_line
from reelrank.operators.catalog import catalog_order, genre_blocks
from reelrank.operators.numbering import number_rows, top_n_within

HIT_COLUMNS = ["block", "rank", "genre", "movie_id", "title", "year", "rating"]


def filter_year_range(catalog: DataFrame, year_from: int | None = None,
                      year_to: int | None = None) -> DataFrame:
    """Rows with ``year_from <= year <= year_to``; a None bound is no bound."""
    out = catalog
    if year_from is not None:
        out = out.where(F.col("year") >= F.lit(int(year_from)))
    if year_to is not None:
        out = out.where(F.col("year") <= F.lit(int(year_to)))
    return out


def filter_title_regex(catalog: DataFrame, regex: str | None) -> DataFrame:
    """Rows whose clean title contains a match of a case-sensitive Java regex."""
    if regex is None:
        return catalog
    return catalog.where(F.col("title").rlike(regex))


def genre_tokens(genres: str | Sequence[str] | None) -> list[str] | None:
    """Typed genre list as tokens: a string is split at pipes without trimming.

    None or an empty string means "all genres" and gives None.
    """
    if genres is None:
        return None
    if isinstance(genres, str):
        if genres == "":
            return None
        return genres.split("|")
    tokens = list(genres)
    return tokens or None


def request_blocks(spark: SparkSession, tokens: list[str]) -> DataFrame:
    """``(block, token, genre_key)`` for typed tokens sorted by code point."""
    ordered = sorted(tokens)
    schema = T.StructType([T.StructField("block", T.IntegerType()),
                           T.StructField("token", T.StringType())])
    rows = spark.createDataFrame([(i + 1, t) for i, t in enumerate(ordered)], schema)
    return rows.select("block", "token", F.upper("token").alias("genre_key"))


def filter_genre_list(catalog: DataFrame, genres: str | Sequence[str]) -> DataFrame:
    """One row per (typed token, catalog row) whose genre key equals the upper-cased token."""
    tokens = genres.split("|") if isinstance(genres, str) else list(genres)
    blocks = request_blocks(catalog.sparkSession, tokens)
    # The request table has one row per typed token: broadcast is bounded by the request.
    return catalog.join(F.broadcast(blocks.select("token", "genre_key")), "genre_key").select(
        "token", "movie_id", "title", "year", "genre", "genre_key", "rating")


def _shown(df: DataFrame) -> DataFrame:
    return df.select(*[display_rating("rating").alias("rating") if c == "rating" else F.col(c)
                       for c in HIT_COLUMNS])


def search(catalog: DataFrame, n: int | None = None, regex: str | None = None,
           year_from: int | None = None, year_to: int | None = None,
           genres: str | Sequence[str] | None = None) -> DataFrame:
    """Hits of one search: ``block, rank, genre, movie_id, title, year, rating`` (shown).

    Ordered by block, then rank.  Without a genre list the catalog is read
    twice (ranking and the block numbers of all its genres), so pass a stored
    catalog rather than one computed from the vote log.
    """
    filtered = filter_title_regex(filter_year_range(catalog, year_from, year_to), regex)
    tokens = genre_tokens(genres)
    if tokens is None:
        blocks = genre_blocks(catalog)
    else:
        blocks = F.broadcast(request_blocks(catalog.sparkSession, tokens).select(
            "block", "genre_key"))
        keys = sorted({t.upper() for t in tokens})
        filtered = filtered.where(F.col("genre_key").isin(keys))
    ranked = top_n_within(filtered, "genre_key", rank_order(), n, "rank")
    hits = ranked.join(blocks, "genre_key")
    return _shown(hits).orderBy("block", "rank")


def first_n_overall(catalog: DataFrame, n: int) -> DataFrame:
    """The first ``n`` catalog rows in stored order (not the ``n`` best-rated films)."""
    # A top-n: each partition keeps its first n rows before they are merged,
    # so at most n rows per partition move, and numbering n rows is local.
    head = catalog.orderBy(*catalog_order()).limit(int(n))
    numbered = head.withColumn(
        "position", F.row_number().over(Window.orderBy(*catalog_order())).cast("long"))
    return numbered.select("position", "genre", "movie_id", "title", "year",
                           display_rating("rating").alias("rating"))


def report_lines(hits: DataFrame) -> DataFrame:
    """Report text of ordered hits: ``(line_no, line)`` with the header as line 1."""
    spark = hits.sparkSession
    body = number_rows(hits, [F.col("block").asc(), F.col("rank").asc()], "position").select(
        (F.col("position") + 1).alias("line_no"), report_line().alias("line"))
    header = spark.createDataFrame([(1, REPORT_HEADER)], "line_no long, line string")
    return header.unionByName(body)


def display_ratings(catalog: DataFrame) -> DataFrame:
    """Every catalog row's stored rating next to the one-decimal rating users see."""
    return catalog.select("movie_id", "genre", "rating", display_rating("rating").alias("shown"))


def full_report(catalog: DataFrame) -> DataFrame:
    """Report text of the unfiltered, unlimited search: every genre's full ranked list.

    Blocks in genre-key order with rows in rank order are exactly the stored
    catalog order, so one distributed numbering gives the line numbers.
    """
    spark = catalog.sparkSession
    numbered = number_rows(catalog, catalog_order(), "position").select(
        "position", "genre", "title", "year", display_rating("rating").alias("shown"))
    body = numbered.select((F.col("position") + 1).alias("line_no"),
                           report_line(rating="shown").alias("line"))
    header = spark.createDataFrame([(1, REPORT_HEADER)], "line_no long, line string")
    return header.unionByName(body)
