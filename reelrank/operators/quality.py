"""Data-quality reports: what the catalog drops, and duplicate deliveries.

Each report reduces the vote log by ``movie_id`` before comparing it with the
film list, so the join works on one row per film rather than per vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import has_genre_list
from reelrank.functions.titles import has_year_suffix
from reelrank.operators.staging import dedupe_movies


def movies_without_year(movies: DataFrame) -> DataFrame:
    """Films whose first-delivered title is null or carries no release-year suffix."""
    first = dedupe_movies(movies)
    usable = F.coalesce(has_year_suffix("title"), F.lit(False))
    return first.where(~usable).select("movie_id", "title")


def unlisted_genre_movies(movies: DataFrame) -> DataFrame:
    """Films whose first-delivered genre list is null or the no-genres marker."""
    first = dedupe_movies(movies)
    return first.where(~F.coalesce(has_genre_list("genres"), F.lit(False))).select(
        "movie_id", "genres")


def orphan_votes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Vote rows and voters per film id that no movies row carries."""
    per_film = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("votes"), F.countDistinct("user_id").alias("voters"))
    known = movies.select("movie_id").distinct()
    return per_film.join(known, "movie_id", "left_anti")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films without any non-null vote, with the title of their first record."""
    rated = ratings.where(F.col("rating").isNotNull()).select("movie_id").distinct()
    return dedupe_movies(movies).join(rated, "movie_id", "left_anti").select("movie_id", "title")


def duplicate_votes(ratings: DataFrame) -> DataFrame:
    """(voter, film) pairs delivered more than once: rows, exact repeats, distinct values."""
    # Equal rows are counted first: two distinct counts over the votes would copy each of them.
    rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("n"))
    per_pair = rows.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("rating").alias("distinct_values"))
    return per_pair.where(F.col("row_count") > 1).select(
        "user_id", "movie_id", "row_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"),
        "distinct_values")
