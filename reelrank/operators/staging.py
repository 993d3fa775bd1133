"""Staging: first-delivered film records and per-film mean votes.

Both are single aggregations keyed by ``movie_id``.  They hash-partition on
the same key, so the catalog join that follows reuses their partitioning
instead of shuffling again.  Votes are reduced by partial (map-side)
aggregation first, so a film drawing a large share of all votes costs one
row per input partition in the shuffle, not one row per vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import exact_sum, quantize_rating


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """Keep the lowest-``pos`` record of every ``movie_id``, columns unchanged.

    ``pos`` is unique, so the choice does not depend on storage order.
    """
    first = F.min_by(F.struct("title", "genres", "pos"), F.col("pos")).alias("r")
    return (movies.groupBy("movie_id").agg(first)
            .select("movie_id", "r.title", "r.genres", "r.pos"))


def vote_sums(ratings: DataFrame) -> DataFrame:
    """Per film: number and sum of non-null votes (repeats and odd values count)."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(F.count("rating").alias("votes"), exact_sum("rating").alias("rating_sum")))


def means_from_sums(sums: DataFrame) -> DataFrame:
    """``(movie_id, votes, rating_sum)`` -> ``(movie_id, votes, rating)`` at five decimals."""
    return sums.select(
        "movie_id", "votes",
        quantize_rating(F.col("rating_sum") / F.col("votes")).alias("rating"))


def mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean vote per film id with at least one non-null vote, rounded half-even to 1e-5."""
    return means_from_sums(vote_sums(ratings))


def merge_vote_sums(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of per-film sums to stored sums (full outer merge on ``movie_id``)."""
    both = stored.unionByName(batch)
    return both.groupBy("movie_id").agg(F.sum("votes").alias("votes"),
                                        F.sum("rating_sum").alias("rating_sum"))


def insert_missing(stored: DataFrame, incoming: DataFrame, key: str = "movie_id") -> DataFrame:
    """Insert-if-absent: keep every stored row, add incoming rows whose key is new."""
    new_rows = incoming.join(stored.select(key), key, "left_anti")
    return stored.unionByName(new_rows)
