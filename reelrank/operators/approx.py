"""Small-memory estimates over the vote log.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge per partition and never hold the distinct values.  The genre median is
exact at the cost of a per-value histogram: vote values are few, so each
genre's state is a handful of (value, count) rows.  Heavy hitters come from
one partially aggregated count per film; the total they are compared with is
a scalar subquery over the same reduced counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.stats import film_genre_keys


def approx_distinct_voters_per_movie(ratings: DataFrame, size: int = 14) -> DataFrame:
    """Estimated distinct voters per film id (all rows, null ratings included).

    A film's sketch grows with its voters up to ``2 ** size`` slots, so the many
    films with few voters take little memory; the error is about 1 % at most.
    """
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).cast("long").alias("voters_est"))


def approx_distinct_totals(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct voters and films of the whole vote log, as one row."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("voters_est"),
        F.approx_count_distinct("movie_id", rsd).cast("long").alias("films_est"))


def median_rating_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre key: number of votes and a median vote value (the lower median).

    Each film's votes count once for every distinct genre key of the film.
    """
    per_film = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating")
                .agg(F.count(F.lit(1)).alias("c")))
    hist = (per_film.join(film_genre_keys(movies), "movie_id")
            .groupBy("genre_key", "rating").agg(F.sum("c").alias("c")))
    upto = Window.partitionBy("genre_key").orderBy("rating").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("genre_key")
    cumulative = hist.select("genre_key", "rating",
                             F.sum("c").over(upto).alias("upto"),
                             F.sum("c").over(whole).alias("votes"))
    # The lower median: the first value whose running count reaches half the votes.
    return (cumulative.where(F.col("upto") * 2 >= F.col("votes"))
            .groupBy("genre_key")
            .agg(F.first("votes").alias("votes"), F.min("rating").alias("median_est")))


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Films drawing at least ``share`` of all non-null votes, with their vote counts."""
    counts = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("votes_est")))
    total = counts.select(F.sum("votes_est")).scalar()
    return counts.where(F.col("votes_est") >= F.lit(share) * total)
