"""Connected clusters of the co-voting graph.

Two films are linked when one voter voted on both.  Materialising those
film-film links would emit every pair of films within each voter's history.
Linking each film to the smallest film of each of its voters connects the same
films with one edge per vote at most, and most voters share their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.components import connected_components


def co_rating_components(ratings: DataFrame) -> DataFrame:
    """``(movie_id, component)``: the smallest film id of each film's connected cluster."""
    votes = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id")
    smallest = votes.groupBy("user_id").agg(F.min("movie_id").alias("smallest"))
    edges = votes.join(smallest, "user_id").select("movie_id", "smallest").distinct()
    return connected_components(edges, "movie_id", "smallest").withColumnRenamed("node", "movie_id")
