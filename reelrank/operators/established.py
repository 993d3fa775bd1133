"""Votes between voters and films that both have a standing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.workspace import materialize


SALTS = 64
PER_TASK = 500_000  # votes that a task counts or joins


def _without_few(pairs: DataFrame, key: str, other: str, least: int, tasks: int) -> DataFrame:
    """Pairs whose ``key`` has ``least`` or more of them.

    The pairs of a film that many voted on are dealt over salts by voter, so many
    tasks count and join them.  What is dropped has few pairs, and so few salts.
    Pairs are dealt before they are counted: most voters have few pairs a salt, and a
    task that counted them as they lie in a file would hold nearly all of its pairs.
    """
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int"))
    few = (salted.repartition(tasks, key, "salt").groupBy(key, "salt").agg(F.count(F.lit(1)).alias("n"))
           .groupBy(key).agg(F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
           .where(F.col("n") < least).select(key, F.explode("salts").alias("salt")))
    return salted.join(few.repartition(tasks, key, "salt"), [key, "salt"], "left_anti").select("user_id", "movie_id")


def established_votes(ratings: DataFrame, least: int = 20) -> DataFrame:
    """Votes of voters with ``least`` or more kept films on films with ``least`` or more kept voters.

    Whoever falls short is dropped, which may leave others short in turn, until all that
    are left have enough.  Rounds work on distinct (voter, film) pairs, written anew each time, so
    repeated votes help nobody and a round never costs more than the one before.  The number of tasks
    grows with the votes, so that each holds a bounded share of them.  Votes without a value,
    voter or film don't count and aren't returned; all others come back unchanged, repeats included.
    """
    votes = ratings.where(F.col("rating").isNotNull())
    tasks = votes.count() // PER_TASK + 1
    pairs = votes.select("user_id", "movie_id").dropna().repartition(tasks, "user_id", "movie_id")
    pairs = materialize(pairs.distinct(), "voted-pairs")
    before, left = None, pairs.count()
    while left != before:
        pairs = _without_few(_without_few(pairs, "user_id", "movie_id", least, tasks), "movie_id", "user_id", least, tasks)
        pairs = materialize(pairs, "voted-pairs")
        before, left = left, pairs.count()
    return votes.join(pairs.repartition(tasks, "user_id", "movie_id"), ["user_id", "movie_id"], "left_semi").select(*ratings.columns)
