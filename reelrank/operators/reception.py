"""How the reception of films moves: turning points, and the rating shown day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import display_rating, exact_sum, quantize_rating
from reelrank.functions.timeutil import utc_date
from reelrank.operators.running import running_totals
from reelrank.plans.workspace import materialize

TIE = 1e-6
SALTS = 64


def rating_shift_points(ratings: DataFrame) -> DataFrame:
    """The moment that best splits each film's votes into an earlier and a later level.

    The best split leaves the smallest sum of squared differences between votes and
    the mean of their side; of splits within 0.000001 of it, the earliest counts.  That
    sum is smallest where the two means differ most, weighted by the sides' sizes, so
    running counts and sums decide.  Films whose votes were all cast at one time, and
    votes without a value or time, are left out.
    """
    votes = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull() & F.col("movie_id").isNotNull())
    moments = votes.groupBy("movie_id", "ts").agg(F.count(F.lit(1)).alias("votes"), exact_sum("rating").alias("stars"))
    sides = running_totals(moments, "movie_id", "ts", ["votes", "stars"]).where("votes_before > 0").select(
        "movie_id", "ts", "votes_before", (F.col("votes_total") - F.col("votes_before")).alias("votes_after"),
        (F.col("stars_before") / F.col("votes_before")).alias("rating_before"),
        ((F.col("stars_total") - F.col("stars_before")) / (F.col("votes_total") - F.col("votes_before"))).alias("rating_after"))
    gap = F.col("rating_before") - F.col("rating_after")
    weight = F.col("votes_before") / (F.col("votes_before") + F.col("votes_after")) * F.col("votes_after")
    # A film with very many vote times is dealt over salts, and its best gain sent to the salts it has rows in.
    splits = materialize(sides.withColumn("gain", weight * gap * gap).withColumn("salt", F.pmod(F.xxhash64("ts"), F.lit(SALTS))), "splits")
    best = (splits.groupBy("movie_id", "salt").agg(F.max("gain").alias("best"))
            .groupBy("movie_id").agg(F.max("best").alias("best"), F.collect_list("salt").alias("salts"))
            .select("movie_id", "best", F.explode("salts").alias("salt")))
    told = ["votes_before", "votes_after", "rating_before", "rating_after"]
    return (splits.join(best, ["movie_id", "salt"]).where(F.col("gain") >= F.col("best") - TIE)
            .groupBy("movie_id").agg(F.min(F.struct("ts", *told)).alias("s"))
            .select("movie_id", F.col("s.ts").alias("shift_at"), *[f"s.{c}" for c in told]))


def daily_arrivals(arrivals: DataFrame) -> DataFrame:
    """``movie_id, day, votes, rating_sum`` of the votes with a value that arrived on each UTC day."""
    rated = arrivals.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
    return rated.groupBy("movie_id", utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), exact_sum("rating").alias("rating_sum"))


def shown_periods(days: DataFrame, still_open: DataFrame) -> DataFrame:
    """Periods in which a film showed one rating, from arrivals per day and the periods open before them.

    ``movie_id, from_day, to_day, rating, votes, rating_sum``; counts and sums are those at
    the end of the period, and a film's last period has no ``to_day``.  An open period counts
    as one day's arrivals that hold everything before.  A film has one row per day, so its
    window stays short however many votes it draws.
    """
    rows = still_open.select("movie_id", F.col("from_day").alias("day"), "votes", "rating_sum").unionByName(days)
    by_day = Window.partitionBy("movie_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = rows.select("movie_id", "day", F.sum("votes").over(so_far).alias("votes"), F.sum("rating_sum").over(so_far).alias("rating_sum"))
    level = level.withColumn("rating", display_rating(quantize_rating(F.col("rating_sum") / F.col("votes"))))
    moved = ~F.lag("rating").over(by_day).eqNullSafe(F.col("rating"))
    periods = (level.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(so_far))
               .groupBy("movie_id", "period")
               .agg(F.min("day").alias("from_day"), F.max(F.struct("day", "rating", "votes", "rating_sum")).alias("end")))
    next_from = F.lead("from_day").over(Window.partitionBy("movie_id").orderBy("from_day"))
    return periods.select("movie_id", "from_day", F.date_sub(next_from, 1).alias("to_day"), "end.rating", "end.votes", "end.rating_sum")
