"""A stored history of the rating that each film showed, extended by later arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.reception import daily_arrivals, shown_periods
from reelrank.plans.workspace import materialize
from reelrank.sources.buckets import BUCKETS, FilmBuckets

PERIODS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("from_day", T.DateType()),
    T.StructField("to_day", T.DateType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])
TAKEN_SCHEMA = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("last_day", T.DateType())])


def history_tables(spark: SparkSession, root: str, buckets: int = BUCKETS) -> FilmBuckets:
    """The periods stored under ``root``, and the last day on which each film had arrivals."""
    return FilmBuckets(spark, root, {"periods": PERIODS_SCHEMA, "taken": TAKEN_SCHEMA}, buckets)


def take_in(store: FilmBuckets, arrivals: DataFrame) -> int:
    """Extend the history by the votes that arrived on later days; returns the stored version.

    Closed periods stay as they are: only the open period of a film with new votes is
    continued or closed.  Days come whole and in order; votes that arrived on or before the last day
    already taken in raise a ValueError and change nothing.
    """
    days = materialize(daily_arrivals(arrivals), "daily-arrivals")
    taken = store.read("taken").agg(F.max("last_day")).first()[0]
    first = days.agg(F.min("day")).first()[0]
    if taken is not None and first is not None and first <= taken:
        raise ValueError(f"votes that arrived on {first} come after those of {taken} were taken in")

    def change(periods: DataFrame, taken: DataFrame) -> dict[str, DataFrame]:
        films = days.groupBy("movie_id").agg(F.max("day").alias("last_day"))
        is_open = F.col("to_day").isNull()
        continued = periods.where(is_open).join(films, "movie_id", "left_semi")
        kept = periods.where(~is_open).unionByName(periods.where(is_open).join(films, "movie_id", "left_anti"))
        return {"periods": kept.unionByName(shown_periods(days, continued)),
                "taken": taken.join(films, "movie_id", "left_anti").unionByName(films)}

    return store.rewrite(days.select("movie_id"), change)


def shown_history(store: FilmBuckets) -> DataFrame:
    """``movie_id, from_day, to_day, rating, votes`` of every period; ``to_day`` is null while it lasts."""
    return store.read("periods").select("movie_id", "from_day", "to_day", "rating", "votes")
