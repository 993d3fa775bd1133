"""Jobs over the catalog's history: past snapshots, change reports, incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.timeutil import utc_date
from reelrank.operators import history
from reelrank.operators.staging import dedupe_movies, vote_sums
from reelrank.plans import live_catalog, shown_history
from reelrank.plans.workspace import fresh_dir
from reelrank.sources.tables import read_movies, read_ratings, read_vote_arrivals


def top3_per_genre_as_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each genre's top three at the end of every year 1996-2026, from votes cast by then."""
    return history.top_n_as_of_years(read_movies(spark, base_dir), read_ratings(spark, base_dir),
                                     1996, 2026, 3)


def catalog_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film-genre entries added or re-rated by the votes cast from 2020 on."""
    return history.catalog_change_report(read_movies(spark, base_dir),
                                         read_ratings(spark, base_dir), 2020)


def catalog_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a catalog of votes cast before 2020, then merge every later vote into it.

    The stored per-film sums and counts absorb the new batch; only films whose
    mean changed get new catalog rows, and only film buckets that the batch names
    are written.  Returns the stored catalog after the merge.
    """
    movies, ratings = read_movies(spark, base_dir), read_ratings(spark, base_dir)
    old = history.cast_before(F.col("ts"), 2020)
    store = live_catalog.live_tables(spark, fresh_dir(spark, "catalog_upsert"))
    live_catalog.fill(store, dedupe_movies(movies), vote_sums(ratings.where(old)))
    live_catalog.merge_delivery(store, votes=ratings.where(~old))
    return store.read("catalog")


def shown_rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating each film showed and from when to when, by the order in which votes arrived.

    Stores the history of the arrivals up to the middle of their span, then takes in
    those of the later days, as a daily run would.
    """
    arrivals = read_vote_arrivals(spark, base_dir)
    day = utc_date("arrived_at")
    span = arrivals.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    store = shown_history.history_tables(spark, fresh_dir(spark, "shown_ratings"))
    if span["first"] is not None:
        middle = span["first"] + (span["last"] - span["first"]) // 2
        shown_history.take_in(store, arrivals.where(day <= F.lit(middle)))
        shown_history.take_in(store, arrivals.where(day > F.lit(middle)))
    return shown_history.shown_history(store)
