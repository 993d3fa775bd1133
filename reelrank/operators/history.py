"""The catalog over time: snapshots as of past years, change reports, incremental upserts.

All three reduce votes to per-film sums first.  A film's mean at any cut-off
is its running vote count and sum up to that point, so snapshots need one
aggregation by (film, year) and a running sum over at most one row per year
and film - no per-snapshot rescans of the vote log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.genres import has_genre_list
from reelrank.functions.ordering import rank_order
from reelrank.functions.ratings import exact_sum, quantize_rating
from reelrank.functions.timeutil import micros_at, utc_micros, utc_year
from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.catalog import CATALOG_COLUMNS, catalog_from, explode_tokens
from reelrank.operators.numbering import top_n_within
from reelrank.operators.staging import dedupe_movies, means_from_sums, merge_vote_sums, vote_sums


def catalog_films(movies: DataFrame) -> DataFrame:
    """Catalog rows without a rating: first records with a year and genres, one per token."""
    first = dedupe_movies(movies)
    cleaned = first.select("movie_id", clean_title("title").alias("title"),
                           release_year("title").alias("year"), "genres").where(
        F.col("year").isNotNull() & has_genre_list("genres"))
    return explode_tokens(cleaned).select("movie_id", "title", "year", "genre", "genre_key")


def top_n_as_of_years(movies: DataFrame, ratings: DataFrame, first_year: int, last_year: int,
                      n: int = 3) -> DataFrame:
    """Per year Y in [first_year, last_year]: each genre's best ``n`` from votes cast up to Y.

    Columns: ``as_of, genre_key, rank, movie_id, title, rating`` (five decimals).
    """
    votes = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    per_year = (votes.groupBy("movie_id", utc_year("ts").alias("y"))
                .agg(F.count("rating").alias("c"), exact_sum("rating").alias("s")))
    w = Window.partitionBy("movie_id").orderBy("y")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_year.select(
        "movie_id", "y",
        F.sum("c").over(running).alias("votes"), F.sum("s").over(running).alias("rating_sum"),
        F.lead("y").over(w).alias("next_y"))
    start = F.greatest(F.col("y"), F.lit(first_year))
    stop = F.least(F.coalesce(F.col("next_y") - 1, F.lit(last_year)), F.lit(last_year))
    snapshots = (cumulative.where(stop >= start)
                 .select("movie_id", F.explode(F.sequence(start, stop)).alias("as_of"),
                         quantize_rating(F.col("rating_sum") / F.col("votes")).alias("rating")))
    rows = catalog_films(movies).join(snapshots, "movie_id")
    ranked = top_n_within(rows, ["as_of", "genre_key"], rank_order(), n, "rank")
    return ranked.select("as_of", "genre_key", F.col("rank").cast("int").alias("rank"),
                         "movie_id", "title", "rating")


def cast_before(ts: Column, cutoff_year: int) -> Column:
    """True for votes cast before 1 January of ``cutoff_year`` (UTC); false for unknown times."""
    return F.coalesce(utc_micros(ts) < F.lit(micros_at(cutoff_year)), F.lit(False))


def catalog_change_report(movies: DataFrame, ratings: DataFrame, cutoff_year: int) -> DataFrame:
    """Film-genre entries added, removed or re-rated between votes before a cut-off and all votes.

    Both catalogs come from the same first-delivered film records, so they
    differ only in which films are rated and how; one pass over the votes
    yields both means.
    """
    old = cast_before(F.col("ts"), cutoff_year)
    rated = ratings.where(F.col("rating").isNotNull())
    sums = rated.groupBy("movie_id").agg(
        F.count(F.when(old, F.col("rating"))).alias("old_votes"),
        exact_sum(F.when(old, F.col("rating"))).alias("old_sum"),
        F.count("rating").alias("new_votes"), exact_sum("rating").alias("new_sum"))
    means = sums.select(
        "movie_id",
        F.when(F.col("old_votes") > 0,
               quantize_rating(F.col("old_sum") / F.col("old_votes"))).alias("old_rating"),
        quantize_rating(F.col("new_sum") / F.col("new_votes")).alias("new_rating"))
    keys = catalog_films(movies).select("movie_id", "genre_key").distinct()
    change = (F.when(F.col("old_rating").isNull() & F.col("new_rating").isNotNull(), F.lit("added"))
              .when(F.col("old_rating").isNotNull() & F.col("new_rating").isNull(), F.lit("removed"))
              .when(F.col("old_rating") != F.col("new_rating"), F.lit("changed")))
    return (keys.join(means, "movie_id")
            .select("movie_id", "genre_key", change.alias("change"), "old_rating", "new_rating")
            .where(F.col("change").isNotNull()))


def upsert_votes(films: DataFrame, stored_sums: DataFrame, stored_catalog: DataFrame,
                 batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of votes into stored per-film sums and upsert the affected catalog rows.

    Returns ``(sums, catalog)`` after the merge.  Catalog rows of films whose
    five-decimal mean is unchanged are kept as stored; films whose mean
    changed, or which gained their first vote, get freshly built rows.
    """
    return upsert_sums(films, stored_sums, stored_catalog, vote_sums(batch))


def upsert_sums(films: DataFrame, stored_sums: DataFrame, stored_catalog: DataFrame, batch_sums: DataFrame,
                added: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`upsert_votes` for a batch already summed per film.

    ``added`` holds the ids of film records that are new in ``films``: they get rows even
    if all their votes came before.
    """
    merged = merge_vote_sums(stored_sums.select("movie_id", "votes", "rating_sum"), batch_sums)
    old_means = means_from_sums(stored_sums).select("movie_id", F.col("rating").alias("old"))
    if added is not None:
        old_means = old_means.join(added.select("movie_id"), "movie_id", "left_anti")
    new_means = means_from_sums(merged)
    changed = (new_means.join(old_means, "movie_id", "left")
               .where(F.col("old").isNull() | (F.col("old") != F.col("rating")))
               .select("movie_id", "rating"))
    kept = stored_catalog.join(changed.select("movie_id"), "movie_id", "left_anti")
    fresh = catalog_from(films, changed)
    return merged, kept.unionByName(fresh).select(*CATALOG_COLUMNS)
