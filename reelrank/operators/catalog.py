"""The cleaned per-genre catalog and its stored order.

``build_catalog`` is one lazy plan: first-delivered films joined to their mean
votes, titles split into clean title and year, unusable films dropped, and one
row per genre token.  Aggregations on both join sides are keyed by
``movie_id``, so the join reuses their hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_key, has_genre_list, is_blank_token, split_genres
from reelrank.functions.ordering import rank_order
from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.numbering import number_rows, number_vocabulary, rank_within
from reelrank.operators.staging import dedupe_movies, mean_rating

CATALOG_COLUMNS = ["movie_id", "title", "year", "genre", "genre_key", "rating"]


def split_title_year(movies: DataFrame) -> DataFrame:
    """Every movies row with its clean title and release year (null without a suffix)."""
    return movies.select("pos", "movie_id", clean_title("title").alias("clean_title"),
                         release_year("title").alias("year"))


def explode_tokens(films: DataFrame) -> DataFrame:
    """One row per non-blank genre token of films with a genre list.

    Adds ``token_no`` (1-based piece index), ``genre`` (as written) and
    ``genre_key``; every other column of ``films`` is kept.
    """
    keep = [c for c in films.columns if c != "genres"]
    pieces = (films.where(has_genre_list("genres"))
              .select(*keep, F.posexplode(split_genres("genres")).alias("__i", "genre")))
    return (pieces.where(~is_blank_token("genre"))
            .select(*keep, (F.col("__i") + 1).cast("int").alias("token_no"), "genre",
                    genre_key("genre").alias("genre_key")))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Genre tokens of the first-delivered record of each film."""
    films = dedupe_movies(movies).select("movie_id", "genres")
    return explode_tokens(films).select("movie_id", "token_no", "genre", "genre_key")


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """First-delivered films that have a mean vote; unrated films and unknown ids drop out."""
    films = dedupe_movies(movies).select("movie_id", "title", "genres")
    return films.join(mean_rating(ratings), "movie_id", "inner").select(
        "movie_id", "title", "genres", "votes", "rating")


def catalog_from(films: DataFrame, means: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog rows from staged films ``(movie_id, title, genres)`` and means ``(movie_id, rating)``.

    ``extra`` names further columns of ``means`` (such as ``votes``) to carry along.
    """
    rated = films.join(means.select("movie_id", "rating", *extra), "movie_id", "inner")
    cleaned = rated.select(
        "movie_id", clean_title("title").alias("title"), release_year("title").alias("year"),
        "genres", "rating", *extra).where(F.col("year").isNotNull())
    return explode_tokens(cleaned).select(*CATALOG_COLUMNS, *extra)


def build_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated film and genre token: clean title, year, five-decimal mean."""
    films = dedupe_movies(movies).select("movie_id", "title", "genres")
    return catalog_from(films, mean_rating(ratings))


def catalog_with_votes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalog with each film's number of non-null votes as an extra ``votes`` column."""
    films = dedupe_movies(movies).select("movie_id", "title", "genres")
    return catalog_from(films, mean_rating(ratings), extra=("votes",))


def catalog_order():
    """Stored catalog order: genre key, then rank order within the genre."""
    return [F.col("genre_key").asc()] + rank_order()


def catalog_position(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its 1-based place in stored catalog order."""
    return number_rows(catalog, catalog_order(), "position").select(
        "position", "movie_id", "title", "year", "genre", "genre_key", "rating")


def rank_in_genre(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its distinct 1-based rank inside its genre key."""
    return rank_within(catalog, "genre_key", rank_order(), "rank").select(
        "rank", "movie_id", "title", "year", "genre", "genre_key", "rating")


def catalog_sizes_by_genre(catalog: DataFrame) -> DataFrame:
    """Rows, distinct films and first stored position of every genre key.

    Blocks are stored in genre-key order, so a block starts after the rows
    of all smaller keys: a running sum over the per-genre counts (one row per
    genre), with no sort of the catalog itself.
    """
    sizes = catalog.groupBy("genre_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("movie_id").alias("films"))
    before = Window.orderBy("genre_key").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "genre_key", "row_count", "films",
        (F.coalesce(F.sum("row_count").over(before), F.lit(0)) + F.lit(1)).alias("first_position"))


def list_genres(catalog: DataFrame) -> DataFrame:
    """Distinct genre keys in ascending order, numbered, with one stored spelling each."""
    spellings = catalog.groupBy("genre_key").agg(F.min("genre").alias("genre"))
    numbered = number_vocabulary(spellings, "genre_key", "position")
    return numbered.join(spellings, "genre_key").select("position", "genre_key", "genre")


def genre_blocks(catalog: DataFrame) -> DataFrame:
    """``(genre_key, block)``: the catalog's genre keys numbered ascending from 1."""
    return number_vocabulary(catalog, "genre_key", "block")


# Storage limits of fixed-width relational staging: staged titles and genre
# lists hold 200 characters, catalog titles 190, and means at most 9.99999.
STAGED_TEXT_LIMIT = 200
CATALOG_TITLE_LIMIT = 190
MAX_STORED_MEAN = 9.99999


def build_catalog_with_limits(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalog under fixed-width storage: text cut before cleaning, capped means.

    Titles and genre lists of the first-delivered records are cut to 200
    characters before the year is sought, so a year beyond the cut is lost.
    Evaluating the result fails when a kept clean title is longer than 190
    characters, as an insert into a 190-character column would.
    """
    first = dedupe_movies(movies)
    films = first.select(
        "movie_id",
        F.substring("title", 1, STAGED_TEXT_LIMIT).alias("title"),
        F.substring("genres", 1, STAGED_TEXT_LIMIT).alias("genres"))
    means = mean_rating(ratings).select(
        "movie_id", F.least(F.col("rating"), F.lit(MAX_STORED_MEAN)).alias("rating"))
    catalog = catalog_from(films, means)
    too_long = F.length("title") > F.lit(CATALOG_TITLE_LIMIT)
    failure = F.raise_error(F.concat(F.lit("clean title longer than 190 characters for film "),
                                     F.col("movie_id").cast("string")))
    # Part of the kept rows' title, so that films outside the catalog are never checked.
    return catalog.withColumn("title", F.when(too_long, failure.cast("string")).otherwise(F.col("title")))
