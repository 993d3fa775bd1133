"""Catalog views in which texts that differ only in accents or case are the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.comparison import accentless_key
from reelrank.functions.ratings import display_rating, quantize_rating
from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.catalog import explode_tokens
from reelrank.operators.numbering import number_vocabulary, rank_within
from reelrank.operators.staging import dedupe_movies, vote_sums

_OUTER_SPACE = "(?U)\\A\\s+|\\s+\\z"


def merge_duplicate_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog in which a film listed under several ids counts once.

    Films are the same if year and clean title agree, whatever the title's case,
    accents and outer white space.  The smallest id and its title stand for all;
    votes and genres of all ids are pooled.  Votes are summed per id before the
    join, so no film's votes are shuffled one by one.
    """
    titled = dedupe_movies(movies).select(
        "movie_id", clean_title("title").alias("title"), release_year("title").alias("year"), "genres").where("year is not null")
    films = titled.withColumn("title_key", accentless_key(F.regexp_replace("title", _OUTER_SPACE, "")))
    same = ["year", "title_key"]
    merged = (films.join(vote_sums(ratings), "movie_id", "left").groupBy(*same)
              .agg(F.min("movie_id").alias("movie_id"), F.min_by("title", "movie_id").alias("title"),
                   F.count(F.lit(1)).alias("ids"), F.sum("votes").alias("votes"), F.sum("rating_sum").alias("rating_sum"))
              .where("votes > 0"))
    genres = explode_tokens(films).select(*same, "genre_key").distinct()
    return merged.join(genres, same).select(
        "movie_id", "title", "year", "genre_key", "ids", "votes",
        quantize_rating(F.col("rating_sum") / F.col("votes")).alias("rating"))


def search_ignoring_accents(catalog: DataFrame) -> DataFrame:
    """Every catalog row ranked in its genre, accents ignored in genres and titles.

    Genres with equal keys form one block.  Pass a stored catalog: it is read for
    the blocks and for the ranking.
    """
    spellings = catalog.select("genre").distinct().withColumn("block_key", accentless_key("genre"))
    blocks = number_vocabulary(spellings, "block_key", "block").join(spellings, "block_key").select("genre", "block")
    keyed = catalog.withColumn("title_key", accentless_key("title")).join(blocks, "genre")
    order = [F.col("rating").desc(), F.col("year").desc(), F.col("title_key").asc(), F.col("movie_id").asc(), F.col("genre").asc()]
    return rank_within(keyed, "block", order, "rank").select(
        "block", "rank", "genre", "movie_id", "title", "year", display_rating("rating").alias("rating"))
