"""Statistics and data-quality jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog as cat
from reelrank.operators import established, merged, quality, reception, stats
from reelrank.plans.catalog_jobs import catalog_of
from reelrank.sources.tables import read_movies, read_ratings, read_vote_arrivals


def vote_counts_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, votes, voters and first/last vote time per film id of the vote log."""
    return stats.vote_counts_per_movie(read_ratings(spark, base_dir))


def votes_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vote volume, voters and mean vote per UTC year the votes were cast."""
    return stats.votes_per_year(read_ratings(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, breadth, mean vote and active period of every voter."""
    return stats.user_activity(read_ratings(spark, base_dir))


def rating_histogram_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of vote values within each genre."""
    return stats.rating_histogram_per_genre(read_movies(spark, base_dir),
                                            read_ratings(spark, base_dir))


def voter_genre_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes and mean vote per voter and genre, the basis of taste profiles."""
    return stats.voter_genre_preferences(read_movies(spark, base_dir),
                                         read_ratings(spark, base_dir))


def genre_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films, rows, votes and average mean of every catalog genre."""
    return stats.genre_summary(cat.catalog_with_votes(read_movies(spark, base_dir),
                                                      read_ratings(spark, base_dir)))


def best_per_decade_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-rated film of every genre in every release decade."""
    return stats.best_per_decade_genre(catalog_of(spark, base_dir))


def most_voted_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most-voted catalog films of every genre."""
    return stats.most_voted_per_genre(cat.catalog_with_votes(read_movies(spark, base_dir),
                                                             read_ratings(spark, base_dir)))


def releases_per_year_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog films released per year in each genre."""
    return stats.releases_per_year_genre(catalog_of(spark, base_dir))


def genre_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two genres are listed on the same catalog film."""
    return stats.genre_pair_counts(catalog_of(spark, base_dir))


def duplicate_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(voter, film) pairs delivered more than once."""
    return quality.duplicate_votes(read_ratings(spark, base_dir))


def movies_without_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films dropped from the catalog for lack of a usable release year."""
    return quality.movies_without_year(read_movies(spark, base_dir))


def unlisted_genre_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films dropped from the catalog for lack of a genre list."""
    return quality.unlisted_genre_movies(read_movies(spark, base_dir))


def orphan_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes naming film ids that the film list does not carry."""
    return quality.orphan_votes(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def unrated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films that never reach the catalog because no vote is usable."""
    return quality.unrated_movies(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def genre_vote_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes and mean vote per genre and year the votes were cast."""
    return stats.genre_vote_trend(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def top3_per_genre_bayesian(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three best films per genre by Bayesian average (prior of 10 votes at the overall mean)."""
    movies, ratings = read_movies(spark, base_dir), read_ratings(spark, base_dir)
    return stats.top_n_per_genre_bayesian(cat.catalog_with_votes(movies, ratings), ratings, 3)


def voter_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the voters who started in a year, how many voted in each later year."""
    return stats.voter_retention(read_ratings(spark, base_dir))


def rating_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly means that votes still under way at the month's end changed later."""
    return stats.rating_restatements(read_vote_arrivals(spark, base_dir))


def merge_duplicate_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog in which films listed under several ids count once."""
    return merged.merge_duplicate_films(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def established_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes between voters with 20 or more films and films with 20 or more voters, counted among themselves."""
    return established.established_votes(read_ratings(spark, base_dir))


def rating_shift_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each film's reception changed most, with the means before and after."""
    return reception.rating_shift_points(read_ratings(spark, base_dir))
