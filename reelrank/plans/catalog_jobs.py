"""Catalog jobs over the delivered ``movies`` and ``ratings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog as cat
from reelrank.operators import staging
from reelrank.sources.tables import read_movies, read_ratings


def catalog_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalog built from the tables under ``base_dir``."""
    return cat.build_catalog(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def build_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rated film and genre token with clean title, year and mean vote."""
    return catalog_of(spark, base_dir)


def mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes and five-decimal mean vote per film id of the vote log."""
    return staging.mean_rating(read_ratings(spark, base_dir))


def dedupe_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-delivered record of every film id."""
    return staging.dedupe_movies(read_movies(spark, base_dir))


def rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-delivered films joined to their mean votes."""
    return cat.rated_movies(read_movies(spark, base_dir), read_ratings(spark, base_dir))


def split_title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean title and release year of every delivered film record."""
    return cat.split_title_year(read_movies(spark, base_dir))


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre tokens of every first-delivered film with a genre list."""
    return cat.explode_genres(read_movies(spark, base_dir))


def catalog_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog row numbered in stored catalog order."""
    return cat.catalog_position(catalog_of(spark, base_dir))


def rank_in_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog row ranked inside its genre key."""
    return cat.rank_in_genre(catalog_of(spark, base_dir))


def catalog_sizes_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and first stored position of every genre block."""
    return cat.catalog_sizes_by_genre(catalog_of(spark, base_dir))


def list_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's genres, once each ignoring case, in sorted order."""
    return cat.list_genres(catalog_of(spark, base_dir))


def build_catalog_storage_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog under fixed-width storage limits (cut text, capped means)."""
    return cat.build_catalog_with_limits(read_movies(spark, base_dir), read_ratings(spark, base_dir))
