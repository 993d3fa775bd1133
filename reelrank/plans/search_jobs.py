"""Search jobs: the searches and reports users run against the catalog.

The parameter values below are the ones each job answers; the operators in
``reelrank.operators.search`` take any values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import merged
from reelrank.operators import search as srch
from reelrank.plans.catalog_jobs import catalog_of
from reelrank.plans.workspace import materialize


def _stored_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog written once, for searches that read it twice (ranking and genre blocks).

    Without it the vote log would be aggregated twice in one plan.
    """
    return materialize(catalog_of(spark, base_dir), "catalog")


def search_top3_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-rated films of every genre, with one-decimal ratings."""
    return srch.search(_stored_catalog(spark, base_dir), n=3)


def top_n_per_genre(spark: SparkSession, base_dir: str, n: int | None = 1) -> DataFrame:
    """The best ``n`` rows of every genre (default: the single best)."""
    return srch.search(_stored_catalog(spark, base_dir), n=n)


def search_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best ten films matching 'War' from 1990 to 2010, for Drama, Children and drama."""
    return srch.search(catalog_of(spark, base_dir), n=10, regex="War", year_from=1990,
                       year_to=2010, genres="Drama|Children|drama")


def search_genre_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two best films per typed genre; repeated and case-variant tokens repeat blocks."""
    return srch.search(catalog_of(spark, base_dir), n=2, genres="Drama|Children|Drama|children")


def search_report_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre's full ranked list as report text, header first."""
    return srch.full_report(catalog_of(spark, base_dir))


def report_lines_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report text of the filtered search, header first, titles quoted but not escaped."""
    return srch.report_lines(search_filtered(spark, base_dir))


def first_n_overall(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of stored catalog order (a search without genre)."""
    return srch.first_n_overall(catalog_of(spark, base_dir), n)


def display_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored and shown rating of every catalog row."""
    return srch.display_ratings(catalog_of(spark, base_dir))


def filter_year_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows released 1990 to 1995 inclusive."""
    return srch.filter_year_range(catalog_of(spark, base_dir), 1990, 1995)


def filter_title_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows whose clean title contains 'War' (case-sensitive)."""
    return srch.filter_title_regex(catalog_of(spark, base_dir), "War")


def filter_genre_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows selected by the typed list 'drama|Sci-Fi| Horror|Western|'."""
    return srch.filter_genre_list(catalog_of(spark, base_dir), "drama|Sci-Fi| Horror|Western|")


def search_ignoring_accents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre's full ranked list, with accents ignored in genres and titles."""
    return merged.search_ignoring_accents(_stored_catalog(spark, base_dir))
