"""Full and partial refreshes of staging and the catalog.

A refresh first writes staging - the first-delivered film records and the
per-film vote sums and means - and only then builds the catalog from the
written staging tables and commits it as the new catalog version.  Votes are
reduced once to one row per film (count, sum, null count); the staged means,
the catalog and the skipped-null report all read that reduced table, so the
vote log is scanned a single time.

Layout under a refresh ``target`` folder::

    staged_films/     movie_id, title, genres          (replaced each run)
    staged_sums/      movie_id, votes, rating_sum, null_votes
    staged_means/     movie_id, rating                 (replaced each run)
    refresh_report/   skipped_null_votes, ...          (replaced each run)
    catalog/          versions/<id>/genre_key=.../     + commits/ (see CatalogStore)
    merged/           <catalog version>/               deliveries merged since (see FilmBuckets)
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import exact_sum, quantize_rating
from reelrank.operators.catalog import catalog_from
from reelrank.operators.staging import dedupe_movies
from reelrank.plans.live_catalog import fill, live_tables, merge_delivery
from reelrank.sources.buckets import FilmBuckets
from reelrank.sources.store import (
    STAGED_FILMS_SCHEMA,
    STAGED_MEANS_SCHEMA,
    VOTE_SUMS_SCHEMA,
    CatalogStore,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """What a refresh left behind."""

    target: str
    catalog_version: str
    skipped_null_votes: int


def staged_sums(votes: DataFrame) -> DataFrame:
    """Per film id: non-null vote count, their sum and the number of null votes."""
    return votes.groupBy("movie_id").agg(
        F.count("rating").alias("votes"),
        exact_sum("rating").alias("rating_sum"),
        F.count_if(F.col("rating").isNull()).alias("null_votes"))


def means_of_sums(sums: DataFrame) -> DataFrame:
    """Staged means: five-decimal mean of every film id with a non-null vote."""
    return sums.where(F.col("votes") > 0).select(
        "movie_id", quantize_rating(F.col("rating_sum") / F.col("votes")).alias("rating"))


def write_staging(spark: SparkSession, films: DataFrame, votes: DataFrame, target: str
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace staged films, sums and means under ``target``; return them read back."""
    write_table(films.select("movie_id", "title", "genres"), f"{target}/staged_films")
    write_table(staged_sums(votes), f"{target}/staged_sums")
    sums = read_table(spark, f"{target}/staged_sums", VOTE_SUMS_SCHEMA)
    write_table(means_of_sums(sums), f"{target}/staged_means")
    return (read_table(spark, f"{target}/staged_films", STAGED_FILMS_SCHEMA), sums,
            read_table(spark, f"{target}/staged_means", STAGED_MEANS_SCHEMA))


def refresh(spark: SparkSession, films: DataFrame, votes: DataFrame, target: str
            ) -> RefreshResult:
    """Rebuild staging and the catalog under ``target`` from first-delivered films and votes.

    ``films`` holds one record per film id (``movie_id, title, genres``);
    ``votes`` holds ``movie_id, rating`` rows.  The previous catalog stays
    readable until the new one is committed.
    """
    staged_films, sums, means = write_staging(spark, films, votes, target)
    skipped = sums.agg(F.coalesce(F.sum("null_votes"), F.lit(0)).alias("n")).first()["n"]
    report = spark.createDataFrame([(int(skipped),)], "skipped_null_votes long")
    write_table(report, f"{target}/refresh_report")
    log.info("refresh of %s skipped %d votes with a null rating", target, skipped)
    version = CatalogStore(spark, f"{target}/catalog").replace(catalog_from(staged_films, means))
    return RefreshResult(target, version, int(skipped))


def _merged(spark: SparkSession, target: str) -> FilmBuckets:
    """Deliveries merged since the last full refresh, which belong to its catalog version."""
    return live_tables(spark, f"{target}/merged/{CatalogStore(spark, f'{target}/catalog').current_version()}")


def current_catalog(spark: SparkSession, target: str) -> DataFrame:
    """The committed catalog of a refresh target, with the deliveries merged since."""
    merged = _merged(spark, target)
    return merged.read("catalog") if merged.versions() else CatalogStore(spark, f"{target}/catalog").read()


def merge(spark: SparkSession, target: str, films: DataFrame | None = None, votes: DataFrame | None = None) -> DataFrame:
    """Merge new films (``movie_id, title, genres``), votes, or both into a refreshed target; returns its catalog.

    The first merge after a refresh copies staging into film buckets.  Later ones
    read and write only the buckets of the films that the delivery names.
    """
    store = _merged(spark, target)
    if not store.versions():
        fill(store, read_table(spark, f"{target}/staged_films", STAGED_FILMS_SCHEMA), read_table(spark, f"{target}/staged_sums", VOTE_SUMS_SCHEMA))
    merge_delivery(store, films, votes)
    return store.read("catalog")


def load_staging(spark: SparkSession, movies: DataFrame, ratings: DataFrame, target: str
                 ) -> DataFrame:
    """Standalone loader: replace staged films and means without touching the catalog."""
    _, _, means = write_staging(spark, dedupe_movies(movies), ratings, target)
    return means


def rerun_loader(spark: SparkSession, movies: DataFrame, ratings: DataFrame, staged: str,
                 target: str) -> tuple[DataFrame, DataFrame]:
    """Re-run the loader over filled staging at ``staged`` with insert-if-absent semantics.

    Staged films and means keep every existing row; only ids not yet staged
    are added.  The merged tables are written under ``target`` (a table is
    never overwritten while it is being read) and returned read back as
    ``(films, means)``; means carry ``from_before``.
    """
    old_films = read_table(spark, f"{staged}/staged_films", STAGED_FILMS_SCHEMA)
    old_means = read_table(spark, f"{staged}/staged_means", STAGED_MEANS_SCHEMA)
    new_films = dedupe_movies(movies).select("movie_id", "title", "genres")
    new_means = means_of_sums(staged_sums(ratings))
    films = old_films.unionByName(new_films.join(old_films.select("movie_id"), "movie_id",
                                                 "left_anti"))
    means = old_means.withColumn("from_before", F.lit(True)).unionByName(
        new_means.join(old_means.select("movie_id"), "movie_id", "left_anti")
        .withColumn("from_before", F.lit(False)))
    write_table(films, f"{target}/staged_films")
    write_table(means, f"{target}/staged_means")
    means_schema = "movie_id long, rating double, from_before boolean"
    return (read_table(spark, f"{target}/staged_films", STAGED_FILMS_SCHEMA),
            spark.read.schema(means_schema).parquet(f"{target}/staged_means"))


def first_delivered(records: DataFrame, position: list[str]) -> DataFrame:
    """One record per ``movie_id``: the one first in delivery ``position`` order."""
    first = F.min_by(F.struct("title", "genres"), F.struct(*position)).alias("r")
    return records.groupBy("movie_id").agg(first).select("movie_id", "r.title", "r.genres")
