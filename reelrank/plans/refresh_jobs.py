"""Refresh jobs: rebuild staging and the catalog from each kind of delivery.

Each job writes under a new folder inside the shared checkpoint folder
(``spark.checkpoint.dir``) and returns the stored tables read back.  Use the
functions of :mod:`reelrank.plans.refresh` directly to choose the target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.timeutil import before
from reelrank.operators import search as srch
from reelrank.operators.catalog import build_catalog
from reelrank.operators.numbering import number_rows
from reelrank.operators.staging import dedupe_movies, insert_missing
from reelrank.plans import refresh as rf
from reelrank.plans.workspace import fresh_dir, materialize
from reelrank.sources import archives as arc
from reelrank.sources import csv_lines
from reelrank.sources.csv_files import read_csv_lines
from reelrank.sources.csv_records import movie_file_records
from reelrank.sources.store import (
    read_partitioned_catalog,
    read_report_csv,
    write_partitioned_catalog,
    write_report_csv,
    write_table,
)
from reelrank.sources.tables import (
    LINES_SCHEMA,
    read_archives,
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
)


def refresh_catalog(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh from the delivered film and vote tables; returns the stored catalog."""
    target = target or fresh_dir(spark, "refresh_catalog")
    films = dedupe_movies(read_movies(spark, base_dir)).select("movie_id", "title", "genres")
    rf.refresh(spark, films, read_ratings(spark, base_dir), target)
    return rf.current_catalog(spark, target)


def _quarantined(checked: DataFrame, path: str, keys: tuple[str, ...]) -> None:
    """Write the lines that failed a check, with the first reason."""
    write_table(checked.where(F.col("reason").isNotNull()).select(*keys, "line", "reason"), path)


def _checked_votes(rating_lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Typed votes and failed lines, parsed and written once: good rows carry no text."""
    checked = csv_lines.checked_rating_lines(rating_lines)
    failed = F.col("reason").isNotNull()
    return materialize(checked.select(
        *[F.when(failed, F.col(k)).alias(k) for k in keys], F.when(failed, F.col("line")).alias("line"), "reason",
        *csv_lines.vote_columns("movie_id", "rating")), "checked-votes")


def _lines_refresh(spark: SparkSession, movie_lines: DataFrame, rating_lines: DataFrame,
                   keys: tuple[str, ...], target: str, told: tuple[str, ...] = ()) -> DataFrame:
    """Refresh from movies and ratings CSV lines identified by ``keys`` (file, then line).

    Quarantine tables also hold the columns ``told``.
    """
    movies_checked = materialize(csv_lines.checked_movie_lines(movie_lines), "checked-films")
    votes_checked = _checked_votes(rating_lines, (*told, *keys))
    _quarantined(movies_checked, f"{target}/quarantine_movie_lines", (*told, *keys))
    _quarantined(votes_checked, f"{target}/quarantine_rating_lines", (*told, *keys))
    films = rf.first_delivered(csv_lines.movie_records(movies_checked, keys), list(keys))
    rf.refresh(spark, films, votes_checked.where(F.col("reason").isNull()), target)
    return rf.current_catalog(spark, target)


def refresh_from_csv_files(spark: SparkSession, base_dir: str, target: str | None = None
                           ) -> DataFrame:
    """Full refresh from raw movies and ratings CSV lines, quarantining malformed lines."""
    target = target or fresh_dir(spark, "refresh_from_csv_files")
    return _lines_refresh(spark, read_movie_lines(spark, base_dir),
                          read_rating_lines(spark, base_dir), ("file_name", "line_no"), target)


def _films_and_votes(movie_lines: DataFrame, rating_lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """First-delivered films and votes of CSV lines; film records may span lines, and bad ones go to quarantine tables."""
    keys = ("file_name", "line_no")
    records = materialize(movie_file_records(movie_lines), "film-records")
    votes = _checked_votes(rating_lines, keys)
    _quarantined(records.withColumnRenamed("text", "line"), f"{target}/quarantine_movie_records", keys)
    _quarantined(votes, f"{target}/quarantine_rating_lines", keys)
    return rf.first_delivered(records.where(F.col("reason").isNull()), list(keys)), votes.where(F.col("reason").isNull())


def refresh_from_csv_paths(spark: SparkSession, movies_path: str, ratings_path: str,
                           target: str) -> DataFrame:
    """Full refresh from movies and ratings CSV files on disk; returns the stored catalog.

    Files are read in path order, which is the delivery order of their records.
    Titles may hold line breaks.
    """
    films, votes = _films_and_votes(read_csv_lines(spark, movies_path), read_csv_lines(spark, ratings_path), target)
    rf.refresh(spark, films, votes, target)
    return rf.current_catalog(spark, target)


def merge_from_csv_paths(spark: SparkSession, movies_path: str | None, ratings_path: str | None, target: str) -> DataFrame:
    """Merge newly delivered CSV files into a refreshed target; returns the catalog.

    Each merge has quarantine tables of its own in a new folder ``quarantine/<id>``.
    """
    none = spark.createDataFrame([], LINES_SCHEMA)
    lines = [read_csv_lines(spark, p) if p else none for p in (movies_path, ratings_path)]
    films, votes = _films_and_votes(*lines, f"{target}/quarantine/{uuid.uuid4().hex}")
    return rf.merge(spark, target, films if movies_path else None, votes if ratings_path else None)


def refresh_from_archives(spark: SparkSession, base_dir: str, target: str | None = None
                          ) -> DataFrame:
    """Full refresh from uploaded zip archives; unusable archives are reported with a reason.

    Lines that aren't UTF-8 take no part; the table ``undecodable_lines`` lists them.
    """
    target = target or fresh_dir(spark, "refresh_from_archives")
    return refresh_from_zip_files(spark, read_archives(spark, base_dir), target)


def refresh_from_zip_files(spark: SparkSession, archives: DataFrame, target: str) -> DataFrame:
    """:func:`refresh_from_archives` for any table of ``archive_id, file_name, content``."""
    # Each archive is opened once; status and both kinds of lines are read from the written table.
    entries = materialize(arc.read_entries(archives), "archive-entries")
    unusable = arc.unusable(arc.status_of(entries))
    write_table(unusable, f"{target}/unusable_archives")
    keys = ("archive_id", "member", "line_no")
    lines = entries.where(F.col("member").isNotNull()).join(unusable.select("archive_id"), "archive_id", "left_anti")
    write_table(lines.where(~F.col("is_utf8")).select("file_name", *keys, "line"), f"{target}/undecodable_lines")
    movies, ratings = (lines.where(F.col("is_utf8") & (F.col("kind") == kind)).select("file_name", *keys, "line") for kind in ("movies", "ratings"))
    return _lines_refresh(spark, movies, ratings, keys, target, told=("file_name",))


def load_staging_tables(spark: SparkSession, base_dir: str, target: str | None = None
                        ) -> DataFrame:
    """Standalone loader: replace staged films and means; returns the staged means."""
    target = target or fresh_dir(spark, "load_staging_tables")
    return rf.load_staging(spark, read_movies(spark, base_dir), read_ratings(spark, base_dir),
                           target)


def load_staging_from_lines(spark: SparkSession, movie_lines: DataFrame, rating_lines: DataFrame, target: str) -> DataFrame:
    """Replace staged films and means from CSV lines; a catalog under ``target`` stays as it is.

    Film records may span lines.  Bad records and lines go to quarantine tables.
    Returns ``movie_id, title, genres, rating`` of every id staged as a film or with
    a mean.
    """
    films, votes = _films_and_votes(movie_lines, rating_lines, target)
    staged, _, means = rf.write_staging(spark, films, votes, target)
    return staged.join(means, "movie_id", "full").select("movie_id", "title", "genres", "rating")


def load_staging_from_csv_files(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Standalone loader: staged films and means from delivered CSV lines."""
    return load_staging_from_lines(spark, read_movie_lines(spark, base_dir), read_rating_lines(spark, base_dir),
                                   target or fresh_dir(spark, "load_staging_from_csv_files"))


def load_staging_from_csv_paths(spark: SparkSession, movies_path: str, ratings_path: str, target: str) -> DataFrame:
    """Standalone loader: staged films and means from CSV files on disk."""
    return load_staging_from_lines(spark, read_csv_lines(spark, movies_path), read_csv_lines(spark, ratings_path), target)


def rerun_loader_keeps_old_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging filled from votes cast before 2016, then the loader re-run over everything.

    Returns the staged means after the second run: old means stay as they
    were (``from_before``), films first voted on later get their full mean.
    """
    movies, ratings = read_movies(spark, base_dir), read_ratings(spark, base_dir)
    first = fresh_dir(spark, "loader_first_run")
    rf.load_staging(spark, movies, ratings.where(F.coalesce(before("ts", 2016), F.lit(False))),
                    first)
    _, means = rf.rerun_loader(spark, movies, ratings, first,
                               fresh_dir(spark, "loader_second_run"))
    return means


def staging_films_upsert_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged films from the first half of the delivery, then the rest merged insert-if-absent.

    The first half is every record at or below the median delivery position.
    """
    movies = read_movies(spark, base_dir)
    cut = median_position(movies)
    staged = dedupe_movies(movies.where(F.col("pos") <= F.lit(cut)))
    target = fresh_dir(spark, "staged_films")
    write_table(staged, f"{target}/before")
    stored = spark.read.schema(staged.schema).parquet(f"{target}/before")
    delivery = dedupe_movies(movies.where(F.col("pos") > F.lit(cut)))
    write_table(insert_missing(stored, delivery), f"{target}/after")
    return spark.read.schema(staged.schema).parquet(f"{target}/after")


def median_position(movies: DataFrame) -> float:
    """Exact median of ``pos`` (mean of the two middle values for an even count).

    Found with a distributed numbering instead of collecting the values.
    """
    positions = movies.select("pos")
    n = positions.count()
    if n == 0:
        return 0.0
    lo, hi = (n + 1) // 2, (n + 2) // 2
    numbered = number_rows(positions, [F.col("pos").asc()], "k")
    middle = numbered.where(F.col("k").isin(lo, hi)).agg(F.avg("pos").alias("m")).first()
    return float(middle["m"])


def refresh_then_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh, then the default top-3 report read from the stored catalog."""
    target = fresh_dir(spark, "refresh_then_search")
    films = dedupe_movies(read_movies(spark, base_dir)).select("movie_id", "title", "genres")
    rf.refresh(spark, films, read_ratings(spark, base_dir), target)
    return srch.report_lines(srch.search(rf.current_catalog(spark, target), n=3))


def catalog_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalog partitioned by genre key, rewrite it, and read it back."""
    catalog = build_catalog(read_movies(spark, base_dir), read_ratings(spark, base_dir))
    path = fresh_dir(spark, "catalog_round_trip")
    write_partitioned_catalog(catalog, path)
    write_partitioned_catalog(catalog, path)
    return read_partitioned_catalog(spark, path)


def report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-3 search written as a CSV file with a header, read back in report order."""
    catalog = build_catalog(read_movies(spark, base_dir), read_ratings(spark, base_dir))
    hits = srch.search(catalog, n=3).select("block", "rank", "genre", "title", "year", "rating")
    path = fresh_dir(spark, "report_csv")
    write_report_csv(hits, path, ["block", "rank"])
    schema = "genre string, title string, year int, rating double"
    return read_report_csv(spark, path, schema)



def refresh_from_all_deliveries(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh from the film and vote tables, CSV files and zip archives together; returns the stored catalog.

    See :func:`refresh_from_pool`.
    """
    target = target or fresh_dir(spark, "refresh_from_all_deliveries")
    return refresh_from_pool(spark, read_movies(spark, base_dir), read_ratings(spark, base_dir), read_movie_lines(spark, base_dir),
                             read_rating_lines(spark, base_dir), read_archives(spark, base_dir), target)


def refresh_from_pool(spark: SparkSession, movies: DataFrame, ratings: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame,
                      archives: DataFrame, target: str) -> DataFrame:
    """Refresh ``target`` from every kind of delivery at once.

    A film keeps its first record: tables come before files, and files before archives.  Votes
    of all sources are pooled.  Film records of files and archives may span lines.  An archive
    that can't be read, lacks a file or holds text that isn't UTF-8 takes no part and is listed in
    ``unusable_archives``; bad records and lines go to quarantine tables.
    """
    entries = materialize(arc.read_entries(archives), "archive-entries")
    status = arc.status_of(entries)
    garbled = entries.where(~F.col("is_utf8")).select("archive_id").distinct()
    reasons = arc.unusable(status)
    not_text = (status.join(garbled, "archive_id", "left_semi").join(reasons, "archive_id", "left_anti")
                .select("archive_id", "file_name", F.lit("not_utf8").alias("reason")))
    unusable = materialize(reasons.unionByName(not_text), "unusable-archives")
    write_table(unusable, f"{target}/unusable_archives")
    lines = entries.where(F.col("member").isNotNull()).join(unusable.select("archive_id"), "archive_id", "left_anti")

    # A delivered file is named by its archive, if any, and its name; files without one sort first.
    def of_file(df: DataFrame, archive: Column, name: str) -> DataFrame:
        return df.select(F.struct(archive.cast("long").alias("archive_id"), F.col(name).alias("name")).alias("file_name"), "line_no", "line")

    def pooled(files: DataFrame, kind: str) -> DataFrame:
        return of_file(files, F.lit(None), "file_name").unionByName(of_file(lines.where(F.col("kind") == kind), F.col("archive_id"), "member"))

    films, votes = _films_and_votes(pooled(movie_lines, "movies"), pooled(rating_lines, "ratings"), target)
    listed = dedupe_movies(movies).select("movie_id", "title", "genres")
    rf.refresh(spark, insert_missing(listed, films), ratings.select("movie_id", "rating").unionByName(votes.select("movie_id", "rating")), target)
    return rf.current_catalog(spark, target)
