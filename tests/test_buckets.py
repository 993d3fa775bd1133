"""Bucketed tables and merges into a stored catalog, against full rebuilds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixture_data import movies_df, ratings_df
from reelrank.operators.catalog import build_catalog
from reelrank.operators.staging import dedupe_movies, vote_sums
from reelrank.plans import live_catalog, refresh
from reelrank.sources.buckets import FilmBuckets
from reelrank.sources.tables import read_movies, read_ratings


def _files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _store(spark, scratch, rows=100, **options):
    store = FilmBuckets(spark, scratch, {"t": spark.createDataFrame([], "movie_id long, v int").schema}, **options)
    store.replace({"t": spark.range(rows).select(F.col("id").alias("movie_id"), F.lit(0).alias("v"))})
    return store


def _set(store, spark, film, value):
    def change(t):
        return {"t": t.withColumn("v", F.when(F.col("movie_id") == film, value).otherwise(F.col("v")))}
    return store.rewrite(spark.createDataFrame([(film,)], "movie_id long"), change)


def test_one_film_rewrites_one_bucket(spark, scratch):
    store = _store(spark, scratch, buckets=8)
    before = _files(scratch)
    assert len(before) == 8
    assert _set(store, spark, 5, 1) == 2
    assert len(_files(scratch) - before) == 1
    assert {r.movie_id: r.v for r in store.read("t").collect()} == {i: int(i == 5) for i in range(100)}


def test_reading_does_not_slow_down_and_old_folders_go(spark, scratch):
    store = _store(spark, scratch, buckets=4)
    old = store.read("t")
    _set(store, spark, 1, 1)
    assert old.agg(F.sum("v")).first()[0] == 0  # the version before stays readable
    for value in range(2, 9):
        _set(store, spark, 1, value)
    assert store.versions() == [8, 9] and store.unused() == []
    assert len(store.read("t").inputFiles()) == 4 and len(_files(scratch)) == 5
    # Another run removes nothing that it didn't write, but lists what is no longer used.
    other = FilmBuckets(spark, scratch, store.schemas)
    _set(other, spark, 1, 9)
    assert len(_files(scratch)) == 6 and len(other.unused()) == 2 and other.versions() == [8, 9, 10]


def test_second_writer_from_the_same_version_fails(spark, scratch):
    store = _store(spark, scratch, buckets=4)

    def change(t):
        _set(FilmBuckets(spark, scratch, store.schemas), spark, 2, 7)
        return {"t": t}
    with pytest.raises(RuntimeError, match="another writer"):
        store.rewrite(spark.createDataFrame([(3,)], "movie_id long"), change)
    assert store.read("t").where("v = 7").count() == 1 and store.read("t").count() == 100


def test_rows_outside_the_given_films_are_refused(spark, scratch):
    store = _store(spark, scratch, buckets=4)
    with pytest.raises(ValueError, match="fall into buckets"):
        store.rewrite(spark.createDataFrame([(3,)], "movie_id long"), lambda t: {"t": store.read("t")})
    assert store.versions() == [1]
    assert store.rewrite(spark.createDataFrame([], "movie_id long"), None) == 1


def test_deliveries_in_any_order_equal_a_rebuild(spark, sf0001, scratch):
    movies, ratings = read_movies(spark, sf0001), read_ratings(spark, sf0001)
    films = dedupe_movies(movies)
    store = live_catalog.live_tables(spark, scratch, buckets=5)
    part = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(3))
    late = F.pmod(F.col("movie_id"), F.lit(2)) == 0
    live_catalog.fill(store, films.where(~late), vote_sums(ratings.where(part == 0)))
    live_catalog.merge_delivery(store, votes=ratings.where(part == 1))
    live_catalog.merge_delivery(store, films=films)
    live_catalog.merge_delivery(store, films=films.limit(3), votes=ratings.where(part == 2))
    assert sorted(store.read("catalog").collect()) == sorted(build_catalog(movies, ratings).collect())


def test_merge_after_refresh_until_the_next_refresh(spark, scratch):
    movies, ratings = movies_df(spark), ratings_df(spark)
    films = dedupe_movies(movies)
    first = F.col("movie_id") != 10
    refresh.refresh(spark, films.where(first), ratings.where(first), scratch)
    assert refresh.current_catalog(spark, scratch).where("movie_id = 10").isEmpty()
    whole = sorted(build_catalog(movies, ratings).collect())
    assert sorted(refresh.merge(spark, scratch, films, ratings.where(~first)).collect()) == whole
    assert sorted(refresh.current_catalog(spark, scratch).collect()) == whole
    refresh.refresh(spark, films.where(first), ratings.where(first), scratch)
    assert refresh.current_catalog(spark, scratch).where("movie_id = 10").isEmpty()
