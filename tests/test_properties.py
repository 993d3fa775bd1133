"""Properties of the search and storage operators on the delivered tables and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import search as srch
from reelrank.plans import refresh as rf
from reelrank.operators.staging import dedupe_movies
from reelrank.sources.store import (
    CatalogStore,
    read_partitioned_catalog,
    read_report_csv,
    write_partitioned_catalog,
    write_report_csv,
)
from reelrank.sources.tables import CATALOG_SCHEMA, read_movies, read_ratings

HIT = ["block", "rank", "genre", "movie_id", "title", "year", "rating"]


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return cat.build_catalog(read_movies(spark, odd_dir), read_ratings(spark, odd_dir)).cache()


def rows(df, cols=HIT):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_n_is_a_prefix_of_top_n_plus_one(catalog):
    for n in (1, 2, 5):
        small = rows(srch.search(catalog, n=n))
        big = [r for r in rows(srch.search(catalog, n=n + 1)) if r[1] <= n]
        assert small == big


def test_multi_genre_search_is_its_single_searches(catalog):
    tokens = ["Drama", "comedy", "Drama", "Western"]
    combined = rows(srch.search(catalog, n=4, regex="e", genres=tokens))
    pieces = []
    for block, token in enumerate(sorted(tokens), start=1):
        single = rows(srch.search(catalog, n=4, regex="e", genres=[token]))
        pieces += [(block,) + r[1:] for r in single]
    assert combined == pieces


def test_results_ignore_input_partitioning(spark, odd_dir):
    movies, ratings = read_movies(spark, odd_dir), read_ratings(spark, odd_dir)
    a = cat.build_catalog(movies, ratings)
    b = cat.build_catalog(movies.repartition(7, "title"), ratings.repartition(13, "user_id"))
    assert sorted(a.collect()) == sorted(b.collect())
    pos_a = rows(cat.catalog_position(a), ["position", "movie_id", "genre"])
    pos_b = rows(cat.catalog_position(b), ["position", "movie_id", "genre"])
    assert sorted(pos_a) == sorted(pos_b)


def test_round_trip_keeps_text_keys_and_blanks(spark, scratch):
    # Genre spellings made up for the test: numeric-looking, padded and mixed case.
    data = [(1, " Padded Title ", 2001, "007", "007", 3.5),
            (2, 'Say "Hi", Again', 1999, " drama ", " DRAMA ", 4.0),
            (3, "Plain", 2000, "Drama", "DRAMA", 2.25)]
    catalog = spark.createDataFrame(data, CATALOG_SCHEMA)
    path = os.path.join(scratch, "catalog")
    write_partitioned_catalog(catalog, path)
    write_partitioned_catalog(catalog, path)
    back = read_partitioned_catalog(spark, path)
    assert sorted(back.collect()) == sorted(catalog.collect())
    empty = os.path.join(scratch, "empty")
    write_partitioned_catalog(catalog.where(F.lit(False)), empty)
    assert read_partitioned_catalog(spark, empty).count() == 0


def test_report_csv_round_trip(spark, scratch):
    # Titles made up for the test, with commas, quotes and blanks.
    data = [(1, 1, "Drama", 'Say "Hi", Again', 1999, 4.2),
            (1, 2, "Drama", "  Padded  ", 2001, 3.0),
            (2, 1, "War", "Line\nBreak", 1980, 5.0)]
    hits = spark.createDataFrame(data, "block int, rank int, genre string, title string, "
                                       "year int, rating double")
    path = os.path.join(scratch, "report")
    write_report_csv(hits, path, ["block", "rank"])
    schema = "genre string, title string, year int, rating double"
    back = read_report_csv(spark, path, schema).collect()
    assert [tuple(r) for r in back] == [d[2:] for d in data]
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "genre,title,year,rating"
    empty = os.path.join(scratch, "empty_report")
    write_report_csv(hits.where(F.lit(False)), empty, ["block", "rank"])
    text = "".join(open(os.path.join(empty, f), encoding="utf-8").read()
                   for f in os.listdir(empty) if f.endswith(".csv"))
    assert text.strip() == "genre,title,year,rating"


def test_refresh_twice_and_failed_refresh_keeps_catalog(spark, odd_dir, scratch):
    movies, ratings = read_movies(spark, odd_dir), read_ratings(spark, odd_dir)
    films = dedupe_movies(movies).select("movie_id", "title", "genres")
    target = os.path.join(scratch, "target")
    first = rf.refresh(spark, films, ratings, target)
    before = sorted(rf.current_catalog(spark, target).collect())
    second = rf.refresh(spark, films, ratings, target)
    assert sorted(rf.current_catalog(spark, target).collect()) == before
    assert first.skipped_null_votes == second.skipped_null_votes
    assert first.skipped_null_votes == ratings.where(F.col("rating").isNull()).count()
    broken = films.withColumn("title", F.raise_error(F.lit("delivery failed")))
    with pytest.raises(Exception, match="delivery failed"):
        CatalogStore(spark, os.path.join(target, "catalog")).replace(
            cat.catalog_from(broken, ratings.groupBy("movie_id").agg(F.avg("rating")
                                                                     .alias("rating"))))
    assert sorted(rf.current_catalog(spark, target).collect()) == before


def test_report_text_files_concatenate_in_order(spark, catalog, scratch):
    from reelrank.sources.store import write_report_text

    lines = srch.full_report(catalog)
    path = os.path.join(scratch, "report_text")
    write_report_text(lines, path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as f:
            text += f.read().split("\n")[:-1]
    assert text == [r.line for r in lines.orderBy("line_no").collect()]


def test_numbering_matches_a_sort_with_a_hot_key(spark):
    import random

    from reelrank.operators.numbering import number_rows, rank_within

    rng = random.Random(5)
    # Made-up rows: one key holds about a third of them, values repeat.
    rows = [("hot" if rng.random() < 0.34 else f"k{rng.randint(0, 30)}", rng.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(9)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_within(df, "k", order, "rank").collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected
    positions = {r.id: r.position for r in number_rows(df, [F.col("k").asc()] + order).collect()}
    flat = sorted(rows, key=lambda r: (r[0], -r[1], r[2]))
    assert positions == {r[2]: i + 1 for i, r in enumerate(flat)}


def test_upsert_rebuilds_only_changed_films(spark):
    from fixture_data import movies_df, ratings_df
    from reelrank.operators.history import upsert_votes
    from reelrank.operators.staging import means_from_sums, vote_sums

    movies, ratings = movies_df(spark), ratings_df(spark)
    films = dedupe_movies(movies).select("movie_id", "title", "genres")
    base = ratings.where(F.col("movie_id") != 10)
    batch = ratings.where(F.col("movie_id") == 10)
    sums = vote_sums(base)
    # Mark the stored rows, made up for the test, to see which ones get rebuilt.
    stored = cat.catalog_from(films, means_from_sums(sums)).withColumn(
        "title", F.concat(F.lit("stored "), F.col("title")))
    merged_sums, merged = upsert_votes(films, sums, stored, batch)
    rows = merged.collect()
    assert {r.title for r in rows if r.movie_id == 10} == {"Backward Glance"}
    assert all(r.title.startswith("stored ") for r in rows if r.movie_id != 10)
    full = cat.build_catalog(movies, ratings)
    assert sorted((r.movie_id, r.genre, r.rating) for r in rows) == sorted(
        (r.movie_id, r.genre, r.rating) for r in full.collect())
    assert merged_sums.count() == vote_sums(ratings).count()


def test_insert_if_absent_keeps_staged_records(spark):
    from reelrank.operators.staging import insert_missing

    # Film records made up for the test: id 1 is delivered again with another title.
    stored = spark.createDataFrame([(1, "First (2000)", "Drama", 1)],
                                   "movie_id long, title string, genres string, pos long")
    delivery = spark.createDataFrame([(1, "Other (2001)", "War", 5), (2, "New (2002)", None, 6)],
                                     "movie_id long, title string, genres string, pos long")
    merged = {r.movie_id: (r.title, r.genres) for r in insert_missing(stored, delivery).collect()}
    assert merged == {1: ("First (2000)", "Drama"), 2: ("New (2002)", None)}
