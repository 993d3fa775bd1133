"""One catalog from tables, files and archives together; all deliveries are made up for the test."""

from __future__ import annotations

import io
import zipfile

from reelrank.plans.refresh_jobs import refresh_from_pool
from reelrank.sources.tables import ARCHIVES_SCHEMA, LINES_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA

HEAD = "movieId,title,genres\n"
VOTES = "userId,movieId,rating,timestamp\n"


def _zip(movies: bytes, ratings: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("new/movies.csv", HEAD.encode() + movies)
        z.writestr("new/ratings.csv", VOTES + ratings)
    return out.getvalue()


def _lines(spark, name: str, text: str):
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(text.split("\n"), 1)], LINES_SCHEMA)


def test_first_record_wins_over_all_sources(spark, scratch):
    movies = spark.createDataFrame([(1, "Listed (2000)", "War", 5), (1, "Later (2001)", "War", 9)], MOVIES_SCHEMA)
    ratings = spark.createDataFrame([(1, 1, 4.0, None), (1, 1, None, None), (1, 4, 2.0, None)], RATINGS_SCHEMA)
    films = _lines(spark, "a.csv", HEAD + '1,File (1990),Drama\n2,"Two\nlines (1991)",Drama\nbad,Bad (1990),Drama')
    votes = _lines(spark, "r.csv", VOTES + "1,1,2.0,5\n1,2,3.0,5\n1,3,x,5")
    archives = spark.createDataFrame([
        (1, "good.zip", _zip(b'2,Archive (1992),War\n4,"Also two\r\nlines (1993)",War|Drama', "1,2,4.0,5\n1,4,4.0,5")),
        (2, "latin.zip", _zip("5,Café (1994),War".encode("latin-1"), "1,1,0.5,5\n1,5,1.0,5")),
        (3, "broken.zip", b"PK no archive")], ARCHIVES_SCHEMA)
    expected = [(1, "Listed", 2000, "War", 3.0), (2, "Two\nlines", 1991, "Drama", 3.5), (4, "Also two\nlines", 1993, "Drama", 3.0), (4, "Also two\nlines", 1993, "War", 3.0)]
    for _ in range(2):  # a second run leaves the same tables
        catalog = refresh_from_pool(spark, movies, ratings, films, votes, archives, scratch)
        assert sorted(map(tuple, catalog.select("movie_id", "title", "year", "genre", "rating").collect())) == expected
        unusable = spark.read.parquet(f"{scratch}/unusable_archives").select("file_name", "reason").collect()
        assert set(map(tuple, unusable)) == {("latin.zip", "not_utf8"), ("broken.zip", "unreadable")}
        assert [r.line for r in spark.read.parquet(f"{scratch}/quarantine_movie_records").collect()] == ["bad,Bad (1990),Drama"]
        assert [tuple(r.file_name) for r in spark.read.parquet(f"{scratch}/quarantine_rating_lines").collect()] == [(None, "r.csv")]
