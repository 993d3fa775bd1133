"""CSV files on disk: read into lines and refreshed end to end, twice."""

from __future__ import annotations

import csv
import os
import random

from fixture_data import EXPECTED_REPORT, MOVIES, VOTES
from reelrank.operators import search as srch
from reelrank.plans.refresh_jobs import refresh_from_csv_paths
from reelrank.sources import csv_records
from reelrank.sources.csv_files import read_csv_lines


def _write(folder: str) -> tuple[str, str]:
    movies = os.path.join(folder, "movies.csv")
    with open(movies, "w", encoding="utf-8", newline="") as f:
        f.write("movieId,title,genres\n")
        for movie_id, title, genres in MOVIES:
            quoted = f'"{title.replace(chr(34), chr(34) * 2)}"' if ("," in title or '"' in title) \
                else title
            f.write(f"{movie_id},{quoted},{genres}\n")
    ratings = os.path.join(folder, "ratings.csv")
    with open(ratings, "w", encoding="utf-8", newline="") as f:
        f.write("userId,movieId,rating,timestamp\r\n")
        user = 0
        for movie_id, votes in VOTES.items():
            for v in votes:
                user += 1
                f.write(f"{user},{movie_id},{v},{1000 + user}\r\n")
        f.write("\r\n")
    return movies, ratings


def test_lines_of_files(spark, scratch):
    movies, _ = _write(scratch)
    lines = read_csv_lines(spark, movies).orderBy("line_no").collect()
    assert len(lines) == len(MOVIES) + 1
    assert lines[0].line == "movieId,title,genres"
    assert lines[0].file_name.endswith("movies.csv")


def test_refresh_from_files_twice(spark, scratch):
    movies, ratings = _write(scratch)
    target = os.path.join(scratch, "target")
    first = refresh_from_csv_paths(spark, movies, ratings, target)
    report = [r.line for r in srch.full_report(first).orderBy("line_no").collect()]
    assert report == EXPECTED_REPORT
    second = refresh_from_csv_paths(spark, movies, ratings, target)
    assert sorted(second.collect()) == sorted(first.collect())


def test_one_large_file_is_read_and_parsed_by_several_tasks(spark, scratch, monkeypatch):
    rng = random.Random(4)
    # Made-up films; some titles hold line breaks, quotes, commas or nothing but those.
    titles = ["".join(rng.choices(["a", "é", '"', ",", "\n", " ", "word "], k=rng.randint(0, 12))) for _ in range(3000)]
    path = os.path.join(scratch, "movies.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(["movieId", "title", "genres"])
        out.writerows([i, t, "War"] for i, t in enumerate(titles))
    with open(path, encoding="utf-8", newline="") as f:
        want = f.read().split("\n")[:-1]
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 700)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 5
        lines = read_csv_lines(spark, path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == list(enumerate(want, 1))
    records = csv_records.movie_file_records(lines)
    assert {r.movie_id: (r.title, r.reason) for r in records.collect()} == {i: (t, None) for i, t in enumerate(titles)}


def test_titles_across_lines_reach_the_catalog(spark, scratch):
    movies, ratings = _write(scratch)
    with open(movies, "a", encoding="utf-8", newline="") as f:
        f.write('9001,"Two\nLines (2000)",War\n')
    with open(ratings, "a", encoding="utf-8", newline="") as f:
        f.write("1,9001,4,1\n")
    catalog = refresh_from_csv_paths(spark, movies, ratings, os.path.join(scratch, "target"))
    assert [r.title for r in catalog.where("movie_id = 9001").collect()] == ["Two\nLines"]
