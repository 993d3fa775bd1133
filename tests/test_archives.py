"""Zip archives: status and unpacked lines against a direct ``zipfile`` reading."""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd

from reelrank.plans.refresh_jobs import refresh_from_zip_files
from reelrank.sources import archives as arc
from reelrank.sources.tables import ARCHIVES_SCHEMA, read_archives


def _zip(members: dict[str, str | bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _made_up_archives(spark):
    # Archive contents are made up for the test; archive 4 is cut short on purpose.
    good = _zip({"d/movies.csv": "movieId,title,genres\n1,A (2000),Drama\n",
                 "d/ratings.csv": "userId,movieId,rating,timestamp\r\n1,1,4.0,5\r\n",
                 "d/notes.txt": "ignored\n"})
    no_ratings = _zip({"movies.csv": "movieId,title,genres\n"})
    rows = [(1, "good.zip", good), (2, "none.zip", _zip({"x.txt": "x"})),
            (3, "half.zip", no_ratings), (4, "cut.zip", good[: len(good) // 2])]
    return spark.createDataFrame(rows, ARCHIVES_SCHEMA)


def test_status_of_made_up_archives(spark):
    got = {r.archive_id: (r.readable, r.has_movies, r.has_ratings, r.members)
           for r in arc.archive_status(_made_up_archives(spark)).collect()}
    assert got == {1: (True, True, True, 3), 2: (True, False, False, 1),
                   3: (True, True, False, 1), 4: (False, False, False, None)}


def test_lines_keep_carriage_returns(spark):
    lines = arc.unpack_archives(_made_up_archives(spark)).orderBy("member", "line_no").collect()
    assert [(r.member, r.line_no, r.line) for r in lines] == [
        ("d/movies.csv", 1, "movieId,title,genres"),
        ("d/movies.csv", 2, "1,A (2000),Drama"),
        ("d/ratings.csv", 1, "userId,movieId,rating,timestamp\r"),
        ("d/ratings.csv", 2, "1,1,4.0,5\r"),
        ("movies.csv", 1, "movieId,title,genres"),
    ]
    unusable = {r.archive_id: r.reason
                for r in arc.unusable(arc.archive_status(_made_up_archives(spark))).collect()}
    assert unusable == {2: "no_movies", 3: "no_ratings", 4: "unreadable"}


def test_delivered_archives_match_zipfile(spark, sf001):
    table = pd.read_parquet(os.path.join(sf001, "archives.parquet"))
    expected = []
    for archive_id, content in zip(table.archive_id, table.content):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            z.testzip()
        except zipfile.BadZipFile:
            continue
        for name in z.namelist():
            if name.split("/")[-1] in ("movies.csv", "ratings.csv") and (
                    name in ("movies.csv", "ratings.csv") or "/" in name):
                lines = z.read(name).decode("utf-8").split("\n")
                if lines[-1] == "":
                    lines.pop()
                expected += [(int(archive_id), name, i + 1, t) for i, t in enumerate(lines)]
    got = [(r.archive_id, r.member, r.line_no, r.line)
           for r in arc.unpack_archives(read_archives(spark, sf001)).collect()]
    assert sorted(got) == sorted(expected)


def test_one_pass_in_pieces_tells_lines_and_status(spark, monkeypatch, scratch):
    # Made-up files: one with a line that isn't UTF-8, long lines, and no final line feed.
    movies = "movieId,title,genres\n1,A (2000),Drama\n2,B\xe9 (2001),War\n".encode("latin-1") + "3,é (2002),War".encode()
    ratings = "userId,movieId,rating,timestamp\n" + "".join(f"{i},{1 + i % 3},{i % 5}.5,7\n" for i in range(500))
    archives = spark.createDataFrame([(1, "a.zip", _zip({"movies.csv": movies, "r/ratings.csv": ratings}))], ARCHIVES_SCHEMA)
    whole = sorted(arc.unpack_archives(archives).collect())
    monkeypatch.setattr(arc, "PIECE_BYTES", 7)
    entries = arc.read_entries(archives).cache()
    assert sorted(entries.where("member is not null").select("archive_id", "member", "kind", "line_no", "line").collect()) == whole
    assert [(r.line_no, r.line) for r in whole if r.kind == "movies"] == [
        (1, "movieId,title,genres"), (2, "1,A (2000),Drama"), (3, "2,B\ufffd (2001),War"), (4, "3,é (2002),War")]
    assert [tuple(r)[1:] for r in arc.status_of(entries).collect()] == [("a.zip", True, True, True, 2)]

    catalog = refresh_from_zip_files(spark, archives, scratch)
    assert sorted(r.title for r in catalog.collect()) == ["A", "é"]
    bad = spark.read.parquet(f"{scratch}/undecodable_lines").collect()
    assert [(r.file_name, r.member, r.line_no, r.line) for r in bad] == [("a.zip", "movies.csv", 3, "2,B\ufffd (2001),War")]
