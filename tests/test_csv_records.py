"""Film records that span lines, and the staging load that reads them."""

from __future__ import annotations

import csv
import io
import os

import pytest

from reelrank.plans.refresh import current_catalog
from reelrank.plans.refresh_jobs import load_staging_from_csv_files, load_staging_from_lines, refresh_from_csv_files
from reelrank.sources.csv_records import movie_file_records

LINES = "file_name string, line_no long, line string"


def _lines(spark, **files: str):
    return spark.createDataFrame([(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)], LINES)


def _good(records):
    return {(r.file_name, r.line_no): (r.movie_id, r.title, r.genres) for r in records.where("reason is null").collect()}


def test_records_across_lines(spark):
    text = ('movieId,title,genres\n1,"Two\nLines (2000)",Drama\r\n\n2,Plain (2001),War\n'
            '3,"Say ""hi""\n\n, twice (2002)","Drama|War"\n4,"One, line (2003)",War\n x5 ,Bad id,War\n6,a,b,c')
    records = movie_file_records(_lines(spark, a=text)).cache()
    expected = [r for r in csv.reader(io.StringIO(text.replace("\r\n", "\n"), newline="")) if r][1:]
    assert sorted(_good(records).values()) == [(int(r[0]), r[1], r[2]) for r in expected[:4]]
    assert {(r.line_no, r.reason) for r in records.where("reason is not null").collect()} == {(10, "bad_id"), (11, "field_count")}


def test_unclosed_quote_takes_the_rest_of_its_file_only(spark):
    records = movie_file_records(_lines(spark, a='h\n1,A (2000),War\n2,"Open,War\n3,B (2001),War\n4,C (2002),War', b="h\n5,D (2003),War"))
    assert _good(records) == {("a", 2): (1, "A (2000)", "War"), ("b", 2): (5, "D (2003)", "War")}
    bad = records.where("reason is not null").collect()
    assert [(r.line_no, r.text, r.reason) for r in bad] == [(3, '2,"Open,War', "unclosed_quote")]


def test_load_leaves_the_catalog_alone(spark, sf0001, scratch):
    before = sorted(refresh_from_csv_files(spark, sf0001, scratch).collect())
    films = _lines(spark, a='h\n1,"A\nB (2000)",War\n1,Later (2001),War\n2,Unrated (2001),War\nx,y,z')
    votes = _lines(spark, r="h\n7,1,4,100\n8,1,3.5,100\n8,3,2,100\n8,3,,100")
    staged = load_staging_from_lines(spark, films, votes, scratch)
    assert sorted(map(tuple, staged.collect())) == [
        (1, "A\nB (2000)", "War", 3.75), (2, "Unrated (2001)", "War", None), (3, None, None, 2.0)]
    assert sorted(current_catalog(spark, scratch).collect()) == before
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine_movie_records").collect()] == ["bad_id"]
    bad = spark.read.parquet(f"{scratch}/quarantine_rating_lines").collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in bad] == [("r", 5, "8,3,,100", "bad_rating")]


def test_load_from_tables(spark, sf0001):
    staged = load_staging_from_csv_files(spark, sf0001)
    assert staged.columns == ["movie_id", "title", "genres", "rating"] and staged.count() > 0
