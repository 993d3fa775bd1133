"""Refresh from zip archives against a plain-Python reading of the same archives."""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile

import numpy as np
import pandas as pd

from reelrank.plans.refresh_jobs import refresh_from_archives

SUFFIX = re.compile(r"\s\(([0-9]{4})\)[ \t\u00a0]*\Z")
INT = re.compile(r"-?[0-9]+\Z")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?\Z")


def _fields(text: str):
    if text.count('"') % 2:
        return None
    try:
        return next(csv.reader(io.StringIO(text), strict=True))
    except (csv.Error, StopIteration):
        return None


def _expected_catalog(archives: pd.DataFrame) -> list[tuple]:
    films, votes = {}, []
    usable = []
    for archive_id, content in zip(archives.archive_id, archives.content):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            z.testzip()
        except zipfile.BadZipFile:
            continue
        kinds = {n: n.split("/")[-1] for n in z.namelist()
                 if n.split("/")[-1] in ("movies.csv", "ratings.csv")}
        if {"movies.csv", "ratings.csv"} <= set(kinds.values()):
            usable.append((int(archive_id), z, kinds))
    for archive_id, z, kinds in sorted(usable, key=lambda t: t[0]):
        for member in sorted(kinds):
            lines = z.read(member).decode("utf-8").split("\n")
            if lines[-1] == "":
                lines.pop()
            for no, line in enumerate(lines, start=1):
                text = line.removesuffix("\r")
                if kinds[member] == "movies.csv":
                    text = text.removeprefix("\ufeff")
                if no == 1 or text == "":
                    continue
                f = _fields(text)
                if kinds[member] == "movies.csv":
                    if f and len(f) == 3 and f[0].strip(" \t").isdigit() and f[0].strip(" \t"):
                        films.setdefault(int(f[0].strip(" \t")), (f[1], f[2]))
                else:
                    t = [x.strip(" \t") for x in f] if f else None
                    if (t and len(t) == 4 and INT.match(t[0]) and INT.match(t[1])
                            and DEC.match(t[2]) and INT.match(t[3])):
                        votes.append((int(t[1]), float(t[2])))
    frame = pd.DataFrame(votes, columns=["movie_id", "rating"])
    means = frame.groupby("movie_id").rating.mean()
    rows = []
    for movie_id, (title, genres) in films.items():
        if movie_id not in means.index or genres.lower() == "(no genres listed)":
            continue
        m = SUFFIX.search(title)
        if not m:
            continue
        rating = float(np.round(means[movie_id] * 1e5) / 1e5)
        for g in genres.split("|"):
            if g.strip(" \t"):
                rows.append((movie_id, title[:m.start()], int(m.group(1)), g, g.upper(), rating))
    return sorted(rows)


def test_archives_refresh_matches_plain_reading(spark, sf001, scratch):
    archives = pd.read_parquet(os.path.join(sf001, "archives.parquet"))
    got = sorted(tuple(r) for r in refresh_from_archives(
        spark, sf001, target=os.path.join(scratch, "t")).collect())
    expected = _expected_catalog(archives)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-9


def test_quarantined_archive_lines_name_their_file(spark, sf001, scratch):
    refresh_from_archives(spark, sf001, target=scratch)
    names = set(pd.read_parquet(os.path.join(sf001, "archives.parquet")).file_name)
    for kind in ("movie", "rating"):
        bad = spark.read.parquet(f"{scratch}/quarantine_{kind}_lines")
        assert bad.columns == ["file_name", "archive_id", "member", "line_no", "line", "reason"]
        assert {r.file_name for r in bad.collect()} <= names
