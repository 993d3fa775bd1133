"""Column expressions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from reelrank.functions.ratings import display_rating, quantize_rating
from reelrank.functions.timeutil import utc_date, utc_year, week_start
from reelrank.functions.titles import clean_title, release_year
from reelrank.operators.search import genre_tokens

TITLES = [
    ("Heat (1995)", "Heat", 1995),
    ("Heat (1995) ", "Heat", 1995),
    ("Heat (1995)\t", "Heat", 1995),
    ("Heat\u00a0(1995)", "Heat", 1995),
    ("Heat (1995)\u00a0\u00a0", "Heat", 1995),
    ("Heat (1995)\n", "Heat (1995)\n", None),
    ("Heat(1995)", "Heat(1995)", None),
    ("Long Winter (2006–2007)", "Long Winter (2006–2007)", None),
    ("Remake (1980) (2012)", "Remake (1980)", 2012),
    ("  Double  Blank  (2001)", "  Double  Blank ", 2001),
    ("Heat (95)", "Heat (95)", None),
    ("Heat (19951)", "Heat (19951)", None),
    ("(1995)", "(1995)", None),
    (" (1995)", "", 1995),
    (None, None, None),
]


@pytest.mark.parametrize("raw,title,year", TITLES)
def test_year_suffix(spark, raw, title, year):
    row = spark.createDataFrame([(raw,)], "t string").select(
        clean_title("t").alias("c"), release_year("t").alias("y")).first()
    assert (row.c, row.y) == (title, year)


@pytest.mark.parametrize("mean,stored,shown", [
    (4.25, 4.25, 4.2), (3.75, 3.75, 3.8), (3.35, 3.35, 3.3), (3.45, 3.45, 3.5),
    (0.015625, 0.01562, 0.0), (2 / 3, 0.66667, 0.7), (3.625, 3.625, 3.6), (10.0, 10.0, 10.0),
])
def test_rounding(spark, mean, stored, shown):
    row = spark.createDataFrame([(mean,)], "m double").select(
        quantize_rating("m").alias("q")).select(
        "q", display_rating("q").alias("s")).first()
    assert row.q == stored
    assert row.s == shown


def test_utc_calendar_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        instant = dt.datetime(2020, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(instant,)], "ts timestamp").select(
            utc_date("ts").alias("d"), utc_year("ts").alias("y"),
            week_start(utc_date("ts")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2020, 1, 1)
    assert row.y == 2020
    assert row.w == dt.date(2019, 12, 30)


def test_genre_tokens():
    assert genre_tokens(None) is None
    assert genre_tokens("") is None
    assert genre_tokens("Drama| Comedy|") == ["Drama", " Comedy", ""]
    assert sorted(genre_tokens("drama|Drama|Children")) == ["Children", "Drama", "drama"]
    assert genre_tokens(["War"]) == ["War"]


def test_sums_of_votes_do_not_depend_on_their_order(spark):
    import random
    from fractions import Fraction

    from reelrank.functions.ratings import exact_sum

    rng = random.Random(8)
    # Made-up votes off the half-star grid, with odd values.
    votes = [rng.choice([3.7, 0.1, 4.05, 2.5, 1 / 3, 5.0, -1.0, 10.0, 0.0]) for _ in range(4000)] + [None]
    want = float(sum(Fraction(v) for v in votes if v is not None))
    sums = set()
    for parts in (1, 3, 8):
        rng.shuffle(votes)
        df = spark.createDataFrame([(v,) for v in votes], "v double").repartition(parts)
        sums.add(df.agg(exact_sum("v")).first()[0])
    assert len(sums) == 1 and abs(sums.pop() - want) < 1e-9
