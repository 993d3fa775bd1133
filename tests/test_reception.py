"""Turning points, shown ratings and established votes against plain Python on small inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.operators.established import established_votes
from reelrank.operators.reception import rating_shift_points
from reelrank.operators.running import running_totals
from reelrank.plans import shown_history
from reelrank.sources.tables import RATINGS_SCHEMA, VOTE_ARRIVALS_SCHEMA, read_ratings

DAY = dt.datetime(2024, 3, 1, 12)


def _votes(spark, rows):
    """Made-up votes: (voter, film, value, days after the first)."""
    return spark.createDataFrame([(u, m, r, None if d is None else DAY + dt.timedelta(d)) for u, m, r, d in rows], RATINGS_SCHEMA)


def test_running_totals_of_a_group_over_many_tasks(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, id % 7, 100) as film", "id as place", "id % 5 as n").repartition(8)
    got = running_totals(rows, "film", "place", ["n"]).toPandas().sort_values(["film", "place"])
    grouped = got.groupby("film").n
    assert len(got) == 5000
    assert (got.n_before == grouped.cumsum() - got.n).all()
    assert (got.n_total == grouped.transform("sum")).all()


def test_shift_takes_the_earliest_of_equal_splits(spark):
    rows = [(1, 1, 3.0, d) for d in (5, 1, 3)] + [(1, 2, 1.0, 0), (2, 2, 1.0, 1), (3, 2, 5.0, 2), (4, 2, 5.0, 2), (5, 2, None, 9), (6, 2, 1.0, None)]
    rows += [(1, 3, 2.0, 4), (2, 3, 4.0, 4)]  # one time only: nothing to split
    rows += [(1, 4, 0.0, 0), (2, 4, 4.0, 1), (3, 4, 0.0, 2)]  # both splits are equally good
    got = {r.movie_id: tuple(r)[1:] for r in rating_shift_points(_votes(spark, rows)).collect()}
    assert got == {1: (DAY + dt.timedelta(3), 1, 2, 3.0, 3.0), 2: (DAY + dt.timedelta(2), 2, 2, 1.0, 5.0), 4: (DAY + dt.timedelta(1), 1, 2, 0.0, 2.0)}


def _core(pairs: set[tuple[int, int]], least: int) -> set[tuple[int, int]]:
    while True:
        voters, films = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        left = {(u, m) for u, m in pairs if voters[u] >= least and films[m] >= least}
        if left == pairs:
            return pairs
        pairs = left


@pytest.mark.parametrize("least", [2, 5, 20])
def test_established_votes_match_repeated_dropping(spark, sf0001, least):
    frame = pd.read_parquet(os.path.join(sf0001, "ratings.parquet"))
    frame = frame[frame.rating.notna()]
    core = _core(set(zip(frame.user_id, frame.movie_id)), least)
    expected = Counter((u, m) for u, m in zip(frame.user_id, frame.movie_id) if (u, m) in core)
    got = established_votes(read_ratings(spark, sf0001), least)
    assert got.columns == RATINGS_SCHEMA.names
    assert Counter((r.user_id, r.movie_id) for r in got.collect()) == expected
    assert least > 5 or expected


def test_established_votes_keep_repeats_and_follow_chains(spark):
    block = [(u, m, 4.0, None) for u in (1, 2, 3) for m in (1, 2, 3)]
    chain = [(4, 3, 1.0, 0), (4, 4, 1.0, 0), (5, 4, 1.0, 0), (5, 5, 1.0, 0), (5, 5, 2.0, 1)]
    again = [(1, 1, 4.0, None), (1, 1, None, 3), (2, 2, 99.0, 5)]
    kept = established_votes(_votes(spark, block + chain + again), 2)
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, _votes(spark, block + [again[0], again[2]]).collect()))
    assert Counter(map(tuple, established_votes(kept, 2).collect())) == Counter(map(tuple, kept.collect()))
    assert established_votes(_votes(spark, [])).collect() == []


def _arrivals(spark, rows):
    """Made-up arrivals: (film, value, days after the first)."""
    return spark.createDataFrame([(i, DAY + dt.timedelta(d), i, m, r, None) for i, (m, r, d) in enumerate(rows)], VOTE_ARRIVALS_SCHEMA)


def test_shown_history_day_by_day_equals_one_run_and_keeps_closed_periods(spark, scratch):
    rows = [(1, 4.0, 0), (1, 4.0, 2), (1, 1.0, 3), (1, 5.0, 4), (1, 6.0, 4), (2, None, 0), (2, 3.0, 4), (3, 2.0, 1)]
    whole = shown_history.history_tables(spark, f"{scratch}/whole", buckets=4)
    shown_history.take_in(whole, _arrivals(spark, rows))
    expected = set(map(tuple, shown_history.shown_history(whole).collect()))
    day = [(DAY + dt.timedelta(d)).date() for d in range(5)]
    assert expected == {(1, day[0], day[2], 4.0, 2), (1, day[3], day[3], 3.0, 3), (1, day[4], None, 4.0, 5), (2, day[4], None, 3.0, 1), (3, day[1], None, 2.0, 1)}
    daily = shown_history.history_tables(spark, f"{scratch}/daily", buckets=4)
    closed: set = set()
    for d in range(5):
        shown_history.take_in(daily, _arrivals(spark, [r for r in rows if r[2] == d]))
        periods = set(map(tuple, shown_history.shown_history(daily).collect()))
        assert closed <= periods
        closed = {p for p in periods if p[2] is not None}
    assert periods == expected
    with pytest.raises(ValueError, match="taken in"):
        shown_history.take_in(daily, _arrivals(spark, [(3, 1.0, 4)]))
    assert set(map(tuple, shown_history.shown_history(daily).collect())) == expected


def test_established_votes_are_joined_by_more_tasks_as_they_grow(spark, monkeypatch):
    from reelrank.operators import established

    monkeypatch.setattr(established, "PER_TASK", 100)
    # Made-up votes: everyone votes on every film.
    votes = _votes(spark, [(u, m, 3.0, 0) for u in range(60) for m in range(60)])
    # Small tables would be broadcast, which deals nothing.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        sizes = [r["count"] for r in established_votes(votes, 20).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(threshold, before)
    assert sum(sizes) == 3600 and max(sizes) < 400
