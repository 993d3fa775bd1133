"""Analyses checked against exact computations: biases, clusters, estimates, prediction."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import approx, graph
from reelrank.sources.tables import read_movies, read_ratings


@pytest.fixture(scope="module")
def votes_frame(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "ratings.parquet"))


def _exact_biases(v: pd.DataFrame, lam: float):
    users, movies = np.sort(v.user_id.unique()), np.sort(v.movie_id.unique())
    ui = pd.Series(np.arange(len(users)), index=users)
    mi = pd.Series(np.arange(len(movies)), index=movies)
    mu = v.rating.mean()
    size = len(users) + len(movies)
    a = np.zeros((size, size))
    rhs = np.zeros(size)
    iu, im = ui[v.user_id].to_numpy(), mi[v.movie_id].to_numpy() + len(users)
    res = v.rating.to_numpy() - mu
    np.add.at(a, (iu, iu), 1)
    np.add.at(a, (im, im), 1)
    np.add.at(a, (iu, im), 1)
    np.add.at(a, (im, iu), 1)
    a[np.diag_indices(size)] += lam
    np.add.at(rhs, iu, res)
    np.add.at(rhs, im, res)
    x = np.linalg.solve(a, rhs)
    return mu, pd.Series(x[:len(users)], index=users), pd.Series(x[len(users):], index=movies)


def test_components_match_union_find(spark, sf0001, votes_frame):
    got = {r.movie_id: r.component
           for r in graph.co_rating_components(read_ratings(spark, sf0001)).collect()}
    edges = votes_frame[votes_frame.rating.notna()][["user_id", "movie_id"]].drop_duplicates()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, films in edges.groupby("user_id").movie_id:
        films = list(films)
        for f in films[1:]:
            a, b = find(films[0]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    for f in edges.movie_id.unique():
        find(f)
    members: dict[int, list[int]] = {}
    for f in edges.movie_id.unique():
        members.setdefault(find(f), []).append(f)
    expected = {f: min(fs) for fs in members.values() for f in fs}
    assert got == expected


def test_estimates_within_bounds(spark, sf0001, votes_frame):
    r = votes_frame
    est = approx.approx_distinct_voters_per_movie(read_ratings(spark, sf0001)).toPandas()
    exact = r.groupby("movie_id").user_id.nunique()
    err = (est.set_index("movie_id").voters_est.reindex(exact.index) - exact).abs()
    assert (err <= np.maximum(1, 0.05 * exact)).mean() >= 0.99
    assert (err <= 0.1 * exact + 1).all()
    totals = approx.approx_distinct_totals(read_ratings(spark, sf0001)).first()
    assert abs(totals.voters_est - r.user_id.nunique()) <= 0.02 * r.user_id.nunique()
    assert abs(totals.films_est - r.movie_id.nunique()) <= 0.02 * r.movie_id.nunique()
    counts = r[r.rating.notna()].movie_id.value_counts()
    total = counts.sum()
    heavy = {x.movie_id for x in approx.heavy_hitter_movies(read_ratings(spark, sf0001)).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= heavy
    assert not heavy & set(counts[counts < 0.009 * total].index)


def test_genre_median_is_a_median(spark, sf0001):
    from reelrank.operators.stats import film_genre_keys

    medians = approx.median_rating_per_genre(read_movies(spark, sf0001),
                                             read_ratings(spark, sf0001)).toPandas()
    keys = film_genre_keys(read_movies(spark, sf0001)).toPandas()
    v = pd.read_parquet(os.path.join(sf0001, "ratings.parquet"))
    joined = v[v.rating.notna()].merge(keys, on="movie_id")
    for row in medians.itertuples():
        values = joined[joined.genre_key == row.genre_key].rating
        assert len(values) == row.votes
        assert (values < row.median_est).sum() <= len(values) / 2 + 0.01 * len(values)
        assert (values > row.median_est).sum() <= len(values) / 2 + 0.01 * len(values)
