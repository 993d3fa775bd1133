"""The catalog and search rules on a small hand-made delivery with exact expected output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_data import EXPECTED_REPORT, EXPECTED_SEARCHES, movies_df, ratings_df
from reelrank.operators import catalog as cat
from reelrank.operators import search as srch
from reelrank.operators.staging import dedupe_movies, mean_rating


@pytest.fixture(scope="module")
def catalog(spark):
    return cat.build_catalog(movies_df(spark), ratings_df(spark)).cache()


def test_first_delivered_record_wins(spark):
    first = {r.movie_id: r.title for r in dedupe_movies(movies_df(spark)).collect()}
    assert first[1] == "Harbor Lights (1995)"
    assert len(first) == 13


def test_means_round_half_even_at_fifth_decimal(spark):
    means = {r.movie_id: r.rating for r in mean_rating(ratings_df(spark)).collect()}
    assert means[1] == 4.25
    assert means[8] == 3.35
    assert means[10] == 3.625
    assert 99 in means and 7 not in means


def test_full_report_layout(catalog):
    lines = [r.line for r in srch.full_report(catalog).orderBy("line_no").collect()]
    assert lines == EXPECTED_REPORT


@pytest.mark.parametrize("args,expected", EXPECTED_SEARCHES)
def test_searches(catalog, args, expected):
    hits = srch.search(catalog, **args).collect()
    assert [h.movie_id for h in hits] == expected
    blocks = [(h.block, h.rank) for h in hits]
    assert blocks == sorted(blocks)


def test_first_n_overall_is_stored_order(catalog):
    rows = srch.first_n_overall(catalog, 4).orderBy("position").collect()
    assert [r.movie_id for r in rows] == [2, 13, 13, 10]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_list_genres(catalog):
    rows = cat.list_genres(catalog).orderBy("position").collect()
    assert [r.genre for r in rows] == ["Action", "Children", "Comedy", "Drama", "Romance",
                                       "Sci-Fi"]


def test_shown_ratings_use_single_precision(catalog):
    shown = {(r.movie_id, r.genre): r.shown for r in srch.display_ratings(catalog).collect()}
    assert shown[(1, "Drama")] == 4.2
    assert shown[(2, "Action")] == 3.8
    assert shown[(8, "Comedy")] == 3.3
    assert shown[(10, "Children")] == 3.6


def test_catalog_position_and_rank_agree(catalog):
    pos = cat.catalog_position(catalog).orderBy("position").collect()
    assert [p.position for p in pos] == list(range(1, len(pos) + 1))
    ranks = cat.rank_in_genre(catalog)
    firsts = ranks.where(F.col("rank") == 1).orderBy("genre_key").collect()
    assert [r.movie_id for r in firsts] == [2, 10, 8, 9, 1, 3]
