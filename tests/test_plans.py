"""Physical plans: pruned scans, pushed filters, group limits, no Python in the hot path."""

from __future__ import annotations

import os

from reelrank.operators import catalog as cat
from reelrank.operators.search import search
from reelrank.sources.store import read_partitioned_catalog, write_partitioned_catalog
from reelrank.sources.tables import read_movies, read_ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_reads_only_needed_vote_columns(spark, sf0001):
    catalog = cat.build_catalog(read_movies(spark, sf0001), read_ratings(spark, sf0001))
    plan = plan_text(catalog)
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "IsNotNull(rating)" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_uses_group_limit(spark, sf0001):
    catalog = cat.build_catalog(read_movies(spark, sf0001), read_ratings(spark, sf0001))
    plan = plan_text(search(catalog, n=3))
    assert "WindowGroupLimit" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_stored_catalog_prunes_genres_and_pushes_years(spark, sf0001, scratch):
    catalog = cat.build_catalog(read_movies(spark, sf0001), read_ratings(spark, sf0001))
    path = os.path.join(scratch, "catalog")
    write_partitioned_catalog(catalog, path)
    stored = read_partitioned_catalog(spark, path)
    hits = search(stored, n=10, year_from=1990, year_to=2010, genres="Drama|Children")
    plan = plan_text(hits)
    assert "PartitionFilters: [genre_key#" in plan
    assert "IN (CHILDREN,DRAMA)" in plan
    assert "GreaterThanOrEqual(year,1990)" in plan and "LessThanOrEqual(year,2010)" in plan
    assert hits.count() > 0


def _all_plans(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_genre_search_aggregates_votes_once(spark, sf0001):
    from reelrank.plans import search_jobs

    df = search_jobs.search_top3_per_genre(spark, sf0001)
    df.collect()
    plan = _all_plans(df)
    assert "ratings.parquet" not in plan
