"""Searches without a result: loosened ones find as many films as when they are run as searches."""

from __future__ import annotations

import pytest

from reelrank.operators.loosened import explain_empty_searches
from reelrank.sources.tables import CATALOG_SCHEMA, SEARCHES_SCHEMA


def _loosened(s) -> dict[str, dict]:
    changes = {}
    if s["regex"] is not None:
        changes |= {"ignore_case": {"regex": "(?iu)" + s["regex"]}, "no_regex": {"regex": None}}
    if s["year_from"] is not None or s["year_to"] is not None:
        changes["no_years"] = {"year_from": None, "year_to": None}
    if s["genres"]:
        changes["no_genres"] = {"genres": None}
    return changes


def test_letters_of_either_case_and_invalid_patterns(spark):
    catalog = spark.createDataFrame([(1, "Élan", 1999, g, g.upper(), 3.0) for g in ("War", "Drama")] + [(2, "Plan", 2001, "Drama", "DRAMA", 4.0)], CATALOG_SCHEMA)
    rows = [(1, None, 3, "éLAN", None, None, ""), (2, None, None, "(", 2000, None, "drama"), (3, None, 0, "x", None, None, None),
            (4, None, 1, None, 2005, 2000, None), (5, None, 1, "lan", None, None, "war"), (6, None, 1, None, None, None, "Western|War ")]
    got = explain_empty_searches(spark.createDataFrame(rows, SEARCHES_SCHEMA), catalog)
    assert set(map(tuple, got.collect())) == {
        (1, "ignore_case", 1), (1, "no_regex", 2), (2, "ignore_case", 0), (2, "no_regex", 1), (2, "no_years", 0), (2, "no_genres", 0),
        (4, "no_years", 2), (6, "no_genres", 2)}
    assert explain_empty_searches(spark.createDataFrame([], SEARCHES_SCHEMA), catalog).count() == 0
