"""A small hand-made film delivery with the tricky cases of the catalog rules.

All titles, ids and votes are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

# (movie_id, title, genres) in delivery order; movie 3's title ends in a blank.
MOVIES = [
    (1, "Harbor Lights (1995)", "Drama|Romance"),
    (2, "Reward, The (La récompense) (1990)", "Action|Drama"),
    (3, "Star Warden (2001) ", "Sci-Fi"),
    (4, "Untitled Pilot", "Drama"),
    (5, "Long Winter (2006–2007)", "Drama"),
    (6, "Blank Slate (2010)", "(no genres listed)"),
    (7, "Never Rated (1999)", "Drama"),
    (8, 'Say "Forward" (2000)', "Comedy||Drama|"),
    (9, "apple Orchard (1995)", "Drama"),
    (10, "Backward Glance (1937)", "Children"),
    (11, "Onward Again (1996)", "Children"),
    (12, "Tight(1995)", "Action"),
    (13, "Remake (1980) (2012)", "Action|Action"),
    (1, "Duplicate Key (1900)", "Horror"),
]

# movie_id -> votes
VOTES = {
    1: [4.0, 4.5],
    2: [3.5, 4.0],
    3: [5.0],
    4: [5.0],
    5: [5.0],
    6: [5.0],
    8: [3.5] * 7 + [3.0] * 3,
    9: [4.0, 4.5],
    10: [3.5, 3.5, 3.5, 4.0],
    11: [3.5, 3.5, 3.5, 3.5, 4.0],
    12: [5.0],
    13: [2.0],
    99: [3.0],
}


def movies_df(spark: SparkSession) -> DataFrame:
    rows = [(m, t, g, pos) for pos, (m, t, g) in enumerate(MOVIES, start=1)]
    return spark.createDataFrame(rows, MOVIES_SCHEMA)


def ratings_df(spark: SparkSession) -> DataFrame:
    rows = []
    user = 0
    for movie_id, votes in VOTES.items():
        for v in votes:
            user += 1
            rows.append((user, movie_id, v, None))
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


EXPECTED_REPORT = [
    "genre,title,year,rating",
    'Action,"Reward, The (La récompense)",1990,3.8',
    'Action,"Remake (1980)",2012,2.0',
    'Action,"Remake (1980)",2012,2.0',
    'Children,"Backward Glance",1937,3.6',
    'Children,"Onward Again",1996,3.6',
    'Comedy,"Say "Forward"",2000,3.3',
    'Drama,"apple Orchard",1995,4.2',
    'Drama,"Harbor Lights",1995,4.2',
    'Drama,"Reward, The (La récompense)",1990,3.8',
    'Drama,"Say "Forward"",2000,3.3',
    'Romance,"Harbor Lights",1995,4.2',
    'Sci-Fi,"Star Warden",2001,5.0',
]

# (search arguments, expected film ids in block then rank order)
EXPECTED_SEARCHES = [
    (dict(n=1), [2, 10, 8, 9, 1, 3]),
    (dict(regex="war"), [2, 10, 11, 8, 2, 8]),
    (dict(n=1, regex="war", genres=["Drama"]), [2]),
    (dict(year_from=1990, year_to=1995), [2, 9, 1, 2, 1]),
    (dict(n=1, genres=["Drama", "Children"]), [10, 9]),
    (dict(n=1, genres=["children", "Drama"]), [9, 10]),
    (dict(n=1, genres=["Drama", "Drama"]), [9, 9]),
    (dict(genres=["Western"]), []),
    (dict(regex="1995"), []),
    (dict(year_from=2000, year_to=1990), []),
    (dict(n=0), []),
]
