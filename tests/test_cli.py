"""The command line: refresh from CSV files, then print a search report."""

from __future__ import annotations

import os

from test_csv_files import _write

from fixture_data import EXPECTED_REPORT
from reelrank.__main__ import main


def test_refresh_then_search(spark, scratch, capsys):
    movies, ratings = _write(scratch)
    target = os.path.join(scratch, "catalog")
    assert main(["refresh", "--movies", movies, "--ratings", ratings, "--target", target]) == 0
    capsys.readouterr()
    assert main(["search", "--target", target]) == 0
    assert capsys.readouterr().out.splitlines() == EXPECTED_REPORT
    assert main(["search", "--target", target, "-N", "1", "-reg", "war",
                 "-g", "Drama|Children"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines == ["genre,title,year,rating", 'Children,"Backward Glance",1937,3.6',
                     'Drama,"Reward, The (La récompense)",1990,3.8']


def test_merge_new_files_into_a_refreshed_catalog(spark, scratch, capsys):
    movies, ratings = _write(scratch)
    target = os.path.join(scratch, "catalog")
    main(["refresh", "--movies", movies, "--ratings", ratings, "--target", target])
    new = os.path.join(scratch, "new.csv")
    with open(new, "w", encoding="utf-8") as f:
        f.write("movieId,title,genres\n9001,Newly Made (2020),War\n")
    votes = os.path.join(scratch, "votes.csv")
    with open(votes, "w", encoding="utf-8") as f:
        f.write("userId,movieId,rating,timestamp\n1,9001,5,1\n")
    assert main(["merge", "--ratings", votes, "--target", target]) == 0
    assert main(["merge", "--movies", new, "--target", target]) == 0
    capsys.readouterr()
    main(["search", "--target", target, "-reg", "Newly"])
    assert capsys.readouterr().out.splitlines() == ["genre,title,year,rating", 'War,"Newly Made",2020,5.0']
