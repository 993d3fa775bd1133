"""Tables as folders of part files, and inputs of unusual size or content."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from reelrank.operators.catalog import build_catalog_with_limits
from reelrank.operators.numbering import top_n_within
from reelrank.sources import store


def _copy(spark, base, folder, names, parts, rows=None):
    for name in names:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        (df if rows is None else df.limit(rows)).repartition(parts).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("rated", [True, False])
def test_long_title_fails_only_a_kept_film(spark, rated):
    films = spark.createDataFrame([(1, "T" * 192 + " (2000)", "Drama", 1), (2, "Short (2001)", "Drama", 2)],
                                  "movie_id long, title string, genres string, pos long")
    votes = spark.createDataFrame([(1, 1 if rated else 2, 4.0), (1, 2, 3.0)], "user_id long, movie_id long, rating double")
    catalog = build_catalog_with_limits(films, votes.withColumn("ts", F.current_timestamp()))
    if rated:
        with pytest.raises(PySparkException):
            catalog.collect()
    else:
        assert [r.title for r in catalog.collect()] == ["Short"]


def test_report_csv_returns_every_title(spark, scratch):
    titles = ["", " ", 'say "hi"', "back\\slash", "a,b", '""']
    report = spark.createDataFrame(list(enumerate(titles)), "n int, title string")
    store.write_report_csv(report.withColumn("line", F.col("n")), f"{scratch}/r", ["line"])
    assert [r.title for r in store.read_report_csv(spark, f"{scratch}/r", report.schema).orderBy("n").collect()] == titles


def test_top_n_beyond_the_group_limit(spark):
    rows = spark.range(5000).select((F.col("id") % 2).alias("g"), "id")
    top = top_n_within(rows, "g", [F.col("id").desc()], 2000)
    assert top.count() == 4000 and top.agg(F.min("id")).first()[0] == 1000
    assert "WindowExec" not in top._jdf.queryExecution().executedPlan().toString()
