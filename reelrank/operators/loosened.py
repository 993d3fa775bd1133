"""What searches without a result would find if one of their filters were loosened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.requests import EVERY_TITLE, with_pattern_check
from reelrank.plans.workspace import materialize

SALTS = 16
_FILTER = ["pattern", "year_from", "year_to", "wanted"]


def _filter_name() -> Column:
    """A filter as text, in which missing values are equal."""
    return F.to_json(F.struct(*_FILTER)).alias("filter")


def catalog_films(catalog: DataFrame) -> DataFrame:
    """``movie_id, title, year, genre_keys``: one row per film of the catalog."""
    return catalog.groupBy("movie_id").agg(F.first("title").alias("title"), F.first("year").alias("year"),
                                           F.sort_array(F.collect_set("genre_key")).alias("genre_keys"))


def films_found(filters: DataFrame, films: DataFrame) -> DataFrame:
    """``filter, films``: how many films pass each filter that any film passes.

    Each distinct pattern is matched once with every title, in blocks of films.  What it matches
    is reduced to counts per year and set of genres, and these to counts per year for each
    wanted set of genres; filters that differ in their years only share those.
    """
    asked = filters.select(_filter_name(), *_FILTER).distinct()
    blocks = int(films.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = asked.select("pattern").distinct().select("pattern", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    placed = films.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    matched = patterns.join(placed, "block").where(F.regexp_like(F.col("title"), F.col("pattern")))
    counts = matched.groupBy("pattern", "year", "genre_keys").agg(F.count(F.lit(1)).alias("films"))
    # Most filters may share one pattern, so its counts are dealt over salts.
    counts = counts.withColumn("salt", F.pmod(F.xxhash64("year", "genre_keys"), F.lit(SALTS)).cast("int"))
    # As text, pattern and genres are a join key in which missing genres are equal.
    asked = asked.withColumn("kind", F.to_json(F.struct("pattern", "wanted")))
    kinds = asked.select("kind", "pattern", "wanted").distinct()
    salted = kinds.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    per_year = (salted.join(counts, ["pattern", "salt"]).where(F.col("wanted").isNull() | F.arrays_overlap("wanted", "genre_keys"))
                .groupBy("kind", "year").agg(F.sum("films").alias("films"))
                .groupBy("kind").agg(F.collect_list(F.struct("year", "films")).alias("years")))

    def in_years(y: Column) -> Column:
        return ((F.col("year_from").isNull() | (y["year"] >= F.col("year_from")))
                & (F.col("year_to").isNull() | (y["year"] <= F.col("year_to"))))

    films = F.aggregate(F.filter("years", in_years), F.lit(0).cast("long"), lambda total, y: total + y["films"])
    return asked.join(per_year, "kind").select("filter", films.alias("films")).where("films > 0")


def explain_empty_searches(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """``search_id, change, films`` for searches that find nothing though they ask for rows.

    ``change`` loosens one filter and leaves the others: ``ignore_case`` (the pattern matches
    letters of either case), ``no_regex``, ``no_years`` or ``no_genres``.  Each search gets the
    changes that apply to it, with the number of different films it would find then, whatever its N.
    An invalid pattern matches no title.
    """
    films = materialize(catalog_films(catalog), "catalog-films")
    typed = F.col("genres").isNotNull() & (F.col("genres") != "")
    asked = with_pattern_check(searches).where(F.col("n").isNull() | (F.col("n") > 0)).select(
        "search_id", F.col("regex").isNotNull().alias("has_regex"), F.coalesce("pattern_ok", F.lit(True)).alias("valid"),
        F.coalesce("regex", F.lit(EVERY_TITLE)).alias("pattern"), "year_from", "year_to",
        F.when(typed, F.array_distinct(F.array_sort(F.split(F.upper("genres"), "\\|", -1)))).alias("wanted"))
    asked = materialize(asked, "searches")
    found = films_found(asked.where("valid"), films).select("filter")
    empty = asked.select("*", _filter_name()).join(found, "filter", "left_anti")

    def change(name: str, applies: Column, **loose: Column) -> Column:
        values = [loose.get(c, F.col(c)).alias(c) for c in _FILTER]
        return F.when(applies, F.struct(F.lit(name).alias("change"), *values))

    no_year = F.lit(None).cast("int")
    changes = F.array(
        change("ignore_case", F.col("has_regex"), pattern=F.concat(F.lit("(?iu)"), F.col("pattern"))),
        change("no_regex", F.col("has_regex"), pattern=F.lit(EVERY_TITLE)),
        change("no_years", F.col("year_from").isNotNull() | F.col("year_to").isNotNull(), year_from=no_year, year_to=no_year),
        change("no_genres", F.col("wanted").isNotNull(), wanted=F.lit(None).cast("array<string>")))
    loosened = empty.select("search_id", "valid", F.explode(changes).alias("c")).where("c is not null").select("search_id", "valid", "c.*")
    loosened = materialize(loosened.select("*", _filter_name()), "loosened-searches")
    counts = films_found(loosened.where("valid or change = 'no_regex'"), films)
    count = F.when(F.col("valid") | (F.col("change") == "no_regex"), F.col("films"))
    return loosened.join(counts, "filter", "left").select("search_id", "change", F.coalesce(count, F.lit(0)).cast("long").alias("films"))
