"""A stored catalog that takes in new deliveries without being rebuilt.

Films, vote sums and catalog rows lie in film buckets (:mod:`reelrank.sources.buckets`)
and are committed together, so a delivery counts wholly or not at all.  Merging one
reads and writes only the buckets of the films it names; the result equals a rebuild
from everything delivered so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.catalog import catalog_from
from reelrank.operators.history import upsert_sums
from reelrank.operators.staging import insert_missing, means_from_sums, vote_sums
from reelrank.plans.workspace import materialize
from reelrank.sources.buckets import BUCKETS, FilmBuckets
from reelrank.sources.store import STAGED_FILMS_SCHEMA
from reelrank.sources.tables import CATALOG_SCHEMA

SUMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("votes", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])
TABLES = {"films": STAGED_FILMS_SCHEMA, "sums": SUMS_SCHEMA, "catalog": CATALOG_SCHEMA}


def live_tables(spark: SparkSession, root: str, buckets: int = BUCKETS) -> FilmBuckets:
    """The films, vote sums and catalog stored under ``root``."""
    return FilmBuckets(spark, root, TABLES, buckets)


def fill(store: FilmBuckets, films: DataFrame, sums: DataFrame) -> int:
    """Store first-delivered film records and per-film vote sums with the catalog they make."""
    films, sums = (materialize(df, "live-tables") for df in (films.select("movie_id", "title", "genres"), sums.where("votes > 0")))
    return store.replace({"films": films, "sums": sums, "catalog": catalog_from(films, means_from_sums(sums))})


def merge_delivery(store: FilmBuckets, films: DataFrame | None = None, votes: DataFrame | None = None) -> int:
    """Merge first-delivered film records, votes, or both; returns the stored version.

    A film id that is already stored keeps its record.  Votes on films that are not
    known yet are kept and count once the film is delivered.
    """
    new = None if films is None else materialize(films.select("movie_id", "title", "genres"), "new-films")
    new = store.spark.createDataFrame([], STAGED_FILMS_SCHEMA) if new is None else new
    batch = store.spark.createDataFrame([], SUMS_SCHEMA) if votes is None else materialize(vote_sums(votes), "new-votes")

    def change(films: DataFrame, sums: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
        added = new.join(films.select("movie_id"), "movie_id", "left_anti")
        merged, rows = upsert_sums(insert_missing(films, new), sums, catalog, batch, added)
        return {"sums": merged, "catalog": rows} | ({} if added.isEmpty() else {"films": insert_missing(films, new)})

    return store.rewrite(batch.select("movie_id").union(new.select("movie_id")).where(F.col("movie_id").isNotNull()), change)
