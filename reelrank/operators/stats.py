"""Vote and catalog statistics.

Votes are the large input and a single film may draw a tenth of them, so
every statistic that joins votes to films first reduces the votes by
``movie_id`` (partial aggregation runs before the shuffle) and joins the
reduced rows, never the raw vote log.  Distinct counts are two-level
aggregations: votes are first reduced per (group, value) pair, then the
pairs are counted per group, so a hot group costs one partial row per
partition and pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import rank_order
from reelrank.functions.ratings import quantize_rating
from reelrank.functions.timeutil import utc_date, utc_year
from reelrank.operators.catalog import explode_genres
from reelrank.operators.numbering import top_n_within
from reelrank.operators.staging import vote_sums

SALTS = 16


def _voted() -> Column:
    return F.col("rating").isNotNull()


def _pair_totals(ratings: DataFrame, keys: list) -> DataFrame:
    """First level of a two-level aggregation: rows, votes, vote sum and times per key tuple."""
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count("rating").alias("n"),
        F.sum("rating").alias("s"), F.min("ts").alias("t0"), F.max("ts").alias("t1"))


def vote_counts_per_movie(ratings: DataFrame) -> DataFrame:
    """Rows, non-null votes, distinct voters and first/last vote time per film id.

    Votes are first reduced per (film, voter) pair; counting those pairs per
    film then gives the distinct voters without a second copy of the votes.
    """
    pairs = _pair_totals(ratings, ["movie_id", "user_id"])
    return pairs.groupBy("movie_id").agg(
        F.sum("rows").alias("row_count"), F.sum("n").alias("votes"),
        F.count(F.lit(1)).alias("voters"), F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"))


def votes_per_year(ratings: DataFrame) -> DataFrame:
    """Rows, votes, voters and mean vote per UTC year of the vote time (null year kept)."""
    pairs = _pair_totals(ratings.withColumn("year", utc_year("ts")), ["year", "user_id"])
    return pairs.groupBy("year").agg(
        F.sum("rows").alias("row_count"), F.sum("n").alias("votes"),
        F.count(F.lit(1)).alias("voters"), (F.sum("s") / F.sum("n")).alias("mean_rating"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per voter: rows, votes, distinct films, mean vote, first and last vote time."""
    pairs = _pair_totals(ratings, ["user_id", "movie_id"])
    return pairs.groupBy("user_id").agg(
        F.sum("rows").alias("row_count"), F.sum("n").alias("votes"),
        F.count(F.lit(1)).alias("films"), (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))


def film_genre_keys(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre_key)`` of first-delivered films with a genre list."""
    return explode_genres(movies).select("movie_id", "genre_key").distinct()


def rating_histogram_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of votes per genre key and vote value; each film counts once per distinct key."""
    per_film = (ratings.where(_voted()).groupBy("movie_id", "rating")
                .agg(F.count(F.lit(1)).alias("votes")))
    joined = per_film.join(film_genre_keys(movies), "movie_id")
    return joined.groupBy("genre_key", "rating").agg(F.sum("votes").alias("votes"))


def voter_genre_preferences(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per voter and genre key: number of votes and mean vote value.

    The voters of a film that many voted on are dealt over salts, so that many tasks join them.
    """
    per_pair = (ratings.where(_voted()).groupBy("user_id", "movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    keys = film_genre_keys(movies).select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = per_pair.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(keys, ["movie_id", "salt"])
    return (joined.groupBy("user_id", "genre_key")
            .agg(F.sum("n").alias("votes"), F.sum("s").alias("__s"))
            .select("user_id", "genre_key", "votes",
                    (F.col("__s") / F.col("votes")).alias("mean_rating")))


def genre_summary(catalog_with_votes: DataFrame) -> DataFrame:
    """Per genre key: distinct films, rows, votes behind the films and their average mean."""
    per_film = (catalog_with_votes.groupBy("genre_key", "movie_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.first("votes").alias("votes"),
                     F.first("rating").alias("rating")))
    return per_film.groupBy("genre_key").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("rows").alias("row_count"),
        F.sum("votes").alias("votes"),
        F.avg("rating").alias("avg_rating"))


def best_per_decade_genre(catalog: DataFrame) -> DataFrame:
    """The first catalog row in rank order of every (release decade, genre key)."""
    with_decade = catalog.withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
    w = Window.partitionBy("decade", "genre_key").orderBy(*rank_order())
    best = with_decade.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return best.select("decade", "genre_key", "movie_id", "title", "year", "rating")


def most_voted_per_genre(catalog_with_votes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` films with most votes in every genre key, ties by smaller id."""
    films = catalog_with_votes.select("genre_key", "movie_id", "votes", "rating").distinct()
    order = [F.col("votes").desc(), F.col("movie_id").asc()]
    return top_n_within(films, "genre_key", order, n, "rank").select(
        "genre_key", F.col("rank").cast("int").alias("rank"), "movie_id", "votes", "rating")


def releases_per_year_genre(catalog: DataFrame) -> DataFrame:
    """Distinct catalog films per release year and genre key."""
    return catalog.groupBy("year", "genre_key").agg(F.countDistinct("movie_id").alias("films"))


def genre_pair_counts(catalog: DataFrame) -> DataFrame:
    """Films listing both genres, per unordered pair of different genre keys.

    Pairs are formed inside one film's own (short) genre set with array
    functions, so no join is needed.
    """
    sets = catalog.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_key")).alias("k"))
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "k", lambda a, i: F.transform(F.slice("k", i + 2, F.size("k")),
                                      lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))
    )).alias("p"))
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("films"))


def genre_vote_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre key and UTC year of the vote: number of votes and mean vote.

    A film's votes count once for every distinct genre key of the film; votes
    without a time are left out.  Votes are reduced per (film, year) first.
    """
    per_film = (ratings.where(_voted() & F.col("ts").isNotNull())
                .groupBy("movie_id", utc_year("ts").alias("year"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    joined = per_film.join(film_genre_keys(movies), "movie_id")
    return (joined.groupBy("genre_key", "year")
            .agg(F.sum("n").alias("votes"), F.sum("s").alias("__s"))
            .select("genre_key", "year", "votes", (F.col("__s") / F.col("votes")).alias("mean_rating")))


def top_n_per_genre_bayesian(catalog_with_votes: DataFrame, ratings: DataFrame, n: int = 3,
                             prior_votes: float = 10.0) -> DataFrame:
    """Best ``n`` films per genre by Bayesian average instead of the raw mean.

    score = (votes * mean + prior_votes * C) / (votes + prior_votes), where C
    is the mean of all non-null votes: a film with one perfect vote no longer
    outranks a film loved by hundreds.  Ties by more votes, then smaller id.
    """
    # The overall mean comes from the same per-film sums the catalog is built
    # from, so the vote log is aggregated once.
    sums = vote_sums(ratings)
    overall = sums.select(F.sum("rating_sum") / F.sum("votes")).scalar()
    scored = catalog_with_votes.withColumn(
        "score", (F.col("votes") * F.col("rating") + F.lit(prior_votes) * overall)
        / (F.col("votes") + F.lit(prior_votes)))
    order = [F.col("score").desc(), F.col("votes").desc(), F.col("movie_id").asc(),
             F.col("genre").asc()]
    ranked = top_n_within(scored, "genre_key", order, n, "rank")
    blocks = ranked.select("genre_key").distinct().select(
        "genre_key", F.dense_rank().over(Window.orderBy("genre_key")).cast("int").alias("block"))
    return ranked.join(blocks, "genre_key").select(
        "block", F.col("rank").cast("int").alias("rank"), "genre", "movie_id", "title", "year",
        "votes", "score")


def voter_retention(ratings: DataFrame) -> DataFrame:
    """Of the voters who started in a year, how many voted in each later year.

    Votes are reduced to the set of years of each voter before they are counted.
    """
    voters = (ratings.where(F.col("ts").isNotNull()).groupBy("user_id")
              .agg(F.collect_set(utc_year("ts")).alias("years")))
    active = (voters.select(F.array_min("years").alias("cohort"), F.explode("years").alias("year"))
              .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active")))
    # All of a cohort vote in its first year.  The window runs over one row per cohort and year.
    size = F.max(F.when(F.col("year") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "year", size.alias("cohort_size"), "active", (F.col("active") / size).alias("share"))


def rating_restatements(arrivals: DataFrame) -> DataFrame:
    """Films and months whose mean changed by votes that arrived after the month's end.

    A vote counts as settled from the month it was cast in, and as published from
    the month by whose end it had also arrived.  Votes are summed per film and
    month first; running totals over a film's months then give both means, and a
    difference lasts until the film's next month with a change.
    """
    def month(ts: str) -> Column:
        return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1

    votes = arrivals.where(F.col("rating").isNotNull() & F.col("ts").isNotNull()).select(
        "movie_id", "rating", month("ts").alias("cast_in"), month("arrived_at").alias("arrived_in"))
    counted = F.explode(F.array(
        F.struct(F.col("cast_in").alias("month_no"), F.lit(True).alias("settled")),
        F.struct(F.when(F.col("arrived_in").isNotNull(), F.greatest("cast_in", "arrived_in")).alias("month_no"), F.lit(False).alias("settled"))))
    sums = (votes.select("movie_id", "rating", counted.alias("c")).where("c.month_no is not null")
            .groupBy("movie_id", F.col("c.month_no").alias("month_no"))
            .agg(F.count_if("c.settled").alias("settled"), F.sum(F.when(F.col("c.settled"), F.col("rating")).otherwise(0.0)).alias("settled_sum"),
                 F.count_if(~F.col("c.settled")).alias("published"), F.sum(F.when(~F.col("c.settled"), F.col("rating")).otherwise(0.0)).alias("published_sum")))
    months = Window.partitionBy("movie_id").orderBy("month_no")
    totals = sums.select("movie_id", "month_no", F.lead("month_no", 1).over(months).alias("next"),
                         *[F.sum(c).over(months).alias(c) for c in ("settled", "settled_sum", "published", "published_sum")])
    changed = totals.where("settled != published").withColumn(
        "month_no", F.explode(F.sequence("month_no", F.coalesce(F.col("next") - 1, "month_no"))))

    def mean(kind: str) -> Column:
        return F.when(F.col(kind) > 0, quantize_rating(F.col(f"{kind}_sum") / F.col(kind))).alias(f"{kind}_rating")

    return changed.select(
        "movie_id", F.make_date(F.floor(F.col("month_no") / 12).cast("int"), F.col("month_no") % 12 + 1, F.lit(1)).alias("month"),
        F.col("published").alias("published_votes"), F.col("settled").alias("settled_votes"), mean("published"), mean("settled"))
