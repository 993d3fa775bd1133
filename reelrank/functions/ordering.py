"""Rank order of catalog rows inside one genre.

Best mean first, newer films first on equal means, then the title ignoring
case, then the film id and the genre spelling so that the order is total up
to identical rows.  Strings compare by code point in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_ORDER_COLUMNS = ("rating", "year", "title", "movie_id", "genre")


def rank_order(prefix: str = "") -> list[Column]:
    """Sort expressions of the rank order; ``prefix`` qualifies the columns."""
    p = prefix
    return [
        F.col(f"{p}rating").desc(),
        F.col(f"{p}year").desc(),
        F.upper(F.col(f"{p}title")).asc(),
        F.col(f"{p}movie_id").asc(),
        F.col(f"{p}genre").asc(),
    ]
