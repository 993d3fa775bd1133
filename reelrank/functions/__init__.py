"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from reelrank.functions.titles import (
    YEAR_SUFFIX,
    clean_title,
    has_year_suffix,
    release_year,
)
from reelrank.functions.ratings import display_rating, quantize_rating
from reelrank.functions.genres import NO_GENRES, genre_key, has_genre_list, is_blank_token
from reelrank.functions.ordering import RANK_ORDER_COLUMNS, rank_order
from reelrank.functions.report import REPORT_HEADER, report_line
from reelrank.functions.timeutil import utc_date, utc_year, utc_micros, week_start

__all__ = [
    "YEAR_SUFFIX",
    "clean_title",
    "has_year_suffix",
    "release_year",
    "display_rating",
    "quantize_rating",
    "NO_GENRES",
    "genre_key",
    "has_genre_list",
    "is_blank_token",
    "RANK_ORDER_COLUMNS",
    "rank_order",
    "REPORT_HEADER",
    "report_line",
    "utc_date",
    "utc_year",
    "utc_micros",
    "week_start",
]
