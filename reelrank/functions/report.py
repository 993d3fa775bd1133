"""Text layout of a search report.

One header line, then one line per hit: genre, the title in double quotes
(inner quotes and commas written as they are), the year and the shown rating
with exactly one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_HEADER = "genre,title,year,rating"


def report_line(genre: str = "genre", title: str = "title", year: str = "year",
                rating: str = "rating") -> Column:
    """``genre,"title",year,rating`` with the rating already rounded to one decimal."""
    return F.format_string('%s,"%s",%d,%.1f', F.col(genre), F.col(title), F.col(year),
                           F.col(rating))
