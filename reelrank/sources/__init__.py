"""Sources and sinks: delivered tables, CSV lines, zip archives, stored tables."""

from reelrank.sources.tables import (
    CATALOG_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_archives,
    read_movie_lines,
    read_movies,
    read_rating_lines,
    read_ratings,
    read_searches,
    read_table,
)

__all__ = [
    "CATALOG_SCHEMA",
    "MOVIES_SCHEMA",
    "RATINGS_SCHEMA",
    "read_archives",
    "read_movie_lines",
    "read_movies",
    "read_rating_lines",
    "read_ratings",
    "read_searches",
    "read_table",
]
