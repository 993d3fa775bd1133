"""Genre list helpers.

A film's genres arrive as one pipe-separated string.  Tokens are taken as
written (no trimming), compared ignoring case through an upper-case key, and
empty or all-blank tokens are not genres.  The literal ``(no genres listed)``
as the whole list means the film has no genres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the film list uses for a film without genres.
NO_GENRES = "(no genres listed)"

# Java regex for the list separator; an unescaped "|" would split between characters.
PIPE = "\\|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_key(genre: Column | str) -> Column:
    """Case-insensitive comparison key of a genre token."""
    return F.upper(_col(genre))


def has_genre_list(genres: Column | str) -> Column:
    """False for a null list or one that is exactly the no-genres marker (any case)."""
    g = _col(genres)
    return g.isNotNull() & (F.lower(g) != F.lit(NO_GENRES))


def split_genres(genres: Column | str) -> Column:
    """Array of all pieces between pipes, empty pieces included."""
    return F.split(_col(genres), PIPE, -1)


def is_blank_token(token: Column | str) -> Column:
    """True for an empty token or one made only of blanks (spaces and tabs)."""
    return _col(token).rlike("\\A[ \\t]*\\z")
