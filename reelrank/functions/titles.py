"""Release-year suffix of a raw title.

A raw title such as ``"Heat (1995)"`` carries its release year as a suffix:
one white-space character (any Unicode white space, so a no-break space
counts), an opening parenthesis, exactly four ASCII digits, a closing
parenthesis and then any run of spaces, tabs or no-break spaces up to the very
end of the string.  Only that last suffix is removed, so
``"Remake (1980) (2012)"`` becomes ``"Remake (1980)"`` released in 2012, while
year ranges such as ``"(2006–2007)"`` or ``"Tight(1995)"`` carry no year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s Unicode-aware; \z is the absolute end of input
# (unlike $, which would also match before a trailing line break).
YEAR_SUFFIX = "(?U)\\s\\(([0-9]{4})\\)[ \\t\\u00A0]*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_year_suffix(title: Column | str) -> Column:
    """True when the title ends in a release-year suffix (null for a null title)."""
    return _col(title).rlike(YEAR_SUFFIX)


def clean_title(title: Column | str) -> Column:
    """The title without its release-year suffix; unchanged when it has none."""
    return F.regexp_replace(_col(title), YEAR_SUFFIX, "")


def release_year(title: Column | str) -> Column:
    """The four suffix digits as an int, or null when the title has no suffix."""
    t = _col(title)
    return F.when(t.rlike(YEAR_SUFFIX), F.regexp_extract(t, YEAR_SUFFIX, 1).cast("int"))
