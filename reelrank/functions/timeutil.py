"""UTC calendar arithmetic that does not depend on the session time zone.

Vote times are instants.  Calendar years, days and weeks are defined in UTC,
so they are derived from microseconds since the epoch instead of the
session-local wall clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, as a date."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def week_start(day: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    d = _col(day)
    # dayofweek: 1 = Sunday ... 7 = Saturday, so Monday is 0 days back.
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def micros_at(year: int, month: int = 1, day: int = 1) -> int:
    """Microseconds since the epoch of midnight UTC on the given date."""
    delta = _dt.datetime(year, month, day, tzinfo=_dt.timezone.utc) - _dt.datetime(
        1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000


def before(ts: Column | str, year: int, month: int = 1, day: int = 1) -> Column:
    """True when the instant lies strictly before midnight UTC of the date."""
    return utc_micros(ts) < F.lit(micros_at(year, month, day))
