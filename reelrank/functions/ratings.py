"""Rounding of mean votes.

The stored mean keeps five decimals and is the sort key of every ranking.
Users see it with one decimal, computed from its single-precision value, so
a stored 3.35 (3.3499999 in single precision) shows as 3.3 and an exact tie
such as 4.25 goes to the even digit (4.2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantize_rating(mean: Column | str) -> Column:
    """Round to the nearest multiple of 0.00001, exact ties to the even digit."""
    return F.rint(_col(mean) * F.lit(100000.0)) / F.lit(100000.0)


def exact_sum(votes: Column | str) -> Column:
    """Sum of votes that is the same however they are dealt over tasks.

    Doubles such as 3.7 add up to different last digits in different orders, which
    can tip a mean that lies on a tie.  Each vote is therefore split into the nearest
    multiple of 1/1024, which doubles add exactly, and a rest, added as a whole number
    of 2^-42.  Half stars have no rest.
    """
    vote = _col(votes)
    even = F.rint(vote * F.lit(1024.0)) / F.lit(1024.0)
    rest = F.rint((vote - even) * F.lit(2.0**42)).cast("long")
    return F.sum(even) + F.sum(rest) / F.lit(2.0**42)


def display_rating(rating: Column | str) -> Column:
    """One-decimal rating shown to users: single precision, x10, half-even, /10.

    The float-to-double conversion is exact and so is the product with ten
    (24 + 4 significant bits), so ``rint`` sees the true single-precision value.
    """
    return F.rint(_col(rating).cast("float").cast("double") * F.lit(10.0)) / F.lit(10.0)
