"""Comparison of texts that ignores accents and case."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's function by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def without_accents(text: str | None) -> str | None:
    """The text canonically decomposed, without its nonspacing marks."""
    if text is None or text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def _strip(texts: pd.Series) -> pd.Series:
    return texts.map(without_accents, na_action="ignore")


# Spark has no built-in Unicode decomposition.
_without_accents = F.pandas_udf(_strip, T.StringType())


def accentless_key(text: Column | str) -> Column:
    """Key under which texts that differ only in accents or case are equal; blanks count."""
    return F.upper(_without_accents(text))
