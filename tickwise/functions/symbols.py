"""Folding mistyped ticker text onto known tickers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s.strip()).upper())


def folded_symbol(text: Column) -> Column:
    """Ticker text with surrounding white space removed, Unicode NFKC
    normalization applied (full-width letters become ASCII) and upper-cased.

    Spark has no NFKC function, so this is an Arrow-batched pandas UDF; callers
    apply it to distinct texts only, never per message.
    """
    return _fold(text)
