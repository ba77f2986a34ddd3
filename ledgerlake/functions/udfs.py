"""Amount labels as Python functions, for callers that want the rule in Python.

The built-in ``when`` form (see the order amount category job) stays the
fast path: it runs inside generated code.  These are Arrow-batched pandas
UDFs, so rows cross to Python a batch at a time, never one by one.

The plain label follows Python's rule literally: comparing a missing amount
raises, so a NULL stops the query, where the built-in form quietly labels it
``low``.  The safe label gives a missing amount ``unknown``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIGH_AMOUNT = 150


class MissingAmountError(ValueError):
    """The plain amount label met a missing amount."""


def _labels(amounts: pd.Series) -> pd.Series:
    return pd.Series(np.where(amounts.astype("float64") >= HIGH_AMOUNT, "high", "low"), index=amounts.index)


@F.pandas_udf(T.StringType())
def _category(amounts: pd.Series) -> pd.Series:
    if amounts.isna().any():
        raise MissingAmountError("amount is missing; use the null-safe label")
    return _labels(amounts)


@F.pandas_udf(T.StringType())
def _category_safe(amounts: pd.Series) -> pd.Series:
    labels = _labels(amounts.fillna(0))
    return labels.where(amounts.notna(), "unknown")


def amount_category_udf(c) -> Column:
    """``high`` from 150 up, else ``low``; a NULL amount raises."""
    return _category(F.col(c) if isinstance(c, str) else c)


def amount_category_safe_udf(c) -> Column:
    """``high`` from 150 up, ``low`` below, ``unknown`` for a NULL amount."""
    return _category_safe(F.col(c) if isinstance(c, str) else c)
