"""Numeric expressions: thresholds, exact means and percentage change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(c, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First matching ``value >= threshold`` wins; NULL takes the default.

    ``thresholds`` is ordered from the highest bound down, e.g.
    ``[(200, "High"), (100, "Medium")]`` with default ``"Low"``.
    """
    value = _col(c)
    expr = None
    for bound, label in thresholds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def exact_mean(c, in_type: str = "decimal(10,1)", scale: int = 2) -> Column:
    """Mean of the non-NULL values, computed in decimal and rounded half away from zero.

    Measurements stored as doubles with one decimal are first made exact
    decimals, so 0.1 + 0.2 is 0.3 and a .xx5 mean rounds up as written.
    NULL when no value counts.
    """
    value = _col(c).cast(in_type)
    total = F.sum(value).cast("decimal(30,1)")
    n = F.count(value).cast("decimal(20,0)")
    return F.round(F.try_divide(total, F.nullif(n, F.lit(0).cast("decimal(20,0)"))), scale)


def exact_sum(c, in_type: str = "decimal(10,1)", scale: int = 2) -> Column:
    """Sum of the non-NULL values in exact decimal, NULL when none count."""
    return F.round(F.sum(_col(c).cast(in_type)), scale)


def pct_change(current, previous, scale: int = 2) -> Column:
    """``100 * (current - previous) / previous`` rounded half away from zero.

    NULL when the previous value is NULL or zero (no division by zero).
    """
    cur, prev = _col(current), _col(previous)
    ratio = F.try_divide((cur - prev) * F.lit(100), F.nullif(prev, F.lit(0)))
    return F.round(ratio, scale)


def zero_if_null(c, type_name: str = "decimal(18,2)") -> Column:
    """NULL becomes 0 of the given type; an empty sum is reported as 0."""
    return F.coalesce(_col(c), F.lit(0).cast(type_name))
