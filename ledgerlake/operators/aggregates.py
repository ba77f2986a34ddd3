"""Aggregations: grouped totals, salted two-stage sums, frequencies and lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    partials: dict[str, Column],
    merges: dict[str, callable],
    salts: int = 16,
    salt_of: Column | None = None,
) -> DataFrame:
    """Aggregate in two stages over ``salts`` sub-groups per key.

    Stage one groups by key and a salt, so one hot key spreads over ``salts``
    tasks; stage two merges the partial results per key.  ``partials`` maps a
    name to a partial aggregate, ``merges`` maps the same name to the function
    that merges it (``F.sum`` for sums and counts, ``F.max`` for a max).  The
    salt is a hash of ``salt_of`` (any column that varies within a key) so the
    result is the same however rows are spread over tasks.
    """
    salt_expr = salt_of if salt_of is not None else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_expr), F.lit(salts)))
    stage1 = salted.groupBy(*keys, "_salt").agg(*[e.alias(n) for n, e in partials.items()])
    return stage1.groupBy(*keys).agg(*[merges[n](F.col(n)).alias(n) for n in partials])


def sorted_distinct_list(col: str, sep: str = ", ") -> Column:
    """The distinct non-NULL values of a group, sorted by code point and joined.

    ``collect_set`` is deduplicated on the map side, so its size is bounded by
    the number of distinct values, not by the group's row count.
    """
    return F.array_join(F.array_sort(F.collect_set(F.col(col))), sep)


def totals(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One-row whole-table aggregate."""
    return df.agg(*[e.alias(n) for n, e in measures.items()])
