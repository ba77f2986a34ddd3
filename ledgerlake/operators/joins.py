"""Joins with the checks that keep them honest.

Strategy is left to the planner: with adaptive execution a side that turns
out small at run time is broadcast, and a skewed sort-merge partition is
split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyRepeatsError(ValueError):
    """The right side of a many-to-one join has a repeated key."""


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Non-NULL keys that occur on more than one row, with their row count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def guarded_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """A many-to-one join that refuses to run when the right key repeats.

    The check is one aggregate over the right side's keys; on failure the
    error names a few offending keys and no joined rows are produced.
    """
    dupes = repeated_keys(right.select(*on), on).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r[k] for k in on)) for r in dupes)
        raise KeyRepeatsError(f"right-hand key {list(on)} repeats, e.g. {shown}")
    return left.join(right, list(on), how)


def join_with_indicator(
    left: DataFrame, right: DataFrame, on: Sequence[str], name: str = "_merge"
) -> DataFrame:
    """Full join that tells "no match" from "matched with NULL values".

    ``name`` is ``both``, ``left_only`` or ``right_only``.
    """
    lm = left.withColumn("_in_left", F.lit(True))
    rm = right.withColumn("_in_right", F.lit(True))
    joined = lm.join(rm, list(on), "full")
    flag = (
        F.when(F.col("_in_left") & F.col("_in_right"), "both")
        .when(F.col("_in_left"), "left_only")
        .otherwise("right_only")
    )
    return joined.withColumn(name, flag).drop("_in_left", "_in_right")


def references_missing(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()
    )
    return child.where(F.col(child_key).isNotNull()).join(
        parents, F.col(child_key) == F.col("_parent_key"), "left_anti"
    )
