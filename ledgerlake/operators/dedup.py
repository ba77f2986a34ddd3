"""Picking one row per key, flagging repeats and finding conflicting keys.

A key may be very hot (one customer or one set of copies can hold a large
share of all rows), so nothing here gathers a key's rows into one task:
choosing a row per key is a ``max``/``min`` over a struct, which Spark
aggregates partially on every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Copies of one row that a task writes out together.
COPIES_AT_ONCE = 10_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    newest: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest (``newest``) or smallest ``order``.

    ``order`` is a list of columns or expressions compared left to right; a
    NULL compares lower than any value.  The remaining columns break any
    leftover tie, so the pick is deterministic.  Runs as a partial + final
    aggregation, so a hot key is reduced on each map task before the shuffle.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_exprs = [e.alias(f"_o{i}") for i, e in enumerate(_cols(order))]
    # A column that is ordered by is packed once; these rows are sorted in memory.
    place = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    packed = F.struct(*order_exprs, *[F.col(c) for c in columns if c not in place])
    agg = F.max(packed) if newest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{place.get(c, c)}").alias(c) for c in columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The earliest row per key by ``order`` (insert-only loads keep the first version)."""
    return pick_per_key(df, keys, order, newest=False)


def latest(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The newest row per key by ``order`` (upserts keep the last version)."""
    return pick_per_key(df, keys, order, newest=True)


def flag_repeats(df: DataFrame, row_id: Sequence[Column] = (), name: str = "is_repeat") -> DataFrame:
    """Add ``name``: False on one row of each set of identical rows, True on the rest.

    Identical means equal in every column, NULL equal to NULL.  Such rows can't
    be told apart, so each set is counted and written out again that many times:
    the table is read and shuffled once.  Copies are combined on every map task
    before the shuffle, and a set of more than ``COPIES_AT_ONCE`` is written out
    by several tasks, a part each.  As in any grouping, a float -0.0 comes back
    as 0.0.

    ``row_id`` has no effect; it is still accepted from callers that pass it.
    """
    cols = df.columns
    sets = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_last"))
    step = F.lit(COPIES_AT_ONCE)
    small = sets.where(F.col("_last") <= step).withColumn("_first", F.lit(1))
    parts = sets.where(F.col("_last") > step).withColumn("_first", F.explode(F.sequence(F.lit(1), "_last", step)))
    spread = parts.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    copies = F.sequence("_first", F.least("_last", F.col("_first") + step - 1))
    numbered = small.unionByName(spread).select(*cols, F.explode(copies).alias("_copy"))
    return numbered.select(*cols, (F.col("_copy") > 1).alias(name))


def conflicting_keys(df: DataFrame, keys: Sequence[str], name: str = "versions") -> DataFrame:
    """Keys that still have two or more distinct rows once exact repeats are gone."""
    return (
        df.distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )
