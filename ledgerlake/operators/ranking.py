"""Ranking, top-n and neighbour values without funnelling a group into one task.

Three shapes occur:

* top-n per group (``rank <= n`` or ``row_number <= n``): a window with a
  literal bound.  Spark plans a partial ``WindowGroupLimit`` on each map task
  before the shuffle, so a hot group sends at most ``n`` rows per task.
* ranks over a whole table: a window without ``PARTITION BY`` would run in a
  single task, so positions are computed from a range-partitioned sort plus
  per-partition row counts (``with_positions``), and rank/dense rank from
  aggregates over those positions.
* previous/next values and moving frames within a group: positions over the
  composite order (group key first) are cut into blocks of equal size, and the
  rows next to a border are copied into the neighbouring block.  Ordinary
  windows within a block then see all they need, and however large a group is,
  no task holds more than some blocks of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

_INDEX_MASK = (1 << 33) - 1

# Rows per block when a sorted table is cut up for windows.
BLOCK_ROWS = 10_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_positions(
    df: DataFrame,
    order: Sequence,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (end it with a unique key); each entry is a
    column or a sort expression such as ``F.col("amount").desc()``.  Rows are
    range-partitioned and sorted within partitions; a row's position is its
    index within its partition plus the row counts of all earlier partitions.
    The numbered rows are checkpointed, which fixes the positions for every
    later use.
    The per-partition count table has one row per partition, so it is
    broadcast with a proven size bound.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = _cols(order)
    ranged = df.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
    # The range partitioner samples its bounds anew on every evaluation, so the
    # tagged rows are written once to the shared checkpoint folder; the counts
    # and the rows then come from the same file, even after a lost executor.
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK))
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(name, F.col("_offset") + F.col("_index") + 1).drop(
        "_part", "_index", "_offset"
    )


def whole_table_ranks(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` over the whole table.

    ``row_number`` orders by ``value`` then ``tiebreak`` (ascending); ``rank``
    is the first row number of the value's tie group and ``dense_rank`` is the
    position of the value among the distinct values.  Each step is distributed.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    numbered = with_positions(df, [v, *[F.col(c).asc() for c in tiebreak]], "row_number")
    per_value = numbered.groupBy(value).agg(F.min("row_number").alias("rank"))
    dense = with_positions(per_value, [v], "dense_rank")
    return numbered.join(dense, value)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    n: int,
    method: str = "rank",
    name: str = "rank",
) -> DataFrame:
    """Rows numbered ``<= n`` within each group.

    ``method`` is ``rank`` (ties share a number and may return more than n
    rows), ``dense_rank`` or ``row_number`` (exactly at most n; ``order`` must
    then be total).  ``n`` stays a literal so Spark limits each group on the
    map side before the shuffle.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, fn().over(w)).where(F.col(name) <= n)


def _in_blocks(positioned: DataFrame, before: int, after: int) -> DataFrame:
    """Add ``_block`` and ``_own``: each block also gets ``before`` rows ahead of it and ``after`` behind it."""
    block, place = F.expr(f"(_pos - 1) div {BLOCK_ROWS}"), (F.col("_pos") - 1) % BLOCK_ROWS
    homes = F.array(
        F.struct(block.alias("block"), F.lit(True).alias("own")),
        F.struct(F.when(place >= BLOCK_ROWS - before, block + 1).alias("block"), F.lit(False).alias("own")),
        F.struct(F.when(place < after, block - 1).alias("block"), F.lit(False).alias("own")),
    )
    spread = positioned.withColumn("_home", F.explode(F.filter(homes, lambda h: h["block"].isNotNull())))
    return spread.withColumn("_block", F.col("_home.block")).withColumn("_own", F.col("_home.own")).drop("_home")


def with_neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    values: Sequence[str],
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
    want_next: bool = True,
) -> DataFrame:
    """Add the previous (and next) row's ``values`` within each group.

    ``order`` must make the order within a group total.  The first row of a
    group gets NULL as previous, the last NULL as next.
    """
    positioned = with_positions(df, [*[F.col(c).asc() for c in group], *_cols(order)], "_pos")
    within = Window.partitionBy("_block", *group).orderBy("_pos")
    out = _in_blocks(positioned, 1, int(want_next))
    for c in values:
        out = out.withColumn(f"{prev_prefix}{c}", F.lag(c).over(within))
        if want_next:
            out = out.withColumn(f"{next_prefix}{c}", F.lead(c).over(within))
    return out.where("_own").drop("_pos", "_block", "_own")


def ranks_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` of ``value`` within each group.

    The window form sorts a whole group in one task, which a group holding a
    large share of the rows cannot afford.  Here every step is distributed:
    positions come from a range-partitioned sort on (group, value, tiebreak);
    the first position of each (group, value) gives ``rank``, positions over
    the distinct (group, value) pairs give ``dense_rank``, and the first
    position of the group turns global positions into per-group numbers.
    NULL groups are a group of their own; ``tiebreak`` must make the order
    within a group total.
    """
    g = list(group)
    v = F.col(value).desc() if descending else F.col(value).asc()
    numbered = with_positions(df, [*[F.col(c).asc() for c in g], v, *[F.col(c).asc() for c in tiebreak]], "_p")
    per_value = numbered.groupBy(*g, value).agg(F.min("_p").alias("_v0"))
    dense = with_positions(per_value, [*[F.col(c).asc() for c in g], v], "_dp")
    if g:
        starts = dense.groupBy(*g).agg(F.min("_v0").alias("_g0"), F.min("_dp").alias("_dg0"))
        starts = starts.select(*[F.col(c).alias(f"_s_{c}") for c in g], "_g0", "_dg0")
        cond = F.lit(True)
        for c in g:
            cond = cond & dense[c].eqNullSafe(starts[f"_s_{c}"])
        pv = dense.join(starts, cond, "inner").drop(*[f"_s_{c}" for c in g])
    else:
        pv = dense.withColumn("_g0", F.lit(1).cast("bigint")).withColumn("_dg0", F.lit(1).cast("bigint"))
    pv = pv.select(
        *[F.col(c).alias(f"_k_{c}") for c in [*g, value]],
        (F.col("_v0") - F.col("_g0") + 1).alias("rank"),
        (F.col("_dp") - F.col("_dg0") + 1).alias("dense_rank"),
        "_g0",
    )
    cond = F.lit(True)
    for c in [*g, value]:
        cond = cond & numbered[c].eqNullSafe(pv[f"_k_{c}"])
    out = numbered.join(pv, cond, "inner")
    return out.withColumn("row_number", F.col("_p") - F.col("_g0") + 1).drop(
        "_p", "_g0", *[f"_k_{c}" for c in [*g, value]]
    )


def moving_sum_count(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    value: Column,
    rows: int,
    sum_name: str = "frame_sum",
    count_name: str = "frame_count",
) -> DataFrame:
    """Add the sum and the non-NULL count of ``value`` over each row and the ``rows - 1`` before it.

    The frame stays within the row's group (compared NULL-safe); the first
    rows of a group have a shorter frame.  ``order`` must make the order
    within a group total, and ``rows`` must be at most ``BLOCK_ROWS``.
    """
    if rows > BLOCK_ROWS:
        raise ValueError(f"a frame of {rows} rows does not fit a block of {BLOCK_ROWS}")
    positioned = with_positions(
        df.withColumn("_frame_value", value),
        [*[F.col(c).asc_nulls_first() for c in group], *_cols(order)],
        "_pos",
    )
    frame = Window.partitionBy("_block", *group).orderBy("_pos").rowsBetween(1 - rows, 0)
    return (
        _in_blocks(positioned, rows - 1, 0)
        .withColumn(sum_name, F.sum("_frame_value").over(frame))
        .withColumn(count_name, F.count("_frame_value").over(frame))
        .where("_own")
        .drop("_pos", "_block", "_own", "_frame_value")
    )
