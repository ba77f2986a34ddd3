"""Vectors fit for a search, and the blocks that a search compares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time.
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of all rows that can take part in a search.

    Left out are null ids, null vectors, vectors with a null or non-finite
    component, and vectors of another length than most have.  Of rows that
    share an id, the least vector stands for all.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        df.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector"))
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def paired_blocks(rows: DataFrame, queries: DataFrame, n_rows: int, n_queries: int) -> tuple[DataFrame, DataFrame]:
    """Give both sides ``row_block`` and ``query_block`` so that each pair of blocks meets once.

    A block has a bounded number of rows whatever the table's size, and ids
    are dealt by hash, so equal or close vectors don't gather in one.
    """
    row_blocks, query_blocks = n_rows // ROWS_PER_BLOCK + 1, n_queries // QUERIES_PER_BLOCK + 1
    number = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (
        rows.withColumn("row_block", number(row_blocks)).withColumn("query_block", every(query_blocks)),
        queries.withColumn("query_block", number(query_blocks)).withColumn("row_block", every(row_blocks)),
    )
