"""How rows are spread over partitions, to see where a shuffle will land them.

``partition_profile`` counts rows per physical partition of a DataFrame as
planned (for instance after ``repartition(n, key)``), so a partition that one
hot key fills stands out before a join or aggregation runs on it.  It is one
grouped count; nothing but the counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Work out ``df`` once for all uses inside the block, and release its rows at the end.

    The executors hold the rows in memory, or on disk where it runs short.  What
    a lost executor held is worked out again.  Finish all uses inside the block.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition: ``partition``, ``rows`` and ``share`` of all rows, largest first."""
    counts = df.select(F.spark_partition_id().alias("partition")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per partition, so the whole-table window below stays small.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("partition", "rows", (F.col("rows") / total).alias("share")).orderBy(
        F.col("rows").desc(), "partition"
    )
