"""Stored high-water marks: ``(pipeline_name, last_processed_at)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.tables import read_table


def mark_of(marks: DataFrame, pipeline: str) -> dt.date | None:
    """The pipeline's mark, or None when it has no row or a NULL mark.

    A single value comes back to the driver, where it becomes a literal that
    the scan of the next load can push down.
    """
    row = (
        marks.where(F.col("pipeline_name") == pipeline)
        .agg(F.max("last_processed_at").alias("m"))
        .first()
    )
    return None if row is None else row["m"]


def read_mark(spark: SparkSession, base: str, pipeline: str) -> dt.date | None:
    return mark_of(read_table(spark, base, "load_marks"), pipeline)
