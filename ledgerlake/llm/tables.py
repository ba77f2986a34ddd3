"""Intermediate tables in the shared folder, and rows common to several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage, fixes values that another evaluation could change
    (row numbers, range partitions), and outlives lost executors.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
