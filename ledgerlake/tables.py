"""Loading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_work_dir


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one table; naming columns here lets the scan read only those."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    A grouped table that is joined on its own key needs this when the other
    side has a hot key: both sides are then shuffled for the join alone, and
    adaptive execution may split the hot key.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
