"""Named tables and views in the session's catalog, for models that build on each other.

A model is a query over other names.  It is kept as a view, which is worked out
anew by whoever reads it, or as a table; readers use its name either way.  Tables
that others rely on are created with declared column types and filled by column
name, so a model whose types drift is refused instead of changing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_schema(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the schema if it is absent; its tables lie below ``location``, which all executors must reach."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}" + (f" LOCATION '{location}'" if location else ""))
    return name


def keep_model(spark: SparkSession, name: str, query: str, as_table: bool = False) -> str:
    """Keep a query's result under ``name``, as a view or as a table, in place of what was there."""
    kind = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if kind is not None and (kind == "VIEW") == as_table:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")
        kind = None
    if not as_table:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    elif kind is None:
        spark.sql(f"CREATE TABLE {name} USING parquet AS {query}")
    else:
        spark.sql(f"INSERT OVERWRITE {name} BY NAME {query}")
    return name


def create_table(spark: SparkSession, name: str, columns: str) -> str:
    """Create a Parquet table with declared columns if it is absent; an existing one stays as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
    return name


def fill_table(df: DataFrame, name: str) -> None:
    """Replace a table's rows, matching columns by name.

    A missing or unknown column is refused, and so is a value whose type the
    declared one can't hold safely; the table then keeps its rows.
    """
    df.sparkSession.sql(f"INSERT OVERWRITE {name} BY NAME SELECT * FROM {{rows}}", rows=df)


def temporary_copy(table: DataFrame, extra: DataFrame, name: str) -> DataFrame:
    """A session view of a table's rows and some more, for questions about them; the table stays as it is."""
    copy = table.withColumn("is_extra", F.lit(False)).unionByName(extra.withColumn("is_extra", F.lit(True)))
    copy.createOrReplaceTempView(name)
    return table.sparkSession.table(name)
