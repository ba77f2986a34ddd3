"""Reading database tables over JDBC in parallel, and the accounts round trip.

A plain JDBC read is one query on one connection, so it lands in a single
task.  A partitioned read splits the key range into ``num_partitions``
strides, each read by its own task and connection; the stride bounds only
shape the split, rows outside them still land in the first or last stride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.sinks import write_jdbc
from ledgerlake.tables import read_table


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest ``column`` value, computed by the database; None when empty."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    values = {k.lower(): v for k, v in row.asDict().items()} if row is not None else {}
    lo, hi = values.get("lo"), values.get("hi")
    if lo is None or hi is None:
        return None
    return int(lo), int(hi)


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel key strides over ``column``.

    Give ``bounds`` when they are known; otherwise the database reports them.
    ``fetch_size`` rows travel per round trip, which matters far more than the
    driver default on large tables.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = bounds or key_bounds(spark, url, table, column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def accounts_roundtrip(
    spark: SparkSession,
    base: str,
    url: str,
    table: str = "accounts",
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Append the accounts table to a database table, then read it back in parallel strides.

    Writing uses one connection per partition of the accounts, so the
    partition count is capped at ``num_partitions`` to spare the database.
    """
    accounts = read_table(spark, base, "accounts")
    write_jdbc(accounts.coalesce(max(1, num_partitions)), url, table, mode="append", properties=properties)
    return read_partitioned(spark, url, table, "customer_id", num_partitions, properties)
