"""Synthetic orders for load and layout trials, made in parallel from ids.

Every value is a hash of the row id and a seed, so the same call gives the
same rows on any cluster and any partition count, and the work spreads over
``partitions`` tasks with nothing built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: int, salt: str, lo: int, hi: int):
    """A value in [lo, hi] drawn from the row id."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("bigint")


def generate_orders(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    customers: int = 1000,
    min_amount: int = 10,
    max_amount: int = 2000,
    year: int = 2025,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` orders: order_id 1..rows, customer_id 1..customers, amount and a day of ``year``."""
    start = dt.date(year, 1, 1)
    days = (dt.date(year + 1, 1, 1) - start).days
    ids = spark.range(1, rows + 1, numPartitions=partitions)
    return ids.select(
        F.col("id").alias("order_id"),
        _draw(seed, "customer", 1, customers).alias("customer_id"),
        (_draw(seed, "amount", min_amount * 100, max_amount * 100).cast("decimal(18,2)") / 100)
        .cast("decimal(18,2)").alias("amount"),
        F.date_add(F.lit(start), _draw(seed, "day", 0, days - 1).cast("int")).alias("order_date"),
    )
