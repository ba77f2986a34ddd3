"""Order-feed building blocks shared by many jobs: parsing and current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_amount
from ledgerlake.operators.dedup import latest

# The order in which versions of one order compete: the latest created_at wins,
# then the greater landing file, then the greater amount.
VERSION_ORDER = ("created_at", "source_file", "amount_value")


def with_amount(feed: DataFrame, name: str = "amount_value") -> DataFrame:
    """Add the parsed amount (DECIMAL(18,2), NULL when missing or unparsable)."""
    return feed.withColumn(name, parse_amount("amount"))


def loadable(feed: DataFrame) -> DataFrame:
    """Rows with an order id, a creation time and an amount that parses."""
    return with_amount(feed).where(
        F.col("order_id").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("amount_value").isNotNull()
    )


def current_orders(feed: DataFrame) -> DataFrame:
    """One row per order: its newest loadable version.

    The amount column is replaced by the parsed decimal.  The pick is an
    aggregation (see ``pick_per_key``), so an order with very many versions
    never lands whole in one task.
    """
    rows = loadable(feed)
    # The raw amount decides only between rows that also differ in a column after it.
    if [c for c in feed.columns if c not in VERSION_ORDER][-1] == "amount":
        rows = rows.drop("amount")
    picked = latest(rows, ["order_id"], VERSION_ORDER)
    return picked.drop("amount").withColumnRenamed("amount_value", "amount")


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """One row per customer_id: the account version with the latest updated_at."""
    return latest(accounts, ["customer_id"], [F.col("updated_at")])
