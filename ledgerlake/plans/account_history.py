"""Invoices with the account data that held when they were issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.tables import read_table, stored

ACCOUNT_COLUMNS = ["city", "country", "support_rep_id"]


def account_versions(accounts: DataFrame) -> DataFrame:
    """Each version of an account with the time until which it held; the first one also holds before its own."""
    order = Window.partitionBy("customer_id").orderBy("updated_at")
    return accounts.distinct().select(
        "*", F.lead("updated_at").over(order).alias("until"), (F.row_number().over(order) == 1).alias("is_first")
    )


def invoices_account_at_sale(spark: SparkSession, base: str) -> DataFrame:
    """Every invoice once, with city, country and support rep from the account version of its time.

    ``version_match`` is ``valid``; ``first_known`` if all versions are later, so
    that the earliest one is taken; or ``no_account``.  The versions of an account
    don't overlap, so no invoice is doubled.  They are stored first, so that a
    customer with very many invoices can be split in the join.
    """
    invoices = read_table(spark, base, "invoices", "invoice_id", "customer_id", "invoice_date", "total")
    accounts = read_table(spark, base, "accounts", "customer_id", "updated_at", *ACCOUNT_COLUMNS)
    versions = stored(account_versions(accounts).withColumnRenamed("customer_id", "account"), "account-versions")
    holds = (F.col("is_first") | (F.col("invoice_date") >= F.col("updated_at"))) & (
        F.col("until").isNull() | (F.col("invoice_date") < F.col("until"))
    )
    match = (
        F.when(F.col("account").isNull(), "no_account")
        .when(F.col("invoice_date") >= F.col("updated_at"), "valid")
        .otherwise("first_known")
    )
    return invoices.join(versions, (F.col("customer_id") == F.col("account")) & holds, "left").select(
        *invoices.columns, *ACCOUNT_COLUMNS, match.alias("version_match")
    )


INVOICES_ACCOUNT_AT_SALE_SQL = """
WITH v AS (SELECT DISTINCT customer_id, updated_at, city, country, support_rep_id FROM accounts),
m AS (
  SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total, v.city, v.country, v.support_rep_id,
         CASE WHEN v.customer_id IS NULL THEN 'no_account' WHEN v.updated_at <= i.invoice_date THEN 'valid'
              ELSE 'first_known' END AS version_match, v.updated_at
  FROM invoices i LEFT JOIN v USING (customer_id))
SELECT * EXCLUDE (updated_at) FROM m
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_match = 'valid' DESC,
  CASE WHEN version_match = 'valid' THEN updated_at END DESC, updated_at) = 1
"""
