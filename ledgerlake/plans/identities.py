"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.groups import linked_groups
from ledgerlake.tables import read_table, stored


def identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every customer with the person they probably are, and how many customers that person has.

    Customers are one person if any versions of their accounts share an email
    address, or if others connect them in that way.  Case and outer spaces of an
    address don't count, and missing or empty ones link nothing.  A person goes
    by their smallest ``customer_id``.
    """
    accounts = read_table(spark, base, "accounts", "customer_id", "email")
    email = F.lower(F.trim("email"))
    groups = linked_groups(accounts.select("customer_id", F.when(email != "", email).alias("email")), "customer_id", "email")
    sizes = stored(groups.groupBy("group").agg(F.count("*").alias("group_size")), "group-sizes")
    return groups.join(sizes, "group").select("customer_id", F.col("group").alias("person_id"), "group_size")


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT customer_id AS id, lower(trim(email)) AS email FROM accounts WHERE trim(email) <> ''),
linked AS (SELECT DISTINCT a.id, b.id AS other FROM e a JOIN e b USING (email)),
reached AS (
  SELECT DISTINCT customer_id AS id, customer_id AS other FROM accounts
  UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other)
SELECT id AS customer_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY id
"""
