"""One profile per customer, as a table on top of named models that others can read too."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.loads import key_check
from ledgerlake.session import new_work_dir
from ledgerlake.sources.catalog import create_table, fill_table, keep_model, use_schema
from ledgerlake.tables import table_path

#: The newest row of each account.
LATEST_ACCOUNTS = """
SELECT customer_id, newest.email, newest.city, newest.country
FROM (SELECT customer_id, max_by(struct(email, city, country), updated_at) AS newest FROM {accounts} GROUP BY customer_id)
"""

#: The newest version of each order that has a time and an amount.
CURRENT_ORDERS = r"""
SELECT order_id, newest.customer_id, newest.created_at, newest.amount
FROM (
  SELECT order_id, max(struct(created_at, source_file, amount, customer_id)) AS newest
  FROM (
    SELECT order_id, customer_id, created_at, source_file,
           CASE WHEN trim(amount) RLIKE r'^-?[0-9]+(\.[0-9]{1,2})?\z' THEN try_cast(trim(amount) AS DECIMAL(18,2)) END AS amount
    FROM {order_feed})
  WHERE created_at IS NOT NULL AND amount IS NOT NULL
  GROUP BY order_id)
"""

INVOICE_TOTALS = """
SELECT customer_id, count(*) AS invoice_count, coalesce(sum(total), 0) AS invoice_total, max(invoice_date) AS last_invoice_at
FROM {invoices} GROUP BY customer_id
"""

PROFILE_COLUMNS = """
customer_id BIGINT, email STRING, city STRING, country STRING,
order_count BIGINT, order_amount DECIMAL(18,2), last_order_at TIMESTAMP_NTZ,
invoice_count BIGINT, invoice_total DECIMAL(18,2), last_invoice_at TIMESTAMP_NTZ
"""

PROFILES = """
WITH orders AS (
  SELECT customer_id, count(*) AS order_count, sum(amount) AS order_amount, max(created_at) AS last_order_at
  FROM {schema}.current_orders GROUP BY customer_id)
SELECT last_order_at, last_invoice_at, customer_id, email, city, country,
       coalesce(order_count, 0) AS order_count, CAST(coalesce(order_amount, 0) AS DECIMAL(18,2)) AS order_amount,
       coalesce(invoice_count, 0) AS invoice_count, CAST(coalesce(invoice_total, 0) AS DECIMAL(18,2)) AS invoice_total
FROM {schema}.latest_accounts LEFT JOIN orders USING (customer_id) LEFT JOIN {schema}.invoice_totals USING (customer_id)
"""


def build_models(spark: SparkSession, base: str, schema: str, as_tables: bool = False) -> None:
    """Keep the models that profiles are made of under their names in ``schema``, as views or as tables."""
    files = {t: f"parquet.`{table_path(base, t)}`" for t in ("accounts", "order_feed", "invoices")}
    for name, query in (("latest_accounts", LATEST_ACCOUNTS), ("current_orders", CURRENT_ORDERS), ("invoice_totals", INVOICE_TOTALS)):
        for table, path in files.items():
            query = query.replace(f"{{{table}}}", path)
        keep_model(spark, f"{schema}.{name}", query, as_tables)


def customer_profile_build(spark: SparkSession, base: str, schema: str | None = None, as_tables: bool = False) -> DataFrame:
    """Contact data, orders and invoices of every account, one row each, from the table ``<schema>.customer_profile``.

    The table is created with declared types if it is absent, filled by column
    name, and tested: ``customer_id`` is unique and never NULL.  Each side is
    totalled per customer before it is joined, so a repeated account or a very
    busy customer multiplies nothing.  Without ``schema`` a new one is made.
    """
    if schema is None:
        schema = use_schema(spark, f"profiles_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "profiles"))
    build_models(spark, base, schema, as_tables)
    profiles = create_table(spark, f"{schema}.customer_profile", PROFILE_COLUMNS)
    fill_table(spark.sql(PROFILES.replace("{schema}", schema)), profiles)
    key_check(["customer_id"])(spark.table(profiles))
    return spark.table(profiles)


_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END"
)

CUSTOMER_PROFILE_SQL = f"""
WITH a AS (
  SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
v AS (
  SELECT order_id, customer_id, created_at, source_file, {_AMOUNT} AS amt FROM order_feed),
o AS (
  SELECT * FROM v WHERE created_at IS NOT NULL AND amt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, source_file DESC, amt DESC, customer_id DESC NULLS LAST) = 1),
ot AS (SELECT customer_id, count(*) AS n, sum(amt) AS s, max(created_at) AS t FROM o GROUP BY customer_id),
it AS (SELECT customer_id, count(*) AS n, sum(total) AS s, max(invoice_date) AS t FROM invoices GROUP BY customer_id)
SELECT a.customer_id, email, city, country,
       coalesce(ot.n, 0) AS order_count, CAST(coalesce(ot.s, 0) AS DECIMAL(18,2)) AS order_amount, ot.t AS last_order_at,
       coalesce(it.n, 0) AS invoice_count, CAST(coalesce(it.s, 0) AS DECIMAL(18,2)) AS invoice_total, it.t AS last_invoice_at
FROM a LEFT JOIN ot USING (customer_id) LEFT JOIN it USING (customer_id)
"""
