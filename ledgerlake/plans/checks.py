"""Column tests, key guards and reference checks over the order and invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import landing_day, parse_amount
from ledgerlake.operators.joins import references_missing, repeated_keys
from ledgerlake.operators.quality import (
    accepted_values,
    checks_table,
    schema_contract,
    unique_violations,
)
from ledgerlake.tables import read_table, stored

# Order statuses a clean feed may carry, exactly as written.
ORDER_STATUSES = ("placed", "paid", "shipped", "delivered", "cancelled", "returned")
# The largest amount a DECIMAL(10,2) column can hold.
MAX_AMOUNT = 99999999.99

# The order feed's agreed layout, in column order.
ORDER_FEED_SCHEMA = (
    ("order_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("customer", "STRING"),
    ("country", "STRING"),
    ("amount", "STRING"),
    ("order_date", "STRING"),
    ("created_at", "TIMESTAMP_NTZ"),
    ("status", "STRING"),
    ("source_file", "STRING"),
    ("comment", "STRING"),
)


def order_feed_checks(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts of the feed's column tests (NULL passes all but not-null).

    Rows are counted per customer before these are looked up among the accounts,
    so a customer with very many rows is one row there.
    """
    feed = read_table(spark, base, "order_feed", "order_id", "customer_id", "amount", "created_at", "status")
    accounts = read_table(spark, base, "accounts", "customer_id")
    per_customer = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = references_missing(per_customer, "customer_id", accounts, "customer_id")
    amount = parse_amount("amount")
    row_checks = feed.agg(
        F.count_if(F.col("customer_id").isNull()).alias("customer_id_not_null"),
        F.count_if(F.col("amount").isNull()).alias("amount_not_null"),
        F.count_if(F.col("created_at").isNull()).alias("created_at_not_null"),
        accepted_values("status", ORDER_STATUSES).alias("status_accepted"),
        F.count_if(
            F.col("amount").isNotNull() & (amount.isNull() | (amount < 0) | (amount > F.lit(MAX_AMOUNT)))
        ).alias("amount_domain"),
    )
    references = unknown.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("customer_reference"))
    unique = unique_violations(feed, ["order_id"]).agg(F.count(F.lit(1)).alias("order_id_unique"))
    return checks_table(row_checks).unionByName(checks_table(references)).unionByName(checks_table(unique))


ORDER_FEED_CHECKS_SQL = """
WITH f AS (SELECT *, CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
                          THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amt FROM order_feed)
SELECT 'customer_id_not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM f
UNION ALL SELECT 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM f
UNION ALL SELECT 'created_at_not_null', count(*) FILTER (WHERE created_at IS NULL) FROM f
UNION ALL SELECT 'status_accepted', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN
              ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')) FROM f
UNION ALL SELECT 'amount_domain', count(*) FILTER (WHERE amount IS NOT NULL AND
              (amt IS NULL OR amt < 0 OR amt > 99999999.99)) FROM f
UNION ALL SELECT 'customer_reference', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
              (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)) FROM f
UNION ALL SELECT 'order_id_unique', count(*) FROM (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL
              GROUP BY order_id HAVING count(*) > 1)
"""


def account_checks(spark: SparkSession, base: str) -> DataFrame:
    """Violation counts of the account tests: key, email and rep reference."""
    accounts = read_table(spark, base, "accounts", "customer_id", "email", "city", "support_rep_id")
    reps = read_table(spark, base, "support_reps", "rep_id")
    with_rep = accounts.join(reps, accounts["support_rep_id"] == reps["rep_id"], "left")
    row_checks = with_rep.agg(
        F.count_if(F.col("email").isNull()).alias("email_not_null"),
        F.count_if(F.col("city").isNull()).alias("city_not_null"),
        F.count_if(F.col("support_rep_id").isNotNull() & F.col("rep_id").isNull()).alias("rep_reference"),
    )
    key_unique = unique_violations(accounts, ["customer_id"]).agg(F.count(F.lit(1)).alias("customer_id_unique"))
    email = F.lower(F.trim("email"))
    email_unique = (
        accounts.where(F.col("email").isNotNull())
        .groupBy(email.alias("_email"))
        .agg(F.countDistinct("customer_id").alias("_ids"))
        .where(F.col("_ids") > 1)
        .agg(F.count(F.lit(1)).alias("email_unique"))
    )
    return (
        checks_table(key_unique)
        .unionByName(checks_table(row_checks))
        .unionByName(checks_table(email_unique))
    )


ACCOUNT_CHECKS_SQL = """
SELECT 'customer_id_unique' AS check_name, count(*) AS violations FROM
  (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'email_not_null', count(*) FILTER (WHERE email IS NULL) FROM accounts
UNION ALL SELECT 'email_unique', count(*) FROM (SELECT lower(trim(email, ' ')) FROM accounts
              WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) > 1)
UNION ALL SELECT 'city_not_null', count(*) FILTER (WHERE city IS NULL) FROM accounts
UNION ALL SELECT 'rep_reference', count(*) FILTER (WHERE support_rep_id IS NOT NULL AND support_rep_id NOT IN
              (SELECT rep_id FROM support_reps)) FROM accounts
"""


def reference_checks(spark: SparkSession, base: str) -> DataFrame:
    """Child keys without a parent across lines, invoices, products, accounts and reps."""
    lines = read_table(spark, base, "invoice_lines", "invoice_id", "product_id")
    invoices = read_table(spark, base, "invoices", "invoice_id", "customer_id")
    products = read_table(spark, base, "products", "product_id")
    accounts = read_table(spark, base, "accounts", "customer_id", "support_rep_id")
    reps = read_table(spark, base, "support_reps", "rep_id")

    def check(name, child, child_key, parent, parent_key):
        missing = references_missing(child.select(child_key), child_key, parent, parent_key)
        return missing.groupBy(F.col(child_key).alias("child_key")).agg(
            F.count(F.lit(1)).alias("child_rows")
        ).select(F.lit(name).alias("check_name"), "child_key", "child_rows")

    return (
        check("line_invoice", lines, "invoice_id", invoices, "invoice_id")
        .unionByName(check("line_product", lines, "product_id", products, "product_id"))
        .unionByName(check("invoice_customer", invoices, "customer_id", accounts, "customer_id"))
        .unionByName(check("account_rep", accounts, "support_rep_id", reps, "rep_id"))
    )


REFERENCE_CHECKS_SQL = """
SELECT 'line_invoice' AS check_name, invoice_id AS child_key, count(*) AS child_rows FROM invoice_lines
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'line_product', product_id, count(*) FROM invoice_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'invoice_customer', customer_id, count(*) FROM invoices
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'account_rep', support_rep_id, count(*) FROM accounts
  WHERE support_rep_id IS NOT NULL AND support_rep_id NOT IN (SELECT rep_id FROM support_reps WHERE rep_id IS NOT NULL) GROUP BY 2
"""


def account_key_guard(spark: SparkSession, base: str) -> DataFrame:
    """Account keys that repeat, which would multiply order rows in a join."""
    return repeated_keys(read_table(spark, base, "accounts", "customer_id"), ["customer_id"], "row_count")


ACCOUNT_KEY_GUARD_SQL = """
SELECT customer_id, count(*) AS row_count FROM accounts WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
"""


def feed_schema_contract(spark: SparkSession, base: str) -> DataFrame:
    """The feed's columns and types against the agreed layout, with its row count."""
    return schema_contract(read_table(spark, base, "order_feed"), ORDER_FEED_SCHEMA)


def landing_day_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Files, rows and rejected rows of every day from the first landing to the last, with an alert on unusual ones.

    A day is compared with the mean of the seven days before it: less than half
    of their rows is ``low``, more than twice ``high``, and none ``missing``.
    """
    feed = read_table(spark, base, "order_feed", "source_file", "amount")
    files = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(parse_amount("amount").isNull()).alias("rejected")
    )
    # From here on there is one row per day.
    landed = stored(
        files.groupBy(landing_day("source_file").alias("landing_day")).agg(
            F.count(F.lit(1)).alias("file_count"), F.sum("rows").alias("row_count"), F.sum("rejected").alias("rejected_rows")
        ),
        "landing-days",
    )
    span = landed.agg(F.min("landing_day").alias("first"), F.max("landing_day").alias("last")).where("first IS NOT NULL")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("file_count", "row_count", "rejected_rows")]
    days = span.select(F.explode(F.sequence("first", "last")).alias("landing_day")).join(landed, "landing_day", "left")
    usual = F.avg("row_count").over(Window.orderBy("landing_day").rowsBetween(-7, -1))
    alert = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("row_count") < F.col("usual_rows") / 2, "low")
        .when(F.col("row_count") > F.col("usual_rows") * 2, "high")
    )
    return days.select("landing_day", *counts).withColumn("usual_rows", usual).withColumn("alert", alert)


LANDING_DAY_ALERTS_SQL = """
WITH f AS (
  SELECT CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS d, source_file,
         regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') AS ok FROM order_feed),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM f),
g AS (
  SELECT c.d AS landing_day, count(DISTINCT source_file) AS file_count, count(source_file) AS row_count,
         count(source_file) FILTER (WHERE ok IS NOT TRUE) AS rejected_rows
  FROM c LEFT JOIN f ON f.d = c.d GROUP BY c.d),
w AS (SELECT *, avg(row_count) OVER (ORDER BY landing_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows FROM g)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high' END AS alert FROM w
"""
