"""Star-schema marts and rankings over invoices, invoice lines, products, accounts and reps.

Fact tables (invoices, invoice lines) grow with the data and are joined by
shuffling on their keys, after aggregating to the coarsest grain the answer
needs: lines become one row per invoice before they meet invoice headers,
and invoices one row per customer before they meet accounts, so a customer
with a large share of the invoices costs one row per map task.  Products and
support reps are small, and Spark broadcasts them by their measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import bucket, date_key, full_name, month_start, pct_change, zero_if_null
from ledgerlake.operators.aggregates import sorted_distinct_list
from ledgerlake.operators.dedup import latest
from ledgerlake.operators.orders import latest_accounts
from ledgerlake.operators.quality import QualityError, unique_violations
from ledgerlake.operators.ranking import ranks_within, top_n_per_group
from ledgerlake.session import new_work_dir
from ledgerlake.sources.sinks import write_parquet
from ledgerlake.tables import read_table

MONEY = "decimal(18,2)"
LINE_MONEY = "decimal(20,2)"

# DuckDB spellings of the shared building blocks, used by the reference SQL below.
LATEST_ACCOUNTS_SQL = """
latest_accounts AS (
  SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
"""
CUSTOMER_REVENUE_SQL = """
customer_revenue AS (SELECT customer_id, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM invoices GROUP BY 1)
"""
LINE_REVENUE_SQL = """
line_revenue AS (
  SELECT l.*, i.customer_id, i.invoice_date, l.unit_price * l.quantity AS rev
  FROM invoice_lines l JOIN invoices i USING (invoice_id)
  WHERE l.unit_price IS NOT NULL AND l.quantity IS NOT NULL)
"""


# ------------------------------------------------------------ building blocks


def customer_revenue(invoices: DataFrame, name: str = "revenue") -> DataFrame:
    """Sum of non-NULL invoice totals per customer_id (NULL when all are NULL)."""
    return invoices.groupBy("customer_id").agg(F.sum("total").cast(MONEY).alias(name))


def priced_lines(lines: DataFrame) -> DataFrame:
    """Lines with both a price and a quantity, with ``line_revenue = unit_price * quantity``."""
    return lines.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()).withColumn(
        "line_revenue", F.col("unit_price") * F.col("quantity")
    )


def invoice_line_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue per existing invoice, with the invoice's customer and date.

    Lines are reduced to one row per invoice before the join to the headers,
    so the join shuffles at most one row per invoice from the line side.
    """
    lines = priced_lines(read_table(spark, base, "invoice_lines", "invoice_id", "unit_price", "quantity"))
    per_invoice = lines.groupBy("invoice_id").agg(
        F.sum("line_revenue").alias("line_revenue"), F.count(F.lit(1)).alias("lines")
    )
    headers = read_table(spark, base, "invoices", "invoice_id", "customer_id", "invoice_date")
    return per_invoice.join(headers, "invoice_id", "inner")


def _accounts(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """The newest row per customer_id, reduced to ``cols``."""
    return latest_accounts(read_table(spark, base, "accounts", "customer_id", "updated_at", *cols)).select(
        "customer_id", *cols
    )


def _reps(spark: SparkSession, base: str) -> DataFrame:
    reps = read_table(spark, base, "support_reps", "rep_id", "first_name", "last_name")
    return reps.select("rep_id", full_name("first_name", "last_name").alias("rep_name"))


# ----------------------------------------------------------------- customers


def top_customers(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k customers with the highest invoice spend, the lower id winning a tie.

    Only the k best rows per task travel to the final sort (a top-k, not a
    full sort), and names come from each customer's newest account row.
    """
    invoices = read_table(spark, base, "invoices", "customer_id", "total")
    spend = customer_revenue(invoices, "total_spend").where(F.col("total_spend").isNotNull())
    named = spend.join(_accounts(spark, base, "first_name", "last_name"), "customer_id", "inner")
    order = [F.col("total_spend").desc(), F.col("customer_id").asc()]
    top = named.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "first_name",
        "last_name",
        "total_spend",
    )


TOP_CUSTOMERS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {CUSTOMER_REVENUE_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS position,
       customer_id, first_name, last_name, revenue AS total_spend
FROM customer_revenue JOIN latest_accounts USING (customer_id)
WHERE revenue IS NOT NULL ORDER BY revenue DESC, customer_id LIMIT 5
"""


def biggest_customer(spark: SparkSession, base: str) -> DataFrame:
    """The customer with the largest invoice total; the smaller id wins a tie.

    One global max over a (total, -id) struct: each task keeps one candidate.
    """
    totals = customer_revenue(read_table(spark, base, "invoices", "customer_id", "total"), "total")
    best = totals.where(F.col("total").isNotNull()).agg(
        F.max(F.struct(F.col("total"), (-F.col("customer_id")).alias("neg_id"))).alias("best")
    )
    return best.select(
        (-F.col("best.neg_id")).alias("customer_id"), F.col("best.total").alias("total")
    ).where(F.col("customer_id").isNotNull())


BIGGEST_CUSTOMER_SQL = f"""
WITH {CUSTOMER_REVENUE_SQL}
SELECT customer_id, revenue AS total FROM customer_revenue WHERE revenue IS NOT NULL
ORDER BY revenue DESC, customer_id LIMIT 1
"""


def customer_revenue_segments(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Revenue per customer stored as a table, with a VIP / Premium / Standard segment on top.

    The revenue mart is written first and the segment model reads the stored
    table; the mart's key is tested (unique, not NULL) before the model is built.
    """
    invoices = read_table(spark, base, "invoices", "customer_id", "total")
    mart = customer_revenue(invoices, "total_revenue").join(
        _accounts(spark, base, "first_name", "last_name"), "customer_id", "inner"
    )
    path = write_parquet(
        mart.select("customer_id", "first_name", "last_name", "total_revenue"),
        out_dir or new_work_dir(spark, "customer-revenue"),
    )
    stored = spark.read.parquet(path)
    missing = stored.where(F.col("customer_id").isNull()).limit(1).count()
    repeated = unique_violations(stored, ["customer_id"]).limit(1).count()
    if missing or repeated:
        raise QualityError("customer revenue mart: customer_id must be unique and not NULL")
    return stored.withColumn(
        "segment", bucket("total_revenue", [(1000, "VIP"), (500, "Premium")], "Standard")
    )


CUSTOMER_REVENUE_SEGMENTS_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {CUSTOMER_REVENUE_SQL}
SELECT customer_id, first_name, last_name, revenue AS total_revenue,
       CASE WHEN revenue >= 1000 THEN 'VIP' WHEN revenue >= 500 THEN 'Premium' ELSE 'Standard' END AS segment
FROM customer_revenue JOIN latest_accounts USING (customer_id)
"""


def customer_rank_in_city(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    """2025 invoice revenue per customer, ranked within the customer's city.

    The year filter is a range on the stored timestamp, so it reaches the
    Parquet scan.  Ranking is distributed (``ranks_within``): a city holding
    a large share of the customers is spread over many tasks.
    """
    invoices = read_table(spark, base, "invoices", "customer_id", "invoice_date", "total").where(
        (F.col("invoice_date") >= F.lit(dt.datetime(year, 1, 1)))
        & (F.col("invoice_date") < F.lit(dt.datetime(year + 1, 1, 1)))
    )
    revenue = customer_revenue(invoices).where(F.col("revenue").isNotNull())
    placed = revenue.join(_accounts(spark, base, "city"), "customer_id", "inner")
    ranked = ranks_within(placed, ["city"], "revenue", ["customer_id"])
    return ranked.select(
        "city",
        "customer_id",
        "revenue",
        F.col("rank").cast("int").alias("rank"),
        F.col("dense_rank").cast("int").alias("dense_rank"),
    )


CUSTOMER_RANK_IN_CITY_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
customer_revenue AS (SELECT customer_id, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM invoices
                     WHERE invoice_date >= TIMESTAMP '2025-01-01' AND invoice_date < TIMESTAMP '2026-01-01'
                     GROUP BY 1)
SELECT city, customer_id, revenue,
       CAST(rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM customer_revenue JOIN latest_accounts USING (customer_id) WHERE revenue IS NOT NULL
"""


# ---------------------------------------------------------------------- reps


def top_customers_per_rep(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per support rep, the customers ranked 1..n by invoice revenue, ties kept.

    ``rank() <= n`` with a literal n lets Spark cut each rep's rows on the
    map side before the shuffle, so a rep serving most customers stays cheap.
    """
    invoices = read_table(spark, base, "invoices", "customer_id", "total")
    revenue = customer_revenue(invoices).where(F.col("revenue").isNotNull())
    assigned = revenue.join(_accounts(spark, base, "support_rep_id"), "customer_id", "inner")
    with_rep = assigned.join(_reps(spark, base), assigned["support_rep_id"] == F.col("rep_id"), "inner")
    top = top_n_per_group(with_rep, ["rep_id"], [F.col("revenue").desc()], n, "rank")
    return top.select("rep_id", "rep_name", "customer_id", "revenue", F.col("rank").cast("int"))


TOP_CUSTOMERS_PER_REP_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {CUSTOMER_REVENUE_SQL}
SELECT * FROM (
  SELECT r.rep_id, r.first_name || ' ' || r.last_name AS rep_name, c.customer_id, c.revenue,
         CAST(rank() OVER (PARTITION BY r.rep_id ORDER BY c.revenue DESC) AS INTEGER) AS rank
  FROM customer_revenue c JOIN latest_accounts a USING (customer_id)
  JOIN support_reps r ON a.support_rep_id = r.rep_id
  WHERE c.revenue IS NOT NULL) WHERE rank <= 3
"""


def revenue_by_rep(spark: SparkSession, base: str) -> DataFrame:
    """Two-stage aggregate: revenue per customer, then per rep; unassigned customers kept.

    Customers with no account or no rep form the NULL rep row, so the rep
    revenues add up to the sum of all invoice totals.
    """
    invoices = read_table(spark, base, "invoices", "customer_id", "total")
    per_customer = customer_revenue(invoices)
    assigned = per_customer.join(_accounts(spark, base, "support_rep_id"), "customer_id", "left")
    per_rep = assigned.groupBy(F.col("support_rep_id").alias("rep_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
    reps = _reps(spark, base).withColumnRenamed("rep_id", "_rep_id")
    named = per_rep.join(reps, per_rep["rep_id"] == reps["_rep_id"], "left")
    return named.select("rep_id", "rep_name", "customers", "revenue")


REVENUE_BY_REP_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {CUSTOMER_REVENUE_SQL}
SELECT a.support_rep_id AS rep_id, r.first_name || ' ' || r.last_name AS rep_name,
       count(*) AS customers, CAST(sum(c.revenue) AS DECIMAL(18,2)) AS revenue
FROM customer_revenue c LEFT JOIN latest_accounts a USING (customer_id)
LEFT JOIN support_reps r ON a.support_rep_id = r.rep_id
GROUP BY a.support_rep_id, r.first_name, r.last_name
"""


def rep_city_list(spark: SparkSession, base: str) -> DataFrame:
    """Per rep: customers served and the sorted list of their distinct cities.

    The city list is built from a set that is deduplicated on each map task,
    so its size is bounded by the number of distinct cities.
    """
    accounts = _accounts(spark, base, "city", "support_rep_id")
    per_rep = accounts.where(F.col("support_rep_id").isNotNull()).groupBy("support_rep_id").agg(
        F.count(F.lit(1)).alias("customers"), sorted_distinct_list("city").alias("cities")
    )
    reps = _reps(spark, base)
    joined = reps.join(per_rep, reps["rep_id"] == per_rep["support_rep_id"], "left")
    return joined.select(
        "rep_id",
        "rep_name",
        F.coalesce(F.col("customers"), F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce(F.col("cities"), F.lit("")).alias("cities"),
    )


REP_CITY_LIST_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}
SELECT r.rep_id, r.first_name || ' ' || r.last_name AS rep_name, count(a.customer_id) AS customers,
       coalesce(string_agg(DISTINCT a.city, ', ' ORDER BY a.city), '') AS cities
FROM support_reps r LEFT JOIN latest_accounts a ON a.support_rep_id = r.rep_id
GROUP BY r.rep_id, r.first_name, r.last_name
"""


# ------------------------------------------------------------------ accounts


def accounts_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer_id: its newest account version, all columns."""
    accounts = read_table(spark, base, "accounts")
    return latest_accounts(accounts).select(*accounts.columns)


ACCOUNTS_LATEST_SNAPSHOT_SQL = f"WITH {LATEST_ACCOUNTS_SQL} SELECT * FROM latest_accounts"


def customer_directory_page(spark: SparkSession, base: str, offset: int = 100, size: int = 50) -> DataFrame:
    """Rows offset+1 .. offset+size of the directory sorted by country, last, first name, id.

    Sorting is a top-k of ``offset + size`` rows per task, not a full sort.
    """
    accounts = _accounts(spark, base, "country", "last_name", "first_name")
    order = [F.col(c).asc_nulls_last() for c in ("country", "last_name", "first_name", "customer_id")]
    page = accounts.orderBy(*order).offset(offset).limit(size)
    return page.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint").alias("position"),
        "customer_id",
        "country",
        "last_name",
        "first_name",
    )


CUSTOMER_DIRECTORY_PAGE_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL},
ordered AS (SELECT row_number() OVER (ORDER BY country ASC NULLS LAST, last_name ASC NULLS LAST,
                   first_name ASC NULLS LAST, customer_id ASC NULLS LAST) AS position,
                   customer_id, country, last_name, first_name FROM latest_accounts)
SELECT * FROM ordered WHERE position > 100 AND position <= 150
"""


# -------------------------------------------------------------- star marts


def revenue_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue by the city of the invoice's customer (NULL city is a group)."""
    per_invoice = invoice_line_revenue(spark, base)
    per_customer = per_invoice.groupBy("customer_id").agg(F.sum("line_revenue").alias("line_revenue"))
    placed = per_customer.join(_accounts(spark, base, "city"), "customer_id", "left")
    return placed.groupBy("city").agg(F.sum("line_revenue").cast(LINE_MONEY).alias("revenue"))


REVENUE_BY_CITY_SQL = f"""
WITH {LATEST_ACCOUNTS_SQL}, {LINE_REVENUE_SQL}
SELECT a.city, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue
FROM line_revenue l LEFT JOIN latest_accounts a USING (customer_id) GROUP BY a.city
"""


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue and line count by product category (unknown product: NULL category)."""
    lines = priced_lines(read_table(spark, base, "invoice_lines", "invoice_id", "product_id", "unit_price", "quantity"))
    invoiced = lines.join(read_table(spark, base, "invoices", "invoice_id"), "invoice_id", "left_semi")
    products = read_table(spark, base, "products", "product_id", "category")
    with_cat = invoiced.join(products, "product_id", "left")
    return with_cat.groupBy("category").agg(
        F.sum("line_revenue").cast(LINE_MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


REVENUE_BY_CATEGORY_SQL = f"""
WITH {LINE_REVENUE_SQL}
SELECT p.category, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM line_revenue l LEFT JOIN products p USING (product_id) GROUP BY p.category
"""


def revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Line revenue per calendar year and month of the invoice date."""
    per_invoice = invoice_line_revenue(spark, base)
    return per_invoice.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("line_revenue").cast(LINE_MONEY).alias("revenue"))


REVENUE_BY_MONTH_SQL = f"""
WITH {LINE_REVENUE_SQL}
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(sum(rev) AS DECIMAL(20,2)) AS revenue
FROM line_revenue GROUP BY 1, 2
"""


def best_month_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Every customer-month with line revenue, ranked within the customer (ties share).

    A customer has at most one row per calendar month, so the window holds a
    number of rows bounded by the span of dates, whatever the data volume.
    """
    per_invoice = invoice_line_revenue(spark, base)
    monthly = per_invoice.groupBy(
        "customer_id", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(F.sum("line_revenue").cast(LINE_MONEY).alias("revenue"))
    w = Window.partitionBy("customer_id").orderBy(F.col("revenue").desc())
    return monthly.withColumn("rank", F.rank().over(w).cast("int"))


BEST_MONTH_PER_CUSTOMER_SQL = f"""
WITH {LINE_REVENUE_SQL},
monthly AS (SELECT customer_id, CAST(year(invoice_date) AS INTEGER) AS year,
                   CAST(month(invoice_date) AS INTEGER) AS month, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue
            FROM line_revenue GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY customer_id ORDER BY revenue DESC) AS INTEGER) AS rank FROM monthly
"""


def best_product_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Per category, every product with the highest total quantity sold."""
    lines = read_table(spark, base, "invoice_lines", "product_id", "quantity")
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    per_product = per_product.where(F.col("total_quantity").isNotNull())
    products = read_table(spark, base, "products", "product_id", "product_name", "category")
    known = per_product.join(products, "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("total_quantity").desc())
    best = known.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    return best.select("category", "product_id", "product_name", "total_quantity")


BEST_PRODUCT_PER_CATEGORY_SQL = """
WITH q AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM invoice_lines
           GROUP BY 1 HAVING sum(quantity) IS NOT NULL)
SELECT category, product_id, product_name, total_quantity FROM (
  SELECT p.category, q.product_id, p.product_name, q.total_quantity,
         rank() OVER (PARTITION BY p.category ORDER BY q.total_quantity DESC) AS r
  FROM q JOIN products p USING (product_id)) WHERE r = 1
"""


def invoice_line_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Per line: price times quantity, that amount with 10% tax, and the gap to list price."""
    lines = read_table(spark, base, "invoice_lines", "invoice_line_id", "invoice_id", "product_id",
                       "unit_price", "quantity")
    products = read_table(spark, base, "products", "product_id", "list_price")
    joined = lines.join(products, "product_id", "left")
    amount = (F.col("unit_price") * F.col("quantity")).cast(LINE_MONEY)
    return joined.select(
        "invoice_line_id",
        "invoice_id",
        amount.alias("line_amount"),
        F.round(amount * F.lit(1.10).cast("decimal(3,2)"), 2).cast("decimal(22,2)").alias("line_amount_with_tax"),
        F.abs(F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)").alias("list_gap"),
    )


INVOICE_LINE_AMOUNTS_SQL = """
SELECT l.invoice_line_id, l.invoice_id, CAST(l.unit_price * l.quantity AS DECIMAL(20,2)) AS line_amount,
       CAST(round(CAST(l.unit_price * l.quantity AS DECIMAL(20,2)) * 1.10, 2) AS DECIMAL(22,2)) AS line_amount_with_tax,
       CAST(abs(l.unit_price - p.list_price) AS DECIMAL(11,2)) AS list_gap
FROM invoice_lines l LEFT JOIN products p USING (product_id)
"""


def invoice_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose header total and line total disagree, or that exist on one side only."""
    lines = read_table(spark, base, "invoice_lines", "invoice_id", "unit_price", "quantity")
    priced = F.when(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull(), F.col("unit_price") * F.col("quantity")
    )
    line_totals = lines.groupBy("invoice_id").agg(
        zero_if_null(F.sum(priced), "decimal(31,2)").cast(LINE_MONEY).alias("line_total"),
    ).withColumn("_has_lines", F.lit(True))
    headers = read_table(spark, base, "invoices", "invoice_id", "total").select(
        "invoice_id", F.col("total").alias("header_total"), F.lit(True).alias("_has_header")
    )
    both = headers.join(line_totals, "invoice_id", "full")
    status = (
        F.when(F.col("_has_header").isNull(), "lines_only")
        .when(F.col("_has_lines").isNull(), "header_only")
        .when(
            F.col("header_total").isNull()
            | (F.abs(F.col("header_total") - F.col("line_total")) >= F.lit(0.005).cast("decimal(4,3)")),
            "mismatch",
        )
    )
    return both.select(
        "invoice_id",
        F.col("header_total").cast("decimal(18,2)").alias("header_total"),
        "line_total",
        (F.col("header_total") - F.col("line_total")).cast(LINE_MONEY).alias("difference"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


INVOICE_TOTAL_MISMATCH_SQL = """
WITH lt AS (SELECT invoice_id, CAST(coalesce(sum(CASE WHEN unit_price IS NOT NULL AND quantity IS NOT NULL
                                              THEN unit_price * quantity END), 0) AS DECIMAL(20,2)) AS line_total
            FROM invoice_lines GROUP BY 1),
j AS (SELECT coalesce(i.invoice_id, lt.invoice_id) AS invoice_id, i.total AS header_total, lt.line_total,
             i.invoice_id IS NOT NULL AS h, lt.invoice_id IS NOT NULL AS l
      FROM invoices i FULL JOIN lt ON i.invoice_id = lt.invoice_id)
SELECT * FROM (
  SELECT invoice_id, header_total, line_total, CAST(header_total - line_total AS DECIMAL(20,2)) AS difference,
         CASE WHEN NOT h THEN 'lines_only' WHEN NOT l THEN 'header_only'
              WHEN header_total IS NULL OR abs(header_total - line_total) >= 0.005 THEN 'mismatch' END AS status
  FROM j) WHERE status IS NOT NULL
"""


# ------------------------------------------------------------- time series


def calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per day from the first to the last invoice date, with a yyyymmdd key."""
    return calendar_of(read_table(spark, base, "invoices", "invoice_date"), "invoice_date")


def calendar_of(df: DataFrame, col: str) -> DataFrame:
    """The date dimension spanning the dates of ``col``: one row per day, no gaps.

    Its size is the number of days in the span, independent of the row count.
    """
    span = df.agg(F.min(F.to_date(col)).alias("lo"), F.max(F.to_date(col)).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )


CALENDAR_DIMENSION_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(CAST(invoice_date AS DATE)), max(CAST(invoice_date AS DATE)),
                                              INTERVAL 1 DAY)) AS DATE) AS full_date FROM invoices)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year
FROM d
"""


def daily_invoice_counts_filled(spark: SparkSession, base: str) -> DataFrame:
    """Invoices and revenue per calendar day over the whole span, zeros in the gaps."""
    invoices = read_table(spark, base, "invoices", "invoice_date", "total")
    per_day = invoices.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")
    )
    days = calendar_of(invoices, "invoice_date").select(F.col("full_date").alias("day"))
    filled = days.join(per_day, "day", "left")
    return filled.select(
        "day",
        F.coalesce(F.col("invoices"), F.lit(0).cast("bigint")).alias("invoices"),
        zero_if_null("revenue").cast(MONEY).alias("revenue"),
    )


DAILY_INVOICE_COUNTS_FILLED_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(min(CAST(invoice_date AS DATE)), max(CAST(invoice_date AS DATE)),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM invoices),
p AS (SELECT CAST(invoice_date AS DATE) AS day, count(*) AS invoices, sum(total) AS revenue FROM invoices GROUP BY 1)
SELECT d.day, coalesce(p.invoices, 0) AS invoices, CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM d LEFT JOIN p USING (day)
"""


def _with_previous(df: DataFrame, order: str) -> DataFrame:
    """Previous row's revenue, difference and percentage change, in ``order``.

    Used on per-period aggregates, whose row count is the number of periods
    in the date span: the single ordered window stays small at any scale.
    """
    w = Window.orderBy(order)
    prev = F.lag("revenue").over(w)
    out = df.withColumn("prev_revenue", prev)
    diff = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(19,2)")
    return out.withColumn("difference", diff).withColumn(
        "pct_change", pct_change(F.col("revenue"), F.col("prev_revenue")).cast("decimal(12,2)")
    )


def monthly_revenue_change(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per month present and its change from the previous month present."""
    invoices = read_table(spark, base, "invoices", "invoice_date", "total")
    monthly = invoices.groupBy(month_start("invoice_date").alias("month")).agg(
        F.sum("total").cast(MONEY).alias("revenue")
    )
    return _with_previous(monthly, "month").select("month", "revenue", "prev_revenue", "difference", "pct_change")


MONTHLY_REVENUE_CHANGE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(sum(total) AS DECIMAL(18,2)) AS revenue
           FROM invoices GROUP BY 1),
p AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM m)
SELECT month, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(19,2)) AS difference,
       CAST(round(100 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 2) AS DECIMAL(12,2)) AS pct_change
FROM p
"""


def daily_revenue_change(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per day present, keyed by the calendar's yyyymmdd id, and its day-over-day change."""
    invoices = read_table(spark, base, "invoices", "invoice_date", "total")
    daily = invoices.groupBy(F.to_date("invoice_date").alias("day")).agg(F.sum("total").cast(MONEY).alias("revenue"))
    calendar = calendar_of(invoices, "invoice_date").select("date_id", F.col("full_date").alias("day"))
    keyed = daily.join(calendar, "day", "inner")
    return _with_previous(keyed, "day").select(
        "date_id", "day", "revenue", "prev_revenue", "difference", "pct_change"
    )


DAILY_REVENUE_CHANGE_SQL = """
WITH d AS (SELECT CAST(invoice_date AS DATE) AS day, CAST(sum(total) AS DECIMAL(18,2)) AS revenue FROM invoices GROUP BY 1),
p AS (SELECT *, lag(revenue) OVER (ORDER BY day) AS prev_revenue FROM d)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, day, revenue, prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(19,2)) AS difference,
       CAST(round(100 * (revenue - prev_revenue) / nullif(prev_revenue, 0), 2) AS DECIMAL(12,2)) AS pct_change
FROM p
"""


def monthly_revenue_recon(spark: SparkSession, base: str) -> DataFrame:
    """Months with invoices, the sum of monthly revenue, the source total and whether they agree."""
    invoices = read_table(spark, base, "invoices", "invoice_date", "total")
    monthly = invoices.groupBy(month_start("invoice_date").alias("month")).agg(F.sum("total").alias("revenue"))
    source_total = invoices.agg(zero_if_null(F.sum("total")).cast(MONEY)).scalar()
    recon = monthly.agg(
        F.count(F.lit(1)).alias("months"), zero_if_null(F.sum("revenue")).cast(MONEY).alias("months_total")
    )
    return recon.select(
        "months", "months_total", source_total.alias("source_total"),
        (F.col("months_total") == source_total).alias("matches"),
    )


MONTHLY_REVENUE_RECON_SQL = """
WITH m AS (SELECT date_trunc('month', invoice_date) AS month, sum(total) AS revenue FROM invoices GROUP BY 1)
SELECT count(*) AS months, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS months_total,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) FROM invoices) AS source_total,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) = (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2))
                                                           FROM invoices) AS matches
FROM m
"""


def accounts_outside(spark: SparkSession, base: str, country: str = "DE") -> DataFrame:
    """Accounts that are not known to be in ``country``, and whether a plain ``!=`` finds them.

    A comparison with NULL is neither true nor false, so ``!=`` drops accounts
    of unknown country; the null-safe comparison keeps them.
    """
    accounts = read_table(spark, base, "accounts", "customer_id", "updated_at", "country")
    newest = latest(accounts, ["customer_id"], ["updated_at"])
    stored = F.upper(F.trim("country"))
    return newest.where(~stored.eqNullSafe(country)).select(
        "customer_id", "country", F.coalesce(stored != country, F.lit(False)).alias("found_by_not_equal")
    )


ACCOUNTS_OUTSIDE_SQL = """
SELECT customer_id, country, country IS NOT NULL AS found_by_not_equal FROM (
  SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
WHERE upper(trim(country, ' ')) IS DISTINCT FROM 'DE'
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, and for how much."""
    invoices = read_table(spark, base, "invoices", "customer_id", "invoice_date", "total")
    months = invoices.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(
        zero_if_null(F.sum("total")).alias("revenue")
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


COHORT_RETENTION_SQL = """
WITH i AS (SELECT customer_id, total, date_trunc('month', invoice_date)::DATE AS m FROM invoices),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM i),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, m)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total), 0)::DECIMAL(18,2) AS revenue
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size
"""


def products_together(spark: SparkSession, base: str) -> DataFrame:
    """For every two products on a common invoice, how many invoices hold both and how many hold each."""
    bought = read_table(spark, base, "invoice_lines", "invoice_id", "product_id").distinct()
    other = bought.withColumnRenamed("product_id", "other_product_id")
    pairs = (
        bought.join(other, "invoice_id")
        .where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("invoices_together"))
    )
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_invoices"))
    other_sizes = sizes.toDF("other_product_id", "other_invoices")
    return pairs.join(sizes, "product_id").join(other_sizes, "other_product_id").select(
        "product_id", "other_product_id", "invoices_together", "product_invoices", "other_invoices"
    )


PRODUCTS_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM invoice_lines),
n AS (SELECT product_id, count(*) AS invoices FROM b GROUP BY 1)
SELECT x.product_id, y.product_id AS other_product_id, count(*) AS invoices_together,
       any_value(nx.invoices) AS product_invoices, any_value(ny.invoices) AS other_invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""


def sales_star(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write customer, product and date dimensions and the sales fact, one row per invoice line.

    Lines without their invoice, product or customer go to ``sales_without_parent``
    with the name of the first that is missing.  Raises ``QualityError`` if a
    dimension has a key twice, which would multiply sales in later joins.
    """
    path = out_dir or new_work_dir(spark, "sales-star")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, f"{path}/{name}"))

    people = _accounts(spark, base, "first_name", "last_name", "city", "country")
    customers = stored(
        people.select("customer_id", full_name("first_name", "last_name").alias("customer_name"), "city", "country"),
        "dim_customer",
    )
    products = stored(
        read_table(spark, base, "products", "product_id", "product_name", "category", "brand"), "dim_product"
    )
    dates = stored(calendar_dimension(spark, base), "dim_date")
    for dimension, key in ((customers, "customer_id"), (products, "product_id"), (dates, "date_id")):
        if not unique_violations(dimension, [key]).isEmpty():
            raise QualityError(f"{key} repeats in its dimension")

    headers = read_table(spark, base, "invoices", "invoice_id", "customer_id", "invoice_date")
    lines = read_table(spark, base, "invoice_lines", "invoice_line_id", "invoice_id", "product_id", "quantity", "unit_price")
    parents = (
        lines.join(headers.withColumn("date_id", date_key("invoice_date")), "invoice_id", "left")
        .join(products.select("product_id", F.lit(True).alias("has_product")), "product_id", "left")
        .join(customers.select("customer_id", F.lit(True).alias("has_customer")), "customer_id", "left")
        .join(dates.select("date_id", F.lit(True).alias("has_date")), "date_id", "left")
    )
    sales = parents.select(
        F.col("invoice_line_id").alias("sale_id"),
        "customer_id",
        "product_id",
        "date_id",
        "quantity",
        "unit_price",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("total_amount"),
        F.when(F.col("has_date").isNull(), "invoice")
        .when(F.col("has_product").isNull(), "product")
        .when(F.col("has_customer").isNull(), "customer")
        .alias("missing_parent"),
    )
    write_parquet(sales.where("missing_parent IS NOT NULL"), f"{path}/sales_without_parent")
    return stored(sales.where("missing_parent IS NULL").drop("missing_parent"), "fact_sales")


SALES_STAR_SQL = """
SELECT l.invoice_line_id AS sale_id, i.customer_id, l.product_id,
       CAST(year(i.invoice_date) * 10000 + month(i.invoice_date) * 100 + day(i.invoice_date) AS INTEGER) AS date_id,
       l.quantity, l.unit_price, CAST(l.unit_price * l.quantity AS DECIMAL(20,2)) AS total_amount
FROM invoice_lines l JOIN invoices i USING (invoice_id)
WHERE l.product_id IN (SELECT product_id FROM products) AND i.customer_id IN (SELECT customer_id FROM accounts)
"""
