"""Jobs over the landed order feed: cleaning, profiling, ranking and reporting.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir``.  Where a job's result can be stated in
plain SQL, the SQL is kept beside it (``*_SQL``) and the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import (
    bucket,
    month_start,
    normalize_code,
    normalize_name,
    normalize_status,
    parse_amount,
    parse_order_date,
    strip_blanks,
    zero_if_null,
)
from ledgerlake.functions.udfs import amount_category_safe_udf, amount_category_udf
from ledgerlake.operators.aggregates import salted_aggregate
from ledgerlake.operators.dedup import conflicting_keys, flag_repeats, latest
from ledgerlake.operators.joins import guarded_join, join_with_indicator, references_missing
from ledgerlake.operators.layout import partition_profile
from ledgerlake.operators.orders import current_orders, with_amount
from ledgerlake.operators.ranking import top_n_per_group, whole_table_ranks, with_neighbours
from ledgerlake.tables import read_table, stored

# DuckDB spelling of the amount rule, shared by the reference SQL below.
AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END"
)



def current_orders_sql(*tiebreak: str) -> str:
    """DuckDB spelling of the current-version rule, as a ``current`` CTE.

    Versions equal in time, file and amount are told apart by ``tiebreak``
    (greatest first, NULL lowest), mirroring the columns a job reads.
    """
    extra = "".join(f", {c} DESC NULLS LAST" for c in tiebreak)
    return f"""
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY created_at DESC, source_file DESC, amt DESC{extra}) AS rn
    FROM (SELECT *, {AMOUNT_SQL} AS amt FROM order_feed)
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND amt IS NOT NULL)
  WHERE rn = 1)
"""


CURRENT_ORDERS_SQL = current_orders_sql("customer_id")


def _feed(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "order_feed", *cols)


# ---------------------------------------------------------------- cleaning


def amount_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose amount is missing or not an amount, each with a reason."""
    feed = _feed(spark, base, "order_id", "customer", "amount")
    return with_amount(feed).where(F.col("amount_value").isNull()).select(
        "order_id",
        "customer",
        F.col("amount").alias("raw_amount"),
        F.when(F.col("amount").isNull(), "missing_amount").otherwise("invalid_amount").alias("reason"),
    )


AMOUNT_QUARANTINE_SQL = f"""
SELECT order_id, customer, amount AS raw_amount,
       CASE WHEN amount IS NULL THEN 'missing_amount' ELSE 'invalid_amount' END AS reason
FROM order_feed WHERE ({AMOUNT_SQL}) IS NULL
"""


def standardise(spark: SparkSession, base: str) -> DataFrame:
    """Every row with a normalised name, amount (0 when unusable), date, status and band."""
    feed = _feed(spark, base, "order_id", "customer", "amount", "order_date", "status")
    amount = zero_if_null(parse_amount("amount"))
    return feed.select(
        "order_id",
        normalize_name("customer").alias("customer"),
        amount.alias("amount"),
        parse_order_date("order_date").alias("order_day"),
        normalize_status("status").alias("status"),
        bucket(amount, [(200, "High"), (100, "Medium")], "Low").alias("amount_band"),
    )


def amount_category(spark: SparkSession, base: str) -> DataFrame:
    """High/low label of each amount, plain and NULL-aware side by side."""
    feed = _feed(spark, base, "order_id", "amount")
    amount = parse_amount("amount")
    return feed.select(
        "order_id",
        amount.alias("amount"),
        F.when(amount.isNull(), "unknown").when(amount >= 150, "high").otherwise("low").alias("category"),
        F.when(amount >= 150, "high").otherwise("low").alias("plain_category"),
    )


AMOUNT_CATEGORY_SQL = f"""
SELECT order_id, amt AS amount,
       CASE WHEN amt IS NULL THEN 'unknown' WHEN amt >= 150 THEN 'high' ELSE 'low' END AS category,
       CASE WHEN amt >= 150 THEN 'high' ELSE 'low' END AS plain_category
FROM (SELECT order_id, {AMOUNT_SQL} AS amt FROM order_feed)
"""


# --------------------------------------------------------------- profiling


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the feed, in one pass."""
    feed = _feed(spark, base)
    cols = feed.columns
    counts = feed.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    stacked = ", ".join(f"'{c.lower()}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, null_count)", "row_count")


NULL_PROFILE_SQL = """
SELECT column_name, null_count, row_count FROM (
  UNPIVOT (SELECT count(*) AS row_count,
                  count(*) - count(order_id) AS order_id, count(*) - count(customer_id) AS customer_id,
                  count(*) - count(customer) AS customer, count(*) - count(country) AS country,
                  count(*) - count(amount) AS amount, count(*) - count(order_date) AS order_date,
                  count(*) - count(created_at) AS created_at, count(*) - count(status) AS status,
                  count(*) - count(source_file) AS source_file, count(*) - count(comment) AS comment
           FROM order_feed)
  ON order_id, customer_id, customer, country, amount, order_date, created_at, status, source_file, comment
  INTO NAME column_name VALUE null_count)
"""


def duplicate_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every row, with ``is_repeat`` true on all but one of each set of identical rows."""
    return flag_repeats(_feed(spark, base))


def order_conflicting_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order ids with two or more distinct rows once exact repeats are removed."""
    return conflicting_keys(_feed(spark, base), ["order_id"], "versions")


CONFLICTING_KEYS_SQL = """
SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT * FROM order_feed)
GROUP BY order_id HAVING count(*) > 1
"""


def fill_impact(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the feed and how a zero fill moves the average but not the sum."""
    feed = with_amount(_feed(spark, base, "amount"))
    agg = feed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("amount_value").alias("valid_count"),
        zero_if_null(F.sum("amount_value")).cast("decimal(18,2)").alias("amount_sum"),
        F.max("amount_value").alias("amount_max"),
        F.sum(zero_if_null("amount_value")).alias("_zero_filled_sum"),
    )
    zero_filled = F.col("_zero_filled_sum").cast("double")
    return agg.select(
        "row_count",
        "valid_count",
        "amount_sum",
        "amount_max",
        F.try_divide(F.col("amount_sum").cast("double"), F.nullif(F.col("valid_count"), F.lit(0)).cast("double")).alias("avg_valid"),
        F.try_divide(zero_filled, F.nullif(F.col("row_count"), F.lit(0)).cast("double")).alias("avg_zero_filled"),
    )


FILL_IMPACT_SQL = f"""
SELECT count(*) AS row_count, count(amt) AS valid_count,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS amount_sum, max(amt) AS amount_max,
       CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_valid,
       CAST(coalesce(sum(amt), 0) AS DOUBLE) / nullif(count(*), 0) AS avg_zero_filled
FROM (SELECT {AMOUNT_SQL} AS amt FROM order_feed)
"""


def customer_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, valid rows, amount sum and mean per customer (NULL is a group).

    A plain grouped aggregate: Spark combines each map task's rows per key
    before the shuffle, so the customer owning a tenth of the feed costs one
    partial row per task.  ``salted_aggregate`` gives the same result when a
    later stage needs the hot key spread out.
    """
    feed = with_amount(_feed(spark, base, "customer_id", "amount"))
    agg = feed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count("amount_value").alias("valid_rows"),
        zero_if_null(F.sum("amount_value")).cast("decimal(18,2)").alias("amount_sum"),
    )
    return agg.where(F.col("order_rows") >= 2).withColumn(
        "avg_amount",
        F.try_divide(F.col("amount_sum").cast("double"), F.nullif(F.col("valid_rows"), F.lit(0)).cast("double")),
    )


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS order_rows, count(amt) AS valid_rows,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS amount_sum,
       CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_amount
FROM (SELECT customer_id, {AMOUNT_SQL} AS amt FROM order_feed)
GROUP BY customer_id HAVING count(*) >= 2
"""


def key_skew_profile(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The customer keys holding the most rows, and their share of the feed."""
    feed = _feed(spark, base, "customer_id")
    total = feed.agg(F.count(F.lit(1))).scalar()
    per_key = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("customer_id").asc_nulls_last()]
    top_keys = per_key.orderBy(*order).limit(top)
    return top_keys.select(
        F.row_number().over(_single_window(order)).cast("int").alias("position"),
        "customer_id",
        "row_count",
        (F.col("row_count").cast("double") / total.cast("double")).alias("share"),
    )


def partition_skew_profile(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Rows per shuffle partition if the feed were shuffled on customer_id, largest first.

    The feed's customer keys are hash-partitioned into ``partitions`` (by
    default the session's shuffle partition count), exactly as a join or
    aggregation on customer_id would place them, and the rows of each
    partition are counted.  A partition far above ``1 / partitions`` of the
    rows is where such a shuffle would stall; that is where salting or
    adaptive skew splitting is needed.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _feed(spark, base, "customer_id").repartition(n, "customer_id")
    return partition_profile(keys)


def _single_window(order):
    from pyspark.sql import Window

    # Only used on results already cut to a handful of rows.
    return Window.orderBy(*order)


KEY_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id ASC NULLS LAST) AS INTEGER) AS position,
       customer_id, row_count, CAST(row_count AS DOUBLE) / (SELECT count(*) FROM order_feed) AS share
FROM (SELECT customer_id, count(*) AS row_count FROM order_feed GROUP BY customer_id)
ORDER BY row_count DESC, customer_id ASC NULLS LAST LIMIT 20
"""


def distinct_customers_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct customers and orders per month of creation."""
    feed = _feed(spark, base, "customer_id", "order_id", "created_at").where(F.col("created_at").isNotNull())
    return feed.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("order_id").alias("distinct_orders"),
    )


DISTINCT_CUSTOMERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT order_id) AS distinct_orders
FROM order_feed WHERE created_at IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------ key checks


def orphan_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids on order rows that have no account, with their row counts."""
    feed = _feed(spark, base, "customer_id", "order_id")
    accounts = read_table(spark, base, "accounts", "customer_id")
    orphans = references_missing(feed, "customer_id", accounts, "customer_id")
    return orphans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"), F.countDistinct("order_id").alias("distinct_orders")
    )


ORPHAN_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders
FROM order_feed f WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = f.customer_id)
GROUP BY customer_id
"""


def account_join_recon(spark: SparkSession, base: str) -> DataFrame:
    """Customer keys whose rows a left join to accounts multiplied.

    Counted per key without materialising the join: rows after the join are
    ``feed rows x matching account rows`` (at least one), so two aggregates and
    a join of the aggregates answer it.
    """
    feed = _feed(spark, base, "customer_id").where(F.col("customer_id").isNotNull())
    before = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows_before"))
    acct = read_table(spark, base, "accounts", "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_matches")
    )
    joined = before.join(acct, "customer_id", "left")
    after = F.col("rows_before") * F.greatest(F.coalesce(F.col("_matches"), F.lit(1)), F.lit(1))
    return (
        joined.select("customer_id", "rows_before", after.cast("bigint").alias("rows_after"))
        .where(F.col("rows_after") != F.col("rows_before"))
    )


ACCOUNT_JOIN_RECON_SQL = """
WITH joined AS (SELECT f.customer_id FROM order_feed f LEFT JOIN accounts a ON f.customer_id = a.customer_id
                WHERE f.customer_id IS NOT NULL),
     after AS (SELECT customer_id, count(*) AS rows_after FROM joined GROUP BY 1),
     before AS (SELECT customer_id, count(*) AS rows_before FROM order_feed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT b.customer_id, b.rows_before, a.rows_after FROM before b JOIN after a USING (customer_id)
WHERE a.rows_after <> b.rows_before
"""


def key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Union, intersection and differences of the order keys of 2024 and 2025.

    One pass: each key's presence in either year is aggregated, then counted.
    """
    feed = _feed(spark, base, "order_id", "created_at").where(F.col("created_at").isNotNull())
    year = F.year("created_at")
    per_key = (
        feed.where(year.isin(2024, 2025))
        .groupBy("order_id")
        .agg(F.max(year == 2024).alias("a"), F.max(year == 2025).alias("b"))
    )
    return per_key.agg(
        F.count_if("a").alias("in_a"),
        F.count_if("b").alias("in_b"),
        F.count(F.lit(1)).alias("union_count"),
        F.count_if(F.col("a") & F.col("b")).alias("intersect_count"),
        F.count_if(F.col("a") & ~F.col("b")).alias("a_except_b"),
        F.count_if(F.col("b") & ~F.col("a")).alias("b_except_a"),
    )


KEY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT order_id FROM order_feed WHERE year(created_at) = 2024),
     b AS (SELECT DISTINCT order_id FROM order_feed WHERE year(created_at) = 2025)
SELECT (SELECT count(*) FROM a) AS in_a, (SELECT count(*) FROM b) AS in_b,
       (SELECT count(*) FROM (SELECT * FROM a UNION SELECT * FROM b)) AS union_count,
       (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS intersect_count,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS a_except_b,
       (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS b_except_a
"""


def split_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Rows, money and keys per tag: rejected, duplicate or accepted.

    Identical rows share their amount, so each set of k copies contributes one
    accepted row and k - 1 duplicates; everything follows from one grouped
    count of whole rows, with no per-row flag and no join.  Empty input gives
    zero rows and amounts for every tag.
    """
    feed = _feed(spark, base)
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_k"))
    copies = with_amount(copies)
    rejected = F.col("amount_value").isNull()
    dup_rows = F.col("_k") - 1
    # Per order first, then over orders: the distinct-id counts become sums of
    # per-order flags, so no row is expanded per distinct aggregate and a hot
    # order id is combined on every map task.
    per_order = copies.groupBy("order_id").agg(
        F.sum(F.when(rejected, F.col("_k")).otherwise(0)).alias("r_rows"),
        F.max(rejected).alias("r_any"),
        F.sum(F.when(~rejected, dup_rows).otherwise(0)).alias("d_rows"),
        F.sum(F.when(~rejected, F.col("amount_value") * dup_rows)).alias("d_amount"),
        F.max(~rejected & (dup_rows > 0)).alias("d_any"),
        F.sum(F.when(~rejected, F.lit(1)).otherwise(0)).alias("a_rows"),
        F.sum(F.when(~rejected, F.col("amount_value"))).alias("a_amount"),
        F.max(~rejected).alias("a_any"),
    )
    keyed = F.col("order_id").isNotNull()
    per_tag = per_order.agg(
        F.sum("r_rows").alias("r_rows"),
        F.count_if(keyed & F.col("r_any")).alias("r_ids"),
        F.sum("d_rows").alias("d_rows"),
        F.sum("d_amount").alias("d_amount"),
        F.count_if(keyed & F.col("d_any")).alias("d_ids"),
        F.sum("a_rows").alias("a_rows"),
        F.sum("a_amount").alias("a_amount"),
        F.count_if(keyed & F.col("a_any")).alias("a_ids"),
    )
    money = "decimal(18,2)"

    def tag(name: str, rows: str, amount, ids: str) -> Column:
        return F.struct(
            F.lit(name).alias("tag"),
            F.coalesce(F.col(rows).cast("bigint"), F.lit(0).cast("bigint")).alias("row_count"),
            amount.cast(money).alias("amount_total"),
            F.col(ids).alias("distinct_order_ids"),
        )

    return per_tag.select(
        F.inline(
            F.array(
                tag("rejected", "r_rows", F.lit(0), "r_ids"),
                tag("duplicate", "d_rows", zero_if_null("d_amount"), "d_ids"),
                tag("accepted", "a_rows", zero_if_null("a_amount"), "a_ids"),
            )
        )
    )


SPLIT_RECONCILIATION_SQL = f"""
WITH copies AS (SELECT *, {AMOUNT_SQL} AS amt, count(*) OVER (PARTITION BY order_id, customer_id, customer,
                  country, amount, order_date, created_at, status, source_file, comment) AS k,
                  row_number() OVER (PARTITION BY order_id, customer_id, customer, country, amount, order_date,
                  created_at, status, source_file, comment) AS rn FROM order_feed),
tagged AS (SELECT *, CASE WHEN amt IS NULL THEN 'rejected' WHEN rn > 1 THEN 'duplicate' ELSE 'accepted' END AS tag
           FROM copies),
tags AS (SELECT * FROM (VALUES ('rejected'), ('duplicate'), ('accepted')) t(tag))
SELECT tags.tag, count(tagged.tag) AS row_count,
       CAST(CASE WHEN tags.tag = 'rejected' THEN 0 ELSE coalesce(sum(amt), 0) END AS DECIMAL(18,2)) AS amount_total,
       count(DISTINCT order_id) AS distinct_order_ids
FROM tags LEFT JOIN tagged ON tags.tag = tagged.tag GROUP BY tags.tag
"""


# ------------------------------------------------------- current orders


def status_class_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of current orders: delivered, open, lost and unknown status."""
    cur = current_orders(_feed(spark, base, "order_id", "amount", "created_at", "source_file", "status"))
    status = normalize_status("status")
    delivered = status == "delivered"
    open_ = status.isin("placed", "paid", "shipped")
    lost = status.isin("cancelled", "returned")
    unknown = status.isNull() | ~(delivered | open_ | lost)

    def part(cond):
        return zero_if_null(F.sum(F.when(cond, F.col("amount")))).cast("decimal(18,2)")

    return cur.agg(
        part(delivered).alias("delivered_revenue"),
        part(open_).alias("open_revenue"),
        part(lost).alias("lost_revenue"),
        part(unknown).alias("unknown_revenue"),
        zero_if_null(F.sum("amount")).cast("decimal(18,2)").alias("total_revenue"),
    )


STATUS_CLASS_REVENUE_SQL = f"""
WITH {current_orders_sql("amount", "status")}
SELECT CAST(coalesce(sum(amt) FILTER (WHERE s = 'delivered'), 0) AS DECIMAL(18,2)) AS delivered_revenue,
       CAST(coalesce(sum(amt) FILTER (WHERE s IN ('placed', 'paid', 'shipped')), 0) AS DECIMAL(18,2)) AS open_revenue,
       CAST(coalesce(sum(amt) FILTER (WHERE s IN ('cancelled', 'returned')), 0) AS DECIMAL(18,2)) AS lost_revenue,
       CAST(coalesce(sum(amt) FILTER (WHERE s IS NULL OR s NOT IN ('delivered', 'placed', 'paid', 'shipped',
            'cancelled', 'returned')), 0) AS DECIMAL(18,2)) AS unknown_revenue,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS total_revenue
FROM (SELECT amt, lower(trim(status, ' ')) AS s FROM current)
"""


def customer_order_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next amount of each customer's current orders in time order."""
    cur = current_orders(
        _feed(spark, base, "order_id", "customer_id", "amount", "created_at", "source_file")
    ).where(F.col("customer_id").isNotNull())
    cur = cur.select("order_id", "customer_id", "created_at", "amount")
    out = with_neighbours(cur, ["customer_id"], [F.col("created_at"), F.col("order_id")], ["amount"])
    return out.select(
        "order_id",
        "customer_id",
        "created_at",
        "amount",
        F.col("prev_amount"),
        F.col("next_amount"),
        (F.col("amount") - F.col("prev_amount")).cast("decimal(19,2)").alias("amount_change"),
    )


CUSTOMER_ORDER_NEIGHBOURS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, customer_id, created_at, amt AS amount,
       lag(amt) OVER w AS prev_amount, lead(amt) OVER w AS next_amount,
       CAST(amt - lag(amt) OVER w AS DECIMAL(19,2)) AS amount_change
FROM current WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, order_id)
"""


def amount_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Rank, dense rank and row number of all current orders by amount."""
    cur = current_orders(_feed(spark, base, "order_id", "amount", "created_at", "source_file"))
    ranked = whole_table_ranks(cur.select("order_id", "amount"), "amount", ["order_id"])
    return ranked.select(
        "order_id",
        "amount",
        F.col("rank").cast("bigint").alias("rank"),
        F.col("dense_rank").cast("bigint").alias("dense_rank"),
        F.col("row_number").cast("bigint").alias("row_number"),
    )


AMOUNT_RANKS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_id, amt AS amount, rank() OVER (ORDER BY amt DESC) AS rank,
       dense_rank() OVER (ORDER BY amt DESC) AS dense_rank,
       row_number() OVER (ORDER BY amt DESC, order_id) AS row_number
FROM current
"""


def top_orders_per_country(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The n largest current orders per country, ties kept."""
    cur = current_orders(_feed(spark, base, "order_id", "amount", "created_at", "source_file", "country"))
    cur = cur.select(normalize_code("country").alias("country"), "order_id", "amount")
    top = top_n_per_group(cur, ["country"], [F.col("amount").desc()], n, "rank")
    return top.select("country", "order_id", "amount", F.col("rank").cast("int"))


TOP_ORDERS_PER_COUNTRY_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT * FROM (
  SELECT upper(trim(country, ' ')) AS country, order_id, amt AS amount,
         CAST(rank() OVER (PARTITION BY upper(trim(country, ' ')) ORDER BY amt DESC) AS INTEGER) AS rank
  FROM current) WHERE rank <= 3
"""


def latest_orders_per_customer(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """At most n most recent current orders per customer."""
    cur = current_orders(_feed(spark, base, "order_id", "customer_id", "amount", "created_at", "source_file"))
    cur = cur.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "created_at", "amount")
    top = top_n_per_group(
        cur, ["customer_id"], [F.col("created_at").desc(), F.col("order_id").desc()], n, "row_number", "recency"
    )
    return top.select("customer_id", "order_id", "created_at", "amount", F.col("recency").cast("int"))


LATEST_ORDERS_PER_CUSTOMER_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT * FROM (
  SELECT customer_id, order_id, created_at, amt AS amount,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) AS INTEGER) AS recency
  FROM current WHERE customer_id IS NOT NULL) WHERE recency <= 3
"""


def amount_band_counts(spark: SparkSession, base: str, low: int = 100, high: int = 200) -> DataFrame:
    """Current orders strictly inside (low, high), below, above and on the bounds."""
    cur = current_orders(_feed(spark, base, "order_id", "amount", "created_at", "source_file"))
    a = F.col("amount")
    return cur.agg(
        F.count_if((a > low) & (a < high)).alias("inside"),
        F.count_if(a < low).alias("below"),
        F.count_if(a > high).alias("above"),
        F.count_if((a == low) | (a == high)).alias("on_bound"),
        F.count(F.lit(1)).alias("total"),
    )


AMOUNT_BAND_COUNTS_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT count(*) FILTER (WHERE amt > 100 AND amt < 200) AS inside, count(*) FILTER (WHERE amt < 100) AS below,
       count(*) FILTER (WHERE amt > 200) AS above, count(*) FILTER (WHERE amt = 100 OR amt = 200) AS on_bound,
       count(*) AS total
FROM current
"""


def orders_in_period(
    spark: SparkSession,
    base: str,
    start: dt.datetime = dt.datetime(2024, 10, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Rows created in ``[start, end)``; the bounds reach the Parquet scan as pushed filters."""
    feed = _feed(spark, base, "order_id", "customer_id", "created_at", "amount")
    return feed.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))


ORDERS_IN_PERIOD_SQL = """
SELECT order_id, customer_id, created_at, amount FROM order_feed
WHERE created_at >= TIMESTAMP '2024-10-01 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
"""


def current_order_lines(cur: DataFrame) -> DataFrame:
    """Five comma-separated fields per order; fields with a comma, quote or tab are quoted."""

    def field(c):
        text = F.coalesce(c.cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[,"\t]'), quoted).otherwise(text)

    fields = [
        F.col("order_id"),
        F.col("customer_id"),
        strip_blanks("customer"),
        F.col("amount").cast("decimal(18,2)"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
    ]
    return cur.select("order_id", F.concat_ws(",", *[field(c) for c in fields]).alias("line"))


ORDERS_CSV_HEADER = "order_id,customer_id,customer,amount,created_at"


def _quoted_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, '[,\"\\t]') "
        f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END"
    )


CSV_EXPORT_SQL = f"""
WITH {current_orders_sql("customer_id", "customer", "amount")},
fields AS (
  SELECT order_id,
         coalesce(CAST(order_id AS VARCHAR), '') AS f1,
         coalesce(CAST(customer_id AS VARCHAR), '') AS f2,
         coalesce(regexp_replace(customer, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS f3,
         coalesce(CAST(amt AS VARCHAR), '') AS f4,
         coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS f5
  FROM current)
SELECT order_id, {_quoted_sql('f1')} || ',' || {_quoted_sql('f2')} || ',' || {_quoted_sql('f3')} || ','
       || {_quoted_sql('f4')} || ',' || {_quoted_sql('f5')} AS line
FROM fields
"""

# DuckDB upper-cases 'ß' to 'ẞ'; full Unicode case mapping gives 'SS'.
STANDARDISE_SQL = f"""
SELECT order_id,
       replace(upper(regexp_replace(customer, '^[ \\t]+|[ \\t]+$', '', 'g')), 'ẞ', 'SS') AS customer,
       coalesce({AMOUNT_SQL}, 0) AS amount,
       coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
                CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}')
                     THEN TRY_CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END) AS order_day,
       lower(trim(status, ' ')) AS status,
       CASE WHEN coalesce({AMOUNT_SQL}, 0) >= 200 THEN 'High'
            WHEN coalesce({AMOUNT_SQL}, 0) >= 100 THEN 'Medium' ELSE 'Low' END AS amount_band
FROM order_feed
"""


def labels_by_python(spark: SparkSession, base: str, null_safe: bool = True) -> DataFrame:
    """How often the amount label of the Python rule and that of the built-in rule occur together.

    Without ``null_safe`` the plain Python rule is used, which stops at the first missing amount.
    """
    label = amount_category_safe_udf if null_safe else amount_category_udf
    amount = parse_amount("amount")
    labels = _feed(spark, base, "amount").select(
        label(amount).alias("python_label"),
        F.when(amount >= 150, "high").otherwise("low").alias("builtin_label"),
    )
    rows = labels.groupBy("python_label", "builtin_label").agg(F.count(F.lit(1)).alias("order_rows"))
    differ = F.col("python_label") != F.col("builtin_label")
    return rows.withColumn("disagreements", F.when(differ, F.col("order_rows")).otherwise(0))


LABELS_BY_PYTHON_SQL = """
WITH l AS (SELECT CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
                       THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS a FROM order_feed)
SELECT CASE WHEN a IS NULL THEN 'unknown' WHEN a >= 150 THEN 'high' ELSE 'low' END AS python_label,
       CASE WHEN a >= 150 THEN 'high' ELSE 'low' END AS builtin_label, count(*) AS order_rows,
       sum(CASE WHEN a IS NULL THEN 1 ELSE 0 END)::BIGINT AS disagreements
FROM l GROUP BY 1, 2
"""


def country_totals(spark: SparkSession, base: str) -> DataFrame:
    """Order rows and valid amount per country, added up from four parts so that no large country is one task's."""
    feed = with_amount(_feed(spark, base, "order_id", "country", "amount")).withColumn("country", F.upper(F.trim("country")))
    rows, amount = F.count(F.lit(1)), zero_if_null(F.sum("amount_value"))
    totals = salted_aggregate(
        feed,
        ["country"],
        {"order_rows": rows, "amount_total": amount, "largest_part_rows": rows},
        {"order_rows": F.sum, "amount_total": F.sum, "largest_part_rows": F.max},
        salts=4,
    )
    return totals.withColumn("amount_total", F.col("amount_total").cast("decimal(18,2)"))


def order_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Customers who order, who have an account, or both, with their order rows and city."""
    orders = _feed(spark, base, "customer_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_rows"))
    accounts = latest(read_table(spark, base, "accounts", "customer_id", "updated_at", "city"), ["customer_id"], ["updated_at"])
    joined = join_with_indicator(orders, accounts.select("customer_id", "city"), ["customer_id"], "side")
    sides = F.when(F.col("side") == "left_only", "orders_only").when(F.col("side") == "right_only", "accounts_only")
    return joined.select(
        "customer_id", sides.otherwise("both").alias("match"), F.coalesce("order_rows", F.lit(0)).alias("order_rows"), "city"
    )


ORDER_COVERAGE_SQL = """
WITH o AS (SELECT customer_id, count(*) AS order_rows FROM order_feed GROUP BY 1),
a AS (SELECT customer_id, city FROM accounts
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT coalesce(o.customer_id, a.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'orders_only' WHEN o.order_rows IS NULL THEN 'accounts_only' ELSE 'both' END AS match,
       coalesce(order_rows, 0) AS order_rows, city
FROM o FULL JOIN a ON o.customer_id = a.customer_id
"""


# Account keys (8 bytes each) that every task may get a copy of at a time.
COPIED_ACCOUNTS = 5_000_000


def newest_accounts(accounts: DataFrame) -> DataFrame:
    """The newest row of each customer, without copies; more than one if different rows are equally new."""
    newness = F.rank().over(Window.partitionBy("customer_id").orderBy(F.desc("updated_at")))
    return accounts.where("customer_id is not null").distinct().withColumn("_rank", newness).where("_rank = 1").drop("_rank")


def join_copied(rows: DataFrame, keys: DataFrame, key: str, how: str, most: int) -> DataFrame:
    """Join rows to keys that are copied to every task, at most about ``most`` at a time.

    Both sides are cut by the same hash, so each row meets the one slice that can hold its key.
    """
    slices = max(1, -(-keys.count() // most))
    cut = lambda df, i: df.where(F.pmod(F.hash(key), F.lit(slices)) == i)
    return reduce(DataFrame.union, [cut(rows, i).join(F.broadcast(cut(keys, i)), key, how) for i in range(slices)])


def account_join_ways(spark: SparkSession, base: str) -> DataFrame:
    """Rows and amount of orders joined to accounts, with accounts copied to every task and with both sides shuffled.

    Raises if a customer has two different newest rows, as that would double
    their orders.  The accounts' keys are stored first, so that the shuffled join
    can split a customer who has a large share of all orders.
    """
    feed = with_amount(_feed(spark, base, "customer_id", "amount")).select("customer_id", "amount_value")
    accounts = stored(newest_accounts(read_table(spark, base, "accounts")).select("customer_id"), "account-keys")
    ways = []
    for how in ("inner", "left"):
        shuffled = guarded_join(feed, accounts.hint("merge"), ["customer_id"], how)
        for way, joined in (("copied", join_copied(feed, accounts, "customer_id", how, COPIED_ACCOUNTS)), ("uncopied", shuffled)):
            total = joined.agg(
                F.count(F.lit(1)).alias("joined_rows"),
                zero_if_null(F.sum("amount_value")).cast("decimal(18,2)").alias("amount_total"),
            )
            ways.append(total.select(F.lit(way).alias("join_way"), F.lit(how).alias("join_type"), "joined_rows", "amount_total"))
    return reduce(DataFrame.union, ways)


ACCOUNT_JOIN_WAYS_SQL = """
WITH f AS (SELECT customer_id IN (SELECT customer_id FROM accounts) AS known,
                  CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
                       THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS a FROM order_feed)
SELECT join_way, join_type, count(*) AS joined_rows, coalesce(sum(a), 0)::DECIMAL(18,2) AS amount_total
FROM f, (VALUES ('copied'), ('uncopied')) w(join_way), (VALUES ('inner'), ('left')) t(join_type)
WHERE join_type = 'left' OR known GROUP BY 1, 2
"""


def suspected_retries(spark: SparkSession, base: str) -> DataFrame:
    """Orders that were probably sent twice: other ids, but one customer and amount, at most 24 hours apart.

    An order's partner comes on the same or the next day, so rows meet only
    others of their customer, amount and day, not the customer's whole history.
    """
    feed = with_amount(_feed(spark, base, "order_id", "customer_id", "amount", "created_at"))
    known = feed.where("customer_id IS NOT NULL AND created_at IS NOT NULL AND amount_value IS NOT NULL")
    sent = known.select("order_id", "customer_id", F.col("amount_value").alias("amount"), "created_at").distinct()
    day = F.to_date("created_at")
    first = sent.withColumn("day", day)
    again = sent.select(
        "customer_id",
        "amount",
        F.col("order_id").alias("again_id"),
        F.col("created_at").alias("again_at"),
        F.explode(F.array(day, F.date_sub(day, 1))).alias("day"),
    )
    pairs = first.join(again, ["customer_id", "amount", "day"]).where(
        "order_id != again_id AND again_at >= created_at AND again_at <= created_at + INTERVAL 24 HOURS"
    )
    return pairs.groupBy(
        F.least("order_id", "again_id").alias("order_id"),
        F.greatest("order_id", "again_id").alias("other_order_id"),
        "customer_id",
        "amount",
    ).agg(F.min(F.expr("timestampdiff(SECOND, created_at, again_at)")).alias("seconds_apart"))


SUSPECTED_RETRIES_SQL = f"""
WITH f AS (SELECT DISTINCT order_id, customer_id, created_at, {AMOUNT_SQL} AS amount FROM order_feed)
SELECT x.order_id, y.order_id AS other_order_id, x.customer_id, x.amount,
       min(abs(datesub('second', x.created_at, y.created_at))) AS seconds_apart
FROM f x JOIN f y ON x.customer_id = y.customer_id AND x.amount = y.amount AND x.order_id < y.order_id
WHERE y.created_at BETWEEN x.created_at - INTERVAL 24 HOURS AND x.created_at + INTERVAL 24 HOURS
GROUP BY ALL
"""
