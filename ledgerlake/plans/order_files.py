"""Order jobs that write datasets: exports, archives, clustered copies, reports.

Each writes below the session's shared work folder (``spark.checkpoint.dir``)
into a new folder per call and returns a DataFrame describing the result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import landing_day, parse_order_date
from ledgerlake.operators.orders import current_orders, with_amount
from ledgerlake.operators.quality import ReconciliationError, require_same_rows
from ledgerlake.plans.order_feed import ORDERS_CSV_HEADER, current_order_lines
from ledgerlake.session import new_work_dir, shared_root
from ledgerlake.sources.marks import read_mark
from ledgerlake.sources.sinks import write_clustered, write_compacted, write_lines
from ledgerlake.tables import read_table, stored


def csv_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Current orders as five-field CSV lines, written as files with one header each."""
    feed = read_table(spark, base, "order_feed", "order_id", "customer_id", "customer", "amount",
                      "created_at", "source_file")
    # Needed for the files and for the result, so the orders are picked only once.
    lines = stored(current_order_lines(current_orders(feed)), "orders-csv-lines")
    write_lines(lines, "line", out_dir or new_work_dir(spark, "orders-csv"), header=ORDERS_CSV_HEADER)
    return lines


def partitioned_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Archive every feed row under one folder per order day, one file per folder.

    Returns per folder the rows read back and the number of data files in it.
    The fullest day is then read back by itself, from its own folder, and the
    job raises if its rows are not those written.
    """
    path = out_dir or new_work_dir(spark, "orders-archive")
    feed = read_table(spark, base, "order_feed")
    write_compacted(feed.withColumn("order_day", F.to_date("created_at")), path, "order_day")
    archived = spark.read.parquet(path)
    # One row per day.
    shared_root(spark)
    folders = archived.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.col("_metadata.file_path")).alias("file_count"),
    ).checkpoint()
    check_fullest_day(spark, path, folders, feed)
    return folders


def check_fullest_day(spark: SparkSession, path: str, folders: DataFrame, feed: DataFrame) -> None:
    """Raise if the day with most rows, read from the archive, differs from that day in the feed."""
    fullest = folders.where("order_day is not null").orderBy(F.desc("row_count"), "order_day").first()
    if fullest is not None:
        day = F.to_date("created_at") == F.lit(fullest["order_day"])
        require_same_rows(feed.where(day), read_archive_day(spark, path, fullest["order_day"]).drop("order_day"), "the archived day")


def read_archive_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Rows of one order day; the filter on the partition column prunes folders."""
    return spark.read.parquet(path).where(F.col("order_day") == F.lit(day))


ARCHIVE_SQL = """
SELECT CAST(created_at AS DATE) AS order_day, count(*) AS row_count, CAST(1 AS BIGINT) AS file_count
FROM order_feed GROUP BY 1
"""

# The lookups that the index timings describe, as (name, SQL predicate) pairs.
KEY_LOOKUPS = (
    ("hot_customer", "customer_id = 7"),
    ("customer_upto_500", "customer_id <= 500"),
    ("customer_upto_900", "customer_id <= 900"),
    ("order_point", "order_id = 10000"),
    (
        "customer_and_day",
        "customer_id = 7 AND created_at >= TIMESTAMP_NTZ'2024-06-01 00:00:00'"
        " AND created_at < TIMESTAMP_NTZ'2024-06-02 00:00:00'",
    ),
)


def key_lookups(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count rows matching point, range and composite lookups on a clustered copy.

    The copy is sorted by customer_id then created_at, so each lookup's pushed
    filter skips files and row groups whose statistics cannot match.  The day
    lookup is written as a range on the stored timestamp so it is pushed too.
    """
    path = out_dir or new_work_dir(spark, "orders-clustered")
    feed = read_table(spark, base, "order_feed")
    write_clustered(feed, path, ["customer_id", "created_at"], bloom_filter_cols=["order_id"])
    clustered = spark.read.parquet(path)
    counts = [
        clustered.where(F.expr(pred)).agg(F.count(F.lit(1)).alias("matched_rows")).select(
            F.lit(name).alias("lookup_name"), "matched_rows"
        )
        for name, pred in KEY_LOOKUPS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


KEY_LOOKUPS_SQL = """
SELECT 'hot_customer' AS lookup_name, count(*) FILTER (WHERE customer_id = 7) AS matched_rows FROM order_feed
UNION ALL SELECT 'customer_upto_500', count(*) FILTER (WHERE customer_id <= 500) FROM order_feed
UNION ALL SELECT 'customer_upto_900', count(*) FILTER (WHERE customer_id <= 900) FROM order_feed
UNION ALL SELECT 'order_point', count(*) FILTER (WHERE order_id = 10000) FROM order_feed
UNION ALL SELECT 'customer_and_day', count(*) FILTER (WHERE customer_id = 7
              AND CAST(created_at AS DATE) = DATE '2024-06-01') FROM order_feed
"""


# Lookups on an orders table with one date per order, as name and predicate.
LAYOUT_LOOKUPS = (
    ("customer_point", "customer_id = 1"),
    ("customer_upto_500", "customer_id <= 500"),
    ("customer_upto_900", "customer_id <= 900"),
    ("order_point", "order_id = 10000"),
    ("customer_and_day", "customer_id = 1 AND order_date = DATE'2025-06-15'"),
    ("day_only", "order_date = DATE'2025-06-15'"),
)


def layout_lookups(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run the same lookups on an orders table as it is and on a copy clustered by customer and date.

    Rows and amounts agree; on the copy, lookups by customer skip the files and
    row groups that hold other customers.
    """
    orders = read_table(spark, base, "generated_orders", "order_id", "customer_id", "order_date", "amount")
    path = write_clustered(orders, out_dir or new_work_dir(spark, "orders-by-customer"), ["customer_id", "order_date"])
    found = [
        table.where(predicate).agg(
            F.lit(layout).alias("layout"),
            F.lit(name).alias("lookup_name"),
            F.count(F.lit(1)).alias("matched_rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount_total"),
        )
        for layout, table in (("plain", orders), ("clustered", spark.read.parquet(path)))
        for name, predicate in LAYOUT_LOOKUPS
    ]
    return reduce(DataFrame.unionByName, found)


LAYOUT_LOOKUPS_SQL = " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, '{name}' AS lookup_name, count(*) AS matched_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount_total
FROM generated_orders WHERE {predicate}
"""
    for layout in ("plain", "clustered")
    for name, predicate in LAYOUT_LOOKUPS
)


def late_rows_behind_mark(spark: SparkSession, base: str, pipeline: str = "orders_incremental") -> DataFrame:
    """Rows a strict date mark skips for good: landed after the mark, created on or before it."""
    mark = read_mark(spark, base, pipeline)
    feed = read_table(spark, base, "order_feed", "order_id", "created_at", "source_file")
    if mark is None:
        return feed.limit(0).select(
            F.lit(None).cast("date").alias("landing_day"),
            F.lit(0).cast("bigint").alias("late_rows"),
            F.lit(0).cast("bigint").alias("late_orders"),
            F.lit(None).cast("date").alias("oldest_created"),
        )
    day = landing_day("source_file")
    late = feed.where(
        (day > F.lit(mark))
        & F.col("created_at").isNotNull()
        & (F.col("created_at") < F.lit(dt.datetime.combine(mark + dt.timedelta(days=1), dt.time())))
    )
    return late.groupBy(day.alias("landing_day")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.countDistinct("order_id").alias("late_orders"),
        F.min(F.to_date("created_at")).alias("oldest_created"),
    )


LATE_ROWS_SQL = """
WITH m AS (SELECT last_processed_at AS mark FROM load_marks WHERE pipeline_name = 'orders_incremental'),
f AS (SELECT *, TRY_CAST(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS landing_day
      FROM order_feed)
SELECT landing_day, count(*) AS late_rows, count(DISTINCT order_id) AS late_orders,
       min(CAST(created_at AS DATE)) AS oldest_created
FROM f, m WHERE landing_day > m.mark AND created_at IS NOT NULL AND CAST(created_at AS DATE) <= m.mark
GROUP BY landing_day
"""


def classify_sales(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct feed rows tagged ``invalid``, ``unmatched`` or ``matched``.

    Account keys are reduced to distinct values before the join, so a key that
    repeats in accounts cannot multiply order rows.  They are stored first, so
    that a customer with a large share of all rows can be split in the join.
    """
    rows = with_amount(feed.distinct()).withColumn("order_day", parse_order_date("order_date"))
    known = stored(accounts.select(F.col("customer_id").alias("_acct")).where(F.col("_acct").isNotNull()).distinct(), "account-keys")
    joined = rows.join(known, rows["customer_id"] == known["_acct"], "left")
    klass = (
        F.when(F.col("amount_value").isNull() | F.col("order_day").isNull(), "invalid")
        .when(F.col("_acct").isNull(), "unmatched")
        .otherwise("matched")
    )
    return joined.withColumn("class", klass).drop("_acct")


def sales_summary(feed: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows and amount per (order_day, class), plus one ``input`` row with the distinct feed rows and their valid amount.

    Both parts start from the same ``distinct`` of the feed, so Spark plans
    that shuffle once and reuses it for the classes and for the input count.
    """
    per_class = classified.groupBy("order_day", "class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount_value").alias("amount"),
    )
    valid = F.when(parse_order_date("order_date").isNotNull(), F.col("amount_value"))
    inputs = with_amount(feed.distinct()).agg(F.count(F.lit(1)).alias("rows"), F.sum(valid).alias("amount")).select(
        F.lit(None).cast("date").alias("order_day"), F.lit("input").alias("class"), "rows", "amount"
    )
    return per_class.unionByName(inputs)


def sales_reconciliation(summary: DataFrame) -> dict:
    """Rows per class and money of valid rows, checked to add up; raises if not."""
    def rows_of(klass):
        return F.sum(F.when(F.col("class") == klass, F.col("rows")).otherwise(0))

    def amount_of(cond):
        return F.sum(F.when(cond, F.col("amount")))

    r = summary.agg(
        rows_of("input").alias("rows"),
        rows_of("invalid").alias("invalid"),
        rows_of("unmatched").alias("unmatched"),
        rows_of("matched").alias("matched"),
        amount_of(F.col("class") == "matched").alias("matched_amount"),
        amount_of(F.col("class") == "unmatched").alias("unmatched_amount"),
        amount_of(F.col("class") == "input").alias("valid_amount"),
    ).first().asDict()
    if r["invalid"] + r["unmatched"] + r["matched"] != r["rows"]:
        raise ReconciliationError(f"row classes do not add up: {r}")
    money = (r["matched_amount"] or 0) + (r["unmatched_amount"] or 0)
    if money != (r["valid_amount"] or 0):
        raise ReconciliationError(f"money of valid rows does not add up: {r}")
    return r


def daily_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Matched sales per order day, after reconciling rows and money of all classes.

    The feed is classified and summarised per day and class in one job; the
    summary (a few rows per day) is kept in the checkpoint folder, and both
    the reconciliation and the report read it instead of the feed.
    """
    feed = read_table(spark, base, "order_feed")
    accounts = read_table(spark, base, "accounts", "customer_id")
    shared_root(spark)
    summary = sales_summary(feed, classify_sales(feed, accounts)).checkpoint()
    sales_reconciliation(summary)
    return summary.where(F.col("class") == "matched").select(
        "order_day",
        F.col("rows").cast("bigint").alias("orders"),
        F.col("amount").cast("decimal(18,2)").alias("revenue"),
    )


DAILY_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_feed),
p AS (SELECT *, CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?')
                     THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amt,
             coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END,
                      CASE WHEN regexp_full_match(order_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                           THEN TRY_CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END) AS order_day
      FROM d)
SELECT order_day, count(*) AS orders, CAST(sum(amt) AS DECIMAL(18,2)) AS revenue
FROM p WHERE amt IS NOT NULL AND order_day IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL)
GROUP BY order_day
"""
