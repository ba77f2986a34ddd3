"""Loading jobs: high-water-mark ingests, insert-only and merge loads, checked publishes.

Every job writes into an audited table (``ledgerlake.sources.audited``) under
the shared folder named by ``spark.checkpoint.dir`` unless a target folder is
given.  Data and high-water mark of a load are published in one step, after
the written rows pass their checks, so a failed run changes nothing.

Loads that the landed data describes as a sequence of per-file batches are
computed in one distributed pass whose result equals applying the batches one
after another in file-name order; a scheduler applying one new file at a time
uses the same operators (``insert_new``, ``upsert``, ``checked_merge``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import normalize_name, parse_amount
from ledgerlake.operators.dedup import keep_first, latest
from ledgerlake.operators.layout import computed_once
from ledgerlake.operators.orders import VERSION_ORDER, current_orders, loadable, with_amount
from ledgerlake.operators.quality import QualityError
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.sources.marks import read_mark
from ledgerlake.tables import read_table, stored

MONEY = "decimal(18,2)"

ORDER_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

INVOICE_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("total", T.DecimalType(10, 2)),
    ]
)


def after_mark(ts: str, mark: dt.date | None) -> Column:
    """Rows whose timestamp falls on a day strictly after ``mark`` (all rows when None).

    Written as ``ts >= midnight after the mark`` so the bound reaches the
    Parquet scan as a pushed filter.
    """
    if mark is None:
        return F.lit(True)
    return F.col(ts) >= F.lit(dt.datetime.combine(mark + dt.timedelta(days=1), dt.time()))


def latest_day(ts: str, fallback: dt.date | None):
    """Mark function: the latest date of ``ts`` in the written rows, else ``fallback``."""

    def mark_of(written: DataFrame) -> dt.date | None:
        value = written.agg(F.max(F.to_date(F.col(ts))).alias("m")).first()["m"]
        return fallback if value is None else value

    return mark_of


def key_check(keys: list[str], required: list[str] = ()):
    """Publish check: keys present and unique, required columns never NULL."""

    def check(written: DataFrame) -> None:
        null_cond = F.lit(False)
        for c in [*keys, *required]:
            null_cond = null_cond | F.col(c).isNull()
        # One grouped pass answers both questions; the per-key counts are
        # combined on every map task before the shuffle.
        per_key = written.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"), F.count_if(null_cond).alias("_nulls")
        )
        found = per_key.agg(
            F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
            F.count_if(F.col("_rows") > 1).alias("repeats"),
        ).first()
        nulls, repeats = found["nulls"], found["repeats"]
        if nulls or repeats:
            raise QualityError(f"keys {keys}: rows with NULLs {nulls}, repeated keys {repeats}")

    return check


def non_empty(written: DataFrame) -> None:
    if written.limit(1).count() == 0:
        raise QualityError("the new snapshot is empty")


def _stored_mark(spark: SparkSession, base: str, root: str, pipeline: str) -> dt.date | None:
    """The mark of the target's newest version, else the one in ``load_marks``."""
    if audited.current_version(spark, root) is not None:
        return audited.current_mark(spark, root)
    return read_mark(spark, base, pipeline)


# ------------------------------------------------------- high-water-mark loads


def ingest_orders(
    spark: SparkSession, base: str, target_root: str | None = None, pipeline: str = "orders_incremental"
) -> str:
    """One run of the incremental order ingest; returns the target folder.

    Rows without id, time or a parsable amount go to the table ``quarantine``
    with their raw values once the load is published; those that it already
    holds are not added again.  Loadable rows of days after the mark are reduced to the
    newest version per order and upserted; the new target and its mark (the
    latest order date in the target) are published together.  The revenue
    mart is rebuilt from the published target and its column tests must pass.
    """
    root = target_root or new_work_dir(spark, "orders-target")
    mark = _stored_mark(spark, base, root, pipeline)
    feed = read_table(spark, base, "order_feed", "order_id", "customer_id", "customer", "created_at", "amount", "source_file")
    parsed = with_amount(feed)
    ok = F.col("order_id").isNotNull() & F.col("created_at").isNotNull() & F.col("amount_value").isNotNull()
    rejected = parsed.where(~ok).drop("amount_value").withColumn(
        "reason",
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("created_at").isNull(), "missing_created_at")
        .when(F.col("amount").isNull(), "missing_amount")
        .otherwise("invalid_amount"),
    )

    fresh = parsed.where(ok & after_mark("created_at", mark))
    batch = latest(fresh, ["order_id"], [F.col(c) for c in VERSION_ORDER]).select(
        "order_id", "customer_id", "customer", "created_at", F.col("amount_value").alias("amount")
    )
    audited.publish_with_mark(
        batch,
        root,
        "MERGE" if audited.current_version(spark, root) is not None else "WRITE",
        pipeline,
        latest_day("created_at", mark),
        key_check(["order_id"], ["created_at", "amount"]),
        keys=["order_id"],
    )
    known = audited.read_version(spark, f"{root}/quarantine", schema=rejected.schema)
    audited.publish(rejected.exceptAll(known), f"{root}/quarantine", "QUARANTINE", pipeline, keys=[])
    build_revenue_mart(spark, root)
    return root


def build_revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per customer from the current target, tested before use.

    Orders without a customer can't be in the mart; their revenue is written
    beside it, and both together must come to the target's orders and amount.
    """
    orders = audited.read_version(spark, root)
    revenue = orders.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    path = f"{root}/marts/{uuid.uuid4().hex[:12]}"
    with computed_once(revenue) as totals:
        totals.where("customer_id is not null").write.parquet(f"{path}/customer_revenue")
        totals.where("customer_id is null").drop("customer_id").write.parquet(f"{path}/without_customer")
    mart = spark.read.parquet(f"{path}/customer_revenue")
    check_mart(mart, spark.read.parquet(f"{path}/without_customer"), orders)
    return mart


def check_mart(mart: DataFrame, without_customer: DataFrame, orders: DataFrame) -> None:
    """Raise if the mart has a NULL, or if orders or revenue got lost on the way to it."""
    if not mart.where("customer_id is null or revenue is null").isEmpty():
        raise QualityError("customer revenue mart: customer_id or revenue is NULL")
    totals = [F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")]
    found = mart.drop("customer_id").unionByName(without_customer).agg(*totals).first()
    source = orders.select(F.col("amount").alias("revenue"), F.lit(1).alias("orders")).agg(*totals).first()
    if tuple(found) != tuple(source):
        raise QualityError(f"customer revenue mart: {found} of {source}")


def orders_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The orders target after one incremental run into an empty target."""
    root = ingest_orders(spark, base)
    return audited.read_version(spark, root).select(*ORDER_TARGET_SCHEMA.fieldNames())


def load_invoices(
    spark: SparkSession, base: str, target_root: str | None = None, pipeline: str = "invoices_incremental"
) -> str:
    """One high-water-mark run of the invoice load; returns the target folder.

    Invoices dated after the mark are upserted by id (the landed invoices
    hold each id once); the new mark is the latest invoice date in the
    target, and an empty target keeps the old mark.
    """
    root = target_root or new_work_dir(spark, "invoices-target")
    mark = _stored_mark(spark, base, root, pipeline)
    invoices = read_table(spark, base, "invoices", "invoice_id", "customer_id", "invoice_date", "total")
    batch = invoices.where(after_mark("invoice_date", mark))
    audited.publish_with_mark(
        batch,
        root,
        "MERGE" if audited.current_version(spark, root) is not None else "WRITE",
        pipeline,
        latest_day("invoice_date", mark),
        key_check(["invoice_id"]),
        keys=["invoice_id"],
    )
    return root


def invoices_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """The invoice target after one incremental run into an empty target."""
    return audited.read_version(spark, load_invoices(spark, base)).select(*INVOICE_TARGET_SCHEMA.fieldNames())


# ------------------------------------------------------------ batch loads


def first_versions(rows: DataFrame) -> DataFrame:
    """Per order, the row an insert-only load over file-ordered batches keeps.

    Within a batch the earliest created_at wins, then the smaller amount,
    then the smaller customer (NULL last); across batches the first file
    holding the order wins, because later batches never update it.
    """
    order = [
        F.col("source_file"),
        F.col("created_at"),
        F.col("amount_value"),
        F.col("customer").isNull(),
        F.col("customer"),
    ]
    return keep_first(rows, ["order_id"], order)


def orders_insert_only_load(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """The orders target after inserting every landed file in name order, never updating."""
    feed = read_table(spark, base, "order_feed", "order_id", "customer_id", "customer", "created_at", "amount", "source_file")
    kept = first_versions(loadable(feed)).select(
        "order_id", "customer_id", "customer", "created_at", F.col("amount_value").alias("amount"), "source_file"
    )
    root = target_root or new_work_dir(spark, "orders-insert-only")
    held = audited.held_keys(root, kept, ["order_id"])
    audited.publish(
        kept.join(held, "order_id", "left_anti"), root, "INSERT", check=key_check(["order_id"]), keys=["order_id"]
    )
    return audited.read_version(spark, root)


def clean_merge_rows(feed: DataFrame) -> DataFrame:
    """Normalised rows per landed file with the parsed amount and a reject reason."""
    return feed.select(
        "source_file",
        "order_id",
        normalize_name("customer").alias("customer"),
        F.col("amount").alias("raw_amount"),
        parse_amount("amount").alias("amount"),
    ).withColumn(
        "reason",
        F.when(F.col("amount").isNull(), F.when(F.col("raw_amount").isNull(), "missing_amount").otherwise("invalid_amount")),
    )


def clean_merge_report(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per file: raw (as counted in ``raw``, before cleaning), rejected, accepted (distinct), duplicates, amounts, conflicting keys, status.

    Three aggregations, each reducing the previous one: copies per distinct
    row, distinct rows per (file, order), then per file.  Rejected rows are only
    counted, so those of a file are combined before the first shuffle.  ``raw``
    also holds each file's ``amount`` with duplicates; the copies need to bring
    only what they add to it.
    """
    valid = F.col("amount").isNotNull()
    order, customer = (F.when(valid, F.col(c)).alias(c) for c in ("order_id", "customer"))
    copies = rows.groupBy("source_file", order, customer, "amount").agg(F.count(F.lit(1)).alias("k"))
    per_key = copies.groupBy("source_file", "order_id").agg(
        F.sum(F.when(valid, 0).otherwise(F.col("k"))).alias("rejected"),
        F.count("amount").alias("accepted"),
        F.sum(F.when(valid, F.col("k") - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.col("amount") * (F.col("k") - 1)).alias("duplicate_amount"),
    )
    report = per_key.groupBy("source_file").agg(
        F.sum("rejected").alias("rejected"),
        F.sum("accepted").alias("accepted"),
        F.sum("duplicates").alias("duplicates"),
        F.coalesce(F.sum("duplicate_amount"), F.lit(0)).cast(MONEY).alias("duplicate_amount"),
        F.count_if(F.col("accepted") >= 2).alias("conflicting_keys"),
    )
    return raw.join(report, "source_file", "left").select(
        "source_file",
        "raw",
        F.col("rejected").cast("bigint").alias("rejected"),
        F.col("accepted").cast("bigint").alias("accepted"),
        F.col("duplicates").cast("bigint").alias("duplicates"),
        (F.coalesce("amount", F.lit(0)) - F.col("duplicate_amount")).cast(MONEY).alias("accepted_amount"),
        "duplicate_amount",
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
        F.when(F.col("conflicting_keys") > 0, "failed").otherwise("merged").alias("status"),
    )


def check_report(report: DataFrame) -> None:
    """Raise if a file's rejected, accepted and duplicate rows don't add up to its raw rows."""
    off = report.where("not (raw <=> rejected + accepted + duplicates)").select("source_file").limit(5).collect()
    if off:
        raise QualityError(f"rows lost or doubled in {[r.source_file for r in off]}")


def merged_target(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The rows that merging the clean files in name order brings: the last merged file wins per order."""
    failed_files = report.where(F.col("status") == "failed").select("source_file")
    accepted = rows.where(F.col("reason").isNull()).join(failed_files, "source_file", "left_anti")
    versions = accepted.select("order_id", "customer", "amount", "source_file")
    return latest(versions, ["order_id"], ["source_file"]).select(
        "order_id", "customer", "amount", F.col("source_file").alias("last_file")
    )


def orders_clean_merge(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """Clean, reject, deduplicate and merge every landed file; one report row per file.

    Rejected rows are kept with their raw amount and reason in the table
    ``rejected``, once the merge is published; those that it already holds are
    not added again.  A file in which an order keeps two distinct rows fails and
    merges nothing.
    """
    feed = read_table(spark, base, "order_feed", "source_file", "order_id", "customer", "amount")
    rows = clean_merge_rows(feed)
    root = target_root or new_work_dir(spark, "orders-clean-merge")
    # One row per file, needed twice (which files merge, and the result).  Once it
    # is stored its size is known, and only a large one makes the join below
    # shuffle the feed.
    raw = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw"), F.sum(parse_amount("amount")).alias("amount"))
    report = stored(clean_merge_report(rows, raw), "clean-merge-report")
    check_report(report)
    audited.publish(merged_target(rows, report), root, "MERGE", check=key_check(["order_id"]), keys=["order_id"])
    rejected = rows.where(F.col("reason").isNotNull()).select("source_file", "order_id", "customer", "raw_amount", "reason")
    known = audited.read_version(spark, f"{root}/rejected", schema=rejected.schema)
    audited.publish(rejected.exceptAll(known), f"{root}/rejected", "QUARANTINE", keys=[])
    return report


# ------------------------------------------------------ versions and publishing

SPLIT_DAY = dt.datetime(2025, 1, 1)


def versioned_orders(spark: SparkSession, base: str, root: str) -> str:
    """Version 0: current orders created before 2025; version 1: merge of the 2025 batch."""
    feed = read_table(
        spark, base, "order_feed", "order_id", "customer_id", "customer", "country", "status", "created_at", "amount", "source_file"
    )
    valid = loadable(feed)
    before = current_orders(valid.where(F.col("created_at") < F.lit(SPLIT_DAY)).drop("amount_value"))
    batch = current_orders(valid.where(F.col("created_at") >= F.lit(SPLIT_DAY)).drop("amount_value"))
    audited.publish(before, root, "WRITE", check=key_check(["order_id"]))
    audited.publish(batch, root, "MERGE", check=key_check(["order_id"]), keys=["order_id"])
    return root


def orders_merge_versioned(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """One row per table version: version, operation and the rows it holds."""
    root = versioned_orders(spark, base, target_root or new_work_dir(spark, "orders-versioned"))
    return audited.history(spark, root).select("version", "operation", "row_count")


def orders_publish_checked(
    spark: SparkSession, base: str, target_root: str | None = None, pipeline: str = "orders_incremental"
) -> DataFrame:
    """Publish a checked snapshot of current orders together with its mark; return the table history.

    The snapshot must be non-empty, keyed and complete; only then are the
    data and the new mark (its latest order date) switched in one log entry.
    """
    root = target_root or new_work_dir(spark, "orders-snapshot")
    mark = _stored_mark(spark, base, root, pipeline)
    feed = read_table(spark, base, "order_feed", "order_id", "customer_id", "customer", "created_at", "amount", "source_file")
    snapshot = current_orders(loadable(feed).drop("amount_value")).select(*ORDER_TARGET_SCHEMA.fieldNames())

    def check(written: DataFrame) -> None:
        non_empty(written)
        key_check(["order_id"], ["created_at", "amount"])(written)

    audited.publish_with_mark(snapshot, root, "WRITE", pipeline, latest_day("created_at", mark), check)
    return audited.history(spark, root).select("version", "operation", "pipeline", "mark", "row_count")


# ------------------------------------------------------------ reference SQL

# DuckDB spelling of the amount rule: spaces trimmed, optional minus, digits,
# optionally a dot with one or two digits.
_AMT = (
    "CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END"
)

ORDERS_INCREMENTAL_INGEST_SQL = f"""
WITH m AS (SELECT max(last_processed_at) AS mark FROM load_marks WHERE pipeline_name = 'orders_incremental'),
f AS (SELECT order_id, customer_id, customer, created_at, source_file, {_AMT} AS amt FROM order_feed),
k AS (SELECT f.* FROM f, (SELECT (SELECT mark FROM m) AS mark) mm
      WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND amt IS NOT NULL
        AND (mm.mark IS NULL OR CAST(created_at AS DATE) > mm.mark))
SELECT order_id, customer_id, customer, created_at, amt AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, source_file DESC, amt DESC,
                                customer_id DESC NULLS LAST, customer DESC NULLS LAST) AS rn FROM k)
WHERE rn = 1
"""

INVOICES_INCREMENTAL_LOAD_SQL = """
WITH m AS (SELECT (SELECT max(last_processed_at) FROM load_marks WHERE pipeline_name = 'invoices_incremental') AS mark)
SELECT invoice_id, customer_id, invoice_date, total FROM invoices, m
WHERE m.mark IS NULL OR CAST(invoice_date AS DATE) > m.mark
"""

ORDERS_INSERT_ONLY_LOAD_SQL = f"""
WITH f AS (SELECT order_id, customer_id, customer, created_at, source_file, {_AMT} AS amt FROM order_feed)
SELECT order_id, customer_id, customer, created_at, amt AS amount, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, created_at, amt,
                                customer ASC NULLS LAST, customer_id ASC NULLS FIRST) AS rn
  FROM f WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND amt IS NOT NULL)
WHERE rn = 1
"""

ORDERS_CLEAN_MERGE_SQL = f"""
WITH r AS (
  SELECT source_file, order_id, upper(regexp_replace(customer, '^[ \\t]+|[ \\t]+$', '', 'g')) AS customer,
         {_AMT} AS amt FROM order_feed),
acc AS (SELECT source_file, order_id, customer, amt, count(*) AS k FROM r WHERE amt IS NOT NULL
        GROUP BY ALL),
per_file AS (
  SELECT source_file, count(*) AS accepted, sum(k - 1) AS duplicates, sum(amt) AS accepted_amount,
         sum(amt * (k - 1)) AS duplicate_amount FROM acc GROUP BY source_file),
conf AS (SELECT source_file, count(*) AS conflicting_keys FROM
           (SELECT source_file, order_id FROM acc GROUP BY ALL HAVING count(*) > 1) GROUP BY source_file),
rej AS (SELECT source_file, count(*) FILTER (WHERE amt IS NULL) AS rejected, count(*) AS raw FROM r GROUP BY source_file)
SELECT rej.source_file, CAST(raw AS BIGINT) AS raw, CAST(rejected AS BIGINT) AS rejected,
       CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(duplicates, 0) AS BIGINT) AS duplicates,
       CAST(coalesce(accepted_amount, 0) AS DECIMAL(18,2)) AS accepted_amount,
       CAST(coalesce(duplicate_amount, 0) AS DECIMAL(18,2)) AS duplicate_amount,
       CAST(coalesce(conflicting_keys, 0) AS BIGINT) AS conflicting_keys,
       CASE WHEN coalesce(conflicting_keys, 0) > 0 THEN 'failed' ELSE 'merged' END AS status
FROM rej LEFT JOIN per_file USING (source_file) LEFT JOIN conf USING (source_file)
"""

ORDERS_MERGE_VERSIONED_SQL = f"""
WITH f AS (SELECT order_id, created_at FROM order_feed
           WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND ({_AMT}) IS NOT NULL),
v0 AS (SELECT DISTINCT order_id FROM f WHERE created_at < TIMESTAMP '2025-01-01'),
b AS (SELECT DISTINCT order_id FROM f WHERE created_at >= TIMESTAMP '2025-01-01')
SELECT CAST(0 AS BIGINT) AS version, 'WRITE' AS operation, CAST((SELECT count(*) FROM v0) AS BIGINT) AS row_count
UNION ALL
SELECT 1, 'MERGE', CAST((SELECT count(*) FROM (SELECT order_id FROM v0 UNION SELECT order_id FROM b)) AS BIGINT)
"""
