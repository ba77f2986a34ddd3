"""What a waiting batch of orders would change, shown before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import normalize_status
from ledgerlake.operators.dedup import latest
from ledgerlake.operators.orders import VERSION_ORDER, loadable
from ledgerlake.operators.quality import require_same_rows
from ledgerlake.plans.loads import key_check
from ledgerlake.plans.order_archive import landed_after
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.sources.catalog import temporary_copy
from ledgerlake.sources.marks import read_mark
from ledgerlake.sources.sinks import write_report
from ledgerlake.tables import read_table

#: The session view that holds the orders as they would be after the load.
PREVIEW_VIEW = "orders_after_load"


def _newest(rows: DataFrame) -> DataFrame:
    picked = latest(rows, ["order_id"], [*VERSION_ORDER, "status"])
    return picked.select("order_id", "created_at", F.col("amount_value").alias("amount"), "status")


def totals(orders: DataFrame, state: str) -> DataFrame:
    return orders.agg(F.lit(state).alias("state"), F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))


def order_load_preview(
    spark: SparkSession, base: str, root: str | None = None, pipeline: str = "orders_incremental"
) -> DataFrame:
    """One row for each order of the waiting batch, with its amount and status on both sides.

    ``action`` is ``new``, ``stale`` (the held order is newer, so the load would
    skip it), ``unchanged`` or ``changed``.  The batch is applied to a temporary
    copy only: the session view ``PREVIEW_VIEW`` has the orders as they would be,
    and the folder ``totals`` beside the table has their number and amount before
    and after.  The job raises if the held orders themselves changed.
    """
    root = root or new_work_dir(spark, "held-orders")
    feed = read_table(spark, base, "order_feed", "order_id", "created_at", "amount", "status", "source_file")
    rows = loadable(feed).withColumn("status", normalize_status("status"))
    waiting = landed_after(read_mark(spark, base, pipeline))
    version = audited.publish(_newest(rows.where(~waiting)), root, "WRITE", check=key_check(["order_id"]))
    held = audited.read_version(spark, root, version)
    path = new_work_dir(spark, "waiting-orders")
    _newest(rows.where(waiting)).write.parquet(path)
    batch = spark.read.parquet(path)

    # Of two versions that are equally old the load takes the waiting one.
    copy = latest(temporary_copy(held, batch, "held_and_waiting_orders"), ["order_id"], ["created_at", "is_extra"])
    copy.drop("is_extra").createOrReplaceTempView(PREVIEW_VIEW)
    before_and_after = totals(held, "before").unionByName(totals(spark.table(PREVIEW_VIEW), "after"))
    write_report(before_and_after, f"{root}/totals", mode="overwrite")
    require_same_rows(_newest(rows.where(~waiting)), audited.read_version(spark, root), "the preview")

    old = held.select("order_id", F.struct("created_at", "amount", "status").alias("held"))
    same = F.col("amount").eqNullSafe(F.col("held.amount")) & F.col("status").eqNullSafe(F.col("held.status"))
    action = (
        F.when(F.col("held").isNull(), "new")
        .when(F.col("held.created_at") > F.col("created_at"), "stale")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return batch.join(old, "order_id", "left").select(
        "order_id",
        action.alias("action"),
        F.col("held.amount").alias("held_amount"),
        F.col("amount").alias("batch_amount"),
        F.col("held.status").alias("held_status"),
        F.col("status").alias("batch_status"),
    )


_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]{1,2})?') "
    "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END"
)

ORDER_LOAD_PREVIEW_SQL = f"""
WITH m AS (SELECT max(last_processed_at) AS mark FROM load_marks WHERE pipeline_name = 'orders_incremental'),
r AS (
  SELECT order_id, created_at, source_file, {_AMOUNT} AS amt, lower(trim(status, ' ')) AS st,
         mark IS NULL OR CAST(regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) > mark AS waiting
  FROM order_feed, m),
k AS (
  SELECT * FROM r WHERE created_at IS NOT NULL AND amt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, waiting
                             ORDER BY created_at DESC, source_file DESC, amt DESC, st DESC NULLS LAST) = 1),
h AS (SELECT * FROM k WHERE NOT waiting)
SELECT b.order_id,
       CASE WHEN h.order_id IS NULL THEN 'new' WHEN h.created_at > b.created_at THEN 'stale'
            WHEN h.amt = b.amt AND h.st IS NOT DISTINCT FROM b.st THEN 'unchanged' ELSE 'changed' END AS action,
       h.amt AS held_amount, b.amt AS batch_amount, h.st AS held_status, b.st AS batch_status
FROM k b LEFT JOIN h USING (order_id) WHERE b.waiting
"""
