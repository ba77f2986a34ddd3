"""Order rows that were rejected for their amount, repaired where possible and loaded after all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_amount
from ledgerlake.operators.dedup import latest
from ledgerlake.operators.quality import require_same_rows
from ledgerlake.plans.loads import key_check
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.tables import read_table, stored

#: What makes one version of an order newer than another, first things first.
_NEWER = ["created_at", "source_file", "amount"]


def repair_amount(c: str) -> Column:
    """The amount behind a leading euro sign or a decimal comma; NULL if it still doesn't parse."""
    text = F.regexp_replace(F.trim(c), "^€", "")
    one_comma = F.length(text) - F.length(F.replace(text, F.lit(","))) == 1
    return parse_amount(F.when(one_comma, F.replace(text, F.lit(","), F.lit("."))).otherwise(text))


def merge_newer(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Put the newest row of each order into the target, unless the target's row is as new or newer."""
    batch = latest(rows, ["order_id"], _NEWER)
    held = audited.read_version(spark, root).select("order_id", F.struct(*_NEWER).alias("held"))
    newer = F.col("held").isNull() | (F.struct(*_NEWER) > F.col("held"))
    changes = batch.join(held, "order_id", "left").where(newer).drop("held")
    audited.publish(changes, root, "RELOAD", check=key_check(["order_id"], ["created_at", "amount"]), keys=["order_id"])


def order_rejects_reload(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """What became of every rejected row, once per order, file, time and raw amount.

    The orders target is first written from the rows whose amount parses.  The
    repaired ones are then merged into it, where they are the newest of their
    order.  ``outcome`` is ``missing_amount``, ``invalid_amount``, ``missing_time``,
    ``outdated`` (the target has a newer row) or ``loaded``.  Rows that still fail
    are kept in the folder ``rejected`` beside the target.  The reload runs twice,
    and the job raises if the second one changes the target.
    """
    root = target_root or new_work_dir(spark, "orders-reloaded")
    feed = read_table(spark, base, "order_feed", "order_id", "source_file", "created_at", F.col("amount").alias("raw_amount"))
    rows = feed.withColumn("amount", parse_amount("raw_amount"))
    parsed = rows.where("amount IS NOT NULL AND created_at IS NOT NULL").drop("raw_amount")
    audited.publish(latest(parsed, ["order_id"], _NEWER), root, "WRITE", check=key_check(["order_id"]))

    rejected = rows.where("amount IS NULL").withColumn("amount", repair_amount("raw_amount")).distinct()
    retried = stored(rejected, "rejected-orders")
    loadable = retried.where("amount IS NOT NULL AND created_at IS NOT NULL").drop("raw_amount")
    merge_newer(spark, root, loadable)
    once = audited.read_version(spark, root)
    merge_newer(spark, root, loadable)
    require_same_rows(once, audited.read_version(spark, root), "reloading the same rows again")

    held = once.select("order_id", F.struct(*_NEWER).alias("held"))
    outcome = (
        F.when(F.col("raw_amount").isNull(), "missing_amount")
        .when(F.col("amount").isNull(), "invalid_amount")
        .when(F.col("created_at").isNull(), "missing_time")
        .when(F.struct(*_NEWER) < F.col("held"), "outdated")
        .otherwise("loaded")
    )
    found = retried.join(held, "order_id", "left").select(*feed.columns, "amount", outcome.alias("outcome"))
    found.where("outcome IN ('missing_amount', 'invalid_amount', 'missing_time')").write.mode("overwrite").parquet(f"{root}/rejected")
    return found


ORDER_REJECTS_RELOAD_SQL = r"""
WITH f AS (SELECT order_id, source_file, created_at, amount AS raw_amount, trim(amount, ' ') AS t FROM order_feed),
p AS (
  SELECT *, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t AS DECIMAL(18,2)) END AS parsed,
         regexp_replace(t, '^€', '') AS u FROM f),
q AS (
  SELECT *, trim(CASE WHEN len(u) - len(replace(u, ',', '')) = 1 THEN replace(u, ',', '.') ELSE u END, ' ') AS w FROM p),
r AS (
  SELECT *, coalesce(parsed, CASE WHEN regexp_full_match(w, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(w AS DECIMAL(18,2)) END) AS amount
  FROM q),
n AS (
  SELECT order_id, created_at AS last_at, source_file AS last_file, amount AS last_amount FROM r WHERE amount IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, source_file DESC, amount DESC) = 1)
SELECT DISTINCT order_id, source_file, created_at, raw_amount, amount,
       CASE WHEN raw_amount IS NULL THEN 'missing_amount' WHEN amount IS NULL THEN 'invalid_amount'
            WHEN created_at IS NULL THEN 'missing_time'
            WHEN (created_at, source_file, amount) < (last_at, last_file, last_amount) THEN 'outdated' ELSE 'loaded' END AS outcome
FROM r LEFT JOIN n USING (order_id) WHERE parsed IS NULL
"""
