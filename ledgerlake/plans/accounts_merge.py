"""Users from the landed API responses merged into the accounts already held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.loads import merge_columns
from ledgerlake.operators.orders import latest_accounts
from ledgerlake.operators.quality import require_same_rows
from ledgerlake.plans.landing import latest_users, user_rows
from ledgerlake.plans.loads import key_check
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.tables import read_table

MERGED_COLUMNS = ["email", "city"]


def merge_users(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge one batch into the accounts table at ``root``; returns every account with its ``action``.

    Only rows that are new or differ are written.
    """
    # The batch's actions describe the table before the merge, so they read that version by number.
    held = audited.read_version(spark, root, audited.current_version(spark, root))
    merged = merge_columns(held, batch, ["customer_id"], MERGED_COLUMNS)
    changes = merged.where("action != 'unchanged'").drop("action")
    audited.publish(changes, root, "MERGE", check=key_check(["customer_id"]), keys=["customer_id"])
    return merged


def accounts_api_merge(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """Accounts after merging the newest landed version of every user, each with its ``action``.

    A user's email and city replace the account's; where one is missing, NULL
    or no text, the old value stays.  Users without an account are inserted, and
    no account disappears.  Payloads and elements that are no users are kept in
    ``set_aside`` with a reason.  The same batch is then merged once more, and
    the job raises if that changes a row.
    """
    root = target_root or new_work_dir(spark, "accounts")
    if audited.current_version(spark, root) is None:
        accounts = latest_accounts(read_table(spark, base, "accounts"))
        audited.publish(accounts, root, "WRITE", check=key_check(["customer_id"]))
    payloads = read_table(spark, base, "user_payloads", "payload_id", "fetched_at", "status_code", "body")
    users, set_aside = user_rows(payloads, only_text=True)
    run = new_work_dir(spark, "accounts-batch")
    set_aside.write.parquet(f"{run}/set_aside")
    latest_users(users).withColumnRenamed("id", "customer_id").write.parquet(f"{run}/users")
    batch = spark.read.parquet(f"{run}/users")

    merged = merge_users(spark, root, batch)
    first = audited.read_version(spark, root)
    merge_users(spark, root, batch)
    require_same_rows(first, audited.read_version(spark, root), "merging the same users again")
    return merged.select("customer_id", *MERGED_COLUMNS, "action")


ACCOUNTS_API_MERGE_SQL = """
WITH p AS (
  SELECT payload_id, fetched_at, CAST(body AS JSON) AS j FROM user_payloads
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (
  SELECT payload_id, fetched_at, CAST(j -> ('$[' || i || ']') AS VARCHAR) AS u, i AS element
  FROM p, range(CAST(json_array_length(j) AS BIGINT)) r(i)),
k AS (
  SELECT *, CASE WHEN json_type(u, '$.id') IN ('BIGINT', 'UBIGINT')
                   OR json_type(u, '$.id') = 'VARCHAR' AND regexp_full_match(u ->> '$.id', '[0-9]+')
                 THEN TRY_CAST(u ->> '$.id' AS BIGINT) END AS id
  FROM e),
b AS (
  SELECT id, CASE WHEN json_type(u, '$.email') = 'VARCHAR' THEN u ->> '$.email' END AS email,
         CASE WHEN json_type(u, '$.address.city') = 'VARCHAR' THEN u ->> '$.address.city' END AS city
  FROM k WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC, element DESC) = 1),
t AS (
  SELECT customer_id, email, city FROM accounts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT coalesce(customer_id, id) AS customer_id, coalesce(b.email, t.email) AS email, coalesce(b.city, t.city) AS city,
       CASE WHEN customer_id IS NULL THEN 'inserted'
            WHEN coalesce(b.email, t.email) IS DISTINCT FROM t.email OR coalesce(b.city, t.city) IS DISTINCT FROM t.city
            THEN 'updated' ELSE 'unchanged' END AS action
FROM t FULL JOIN b ON customer_id = id
"""
