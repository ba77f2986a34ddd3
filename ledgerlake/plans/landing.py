"""Jobs over landed files: typed and permissive reads, a cleaning full refresh,
a copy manifest, CSV type inference and the users-API export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_whole_json
from ledgerlake.operators.dedup import latest
from ledgerlake.operators.loads import DuplicateKeyError, repeated_batch_keys
from ledgerlake.operators.quality import QualityError
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.sources.landed import (
    ORDER_FIELDS,
    clean_csv_lines,
    file_manifest,
    files_ending,
    read_csv_lines,
    read_jsonl_lines,
)
from ledgerlake.sources.sinks import write_lines
from ledgerlake.tables import read_table

# Landed order drops live under this prefix of the landing store.
LANDING_PREFIX = "landing/orders/"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_lines", "file_name", "line_no", "line")


def csv_drops_typed_read(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Typed rows of the landed CSV drops; malformed lines kept whole in ``bad_record``."""
    return read_csv_lines(_lines(spark, base), strict=strict)


def jsonl_drops_permissive_read(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Typed rows of the landed JSON Lines drops; a failed value is NULL and the line kept."""
    return read_jsonl_lines(_lines(spark, base), strict=strict)


def refresh_orders_from_csv(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clean the CSV drops and replace the orders table with the survivors.

    A repeated order id fails the load before anything is written, so the
    table keeps its previous rows; otherwise all rows are replaced by a new
    version of the same table.  Returns the cleaned rows.
    """
    cleaned = clean_csv_lines(_lines(spark, base))
    repeats = repeated_batch_keys(cleaned, ["order_id"])
    if repeats:
        raise DuplicateKeyError(f"{repeats} order id(s) repeat in the cleaned drops; the table is unchanged")
    audited.publish(cleaned, root, "WRITE")
    return cleaned


def orders_clean_full_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The cleaned CSV drop rows; the refresh of the orders table is attempted with them.

    Repeated lines survive cleaning, so the refresh may be refused; the
    cleaned rows are returned either way and the table then keeps its rows.
    """
    root = root or new_work_dir(spark, "orders-refresh")
    try:
        return refresh_orders_from_csv(spark, base, root)
    except DuplicateKeyError:
        return clean_csv_lines(_lines(spark, base))


def landed_file_manifest(spark: SparkSession, base: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Every landed object under ``prefix`` with its line count, size and checksum."""
    return file_manifest(_lines(spark, base), prefix)


def csv_type_inference(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """The landed CSV drops read with Spark's CSV reader, column types inferred.

    The lines are written once as text files that each start with the header,
    whose names fix the columns however short the first record is, and read
    back with ``inferSchema``.  An empty field reads as NULL.
    """
    lines = files_ending(_lines(spark, base), ".csv")
    header = lines.where(F.col("line_no") == 1).select("line").limit(1).first()
    names = header["line"].strip() if header else ",".join(ORDER_FIELDS)
    path = work_dir or new_work_dir(spark, "csv-drops")
    body = lines.where((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    write_lines(body, "line", path, header=names)
    return spark.read.options(header=True, inferSchema=True, mode="PERMISSIVE", escape='"').csv(path)


# ------------------------------------------------------------ users API export

USER_SCHEMA = (
    "STRUCT<id: STRING, name: STRING, email: STRING, address: STRUCT<city: STRING>, company: STRUCT<name: STRING>>"
)


def user_rows(payloads: DataFrame, only_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """(users, set_aside): one row per array element with a usable id, and the rest with a reason.

    Payloads other than status 200 with a JSON array body are set aside
    whole; elements without an integer id are set aside one by one.  With
    ``only_text``, a name, email, city or company that is no JSON string
    (a number, an object) is NULL instead of its text.
    """
    body = parse_whole_json("body")
    is_array = F.coalesce(F.schema_of_variant(body).startswith("ARRAY"), F.lit(False))
    usable = (F.col("status_code") == 200) & is_array
    tagged = payloads.withColumn("_usable", usable)
    bad_payloads = tagged.where(~F.col("_usable")).select(
        "payload_id",
        F.lit(None).cast("int").alias("element"),
        F.when(F.col("status_code") != 200, "error_status").otherwise("unparsable_body").alias("reason"),
    )
    elements = tagged.where(F.col("_usable")).select(
        "payload_id", "fetched_at", F.posexplode(F.from_json("body", "ARRAY<STRING>")).alias("element", "_text")
    )
    elements = elements.withColumn("u", F.from_json("_text", USER_SCHEMA)).withColumn(
        "_kind", F.schema_of_variant(F.variant_get(F.try_parse_json("_text"), "$.id", "variant"))
    )
    id_text = F.col("u.id")
    has_id = F.coalesce(
        ((F.col("_kind") == "BIGINT") | id_text.rlike(r"^[0-9]+\z")) & id_text.try_cast("bigint").isNotNull(), F.lit(False)
    )

    def field(path: str) -> Column:
        if not only_text:
            return F.col(f"u.{path}")
        kind = F.schema_of_variant(F.variant_get(F.try_parse_json("_text"), f"$.{path}", "variant"))
        return F.when(kind == "STRING", F.col(f"u.{path}"))

    bad_elements = elements.where(~has_id).select("payload_id", "element", F.lit("missing_or_bad_id").alias("reason"))
    users = elements.where(has_id).select(
        "payload_id",
        "fetched_at",
        "element",
        id_text.cast("bigint").alias("id"),
        field("name").alias("name"),
        field("email").alias("email"),
        field("address.city").alias("city"),
        field("company.name").alias("company"),
    )
    return users, bad_payloads.unionByName(bad_elements)


def latest_users(users: DataFrame) -> DataFrame:
    """One row per user id from the newest payload (then larger payload id, then later element)."""
    picked = latest(users, ["id"], [F.col("fetched_at"), F.col("payload_id"), F.col("element")])
    return picked.select("id", "name", "email", "city", "company")


def validate_users(users: DataFrame) -> DataFrame:
    """Raise on an empty result or a repeated id; return the count of users lacking an email."""
    counts = users.agg(
        F.count(F.lit(1)).alias("users"),
        F.countDistinct("id").alias("ids"),
        F.count_if(F.col("email").isNull()).alias("missing_email"),
    )
    row = counts.first()
    if row["users"] == 0:
        raise QualityError("the users export is empty")
    if row["ids"] != row["users"]:
        raise QualityError("user ids repeat in the export")
    return counts


def api_users_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the landed users-API payloads, validate and write them as CSV with a header.

    Set-aside payloads and elements are written beside the export with a
    reason; the returned DataFrame reads the exported rows.
    """
    payloads = read_table(spark, base, "user_payloads", "payload_id", "fetched_at", "status_code", "body")
    users, set_aside = user_rows(payloads)
    export = latest_users(users)
    root = out_dir or new_work_dir(spark, "users-export")
    export.write.parquet(f"{root}/users")
    written = spark.read.parquet(f"{root}/users")
    checks = validate_users(written)
    checks.write.parquet(f"{root}/checks")
    set_aside.write.parquet(f"{root}/set_aside")
    written.write.option("header", True).csv(f"{root}/users_csv")
    return written


# ------------------------------------------------------------ reference SQL

ORDERS_CLEAN_FULL_REFRESH_SQL = """
WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), ',') AS p
  FROM landed_lines
  WHERE file_name LIKE '%.csv' AND line_no > 1
    AND regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> ''),
t AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS order_id,
         p[2] AS customer, p[3] AS country,
         CASE WHEN regexp_full_match(p[4], '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(p[4] AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[5] AS DATE) END AS created_at,
         p
  FROM s WHERE len(p) = 5)
SELECT file_name, line_no, order_id, customer, country, amount, created_at FROM t
WHERE list_position(p, '') IS NULL AND order_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
"""

JSONL_DROPS_PERMISSIVE_READ_SQL = """
WITH l0 AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, line,
         CASE WHEN json_valid(line) THEN line END AS vj
  FROM landed_lines WHERE file_name LIKE '%.jsonl' AND regexp_matches(line, '[^ \\t\\r\\n\\f\\v]')),
l AS (SELECT *, coalesce(json_type(vj) = 'OBJECT', false) AS obj FROM l0),
v AS (
  SELECT *,
    json_type(j, '$.order_id') AS t_id, json_type(j, '$.customer') AS t_cu, json_type(j, '$.country') AS t_co,
    json_type(j, '$.amount') AS t_am, json_type(j, '$.created_at') AS t_ca,
    j ->> '$.amount' AS s_am, j ->> '$.created_at' AS s_ca
  FROM (SELECT *, CASE WHEN obj THEN vj END AS j FROM l)),
c AS (
  SELECT *,
    CASE WHEN t_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.order_id' AS BIGINT) END AS order_id,
    CASE WHEN t_cu NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN j ->> '$.customer' END AS customer,
    CASE WHEN t_co NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN j ->> '$.country' END AS country,
    CASE WHEN t_am IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_am AS DECIMAL(18,2))
         WHEN t_am = 'VARCHAR' AND regexp_full_match(s_am, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(s_am AS DECIMAL(18,2))
    END AS amount,
    CASE WHEN t_ca = 'VARCHAR' AND regexp_full_match(s_ca, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(s_ca AS DATE) END AS created_at
  FROM v)
SELECT file_name, line_no, order_id, customer, country, amount, created_at,
  CASE WHEN NOT obj
         OR (t_id IS NOT NULL AND t_id <> 'NULL' AND order_id IS NULL)
         OR (t_cu IS NOT NULL AND t_cu <> 'NULL' AND customer IS NULL)
         OR (t_co IS NOT NULL AND t_co <> 'NULL' AND country IS NULL)
         OR (t_am IS NOT NULL AND t_am <> 'NULL' AND amount IS NULL)
         OR (t_ca IS NOT NULL AND t_ca <> 'NULL' AND created_at IS NULL)
       THEN line END AS corrupt_record
FROM c
"""

API_USERS_EXPORT_SQL = """
WITH p AS (
  SELECT payload_id, fetched_at, CAST(body AS JSON) AS j FROM user_payloads
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (
  SELECT payload_id, fetched_at, CAST(j -> ('$[' || i || ']') AS VARCHAR) AS u, i AS element
  FROM p, range(CAST(json_array_length(j) AS BIGINT)) r(i)),
k AS (
  SELECT *, CASE WHEN json_type(u, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(u ->> '$.id' AS BIGINT)
                 WHEN json_type(u, '$.id') = 'VARCHAR' AND regexp_full_match(u ->> '$.id', '[0-9]+')
                   THEN TRY_CAST(u ->> '$.id' AS BIGINT) END AS id
  FROM e)
SELECT id, name, email, city, company FROM (
  SELECT id, u ->> '$.name' AS name, u ->> '$.email' AS email, u ->> '$.address.city' AS city,
         u ->> '$.company.name' AS company,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC, element DESC) AS rn
  FROM k WHERE id IS NOT NULL) WHERE rn = 1
"""
