"""Readers for landed order files kept as text lines ``(file_name, line_no, line)``.

Each line is parsed with built-in expressions: ``from_csv`` for CSV records
(quotes honoured) and ``try_parse_json`` with variant accessors for JSON
Lines, so the JSON value types (number, string, null, missing) are visible
without leaving the JVM.  Lines are independent, so the work spreads over
any number of tasks whatever the size of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import AMOUNT_PATTERN, INTEGER_PATTERN, ISO_DATE_PATTERN, parse_whole_json

# The five fields of a landed order record, in file order.
ORDER_FIELDS = ("order_id", "customer", "country", "amount", "created_at")
ORDER_TYPES = {
    "order_id": "bigint",
    "customer": "string",
    "country": "string",
    "amount": "decimal(18,2)",
    "created_at": "date",
}


class BadRecordError(ValueError):
    """Strict reading met a line that does not hold a valid record."""


def files_ending(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("file_name").endswith(suffix))


def _convert_text(name: str, text: Column) -> Column:
    """A field's text converted to its type, NULL when it does not convert."""
    if name == "order_id":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if name == "amount":
        return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))
    if name == "created_at":
        return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def _field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def read_csv_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows of landed CSV order files; malformed lines kept as ``bad_record``.

    Line 1 of each file is its header.  Blank lines give no row; a trailing
    carriage return is ignored; an empty field is NULL.  A line is bad when
    it has other than five fields or a non-empty field does not convert; its
    fields are then NULL and ``bad_record`` holds the line.  With ``strict``
    the read raises on the first bad line instead.
    """
    body = files_ending(lines, ".csv").where(F.col("line_no") > 1)
    line = F.regexp_replace(F.col("line"), r"\r$", "")
    body = body.select("file_name", "line_no", "line", line.alias("_text")).where(F.col("_text").rlike(r"\S"))
    schema = ", ".join(f"{f} STRING" for f in ORDER_FIELDS)
    parsed = body.withColumn("_f", F.from_csv(F.col("_text"), schema, {"mode": "PERMISSIVE", "escape": '"'}))
    texts = {f: F.nullif(F.col(f"_f.{f}"), F.lit("")) for f in ORDER_FIELDS}
    values = {f: _convert_text(f, texts[f]) for f in ORDER_FIELDS}
    failed = F.lit(False)
    for f in ORDER_FIELDS:
        failed = failed | (texts[f].isNotNull() & values[f].isNull())
    bad = (_field_count(F.col("_text")) != len(ORDER_FIELDS)) | failed
    out = parsed.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.when(~bad, values[f]).cast(ORDER_TYPES[f]).alias(f) for f in ORDER_FIELDS],
        F.when(bad, F.col("line")).alias("bad_record"),
    )
    if strict:
        _raise_on_first(out, "bad_record")
    return out


def _variant_kind(v: Column, key: str) -> Column:
    """The JSON type of ``key`` in an object: 'STRING', 'BIGINT', 'DECIMAL(4,2)', 'VOID' (null) or NULL (missing)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def read_jsonl_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows of landed JSON Lines order files; the raw line kept when anything fails.

    A line that is not a complete JSON object gives five NULLs.  A missing
    key or JSON null gives NULL.  ``amount`` converts from a JSON number or
    from a string holding an amount; ``order_id`` from a JSON integer;
    ``created_at`` from a yyyy-MM-dd string; text fields from any scalar.
    ``corrupt_record`` holds the line when it is not an object or a present
    value does not convert.  With ``strict`` the read raises instead.
    """
    body = files_ending(lines, ".jsonl").where(F.col("line").rlike(r"\S"))
    v = parse_whole_json("line")
    body = body.withColumn("_v", v).withColumn("_obj", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    values, failed = {}, F.lit(False)
    for f in ORDER_FIELDS:
        kind = _variant_kind(F.col("_v"), f)
        present = kind.isNotNull() & (kind != "VOID")
        numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
        as_text = F.try_variant_get(F.col("_v"), f"$.{f}", "string")
        if f == "order_id":
            value = F.when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$"), F.try_variant_get(F.col("_v"), "$.order_id", "bigint"))
        elif f == "amount":
            value = F.when(numeric, F.try_variant_get(F.col("_v"), "$.amount", "decimal(18,2)")).when(
                kind == "STRING", _convert_text("amount", as_text)
            )
        elif f == "created_at":
            value = F.when(kind == "STRING", _convert_text("created_at", as_text))
        else:
            value = F.when(present & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY"), as_text)
        values[f] = F.when(F.col("_obj"), value)
        failed = failed | (present & value.isNull())
    corrupt = ~F.col("_obj") | failed
    out = body.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[values[f].cast(ORDER_TYPES[f]).alias(f) for f in ORDER_FIELDS],
        F.when(corrupt, F.col("line")).alias("corrupt_record"),
    )
    if strict:
        _raise_on_first(out, "corrupt_record")
    return out


def _raise_on_first(parsed: DataFrame, flag: str) -> None:
    first = (
        parsed.where(F.col(flag).isNotNull())
        .select("file_name", "line_no", flag)
        .orderBy("file_name", "line_no")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise BadRecordError(f"{r['file_name']} line {r['line_no']}: {r[flag]!r}")


def clean_csv_lines(lines: DataFrame) -> DataFrame:
    """Surviving lines of landed CSV files after plain cleaning, typed.

    The header line is skipped; lines are stripped of spaces, tabs and
    carriage returns; empty lines are dropped; the rest is split at every
    comma with no quoting rules, and lines without exactly five non-empty
    fields, or whose id, amount or date does not convert, are dropped.
    Repeated lines stay.
    """
    body = files_ending(lines, ".csv").where(F.col("line_no") > 1)
    text = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    split = body.select("file_name", "line_no", F.split(text, ",", -1).alias("_p")).where(text != "")
    fields = {f: F.col("_p")[i] for i, f in enumerate(ORDER_FIELDS)}
    typed = split.where(F.size("_p") == len(ORDER_FIELDS)).select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[_convert_text(f, fields[f]).alias(f) if f in ("order_id", "amount", "created_at") else fields[f].alias(f) for f in ORDER_FIELDS],
        *[(fields[f] == "").alias(f"_empty_{i}") for i, f in enumerate(ORDER_FIELDS)],
    )
    keep = F.lit(True)
    for i, f in enumerate(ORDER_FIELDS):
        keep = keep & ~F.col(f"_empty_{i}") & F.col(f).isNotNull()
    return typed.where(keep).select("file_name", "line_no", *ORDER_FIELDS)


def file_manifest(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Per landed object under ``prefix``: line count, size in bytes and a checksum.

    Size counts each line's UTF-8 bytes plus its newline.  The checksum is the
    sum, modulo 2^64, of a 64-bit hash of every (line number, line) pair; it
    changes when any line changes, moves or goes missing, and, being a sum,
    is aggregated partially on every task, so one very large object never
    lands whole in one task.  Equal manifests of two stores show that a copy
    is complete.
    """
    under = lines.where(F.col("file_name").startswith(prefix)) if prefix else lines
    h = F.xxhash64(F.col("line_no").cast("bigint"), F.col("line")).cast("decimal(20,0)")
    two64 = F.lit(str(2**64)).cast("decimal(21,0)")
    return under.groupBy(F.col("file_name").alias("object_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("size_bytes"),
        F.lower(F.hex(F.pmod(F.sum(h), two64).cast("decimal(20,0)").cast("string"))).alias("checksum_hex_digits"),
    ).select("object_key", "lines", "size_bytes", F.col("checksum_hex_digits").alias("checksum"))
