"""Column tests and schema contracts that return violations, plus gates that raise.

Building a model and testing it are separate outcomes: each check returns a
DataFrame (of violating rows or of counts) and ``gate`` turns counts into an
error when a fatal check fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityError(ValueError):
    """A fatal data-quality check found violations."""


class ReconciliationError(ValueError):
    """Counts or amounts that must add up do not."""


def not_null(df: DataFrame, col: str) -> Column:
    """Count of rows where ``col`` is NULL (an aggregate expression)."""
    return F.count_if(F.col(col).isNull())


def accepted_values(col: str, values: Iterable[str]) -> Column:
    """Count of non-NULL values outside ``values`` (exact, case-sensitive)."""
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur on more than one row."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).count().where(F.col("count") > 1)


def checks_table(counts: DataFrame) -> DataFrame:
    """Turn a one-row DataFrame of named counts into rows ``(check_name, violations)``."""
    names = counts.columns
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, violations)")


def gate(checks: DataFrame, fatal: Iterable[str] | None = None) -> DataFrame:
    """Raise QualityError when any (fatal) check has violations; else return the checks."""
    rows = checks.collect()
    fatal_set = set(fatal) if fatal is not None else None
    failed = [
        (r["check_name"], r["violations"])
        for r in rows
        if r["violations"] and (fatal_set is None or r["check_name"] in fatal_set)
    ]
    if failed:
        raise QualityError(f"quality checks failed: {failed}")
    return checks


def type_name(dtype: T.DataType) -> str:
    """SQL spelling of a Spark type, upper case (``BIGINT``, ``TIMESTAMP_NTZ``)."""
    return dtype.simpleString().upper()


def schema_contract(df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare a table with the expected ``(column, TYPE)`` list and count its rows.

    One row per expected or present column, with the row count on every row.
    Column names are compared exactly.
    """
    actual = [(f.name, type_name(f.dataType)) for f in df.schema.fields]
    actual_map = dict(actual)
    expected_map = dict(expected)
    names = [n for n, _ in expected] + [n for n, _ in actual if n not in expected_map]
    spark = df.sparkSession
    rows = [(n, expected_map.get(n), actual_map.get(n)) for n in names]
    meta = spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string"
    )
    row_count = df.agg(F.count(F.lit(1))).scalar()
    return meta.select(
        "column_name",
        "expected_type",
        "actual_type",
        F.coalesce(F.col("expected_type") == F.col("actual_type"), F.lit(False)).alias("matches"),
        row_count.alias("row_count"),
    )


def contract_gate(contract: DataFrame) -> DataFrame:
    """Raise when the table is empty or a column is missing, extra or of another type."""
    rows = contract.collect()
    bad = [r["column_name"] for r in rows if not r["matches"]]
    if not rows or rows[0]["row_count"] == 0:
        raise QualityError("table is empty")
    if bad:
        raise QualityError(f"columns do not match the contract: {bad}")
    return contract


def row_differences(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """Rows in ``a`` but not ``b`` and rows in ``b`` but not ``a``, repeats counted.

    Both are zero exactly when the two hold the same multiset of rows, which
    is how a rerun of the same load is shown to change nothing.
    """
    return a.exceptAll(b).count(), b.exceptAll(a).count()


def require_same_rows(before: DataFrame, after: DataFrame, what: str) -> None:
    """Raise unless both tables hold the same rows, repeats counted.

    Both are counted in one grouped pass; only the number of differing rows comes back.
    """
    signed = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    differing = signed.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").count()
    if differing:
        raise ReconciliationError(f"{what}: {differing} different row(s) changed")
