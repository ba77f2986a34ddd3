"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, float(f"{f:.10g}"))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def canon_rows(rows) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in r) for r in rows)


def assert_same(df, base: str, sql: str, check_names: bool = True) -> int:
    """Assert the DataFrame holds the same multiset of rows as the SQL; return the row count."""
    cols, expected = duckdb_rows(base, sql)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    a, b = canon_rows(got), canon_rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: got {len(a)}, expected {len(b)}; only in result {extra}; only in SQL {missing}"
        )
    return len(a)
