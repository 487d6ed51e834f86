"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 7))
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def compare(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal as multisets)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} vs sql {d_cols}"]
    d_rows = [tuple(_norm(x) for x in r) for r in d_raw]
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if not _close(a, b, float_tol):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[:1] == ("f",) and b[:1] == ("f",):
        x, y = a[1], b[1]
        if isinstance(x, str) or isinstance(y, str):
            return x == y
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and {a[0], b[0]} <= {"f", "d"} \
            and isinstance(a[0], str) and isinstance(b[0], str) and a[0] != b[0]:
        return abs(float(a[1]) - float(b[1])) <= tol * max(1.0, abs(float(a[1])))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b
