"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("loan_snapshots", "loan_register", "report_requests", "workbook_files")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty if equal)."""
    rel = con.sql(sql)
    d_cols = [c.lower() for c in rel.columns]
    s_cols = [c.lower() for c in spark_df.columns]
    if d_cols != s_cols:
        return [f"columns differ: spark {s_cols} vs duckdb {d_cols}"]
    s_rows = sorted((tuple(_canon(v) for v in r) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_canon(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(s_rows) != len(d_rows):
        return [f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"]
    problems = []
    for a, b in zip(s_rows, d_rows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
