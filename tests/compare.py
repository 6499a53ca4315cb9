"""Comparing query results row by row with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("invoice_lines", "products", "outlets", "product_families", "orders", "lineitem", "part",
          "scenario_requests", "upload_lines", "workbook_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key, rel=1e-9, abs_=1e-9):
    """Rows keyed by ``key`` must match column by column."""
    left = {tuple(_norm(r[c]) for c in key): r for r in (row.asDict() for row in spark_rows)}
    right = {tuple(_norm(r[columns.index(c)]) for c in key): dict(zip(columns, r)) for r in duck_rows}
    assert len(left) == len(spark_rows), "duplicate keys in Spark result"
    assert set(left) == set(right), (
        f"keys differ: only Spark {sorted(set(left) - set(right), key=str)[:5]}, "
        f"only SQL {sorted(set(right) - set(left), key=str)[:5]}")
    for k, lrow in left.items():
        rrow = right[k]
        for c in columns:
            assert _close(lrow[c], rrow[c], rel, abs_), f"{k} column {c}: Spark {lrow[c]!r} SQL {rrow[c]!r}"
