"""Helpers to run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from cinerate.sources.tables import TABLE_NAMES


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _order(row) -> tuple:
    """Sort by everything exact first, then by floats to six significant digits."""
    exact = [(x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row if not isinstance(x, float)]
    return (*exact, *(("nan" if math.isnan(x) else float(f"{x:.6g}") + 0.0,) for x in row if isinstance(x, float)))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


def diff(spark_rows, duck_rows_, limit: int = 5) -> str:
    """What differs between two results; floats may differ in the eighth significant digit only."""
    a, b = (sorted((tuple(_norm(v) for v in r) for r in rows), key=_order) for rows in (spark_rows, duck_rows_))
    wrong = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(map(_same, x, y))]
    if len(a) == len(b) and not wrong:
        return ""
    return f"spark {len(a)} rows, duckdb {len(b)} rows; first differences: {wrong[:limit]}"
