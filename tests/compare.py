"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("trade_calendar", "contracts", "products", "daily_bars", "positions", "balances", "daily_pnl")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.date() if (v.hour, v.minute, v.second) == (0, 0, 0) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (2, round(x, 4)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(spark_rows, duck_rows, columns):
    """Return an error message, or None when both sides hold the same rows."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            if not _close(x, y):
                return f"row {i} column {c}: {x!r} != {y!r}\n  spark {a}\n  duck  {b}"
    return None


def check(spark_df, sql: str, root: str):
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    cols = spark_df.columns
    assert names == cols, f"columns {cols} != {names}"
    return rows_match(spark_df.collect(), duck_rows, cols)
