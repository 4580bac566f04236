"""Compare result rows of a Spark job with rows of DuckDB SQL, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "kline_bars",
    "fetch_responses",
    "silver_history",
    "app_users",
    "signup_requests",
    "prediction_requests",
    "prediction_log",
    "events",
]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((2, "nan") if math.isnan(v) else (1, f"{v:.6g}" if abs(v) < 1e300 else str(v)))
        elif isinstance(v, tuple):
            out.append((3, str(_sort_key(v))))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, key=None):
    """Return a list of problems (empty when the multisets agree)."""
    cols, expected = duck_rows(tables_dir, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        return problems
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(exp)}")
    sort = (lambda r: [_sort_key((r[i],)) for i in key]) if key else _sort_key
    got.sort(key=sort)
    exp.sort(key=sort)
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)):
            problems.append(f"row differs:\n  spark {g}\n  sql   {e}")
            if len(problems) > 5:
                break
    return problems
