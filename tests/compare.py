"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, int(v)))
        elif isinstance(v, (int, float)):
            key.append((2, float(f"{v:.6g}")))
        elif isinstance(v, (dt.datetime, dt.date)):
            key.append((3, v.isoformat()))
        else:
            key.append((4, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(got_cols, got_rows, want_cols, want_rows, label=""):
    assert list(got_cols) == list(want_cols), f"{label}: columns {got_cols} != {want_cols}"
    g = sorted(([_norm(v) for v in r] for r in got_rows), key=_sort_key)
    w = sorted(([_norm(v) for v in r] for r in want_rows), key=_sort_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(got_cols, a, b):
            assert _same(x, y), f"{label}: row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"


def duckdb_rows(sql: str, base_dir: str, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
