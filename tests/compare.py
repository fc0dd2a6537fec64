"""Compare a Spark DataFrame with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, str) else x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def compare(df, root: str, sql: str) -> list[str]:
    """Multiset comparison; returns a list of differences (empty when equal)."""
    cols, ref = duckdb_rows(root, sql)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        ref_idx = [cols.index(c) for c in got_cols if c in cols]
        got_idx = [i for i, c in enumerate(got_cols) if c in cols]
    else:
        ref_idx = got_idx = list(range(len(cols)))
    got = sorted((tuple(_norm(r[i]) for i in got_idx) for r in df.collect()),
                 key=lambda r: _key(_rounded(r)))
    exp = sorted((tuple(_norm(r[i]) for i in ref_idx) for r in ref),
                 key=lambda r: _key(_rounded(r)))
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs DuckDB {len(exp)}")
    bad = 0
    for g, e in zip(got, exp):
        if not _close(g, e):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark {g}\n  ref   {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
