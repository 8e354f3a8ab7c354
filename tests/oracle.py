"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("users", "pet_activities", "pet_health", "feed_lines", "collar_activities", "drop_manifest")


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, float, str, dt.date)):
        return int(v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def same_rows(got, expected, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset (or ordered) equality with relative tolerance on floats."""
    g, e = normalize(got), normalize(expected)
    if len(g) != len(e):
        return False, f"row count {len(g)} != {len(e)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    for a, b in zip(g, e):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def diff_summary(got, expected, limit: int = 5) -> str:
    g, e = Counter(normalize(got)), Counter(normalize(expected))
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return f"extra={extra} missing={missing}"
