"""Result comparison used by the tests: Spark rows against DuckDB rows or expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "students", "courses", "enrolments", "connection_logs", "responses", "position_docs", "positions",
    "scrape_targets", "scrape_samples", "statement_snapshots", "timing_runs",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _sig(v: float, digits: int) -> float:
    return float(f"{v:.{digits}g}")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return _sig(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def _coarse_key(r):
    return tuple((x is None, str(type(x)), _sig(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r)


def assert_same_rows(actual, expected, digits: int = 12) -> None:
    """Same multiset of rows; floats compared to about seven significant digits."""
    a = normalize(actual, 4)
    e = normalize(expected, 4)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    fa = normalize(actual, digits)
    fe = normalize(expected, digits)
    fa = sorted(fa, key=_coarse_key)
    fe = sorted(fe, key=_coarse_key)
    for x, y in zip(fa, fe):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
