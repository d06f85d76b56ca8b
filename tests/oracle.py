"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable plain-Python form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.6e}"))
        elif isinstance(x, (int, bool)):
            out.append((2, f"{x:+024d}"))
        else:
            out.append((3, repr(x)))
    return tuple(out)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_rows_equal(got: list[tuple], want: list[tuple], key_idx: list[int] | None = None):
    assert len(got) == len(want), (len(got), len(want))
    idx = key_idx if key_idx is not None else list(range(len(got[0]) if got else 0))

    def k(r):
        return _sort_key([r[i] for i in idx]) + _sort_key(r)

    gs, ws = sorted(got, key=k), sorted(want, key=k)
    bad = [(x, y) for x, y in zip(gs, ws) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]}"


def assert_same(spark_df, base_dir: str, sql: str, key: list[str] | None = None, require_rows=True):
    """Same columns, same row count and equal rows after sorting on ``key``."""
    cols, want = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if require_rows:
        assert len(want) > 0, "reference result is empty"
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    want = [tuple(norm(x) for x in r) for r in want]
    key_idx = [cols.index(c) for c in key] if key else None
    assert_rows_equal(got, want, key_idx)
