"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def _key(row, idx):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in (row[i] for i in idx))


def assert_matches(df, con: duckdb.DuckDBPyConnection, sql: str, keys: list[str] | None = None, rel: float = 1e-9):
    got_cols = df.columns
    rel_sql = con.sql(sql)
    want_cols = [c for c in rel_sql.columns]
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in rel_sql.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    idx = [got_cols.index(k) for k in keys] if keys else list(range(len(got_cols)))
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} want {bad[0][1]}"
