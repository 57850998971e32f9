"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return _naive_utc(v)
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _naive_utc(a) == _naive_utc(b)
    return a == b


def _naive_utc(v) -> pd.Timestamp:
    t = pd.Timestamp(v)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def mismatches(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    if list(got.columns) != list(expected.columns):
        return [f"columns {list(got.columns)} != {list(expected.columns)}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} != {len(expected)}"]
    a = sorted((tuple(_plain(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    out = []
    for x, y in zip(a, b):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            out.append(f"{x!r} != {y!r}")
            if len(out) >= 5:
                break
    return out
