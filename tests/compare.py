"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _cell(v):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(frame: pd.DataFrame) -> list[tuple]:
    frame = _normalize(frame)
    return [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_part(v):
    if v is None:
        return (1, 0, 0.0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, 0, round(float(v), 6), "")
    return (0, 1, 0.0, str(pd.Timestamp(v)) if isinstance(v, dt.date) else str(v))


def _sort_key(row: tuple):
    return tuple(_sort_part(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9, abs_tol: float = 1e-6, check_names: bool = True) -> None:
    if check_names:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    else:
        got = got[list(expected.columns)]
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(g, e)):
        for j, (a, b) in enumerate(zip(ra, rb)):
            assert _close(a, b, rel, abs_tol), f"row {i} column {expected.columns[j]}: {a!r} != {b!r}\n{ra}\n{rb}"


def assert_matches_sql(df, folder: str, sql: str, **kw) -> None:
    assert_same_rows(df.toPandas(), duckdb_rows(folder, sql), **kw)
