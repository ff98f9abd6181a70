"""Comparing two result tables as multisets of rows, with a tolerance for floating values."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

DELIVERED_TABLES = ["scooter_pings", "weather_days", "landing_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.5g}")))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n got  {a}\n want {b}")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in DELIVERED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
