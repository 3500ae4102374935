"""Comparing DataFrames with DuckDB results, ignoring row order and float noise."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = ["wear_events", "feed_messages", "zip_codes", "stat_snapshot", "match_requests",
          "enrollments", "awake_windows", "planned_intervals"]


def canon(v) -> str:
    if v is None or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if v != v:
            return "<null>"
        if v.is_integer() and abs(v) < 1e15:
            return str(int(v))
        return repr(round(v, 6))
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return str(ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts)
    if isinstance(v, datetime.date):
        return str(pd.Timestamp(v))
    return str(v)


def _missing(x) -> bool:
    try:
        return x is None or bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: [canon(None if _missing(x) else x) for x in df[c].astype(object)] for c in columns})
    return out.sort_values(columns).reset_index(drop=True)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Same column set and the same multiset of rows."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = sorted(got.columns)
    g, w = normalise(got, cols), normalise(want, cols)
    if len(g) != len(w) or not g.equals(w):
        diff = g.merge(w, how="outer", indicator=True)
        raise AssertionError(f"{len(g)} vs {len(w)} rows; differences:\n{diff[diff['_merge'] != 'both'].head(10).to_string()}")
