"""Multiset comparison of a Spark result with rows computed elsewhere (DuckDB, Python)."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "links", "link_lines", "link_events", "adj_lines", "coo_entries", "coo_lines", "sources",
    "lineitem", "part",
]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(value):
    """One comparable Python value: NULL-likes -> None, numbers -> float, dates -> ISO text."""
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, dict):
        return tuple(_cell(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_cell(v) for v in value.asDict().values())
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return float(value)
    if isinstance(value, (float, np.floating)):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day).isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        out[c] = pd.Series([_cell(v) for v in s.astype(object)], dtype=object)
    return out


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, float(value))
    if isinstance(value, float):
        return (1, float(f"{value:.6g}"))
    return (2, str(value))


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same multiset of rows, else a short difference."""
    columns = list(expected.columns)
    if sorted(actual.columns) != sorted(columns):
        return f"columns differ: {list(actual.columns)} vs {columns}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = _normalise(actual, columns)
    e = _normalise(expected, columns)
    rows_a = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    rows_e = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    for ra, re_ in zip(rows_a, rows_e):
        for va, ve in zip(ra, re_):
            na = va is None
            ne = ve is None
            if na or ne:
                if na != ne:
                    return f"row differs: {ra} vs {re_}"
                continue
            if isinstance(va, float) and isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=rel * max(1.0, abs(float(ve)))):
                    return f"row differs: {ra} vs {re_}"
            elif va != ve:
                return f"row differs: {ra} vs {re_}"
    return None
