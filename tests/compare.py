"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = ("daily_bars", "stock_list", "trade_calendar", "index_daily", "hsgt_flows", "flow_pages")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed extracts of ``folder`` as views."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        values = out[col]
        if pd.api.types.is_datetime64_any_dtype(values):
            out[col] = values.dt.strftime("%Y-%m-%d %H:%M:%S").where(values.notna(), None)
            if all(v is None or v.endswith(" 00:00:00") for v in out[col]):
                out[col] = [None if v is None else v[:10] for v in out[col]]
        elif values.dtype == object and values.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[col] = values.map(
                lambda v: None if v is None else (v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else v.isoformat())
            )
        elif pd.api.types.is_bool_dtype(values) or pd.api.types.is_integer_dtype(values):
            out[col] = values.astype("float64")
        elif values.dtype == object:
            numeric = pd.to_numeric(values, errors="coerce")
            if numeric.notna().sum() == values.notna().sum() and values.map(lambda v: isinstance(v, (bool, int, float, np.number))).all():
                out[col] = numeric.astype("float64")
    return out


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> list[str]:
    """Differences between two results, ignoring row order; empty when they match."""
    problems = []
    expected = expected[[c for c in actual.columns if c in expected.columns]]
    missing = [c for c in actual.columns if c not in expected.columns]
    if missing:
        return [f"columns missing from the expected result: {missing}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
        return problems
    a = _normalise(actual)
    e = _normalise(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="stable").reset_index(drop=True)
    for col in keys:
        x, y = a[col], e[col]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            close = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
            bad = int((~close).sum())
        else:
            bad = int(((x != y) & ~(x.isna() & y.isna())).sum())
        if bad:
            idx = np.flatnonzero(~np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)) if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y) else np.flatnonzero(((x != y) & ~(x.isna() & y.isna())).to_numpy())
            first = idx[0]
            problems.append(f"{col}: {bad} rows differ, e.g. row {a.iloc[first].to_dict()} vs {e.iloc[first].to_dict()}")
    return problems
