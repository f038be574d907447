"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("observations", "raw_logs", "ismr_lines", "measurement_lines", "legacy_minutes", "stations")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return naive(con.execute(sql).df())


def naive(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as naive UTC, so both engines' outputs compare equal."""
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
        return _value(v.item())
    return v


def same(a, b, rel: float, abs_: float) -> bool:
    a, b = _value(a), _value(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same rows (matched on ``key``) and values within tolerance, column by column."""
    cols = list(spark_df.columns)
    got = naive(spark_df.toPandas())
    exp = naive(expected[cols])
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(list(key), kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(list(key), kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            assert same(x, y, rel, abs_), (c, i, x, y)
