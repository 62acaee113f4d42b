"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("yellow_trips", "green_trips", "collisions", "feed_layouts")


def duckdb_frame(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _round_items(values, digits: int):
    return [round(float(v), digits) if isinstance(v, (float, np.floating)) else v for v in values]


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(_round_items(v, digits)) if isinstance(v, (list, np.ndarray)) else v)
    out = out.astype(object).where(out.notna(), None)
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Equal as multisets of rows, same column names, floats to ``digits``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = _normalise(got, digits)
    e = _normalise(expected, digits)
    cols = list(g.columns)

    def key(df):
        return df.map(lambda v: (v is None, str(v))).apply(tuple, axis=1)

    g = g.iloc[key(g).argsort(kind="stable")].reset_index(drop=True) if len(g) else g
    e = e.iloc[key(e).argsort(kind="stable")].reset_index(drop=True) if len(e) else e
    mism = []
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c], e[c])):
            if a is None and b is None:
                continue
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                if abs(a - float(b)) <= 10 ** (-digits + 1) * max(1.0, abs(a)):
                    continue
            if a != b and str(a) != str(b):
                mism.append((c, i, a, b))
                break
    assert not mism, mism[:5]
