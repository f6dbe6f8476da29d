"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bronze_bars", "landed_bars", "watchlist")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return bool(np.isclose(float(a), float(b), rtol=rtol, atol=atol))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, ordered: bool = False,
                     rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert a Spark DataFrame holds the same rows as ``expected`` (column names must match)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    g = normalize(got, cols)
    e = normalize(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    if not ordered:
        g = sorted(g, key=lambda r: _sort_key(tuple(r[cols.index(k)] for k in (key or cols))))
        e = sorted(e, key=lambda r: _sort_key(tuple(r[cols.index(k)] for k in (key or cols))))
    bad = []
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rtol, atol):
                bad.append((i, c, x, y, a[:3]))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ mismatching rows, first: {bad[:5]}"
