"""Helpers to compare a Spark result with the result of a DuckDB query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED = ["feeds", "feed_files", "quote_lines", "price_history"]


def duck_result(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour") and hasattr(v, "tzinfo"):
            if v.tzinfo is not None:
                v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
            v = pd.Timestamp(v)
            return v.date().isoformat() if v == v.normalize() else v.isoformat()
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def normalize(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, _round(x)) for x in r)

    return sorted(rows, key=lambda r: tuple((a, str(b)) for a, b in key(r)))


def _round(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-6):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = normalize(spark_pdf), normalize(duck_pdf)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (ra, rb)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y) and all(
                    math.isclose(p, q, rel_tol=rel, abs_tol=abs_) if isinstance(p, float) else p == q
                    for p, q in zip(x, y)
                ), (ra, rb)
            else:
                assert x == y, (ra, rb)
