"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        # Engines differ in whether a date column arrives as a date or a midnight.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(x):
    if isinstance(x, float):
        return (False, f"{x:.6e}")
    return (x is None, str(x))


def as_rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = as_rows(got, cols), as_rows(expected, cols)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
