"""Multiset comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


NAN = ("nan",)  # NaN compares equal to NaN here


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return NAN
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _missing(x) -> bool:
    """None, NaT or NA -- but not a float NaN, which is a value."""
    if isinstance(x, (list, tuple, np.ndarray, float)):
        return False
    return bool(pd.isna(x))


def _rows(df: pd.DataFrame):
    return [tuple(None if _missing(x) else _norm(x) for x in rec)
            for rec in df.itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, round(v, 6) if math.isfinite(v) else v))
        elif v is None:
            key.append((0, ""))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    """Assert two result tables hold the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        ok = len(ra) == len(re_) and all(_close(x, y, rel) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n  got      {ra}\n  expected {re_}"


def spark_rows(df) -> pd.DataFrame:
    """A Spark result whose nulls stay apart from NaN in every type."""
    return pd.DataFrame(df.collect(), columns=df.columns, dtype=object)


def duck_rows(relation) -> pd.DataFrame:
    """A DuckDB result whose nulls stay apart from NaN in every type."""
    return pd.DataFrame(relation.fetchall(), columns=relation.columns, dtype=object)
