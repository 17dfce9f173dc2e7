"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def norm(v, digits: int = 5):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    out = [tuple(norm(x) for x in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns=None) -> None:
    got = spark_df.toPandas()
    columns = list(columns or expected.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns)
    a, b = rows(got, columns), rows(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    assert a == b, f"first differences: {sorted(set(a) - set(b))[:3]} vs {sorted(set(b) - set(a))[:3]}"
