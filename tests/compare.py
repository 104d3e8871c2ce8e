"""Order-insensitive comparison of two result tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pandas as pd

JSON_COLUMNS = {"features", "geojson", "doc"}


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _canon_json(s, digits):
    if s is None:
        return None
    return _norm_json(json.loads(s), digits)


def _norm_json(v, digits):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm_json(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_json(x, digits)) for k, x in v.items()))
    return v


def rows(df: pd.DataFrame, digits: int = 5) -> Counter:
    out = Counter()
    cols = list(df.columns)
    for rec in df.itertuples(index=False, name=None):
        key = []
        for c, v in zip(cols, rec):
            if c in JSON_COLUMNS and isinstance(v, str):
                key.append(_canon_json(v, digits))
            else:
                key.append(_norm(None if (not isinstance(v, (list, np.ndarray, dict)) and pd.isna(v)) else v,
                                 digits))
        out[tuple(key)] += 1
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 5, name: str = ""):
    assert list(actual.columns) == list(expected.columns), (name, list(actual.columns), list(expected.columns))
    a, e = rows(actual, digits), rows(expected, digits)
    if a != e:
        extra = list((a - e).items())[:5]
        missing = list((e - a).items())[:5]
        raise AssertionError(f"{name}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
