"""Multiset comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in expected_rows]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in exp]
        return
    g, e = normalize(got), normalize(exp)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(exp)} expected; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
