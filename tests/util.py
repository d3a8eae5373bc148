"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def assert_same(actual_rows, expected: Counter):
    got = bag(actual_rows)
    exp = Counter({tuple(norm(x) for x in k): n for k, n in expected.items()})
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
