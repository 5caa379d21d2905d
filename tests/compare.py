"""Multiset comparison of query results, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("date", v.date()) if v.time() == dt.time(0) else ("ts", v)
    if isinstance(v, dt.date):
        return ("date", v)
    return ("v", v)


def _rounded(v):
    kind, x = v
    if kind == "num" and x is not None:
        if math.isnan(x):
            return (kind, "nan")
        if x == 0:
            return (kind, 0.0)
        digits = 8 - int(math.floor(math.log10(abs(x))))
        return (kind, round(x, digits))
    return v


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """True when both row lists hold the same multiset of rows (floats within tolerance)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    ca = Counter(tuple(_rounded(v) for v in r) for r in a)
    cb = Counter(tuple(_rounded(v) for v in r) for r in b)
    if ca == cb:
        return True, ""
    key = lambda r: tuple((k, str(v)) for k, v in (_rounded(x) for x in r))
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: {ra} vs {rb}; only actual: {list((ca - cb).elements())[:3]}; " \
                          f"only expected: {list((cb - ca).elements())[:3]}"
    return True, ""
