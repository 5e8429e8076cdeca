"""Row-set comparison of a Spark result with a DuckDB result.

Used by the tests to check each query against its reference SQL: rows are
normalised (decimals and floats to rounded floats, arrays to tuples,
timestamps to ISO text) and compared as sorted multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def diff_rows(left, right, digits: int = 6, rel: float = 1e-9):
    """Return (only_left, only_right) after normalisation, allowing a tiny relative float error."""
    a = normalise(left, digits)
    b = normalise(right, digits)
    if a == b:
        return [], []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    # Pair up rows that differ only by float noise.
    still_a = []
    for ra in only_a:
        hit = None
        for i, rb in enumerate(only_b):
            if len(ra) == len(rb) and all(_close(x, y, rel) for x, y in zip(ra, rb)):
                hit = i
                break
        if hit is None:
            still_a.append(ra)
        else:
            only_b.pop(hit)
    return still_a, only_b


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y
