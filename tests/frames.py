"""Row comparison helpers for tests: order-insensitive, with a relative tolerance on floats."""

import math
from decimal import Decimal


def _cell_equal(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_cell_equal(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def _key(row):
    return tuple((x is None, repr(round(float(x), 6)) if isinstance(x, (float, Decimal)) else repr(x))
                 for x in row)


def assert_same_rows(got, expected, rel=1e-9, ordered=False):
    got = [tuple(r) for r in got]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected)
           if len(g) != len(e) or not all(_cell_equal(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
