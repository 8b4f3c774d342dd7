"""Multiset comparison of query results, tolerant to floating-point summation order."""

import math


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(type(x)), _norm(x)[1] if not isinstance(x, float) else round(x, 4)) for x in row)


def assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-7):
    """Rows equal as multisets; floats equal within tolerance."""
    got = [tuple(r) for r in got]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
