import math


def close(a, b, tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(str(round(v, 6)) if isinstance(v, float) else str(v) for v in row)


def same_rows(got, expected, tol=1e-9):
    """Compare two row collections as bags, floats within a relative tolerance."""
    got = sorted((tuple(r) for r in got), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert close(list(g), list(e), tol), f"{g} != {e}"
