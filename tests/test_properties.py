import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.numbers import is_finite, is_number, to_double
from kestrel.operators import silhouette

# Independent restatement of the number rule: sign, digits, optional fraction and exponent,
# white space around it.
NUMBER = re.compile(r"\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*", re.ASCII)

pieces = st.sampled_from(["1", "23", ".", "5", "e", "E", "+", "-", " ", "\t", "0", "x", "nan", "inf", ","])
texts = st.lists(pieces, max_size=8).map("".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=60, max_size=60))
def test_number_rule_matches_its_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", (is_number(F.col("t")) & is_finite(to_double(F.col("t")))).alias("ok")).collect()
    for row in got:
        text = row["t"]
        expected = bool(NUMBER.fullmatch(text)) and math.isfinite(float(text))
        assert row["ok"] == expected, repr(text)


point_sets = st.lists(
    st.tuples(st.integers(0, 2), st.floats(-50, 50, allow_nan=False), st.floats(-50, 50, allow_nan=False)),
    min_size=4,
    max_size=25,
).filter(lambda rows: len({c for c, _, _ in rows}) >= 2)


def brute(rows):
    scores = []
    for c, x, y in rows:
        sums = {}
        for d, u, v in rows:
            total, n = sums.get(d, (0.0, 0))
            sums[d] = (total + (x - u) ** 2 + (y - v) ** 2, n + 1)
        a = sums[c][0] / sums[c][1]
        b = min(t / n for d, (t, n) in sums.items() if d != c)
        top = max(a, b)
        scores.append((b - a) / top if top > 0 else 0.0)
    return sum(scores) / len(scores)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(point_sets, st.floats(-1e6, 1e6, allow_nan=False), st.permutations([0, 1, 2]))
def test_silhouette_matches_brute_force_and_is_invariant(spark, rows, shift, relabel):
    def frame(data):
        return spark.createDataFrame(
            [(i, [float(x), float(y)], int(c)) for i, (c, x, y) in enumerate(data)],
            "point_id bigint, coords array<double>, cluster int",
        )

    expected = brute(rows)
    got = silhouette.exact_silhouette(frame(rows)).first()["silhouette"]
    assert -1.0 <= got <= 1.0
    assert math.isclose(got, expected, rel_tol=1e-7, abs_tol=1e-9)
    moved = [(relabel[c] + 10, x + shift, y - shift) for c, x, y in rows]
    again = silhouette.exact_silhouette(frame(moved)).first()["silhouette"]
    assert math.isclose(again, got, rel_tol=1e-6, abs_tol=1e-6)
    np.testing.assert_allclose(again, expected, rtol=1e-6, atol=1e-6)
