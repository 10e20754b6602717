import math
import random

import numpy as np

from lakeworks.operators.quantiles import exact_quantiles


def _interp(values, p):
    v = sorted(values)
    pos = (len(v) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_refinement_matches_sorting(spark):
    rng = random.Random(5)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 500}[g]
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.gauss(0, 1), 3.0, 3.0, 1e-9 * rng.random()]))))
    rows += [("c", float("nan")), ("c", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    # few parts, so that each holds many values and some hold several wanted ranks
    got = exact_quantiles(df, ["g"], "v", probs, parts=4)
    assert set(got) == {("a",), ("b",), ("c",)}
    for g in ("a", "b", "c"):
        values = [v for k, v in rows if k == g and v is not None and v == v]
        for p, q in zip(probs, got[(g,)]):
            assert math.isclose(q, _interp(values, p), rel_tol=1e-12, abs_tol=1e-15)


def test_matches_numpy_default_settings(spark):
    data = np.random.default_rng(1).lognormal(size=5000)
    df = spark.createDataFrame([(0, float(x)) for x in data], "g int, v double")
    got = exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9])[(0,)]
    assert np.allclose(got, np.quantile(data, [0.1, 0.5, 0.9]), rtol=1e-12)


def test_frame_small_and_large_groups_agree(spark):
    from lakeworks.operators.quantiles import exact_quantiles_frame

    rng = np.random.default_rng(3)
    rows = [("big", float(x)) for x in rng.normal(size=3000)] + [("small", float(x)) for x in rng.normal(size=7)] + [("one", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.9]
    got = {r.g: [r.q0, r.q1, r.q2] for r in exact_quantiles_frame(df, ["g"], "v", probs, parts=8).collect()}
    for g in ("big", "small", "one"):
        values = [v for k, v in rows if k == g]
        assert np.allclose(got[g], np.quantile(values, probs), rtol=1e-12)


def test_infinite_and_repeated_values(spark):
    inf = float("inf")
    values = [-inf, -inf, 0.0, 1.0, 1.0, 1.0, inf, inf, inf]
    df = spark.createDataFrame([(0, v) for v in values], "g int, v double")
    assert exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 1.0])[(0,)] == [-inf, 0.0, 1.0, inf]
