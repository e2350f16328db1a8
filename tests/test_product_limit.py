"""Product-limit curves per group against a plain-Python computation."""

import math

import pytest

from carewise.survival.product_limit import kaplan_meier
from carewise.survival.report import Z_95

# Made-up spells: a missing time, a missing group, an event and a censoring at one time,
# a negative time, and a group whose last rows at risk all fail.
ROWS = [
    ("a", 1.0, 1), ("a", 1.0, 0), ("a", 2.0, 1), ("a", 2.0, 1), ("a", 4.0, 0), ("a", 5.0, 1),
    ("a", None, 1), ("b", -1.0, 0), ("b", 3.0, 1), ("b", 3.0, 0), ("b", 6.0, 1), ("b", 6.0, 1),
    (None, 2.0, 1), (None, 7.0, 0),
]


def plain_curve(rows):
    out = {}
    for g in {r[0] for r in rows}:
        obs = [(t, e) for gg, t, e in rows if gg == g and t is not None]
        surv, cumhaz, gw, ended = 1.0, 0.0, 0.0, False
        for t in sorted({t for t, _ in obs}):
            n = sum(1 for s, _ in obs if s >= t)
            d = sum(1 for s, e in obs if s == t and e == 1)
            c = sum(1 for s, e in obs if s == t and e != 1)
            surv *= 1 - d / n
            cumhaz += d / n
            if n > d:
                gw += d / (n * (n - d))
            elif d > 0:
                ended = True
            se = None if ended else math.sqrt(gw)
            low = surv * math.exp(-Z_95 * se) if surv > 0 and se is not None else None
            high = min(1.0, surv * math.exp(Z_95 * se)) if surv > 0 and se is not None else None
            out[(g, t)] = (n, d, c, surv, cumhaz, se, low, high)
    return out


def test_curves_match_plain_computation(spark):
    df = spark.createDataFrame(ROWS, "g string, t double, e int")
    got = {(r["g"], r["time"]): r for r in kaplan_meier(df, "t", "e", ["g"]).collect()}
    want = plain_curve(ROWS)
    assert set(got) == set(want)
    for key, (n, d, c, surv, cumhaz, se, low, high) in want.items():
        row = got[key]
        assert (row["n_risk"], row["n_event"], row["n_censor"]) == (n, d, c)
        assert row["surv"] == pytest.approx(surv, abs=1e-12)
        assert row["cumhaz"] == pytest.approx(cumhaz, abs=1e-12)
        for name, value in (("std_err", se), ("lower_95", low), ("upper_95", high)):
            assert (row[name] is None) == (value is None), (key, name)
            if value is not None:
                assert row[name] == pytest.approx(value, abs=1e-12)
    assert got[("b", 6.0)]["surv"] == 0.0 and got[("b", 6.0)]["std_err"] is None


def test_without_groups_one_curve(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 0), (3.0, 1)], "t double, e int")
    got = [(r["time"], r["n_risk"], r["surv"]) for r in kaplan_meier(df, "t", "e").orderBy("time").collect()]
    assert got == [(1.0, 3, pytest.approx(2 / 3)), (2.0, 2, pytest.approx(2 / 3)), (3.0, 1, 0.0)]
