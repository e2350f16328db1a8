"""Model checks (proportional-hazards test, Schoenfeld residuals, tie methods) and rates by age group and race."""

from collections import Counter

import numpy as np
import pytest

from carewise.operators import spells
from carewise.survival import cox, diagnostics, report
from carewise.survival.design import design_spec
from carewise.survival.stats import chi2_upper_tail
from test_survival import ONE_X, random_spells, six


def brute_g(time, event, transform):
    """g(t) straight from its definition, for every row's time."""
    out = []
    for t in time:
        if transform == "identity":
            out.append(t)
        elif transform == "rank":
            out.append((time < t).sum() + ((time == t).sum() + 1) / 2)
        else:
            surv = 1.0
            for s in np.unique(time[(event == 1) & (time < t)]):
                surv *= 1 - ((time == s) & (event == 1)).sum() / (time >= s).sum()
            out.append(1 - surv)
    return dict(zip(time, out))


def brute_ph_test(time, event, X, beta, g, ties, groups):
    """Score test of x * g(t) terms at the fitted coefficients, summed one event time and one tie at a time."""
    p = X.shape[1]
    r = np.exp(X @ beta)
    u, info = np.zeros(2 * p), np.zeros((2 * p, 2 * p))
    for t in np.unique(time[event == 1]):
        at_risk = time >= t
        dead = (time == t) & (event == 1)
        d = dead.sum()
        Z = np.hstack([X, g[t] * X])
        u += Z[dead].sum(axis=0)
        for l in range(d):
            f = l / d if ties == "efron" else 0.0
            w = r * at_risk - f * r * dead
            zbar = (w[:, None] * Z).sum(axis=0) / w.sum()
            u -= zbar
            info += (w[:, None, None] * Z[:, :, None] * Z[:, None, :]).sum(axis=0) / w.sum() - np.outer(zbar, zbar)
    out = {}
    for name, terms in groups.items():
        keep = list(range(p)) + [p + j for j in terms]
        out[name] = float(u[keep] @ np.linalg.solve(info[np.ix_(keep, keep)], u[keep]))
    out["GLOBAL"] = float(u @ np.linalg.solve(info, u))
    return out


@pytest.mark.parametrize("ties", ["efron", "breslow"])
@pytest.mark.parametrize("transform", ["km", "rank", "identity"])
def test_ph_test_matches_brute_force(spark, ties, transform):
    time, event, age, group = random_spells(11, 90)
    df = spark.createDataFrame(
        [(float(t), int(e), float(a), str(g)) for t, e, a, g in zip(time, event, age, group)],
        "time double, event int, age double, g string",
    )
    fit = cox.fit_cox(df, design_spec(df, ["age"], ["g"]), "time", "event", ties=ties)
    X = np.column_stack([age, group == "b", group == "c"]).astype(float)
    want = brute_ph_test(time, event, X, fit.beta, brute_g(time, event, transform), ties, {"age": [0], "g": [1, 2]})
    got = {name: (stat, df_, p) for name, stat, df_, p in diagnostics.ph_test_statistics(fit, transform)}
    assert list(got) == ["age", "g", "GLOBAL"]
    assert [got[n][1] for n in got] == [1, 2, 3]
    for name, stat in want.items():
        assert got[name][0] == pytest.approx(stat, rel=1e-7, abs=1e-9)
        assert got[name][2] == pytest.approx(chi2_upper_tail(stat, got[name][1]), abs=1e-9)


def test_ph_test_finds_an_effect_that_reverses(spark):
    # Made-up spells: group b fails early and group a late, so the hazard ratio flips sign over time.
    rows = [(float(t), 1, "b") for t in (1, 1, 2, 2, 3, 3, 4, 4)]
    rows += [(float(t), 1, "a") for t in (6, 6, 7, 7, 8, 8, 9, 9)]
    rows += [(float(t), 0, g) for t in (10, 10, 10) for g in ("a", "b")]
    df = spark.createDataFrame(rows, "time double, event int, g string")
    fit = cox.fit_cox(df, design_spec(df, [], ["g"]), "time", "event")
    result = {r["variable"]: r for r in diagnostics.proportional_hazards_test(spark, fit).collect()}
    assert result["g"]["p"] < 0.01
    assert result["GLOBAL"]["chisq"] == pytest.approx(result["g"]["chisq"], rel=1e-9)


def test_unknown_transform_fails(spark):
    fit = cox.fit_cox(six(spark), ONE_X, "time", "event")
    with pytest.raises(ValueError):
        diagnostics.ph_test_statistics(fit, "square")


def test_coefficients_by_ties_side_by_side(spark):
    fits = {ties: cox.fit_cox(six(spark), ONE_X, "time", "event", ties=ties) for ties in ("efron", "breslow")}
    row = report.coefficients_by_ties(spark, fits).first()
    assert row["term"] == "x"
    assert row["coef_efron"] == pytest.approx(1.676857, abs=1e-6)
    assert row["se_efron"] == pytest.approx(1.277616, abs=1e-6)
    assert row["coef_breslow"] == pytest.approx(1.475285, abs=1e-6)
    assert row["se_breslow"] == pytest.approx(1.255734, abs=1e-6)
    assert row["hazard_ratio_breslow"] == pytest.approx(np.exp(1.475285), rel=1e-6)


def test_rate_by_age_group_and_race_matches_plain_counts(spark):
    # Made-up spells, with a missing age group and a group that never returns.
    built = [("0-2", "black", 1), ("0-2", "black", 0), ("0-2", "latino", 0), ("0-2", "latino", 0),
             (None, "other", 1), (None, "other", 1), ("14+", "1white", 0), ("0-2", "black", 1)]
    df = spark.createDataFrame(built, "age_group string, race string, reentered int")
    got = {(r["age_group"], r["race"]): (r["adopted"], r["reentered"], r["reentry_rate"])
           for r in spells.reentry_rate_by_age_group_and_race(df).collect()}
    totals, returns = Counter((a, r) for a, r, _ in built), Counter((a, r) for a, r, e in built if e == 1)
    assert set(got) == set(totals)
    for key, n in totals.items():
        assert got[key][:2] == (n, returns[key])
        assert got[key][2] == pytest.approx(100.0 * returns[key] / n, rel=1e-12)
    assert got[("0-2", "latino")] == (2, 0, 0.0)


@pytest.mark.parametrize("ties", ["efron", "breslow"])
def test_schoenfeld_residuals_match_brute_force(spark, ties):
    time, event, age, group = random_spells(13, 90)
    df = spark.createDataFrame(
        [(float(t), int(e), float(a), str(g)) for t, e, a, g in zip(time, event, age, group)],
        "time double, event int, age double, g string",
    )
    fit = cox.fit_cox(df, design_spec(df, ["age"], ["g"]), "time", "event", ties=ties)
    X = np.column_stack([age, group == "b", group == "c"]).astype(float)
    r = np.exp(X @ fit.beta)
    g = brute_g(time, event, "km")
    want = Counter()
    for t in np.unique(time[event == 1]):
        at_risk, dead = time >= t, (time == t) & (event == 1)
        d = dead.sum()
        expected = np.zeros(3)
        for l in range(d):
            f = l / d if ties == "efron" else 0.0
            w = r * at_risk - f * r * dead
            expected += (w[:, None] * X).sum(axis=0) / w.sum() / d
        for i in np.nonzero(dead)[0]:
            res = X[i] - expected
            scaled = fit.beta + event.sum() * fit.cov @ res
            for j, term in enumerate(["age", "gb", "gc"]):
                want[(t, round(g[t], 9), term, round(res[j], 7), round(scaled[j], 6))] += 1
    got = Counter()
    rows = diagnostics.schoenfeld_residuals(spark, fit).collect()
    for row in rows:
        key = (row["time"], round(row["transformed_time"], 9), row["term"], round(row["residual"], 7), round(row["scaled"], 6))
        got[key] += row["n"]
    assert got == want
    for term in ["age", "gb", "gc"]:
        assert abs(sum(row["residual"] * row["n"] for row in rows if row["term"] == term)) < 1e-6
