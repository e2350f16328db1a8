import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carewise.survival import concordance, cox, curves, report
from carewise.survival.design import DesignSpec, design_matrix, design_spec
from carewise.survival.stats import chi2_upper_tail

SIX_ROWS = [(1.0, 1, 1.0), (1.0, 0, 1.0), (6.0, 1, 1.0), (6.0, 1, 0.0), (8.0, 0, 0.0), (9.0, 1, 0.0)]
ONE_X = DesignSpec(("x",), (), {})


def six(spark):
    return spark.createDataFrame(SIX_ROWS, "time double, event int, x double")


def brute_loglik(time, event, X, beta, ties="efron"):
    """Log partial likelihood straight from its definition, one event time at a time."""
    eta = X @ beta
    r = np.exp(eta)
    total = 0.0
    for t in np.unique(time[event == 1]):
        at_risk = time >= t
        dead = (time == t) & (event == 1)
        d = dead.sum()
        total += eta[dead].sum()
        for l in range(d):
            f = l / d if ties == "efron" else 0.0
            total -= math.log(r[at_risk].sum() - f * r[dead].sum())
    return total


@pytest.mark.parametrize(
    "ties,coef,se,l0,l1,lr,wald,score",
    [
        ("efron", 1.676857, 1.277616, -4.276666, -3.358975, 1.835383, 1.722630, 2.036145),
        ("breslow", 1.475285, 1.255734, -4.564348, -3.824750, 1.479197, 1.380245, 1.600000),
    ],
)
def test_six_row_fit(spark, ties, coef, se, l0, l1, lr, wald, score):
    fit = cox.fit_cox(six(spark), ONE_X, "time", "event", ties=ties)
    assert fit.converged
    assert fit.beta[0] == pytest.approx(coef, abs=1e-6)
    assert fit.se[0] == pytest.approx(se, abs=1e-6)
    assert fit.loglik_null == pytest.approx(l0, abs=1e-6)
    assert fit.loglik == pytest.approx(l1, abs=1e-6)
    tests = {r["test"]: r for r in report.global_tests(spark, fit).collect()}
    assert tests["likelihood_ratio"]["statistic"] == pytest.approx(lr, abs=1e-6)
    assert tests["wald"]["statistic"] == pytest.approx(wald, abs=1e-6)
    assert tests["score"]["statistic"] == pytest.approx(score, abs=1e-6)
    coefs = report.coefficients(spark, fit).first()
    assert coefs["p"] == pytest.approx(math.erfc(abs(coef / se) / math.sqrt(2)), abs=1e-6)


def test_six_row_concordance(spark):
    fit = cox.fit_cox(six(spark), ONE_X, "time", "event")
    row = concordance.concordance(fit).first()
    assert (row["concordant"], row["discordant"], row["tied_risk"]) == (5, 0, 4)
    assert row["c"] == pytest.approx(0.777778, abs=1e-6)
    assert row["se"] == pytest.approx(0.059208, abs=1e-6)


def test_six_row_curves(spark):
    fit = cox.fit_cox(six(spark), ONE_X, "time", "event")
    profile = spark.createDataFrame([(1, 0.0)], "profile_id int, x double")
    default = {r["time"]: r for r in curves.adjusted_curves(fit, profile, "default").collect()}
    pl = {r["time"]: r for r in curves.adjusted_curves(fit, profile, "product_limit").collect()}
    expected = {
        1: (6, 1, 0.052504, 0.948851, 0.052504, 0.940228),
        6: (4, 2, 0.365543, 0.693820, 0.292062, 0.575914),
        9: (1, 1, 1.365543, 0.255242, 1.292062, 0.000000),
    }
    for t, (n_risk, n_event, h10, s10, h11, s11) in expected.items():
        assert (default[t]["n_risk"], default[t]["n_event"]) == (n_risk, n_event)
        assert default[t]["cumhaz"] == pytest.approx(h10, abs=1e-6)
        assert default[t]["surv"] == pytest.approx(s10, abs=1e-6)
        assert pl[t]["cumhaz"] == pytest.approx(h11, abs=1e-6)
        assert pl[t]["surv"] == pytest.approx(s11, abs=1e-6)


def random_spells(seed, n=80):
    rng = np.random.default_rng(seed)
    time = rng.integers(-1, 6, n).astype(float)
    event = (rng.random(n) < 0.45).astype(int)
    age = rng.integers(0, 15, n).astype(float)
    group = rng.choice(["a", "b", "c"], n)
    return time, event, age, group


@pytest.mark.parametrize("seed", [1, 2])
def test_likelihood_score_and_information_match_brute_force(spark, seed):
    time, event, age, group = random_spells(seed)
    df = spark.createDataFrame(
        [(float(t), int(e), float(a), str(g)) for t, e, a, g in zip(time, event, age, group)],
        "time double, event int, age double, g string",
    )
    spec = design_spec(df, ["age"], ["g"])
    assert spec.terms == ["age", "gb", "gc"]
    X = np.column_stack([age, group == "b", group == "c"]).astype(float)
    fit = cox.fit_cox(df, spec, "time", "event")
    Xc = X - X.mean(axis=0)
    for beta in (np.zeros(3), np.array([0.1, -0.3, 0.5]), fit.beta):
        sums = cox.time_sums(fit.collapsed, beta, fit.means)
        loglik, score, info = cox.likelihood(sums, "efron")
        assert loglik == pytest.approx(brute_loglik(time, event, Xc, beta), abs=1e-9)
        h = 1e-5
        grad = [(brute_loglik(time, event, Xc, beta + h * e) - brute_loglik(time, event, Xc, beta - h * e)) / (2 * h)
                for e in np.eye(3)]
        assert score == pytest.approx(np.array(grad), abs=1e-5)
        hess = np.array([[(brute_loglik(time, event, Xc, beta + h * (ei + ej)) - brute_loglik(time, event, Xc, beta + h * (ei - ej))
                           - brute_loglik(time, event, Xc, beta - h * (ei - ej)) + brute_loglik(time, event, Xc, beta - h * (ei + ej)))
                          / (4 * h * h) for ej in np.eye(3)] for ei in np.eye(3)])
        assert -hess == pytest.approx(info, abs=1e-3)
    _, score, _ = cox.likelihood(fit.sums, "efron")
    assert np.abs(score).max() < 1e-6


@pytest.mark.parametrize("spread", [1, 7])
def test_concordance_matches_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(concordance, "GROUPS_PER_RANGE", 9)  # several ranges of scores
    time, event, age, group = random_spells(5, 60)
    # spread 7 turns the few whole times into about fifty distinct ones, some still shared.
    time = time * spread + (np.arange(len(time)) % spread)
    df = spark.createDataFrame(
        [(float(t), int(e), float(a), str(g)) for t, e, a, g in zip(time, event, age, group)],
        "time double, event int, age double, g string",
    )
    spec = design_spec(df, ["age"], ["g"])
    fit = cox.fit_cox(df, spec, "time", "event")
    scored = report.risk_scores(df, fit, ["time", "event"]).collect()
    t = np.array([r["time"] for r in scored])
    e = np.array([r["event"] for r in scored])
    s = np.array([r["lp"] for r in scored])
    pairs = []
    for i, j in itertools.permutations(range(len(t)), 2):
        if e[i] == 1 and (t[j] > t[i] or (t[j] == t[i] and e[j] == 0)):
            pairs.append((i, j, 1.0 if s[i] > s[j] else 0.5 if s[i] == s[j] else 0.0))
    c = sum(p[2] for p in pairs) / len(pairs)
    infl = np.zeros(len(t))
    for i, j, v in pairs:
        infl[i] += v - c
        infl[j] += v - c
    row = concordance.concordance(fit).first()
    assert row["concordant"] == sum(1 for p in pairs if p[2] == 1.0)
    assert row["tied_risk"] == sum(1 for p in pairs if p[2] == 0.5)
    assert row["discordant"] == sum(1 for p in pairs if p[2] == 0.0)
    assert row["c"] == pytest.approx(c, abs=1e-12)
    assert row["se"] == pytest.approx(math.sqrt(np.sum((infl / len(pairs)) ** 2)), abs=1e-12)


def test_shifting_a_covariate_leaves_coefficients_unchanged(spark):
    base = six(spark)
    shifted = base.withColumn("x", F.col("x") + 10.0)
    a = cox.fit_cox(base, ONE_X, "time", "event").beta
    b = cox.fit_cox(shifted, ONE_X, "time", "event").beta
    assert a == pytest.approx(b, abs=1e-8)


def test_product_limit_steps_solve_their_equation(spark):
    time, event, age, group = random_spells(9)
    df = spark.createDataFrame(
        [(float(t), int(e), float(a), str(g)) for t, e, a, g in zip(time, event, age, group)],
        "time double, event int, age double, g string",
    )
    fit = cox.fit_cox(df, design_spec(df, ["age"], ["g"]), "time", "event")
    alphas = curves.product_limit_alphas(fit)
    X = np.column_stack([age, group == "b", group == "c"]).astype(float)
    r = np.exp((X - fit.means) @ fit.beta)
    for t, alpha in alphas.items():
        dead = (time == t) & (event == 1)
        s0 = r[time >= t].sum()
        if alpha == 0:
            assert dead.sum() == (time >= t).sum()
        else:
            assert np.sum(r[dead] / (1 - alpha ** r[dead])) == pytest.approx(s0, rel=1e-9)


def test_chi_squared_tail():
    assert chi2_upper_tail(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_upper_tail(5.991465, 2) == pytest.approx(0.05, abs=1e-6)
    assert chi2_upper_tail(32.670573, 21) == pytest.approx(0.05, abs=1e-6)


def test_unseen_profile_level_fails(spark):
    df = spark.createDataFrame([(1.0, 1, "a"), (2.0, 0, "b"), (3.0, 1, "b"), (1.0, 0, "a")], "time double, event int, g string")
    fit = cox.fit_cox(df, design_spec(df, [], ["g"]), "time", "event")
    bad = spark.createDataFrame([(1, "z")], "profile_id int, g string")
    with pytest.raises(ValueError):
        curves.adjusted_curves(fit, bad)


def test_steps_go_on_until_the_likelihood_settles(spark):
    """A level without events drifts for many steps; the others' likelihood is then that of a fit without its rows."""
    rows = [(1.0, 1, "a"), (2.0, 0, "a"), (3.0, 1, "b"), (3.0, 0, "a"), (4.0, 1, "a"), (5.0, 0, "b")]
    columns = "time double, event int, g string"
    df = spark.createDataFrame(rows + [(9.0, 0, "c")] * 2, columns)
    fit = cox.fit_cox(df, design_spec(df, [], ["g"]), "time", "event", eps=1e-12)
    small = spark.createDataFrame(rows, columns)
    rest = cox.fit_cox(small, design_spec(small, [], ["g"]), "time", "event")
    assert fit.iterations > 20 and fit.converged
    assert fit.loglik == pytest.approx(rest.loglik, rel=1e-7)
    assert fit.beta[0] == pytest.approx(rest.beta[0], abs=1e-5)
    upper = report.coefficient_rows(fit)[-1][8]
    assert upper == (math.inf if fit.beta[1] + report.Z_95 * fit.se[1] > 709.8 else pytest.approx(upper)) and upper > 1e6


@pytest.mark.parametrize("share", [1.0, 0.3, 1e-9])
@pytest.mark.parametrize("d", [1, 2, 16, 17, 18, 40, 5000])
def test_tie_sums_equal_the_sums_over_each_event(share, d):
    """``share`` of the risk set's sum belongs to the ``d`` rows that fail."""
    s0, d0 = 7.5, 7.5 * share
    zero = np.zeros((1, 0))
    sums = cox.TimeSums(
        time=np.array([1.0]), n_all=np.array([d + 1.0]), d=np.array([float(d)]), s0=np.array([s0]), s1=zero,
        s2=zero[:, :, None], d0=np.array([d0]), d1=zero, d2=zero[:, :, None], dx=zero, deta=np.zeros(1),
    )
    tied = cox.tie_sums(sums, "efron")
    f = np.arange(d) / d
    a = s0 - f * d0
    assert tied.ln_a[0] == pytest.approx(np.log(a).sum(), rel=1e-10)
    assert tied.inv[0] == pytest.approx((1 / a).sum(), rel=1e-10)
    assert tied.inv2[0] == pytest.approx((1 / a**2).sum(), rel=1e-10)
    # The others are subtracted from multiples of the sums above, so their errors count relative to those.
    inv, inv2 = (s0 / a).sum(), (s0**2 / a**2).sum()
    assert tied.f_inv[0] * d0 == pytest.approx((f / a).sum() * d0, abs=1e-10 * inv)
    assert tied.f_inv2[0] * d0 * s0 == pytest.approx((f / a**2).sum() * d0 * s0, abs=1e-10 * inv2)
    assert tied.ff_inv2[0] * d0**2 == pytest.approx((f**2 / a**2).sum() * d0**2, abs=1e-10 * inv2)


def test_matrix_of_levels_that_differ_in_case_only_can_be_written(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", 1, 0, "AZ"), ("b", 2, 1, "MS"), ("c", 3, 1, "ms"), ("d", 4, 0, "ms")], "id string, y int, e int, St string"
    )
    matrix = design_matrix(rows, design_spec(rows, [], ["St"]), ["id"], "y", "e")
    matrix.write.parquet(f"{tmp_path}/matrix")
    written = spark.read.parquet(f"{tmp_path}/matrix")
    assert written.columns == ["id", "time", "event", "StMS", "Stms_2"]
    assert [tuple(r) for r in written.orderBy("id").collect()] == [
        ("a", 1, 0, 0.0, 0.0), ("b", 2, 1, 1.0, 0.0), ("c", 3, 1, 0.0, 1.0), ("d", 4, 0, 0.0, 1.0)
    ]
