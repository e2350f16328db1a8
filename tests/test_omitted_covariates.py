"""Models with one more covariate each, fitted together, and terms that have no finite estimate."""

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from carewise.survival import cox
from carewise.survival.design import design_spec
from carewise.survival.omitted import omitted_covariates


def rows(spark, n=400):
    rng = np.random.default_rng(2)
    age, flag, group = rng.integers(0, 9, n), rng.integers(0, 2, n), rng.integers(0, 3, n)
    noise, kind = rng.integers(0, 4, n), rng.integers(0, 2, n)
    time = np.ceil(rng.exponential(8 / np.exp(0.1 * age + 0.5 * flag))).clip(1, 9)
    event = (time < 9).astype(int)
    data = [
        (float(t), int(e), int(a), "abc"[g], int(f), int(k) if i % 9 else None, int(v))
        for i, (t, e, a, g, f, k, v) in enumerate(zip(time, event, age, group, flag, kind, noise))
    ]
    return spark.createDataFrame(data, "time double, event int, age int, g string, flag int, kind int, noise int")


def test_candidates_fitted_together_equal_separate_fits(spark):
    data = rows(spark).cache()
    spec = design_spec(data, ["age"], ["g"])
    names = ["flag", "kind", "noise"]
    candidates = {**{c: F.col(c) for c in names}, "same": F.lit(1), "unknown": F.lit(None)}
    got = {r.variable: r for r in omitted_covariates(spark, data, spec, candidates, "time", "event").collect()}
    assert list(got) == list(candidates)
    for name in ("flag", "kind", "noise"):
        known = data.filter(F.col(name).isNotNull())
        fit = cox.fit_cox(known, design_spec(known, ["age", name], ["g"]), "time", "event")
        row, at = got[name], fit.spec.terms.index(name)
        assert (row.n, row.n_event) == (fit.n, fit.n_event)
        assert (row.coef, row.se) == pytest.approx((fit.beta[at], fit.se[at]), rel=1e-6)
        assert row.hazard_ratio == pytest.approx(math.exp(row.coef)) and row.lower_95 < row.hazard_ratio < row.upper_95
        assert row.note is None
    assert (got["same"].coef, got["same"].note) == (None, "one value only")
    assert (got["unknown"].n, got["unknown"].note) == (0, "no events")


def fitted_notes(spark, data):
    table = spark.createDataFrame(data, "time double, event int, a int, b int, c int")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return cox.fit_cox(table, design_spec(table, ["a", "b", "c"], []), "time", "event")


def test_terms_that_separate_only_together(spark):
    """Those who fail have a + b greater than everyone at risk; neither a nor b alone tells them apart."""
    rng = np.random.default_rng(3)
    data = []
    for time in range(1, 40):
        total = 60 - time
        a = int(rng.integers(0, total + 1))
        data.append((float(time), 1, a, total - a, int(rng.integers(0, 5))))
    fit = fitted_notes(spark, data)
    assert any(note.startswith("a, b split the events off perfectly") for note in fit.notes), fit.notes
    # One row that fails later than its covariates say makes the estimates finite.
    mixed = fitted_notes(spark, [*data, (39.5, 1, 60, 60, 1), (40.0, 0, 0, 0, 2), (40.0, 1, 55, 3, 2), (5.0, 1, 0, 0, 0)])
    assert not any("perfectly" in note for note in mixed.notes), mixed.notes
    assert mixed.converged


def test_a_search_that_cannot_step_has_not_converged():
    """A likelihood that falls in every direction tried, though its slope promises more, is no maximum."""
    one = np.ones(1)

    def sums(s0):
        return cox.TimeSums(
            time=one, n_all=2 * one, d=one, s0=s0 * one, s1=np.zeros((1, 1)), s2=np.ones((1, 1, 1)), d0=one,
            d1=np.zeros((1, 1)), d2=np.zeros((1, 1, 1)), dx=np.ones((1, 1)), deta=np.zeros(1),
        )

    search = cox.newton_search(1, "efron", 1e-9)
    next(search)
    with pytest.raises(StopIteration) as ended:
        search.send(sums(2.0))
        while True:
            search.send(sums(3.0))
    assert not ended.value.value.converged


def test_per_time_sums_of_candidates_stay_in_the_tasks(spark, monkeypatch):
    data = rows(spark).cache()
    spec = design_spec(data, ["age"], ["g"])
    patterns = cox.collapse(data, spec.covariates, "time", "event").withColumns({"_x": F.array(*spec.columns()), "_model": F.lit(0)})
    beta, means = {0: np.array([0.1, -0.2, 0.3])}, np.array([[4.0, 0.3, 0.3]])
    want = cox.likelihood(cox.model_sums(patterns, beta, means)[0])
    got = cox.model_likelihoods(patterns.repartition(3), beta, means, "efron")[0]
    for a, b in zip(got, want):
        assert a == pytest.approx(b)

    def sent(*_):
        raise AssertionError("per-time sums were sent to the driver")

    monkeypatch.setattr(cox, "model_sums", sent)
    assert omitted_covariates(spark, data, spec, {"flag": F.col("flag")}, "time", "event").first().coef is not None
