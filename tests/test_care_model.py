"""The return-to-care model's queries on the care tables, against plain NumPy over the single rows."""

import numpy as np
import pytest

from carewise.plans import catalog


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def matrix(spark, folder):
    """time, event, covariates and term names, one row per spell of the model."""
    table = catalog.design_matrix(spark, folder).toPandas()
    terms = list(table.columns[3:])
    return table["time"].to_numpy(float), table["event"].to_numpy() == 1, table[terms].to_numpy(float), terms


@pytest.fixture(scope="module")
def beta(spark, folder, matrix):
    found = {r[0]: r[1] for r in catalog.reentry_cox_model(spark, folder).collect()}
    return np.array([found[t] for t in matrix[3]])


def efron(time, event, x, beta):
    """Log-likelihood, score and information, one failing row after another."""
    r = np.exp(x @ beta)
    value, score, info = float((x @ beta)[event].sum()), x[event].sum(axis=0), np.zeros((len(beta), len(beta)))
    for t in np.unique(time[event]):
        risk, dead = time >= t, event & (time == t)
        for f in np.arange(dead.sum()) / dead.sum():
            weight = np.where(dead, 1 - f, 1.0)[risk] * r[risk]
            mean = weight @ x[risk] / weight.sum()
            value -= np.log(weight.sum())
            score = score - mean
            info += (x[risk] * weight[:, None]).T @ x[risk] / weight.sum() - np.outer(mean, mean)
    return value, score, info


def test_global_tests(spark, folder, matrix, beta):
    time, event, x, terms = matrix
    tests = {r["test"]: r for r in catalog.cox_global_tests(spark, folder).collect()}
    null, score, info = efron(time, event, x, np.zeros(len(terms)))
    fitted, slope, _ = efron(time, event, x, beta)
    row = tests["likelihood_ratio"]
    assert row["loglik_null"] == pytest.approx(null, rel=1e-10)
    assert row["loglik_fit"] == pytest.approx(fitted, rel=1e-8)
    assert row["statistic"] == pytest.approx(2 * (fitted - null), rel=1e-6)
    assert tests["score"]["statistic"] == pytest.approx(score @ np.linalg.pinv(info) @ score, rel=1e-6)
    assert np.abs(slope).max() < 1e-3  # no term can raise the likelihood further


def test_concordance_over_all_pairs(spark, folder):
    rows = catalog.reentry_risk_scores(spark, folder).toPandas()
    time, event, lp = rows.iloc[:, 1].to_numpy(float), rows.iloc[:, 2].to_numpy() == 1, rows["lp"].to_numpy()
    counts = np.zeros(3, int)
    for i in np.flatnonzero(event):
        later = (time > time[i]) | ((time == time[i]) & ~event)
        counts += [(lp[later] < lp[i]).sum(), (lp[later] > lp[i]).sum(), (lp[later] == lp[i]).sum()]
    got = catalog.cox_concordance(spark, folder).first()
    assert [got["concordant"], got["discordant"], got["tied_risk"]] == counts.tolist()
    assert got["c"] == pytest.approx((counts[0] + counts[2] / 2) / counts.sum(), rel=1e-12)


def test_adjusted_curves(spark, folder, matrix, beta):
    time, event, x, terms = matrix
    r = np.exp(x @ beta)
    profiles = spark.read.parquet(f"{folder}/curve_profiles.parquet").toPandas().set_index("profile_id")
    default = catalog.adjusted_curves(spark, folder).toPandas().set_index("profile_id")
    limit = catalog.adjusted_curves_product_limit(spark, folder).toPandas().set_index("profile_id")
    assert set(default.index) == set(limit.index) == set(profiles.index)
    for profile, values in profiles.iterrows():
        own = [float(values[t]) if t in values else float(any(t == f"{c}{values[c]}" for c in ("SEX", "race", "St"))) for t in terms]
        relative = r / np.exp(np.array(own) @ beta)
        hazard, before = 0.0, 1.0
        a, b = default.loc[profile].sort_values("time"), limit.loc[profile].sort_values("time")
        assert a["time"].tolist() == b["time"].tolist() == np.unique(time[event]).tolist()
        for t, cumhaz, surv, after in zip(a["time"], a["cumhaz"], a["surv"], b["surv"], strict=True):
            risk, dead = relative[time >= t].sum(), relative[event & (time == t)]
            hazard += sum(1 / (risk - i / len(dead) * dead.sum()) for i in range(len(dead)))
            assert cumhaz == pytest.approx(hazard, rel=1e-6)
            assert surv == pytest.approx(np.exp(-hazard), rel=1e-6)
            # The step solves the product-limit equation of this time.
            assert (dead / (1 - (after / before) ** dead)).sum() == pytest.approx(risk, rel=1e-5)
            before = after


def test_adjusted_curve_limits(spark, folder, matrix, beta):
    """Standard errors from the failing rows one by one."""
    time, event, x, terms = matrix
    r = np.exp(x @ beta)
    inverse = np.linalg.pinv(efron(time, event, x, beta)[2])
    profiles = spark.read.parquet(f"{folder}/curve_profiles.parquet").toPandas().set_index("profile_id")
    limits = catalog.adjusted_curve_limits(spark, folder).toPandas().set_index(["profile_id", "time"]).sort_index()
    curves = catalog.curves_at_times(spark, folder).toPandas().set_index(["profile_id", "time"]).sort_index()
    assert limits[["surv", "cumhaz"]].to_numpy() == pytest.approx(curves[["surv", "cumhaz"]].to_numpy())
    for profile, values in profiles.iterrows():
        own = np.array([float(values[t]) if t in values else float(any(t == f"{c}{values[c]}" for c in ("SEX", "race", "St"))) for t in terms])
        for t in (0, 1, 5, 13):
            if (profile, t) not in limits.index:
                continue
            variance, distance = 0.0, np.zeros(len(terms))
            for u in np.unique(time[event & (time <= t)]):
                risk, dead = time >= u, event & (time == u)
                for f in np.arange(dead.sum()) / dead.sum() * (values["estimator"] == "default"):
                    weight = np.where(dead, 1 - f, 1.0)[risk] * r[risk]
                    variance += 1 / weight.sum() ** 2
                    distance += (weight @ x[risk] / weight.sum() - own) / weight.sum()
            se = np.exp(own @ beta) * np.sqrt(variance + distance @ inverse @ distance)
            row = limits.loc[profile, t]
            assert row["se_cumhaz"] == pytest.approx(se, rel=1e-3, abs=1e-12)
            assert row["surv_lower"] == pytest.approx(row["surv"] * np.exp(-1.959964 * row["se_cumhaz"]))
            assert row["surv_upper"] == pytest.approx(min(1, row["surv"] * np.exp(1.959964 * row["se_cumhaz"])))
