"""Covariate-adjusted survival curves of a fitted Cox model.

Two estimators of the baseline are offered:

- ``default``: the baseline cumulative hazard grows at each event time by the
  tie-adjusted sum of ``1 / (S0 - f D0)``; a profile's cumulative hazard is
  ``rho * H0`` and its survival ``exp(-rho * H0)``.
- ``product_limit``: the Kalbfleisch-Prentice estimator. At each event time
  ``alpha`` solves ``sum over events of r / (1 - alpha**r) = S0``, and a
  profile's survival is ``(prod alpha) ** rho``; its cumulative hazard uses
  Breslow steps ``d / S0``.

``rho = exp((x_profile - means) . b)``. The baseline is model-sized (one value
per event time), so it is attached to each profile as a literal array and
exploded; no join between profiles and times is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewise.survival.cox import CoxFit, tie_sums
from carewise.survival.stats import Z_95

ESTIMATORS = ("default", "product_limit")


def product_limit_alphas(fit: CoxFit) -> dict[float, float]:
    """``alpha`` per event time, searched for all times at once.

    With ``x = -log(alpha)``, the sum ``h`` of ``r / (1 - exp(-r x))`` over a
    time's events falls to ``S0`` at the root. Newton's method on ``1 / h``, which
    is concave, climbs to the root from ``d / S0`` without passing it. Each step is
    one grouped sum over the events, so no time's events have to fit into one
    task. ``alpha`` is 0 where every row at risk fails.
    """
    if fit.cache.get("alphas") is not None:
        return fit.cache["alphas"]
    sums, keep = fit.sums, fit.sums.d > 0
    s0 = sums.risk_sets()[0][keep]
    x = pd.Series(sums.d[keep] / s0, index=sums.time[keep])
    s0 = pd.Series(s0, index=x.index)
    to_solve = x.index[sums.d0[keep] < s0 * (1.0 - 1e-12)]
    x[x.index.difference(to_solve)] = np.inf
    risk = F.exp(fit.spec.linear_predictor(fit.beta, fit.means))
    events = fit.collapsed.filter("event = 1").groupBy("time", risk.alias("r")).agg(F.sum("w").alias("w")).persist()
    gone = -F.expm1(-F.col("r") * F.col("x"))
    h = F.sum(F.col("w") * F.col("r") / gone)
    slope = F.sum(F.col("w") * F.col("r") ** 2 * F.exp(-F.col("r") * F.col("x")) / gone**2)
    while len(to_solve):
        tried = pd.DataFrame({"time": to_solve, "x": x[to_solve].to_numpy()})
        at = events.join(fit.collapsed.sparkSession.createDataFrame(tried), "time")
        found = at.groupBy("time").agg(h.alias("h"), slope.alias("slope")).toPandas().set_index("time")
        step = found["h"] * (found["h"] / s0[found.index] - 1.0) / found["slope"]
        x[found.index] += step
        to_solve = found.index[step > 1e-12 * x[found.index]]
    events.unpersist()
    fit.cache["alphas"] = {float(t): math.exp(-v) for t, v in x.items()}
    return fit.cache["alphas"]


def baseline_steps(fit: CoxFit, estimator: str = "default") -> pd.DataFrame:
    """Per event time: n_risk, n_event, baseline cumulative hazard and log baseline survival.

    ``log_surv`` is -inf once the product-limit survival has reached zero.
    """
    if estimator not in ESTIMATORS:
        raise ValueError(f"estimator must be one of {ESTIMATORS}")
    sums = fit.sums
    n_risk = np.cumsum(sums.n_all[::-1])[::-1]
    keep = sums.d > 0
    times = sums.time[keep]
    if estimator == "default":
        _, steps = fit.baseline_hazard_steps()
        cumhaz = np.cumsum(steps)
        log_surv = -cumhaz
    else:
        s0, _, _ = sums.risk_sets()
        cumhaz = np.cumsum(sums.d[keep] / s0[keep])
        alphas = product_limit_alphas(fit)
        with np.errstate(divide="ignore"):
            log_surv = np.cumsum(np.log(np.array([alphas[float(t)] for t in times])))
    return pd.DataFrame(
        {
            "time": times,
            "n_risk": n_risk[keep].round().astype(np.int64),
            "n_event": sums.d[keep].round().astype(np.int64),
            "base_cumhaz": cumhaz,
            "base_log_surv": log_surv,
        }
    )


def profile_scores(fit: CoxFit, profiles: DataFrame, keep: list[str], *more: Column) -> DataFrame:
    """``keep`` columns of each profile, its relative risk ``rho`` and ``more`` columns; an unseen level fails.

    Columns the model does not use are ignored.
    """
    spec = fit.spec
    unseen = F.lit(False)
    for column in spec.categorical:
        unseen = unseen | ~F.coalesce(F.col(column).isin(list(spec.levels[column])), F.lit(False))
    for column in spec.numeric:
        unseen = unseen | F.col(column).isNull()
    bad = profiles.filter(unseen).select(*keep).limit(5).collect()
    if bad:
        raise ValueError(f"profiles with levels the model has not seen or missing covariates: {bad}")
    rho = F.exp(spec.linear_predictor(fit.beta, fit.means))
    return profiles.select(*keep, rho.alias("rho"), *more)


def _apply_profiles(scored: DataFrame, steps: pd.DataFrame, keep: list[str]) -> DataFrame:
    """Every profile with every step; the steps travel as one array per column, whatever their number."""
    table = F.arrays_zip(*[F.lit(steps[c].to_numpy()).alias(c) for c in steps.columns])
    rows = scored.select(*keep, "rho", F.inline(table))
    gone = F.col("base_log_surv") == F.lit(-math.inf)
    surv = F.when(gone, F.lit(0.0)).otherwise(F.exp(F.col("rho") * F.col("base_log_surv")))
    return rows.select(
        *keep, "time", "n_risk", "n_event", (F.col("rho") * F.col("base_cumhaz")).alias("cumhaz"), surv.alias("surv")
    )


def adjusted_curves(fit: CoxFit, profiles: DataFrame, estimator: str = "default",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per profile and event time: n_risk, n_event, cumhaz and surv."""
    keep = keep or ["profile_id"]
    return _apply_profiles(profile_scores(fit, profiles, keep), baseline_steps(fit, estimator), keep)


def steps_at_times(fit: CoxFit, estimator: str, grid: list[int]) -> pd.DataFrame:
    """Curves read at ``grid`` times (not beyond the largest model time).

    Values are the last step at or before each time (cumulative hazard 0 and
    survival 1 before any event). n_risk counts rows with time >= t; n_event
    counts events since the previous grid time, the first interval being
    open below.
    """
    sums = fit.sums
    steps = baseline_steps(fit, estimator)
    t_max = float(sums.time.max())
    rows = []
    prev = -math.inf
    for t in grid:
        if t > t_max:
            break
        n_risk = int(round(sums.n_all[sums.time >= t].sum()))
        n_event = int(round(sums.d[(sums.time > prev) & (sums.time <= t)].sum()))
        upto = steps[steps["time"] <= t]
        if upto.empty:
            cumhaz, log_surv = 0.0, 0.0
        else:
            cumhaz, log_surv = float(upto["base_cumhaz"].iloc[-1]), float(upto["base_log_surv"].iloc[-1])
        rows.append((t, n_risk, n_event, cumhaz, log_surv))
        prev = t
    table = pd.DataFrame(rows, columns=["time", "n_risk", "n_event", "base_cumhaz", "base_log_surv"])
    return table.astype({"time": int, "n_risk": int, "n_event": int, "base_cumhaz": float, "base_log_surv": float})


def curves_at_times(fit: CoxFit, profiles: DataFrame, grid: list[int] | None = None,
                    estimator_column: str = "estimator", keep: list[str] | None = None) -> DataFrame:
    """Each profile's curve, by the estimator named in its row, read at whole-year ``grid`` times."""
    grid = list(range(0, 14)) if grid is None else grid
    keep = keep or ["profile_id"]
    scored = profile_scores(fit, profiles, [*keep, estimator_column])
    parts = []
    for estimator in ESTIMATORS:
        chosen = scored.filter(F.col(estimator_column) == estimator)
        parts.append(_apply_profiles(chosen, steps_at_times(fit, estimator, grid), keep))
    out = parts[0].unionByName(parts[1])
    return out.select(*keep, F.col("time").cast("int").alias("time"), "n_risk", "n_event", "surv", "cumhaz")


def curve_limits(fit: CoxFit, profiles: DataFrame, grid: list[int] | None = None,
                 estimator_column: str = "estimator", keep: list[str] | None = None) -> DataFrame:
    """``curves_at_times`` with standard errors of the cumulative hazard and 95% limits of the survival.

    The variance has two parts: that of the baseline's steps, and that of the
    coefficients, which grows with the distance between a profile and those at
    risk. Both are running sums over event times. Limits are taken on the log
    scale and end at 1.
    """
    grid = list(range(0, 14)) if grid is None else grid
    keep = keep or ["profile_id"]
    steps = {estimator: steps_at_times(fit, estimator, grid) for estimator in ESTIMATORS}
    spread = {estimator: _spread_at_times(fit, estimator, steps[estimator]["time"].to_numpy()) for estimator in ESTIMATORS}
    cov, means = fit.cov, fit.means

    def limits(batches):
        for pdf in batches:
            x = np.stack(pdf["_x"].to_numpy()).astype(np.float64).reshape(len(pdf), -1) - means if len(pdf) else None
            for estimator, table in steps.items():
                chosen = (pdf[estimator_column] == estimator).to_numpy()
                if not chosen.any():
                    continue
                rho = pdf.loc[chosen, "rho"].to_numpy()
                for row, (variance, gathered, hazard) in zip(table.itertuples(), zip(*spread[estimator]), strict=True):
                    distance = gathered - hazard * x[chosen]
                    se = rho * np.sqrt(variance + np.einsum("ij,jk,ik->i", distance, cov, distance))
                    with np.errstate(over="ignore", invalid="ignore"):
                        surv = np.exp(rho * row.base_log_surv)
                        upper = np.minimum(np.where(surv > 0, surv * np.exp(Z_95 * se), 0.0), 1.0)
                    yield pdf.loc[chosen, keep].assign(
                        time=row.time, surv=surv, cumhaz=rho * row.base_cumhaz, se_cumhaz=se,
                        surv_lower=surv * np.exp(-Z_95 * se), surv_upper=upper,
                    )

    scored = profile_scores(fit, profiles, [*keep, estimator_column], F.array(*fit.spec.columns()).alias("_x"))
    kept = ", ".join(f"`{c}` {profiles.schema[c].dataType.simpleString()}" for c in keep)
    return scored.mapInPandas(
        limits, f"{kept}, time int, surv double, cumhaz double, se_cumhaz double, surv_lower double, surv_upper double"
    )


def _spread_at_times(fit: CoxFit, estimator: str, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums over event times of 1/a^2, e/a and 1/a, read at ``times``.

    ``a`` is the risk that remains at an event and ``e`` the mean covariates of those who hold it.
    """
    sums = fit.sums
    keep = sums.d > 0
    tied = tie_sums(sums, fit.ties if estimator == "default" else "breslow")
    means = sums.risk_sets()[1][keep] * tied.inv2[:, None] - sums.d1[keep] * tied.f_inv2[:, None]
    last = np.searchsorted(sums.time[keep], times, side="right")
    return tuple(
        np.concatenate([np.zeros_like(steps[:1]), np.cumsum(steps, axis=0)])[last] for steps in (tied.inv2, means, tied.inv)
    )


def relative_risk(at_times: DataFrame, scenario: str = "diagnosis") -> DataFrame:
    """Profiles 1 and 2 of ``scenario`` side by side per time.

    rel_risk = cumhaz_2 / cumhaz_1 (NULL when cumhaz_1 is 0); cumhaz_newK = -ln(surv_K), NULL when surv_K is 0.
    """
    rows = at_times.filter((F.col("scenario") == scenario) & F.col("profile_no").isin(1, 2))
    wide = rows.groupBy("time", "n_risk", "n_event").pivot("profile_no", [1, 2]).agg(
        F.first("cumhaz").alias("cumhaz"), F.first("surv").alias("surv")
    )

    def minus_log(c: str) -> Column:
        return F.when(F.col(c) > 0, F.lit(0.0) - F.log(F.col(c)))

    return wide.select(
        F.col("time").cast("double").alias("time"), "n_risk", "n_event",
        F.col("1_cumhaz").alias("cumhaz_1"), F.col("2_cumhaz").alias("cumhaz_2"),
        F.col("1_surv").alias("surv_1"), F.col("2_surv").alias("surv_2"),
        F.when(F.col("1_cumhaz") != 0, F.col("2_cumhaz") / F.col("1_cumhaz")).alias("rel_risk"),
        minus_log("1_surv").alias("cumhaz_new1"), minus_log("2_surv").alias("cumhaz_new2"),
    ).orderBy("time")


def cumhaz_plot_data(fit: CoxFit, profiles: DataFrame, first_time: int = 1, last_time: int = 8,
                     estimator_column: str = "estimator") -> DataFrame:
    """Per scenario profile: a time-0 row with cumulative hazard 0, then -ln(surv) at event times in range."""
    keep = ["scenario", "profile_id", "profile_no"]
    parts = []
    for estimator in ESTIMATORS:
        chosen = profiles.filter(F.col(estimator_column) == estimator)
        steps = baseline_steps(fit, estimator)
        steps = steps[(steps["time"] >= first_time) & (steps["time"] <= last_time)]
        origin = pd.DataFrame(
            {"time": [0.0], "n_risk": [0], "n_event": [0], "base_cumhaz": [0.0], "base_log_surv": [0.0]}
        )
        parts.append(_apply_profiles(profile_scores(fit, chosen, keep), pd.concat([origin, steps]), keep))
    curves = parts[0].unionByName(parts[1])
    label = F.concat(F.col("scenario"), F.lit(" "), F.col("profile_no").cast("string"))
    return curves.select(
        "scenario", "profile_id", label.alias("label"), "time",
        F.when(F.col("surv") > 0, F.lit(0.0) - F.log("surv")).alias("cumhaz"),
    )
