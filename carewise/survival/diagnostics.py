"""Checks of a fitted Cox model's proportional-hazards assumption.

The test asks whether each covariate's effect drifts with time. It adds a
time-varying copy ``x * g(t)`` of every term and computes the score test of
those extra coefficients being zero, with the model's own coefficients held
at their fitted values (the scaled Schoenfeld residual test). At an event time
``t`` every row at risk shares the same ``g(t)``, so the score and information
of the extended model are the fit's own per-event-time terms weighted by
``g(t)`` and ``g(t)^2``. The test therefore needs only the per-time sums the
fit already holds: nothing is re-read and no row reaches the driver.

``g`` is one of:

- ``km``: one minus the left-continuous product-limit survival of all model
  rows, so early and late times are spread by how many rows fail between them;
- ``rank``: the rank of the time among the times of all model rows, ties
  sharing their mean rank;
- ``identity``: the time itself;
- ``log``: the log of the time (times must be positive).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.survival.cox import CoxFit, event_time_terms, solve_information, tie_sums
from carewise.survival.stats import chi2_upper_tail

TRANSFORMS = ("km", "rank", "identity", "log")


def time_transform(fit: CoxFit, transform: str = "km") -> np.ndarray:
    """``g(t)`` at every distinct time of the fit, for the chosen transform."""
    sums = fit.sums
    times = sums.time
    if transform == "identity":
        return times.astype(np.float64)
    if transform == "log":
        if np.any(times[sums.d > 0] <= 0):
            raise ValueError("the log transform needs positive event times")
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.log(times)
    if transform == "rank":
        before = np.cumsum(sums.n_all) - sums.n_all
        return before + (sums.n_all + 1.0) / 2.0
    if transform == "km":
        at_risk = np.cumsum(sums.n_all[::-1])[::-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            factor = np.where(at_risk > 0, 1.0 - sums.d / at_risk, 1.0)
        surv_after = np.cumprod(factor)
        surv_before = np.concatenate([[1.0], surv_after[:-1]])
        return 1.0 - surv_before
    raise ValueError(f"transform must be one of {', '.join(TRANSFORMS)}")


def _groups(fit: CoxFit) -> list[tuple[str, list[int]]]:
    """Term positions per covariate, in model order: one per numeric column, all levels of a text column."""
    groups: dict[str, list[int]] = {}
    for j, (column, _) in enumerate(fit.spec.term_sources):
        groups.setdefault(column, []).append(j)
    return list(groups.items())


def _quadratic(u: np.ndarray, imat: np.ndarray) -> float:
    solution, _ = solve_information(imat, u)
    return float(u @ solution)


def ph_test_statistics(fit: CoxFit, transform: str = "km") -> list[tuple[str, float, int, float]]:
    """(covariate, chi-squared, df, p) per covariate, then ``GLOBAL`` for all terms together."""
    p = len(fit.beta)
    if p == 0:
        raise ValueError("the model has no covariates to test")
    g = time_transform(fit, transform)
    u = np.zeros(2 * p)
    imat = np.zeros((2 * p, 2 * p))
    for k, _, score_k, info_k in event_time_terms(fit.sums, fit.ties):
        gk = float(g[k])
        u[:p] += score_k
        u[p:] += gk * score_k
        imat[:p, :p] += info_k
        imat[:p, p:] += gk * info_k
        imat[p:, p:] += gk * gk * info_k
    imat[p:, :p] = imat[:p, p:].T
    rows = []
    for column, terms in _groups(fit):
        keep = list(range(p)) + [p + j for j in terms]
        stat = _quadratic(u[keep], imat[np.ix_(keep, keep)])
        rows.append((column, stat, len(terms), chi2_upper_tail(stat, len(terms))))
    stat = _quadratic(u, imat)
    rows.append(("GLOBAL", stat, p, chi2_upper_tail(stat, p)))
    return rows


def proportional_hazards_test(spark: SparkSession, fit: CoxFit, transform: str = "km") -> DataFrame:
    """Score test of time-varying effects per covariate and globally, as a table.

    Columns: ``variable`` (a model covariate, or ``GLOBAL``), ``chisq``, ``df``
    (the covariate's number of model terms) and ``p``. A small ``p`` says the
    covariate's hazard ratio changes with ``g(t)``, so one constant ratio
    misdescribes it. A covariate whose levels have no events carries almost no
    information; it adds almost nothing to its statistic.
    """
    rows = [(name, float(stat), int(df), float(p)) for name, stat, df, p in ph_test_statistics(fit, transform)]
    return spark.createDataFrame(rows, "variable string, chisq double, df int, p double")


def event_time_means(fit: CoxFit) -> list[tuple[float, np.ndarray]]:
    """(event time, expected covariates of a failing row) per event time, in the covariates' own units.

    The expectation is the risk-weighted mean of the risk set; with Efron's
    ties it is averaged over the tie fractions, so the residuals of all
    events sum to the score (zero at the fitted coefficients).
    """
    sums = fit.sums
    keep = sums.d > 0
    s1, d = sums.risk_sets()[1][keep], np.round(sums.d[keep])
    tied = tie_sums(sums, fit.ties)
    means = (s1 * tied.inv[:, None] - sums.d1[keep] * tied.f_inv[:, None]) / d[:, None] + fit.means
    return list(zip(sums.time[keep].tolist(), means, strict=True))


def schoenfeld_residuals(spark: SparkSession, fit: CoxFit, transform: str = "km") -> DataFrame:
    """Scaled Schoenfeld residuals: the data behind a plot of each coefficient over time.

    One row per failing covariate pattern and model term: ``time``,
    ``transformed_time`` (``g(t)`` as in the test), ``term``, ``residual``
    (covariate minus its expected value at that time), ``scaled``
    (``beta + d V r``, an estimate of the coefficient at that time, with
    ``d`` all events and ``V`` the coefficients' covariance) and ``n`` (events
    sharing the pattern and time). The per-time expectations are one row per
    event time; the residuals are computed on the executors over the fit's
    saved pattern table, never per input row.
    """
    p = len(fit.beta)
    if p == 0:
        raise ValueError("the model has no covariates")
    g = dict(zip((float(t) for t in fit.sums.time), time_transform(fit, transform)))
    means = spark.createDataFrame(
        [(t, float(g[t]), [float(v) for v in xbar]) for t, xbar in event_time_means(fit)],
        "time double, transformed_time double, _xbar array<double>",
    )
    events = fit.collapsed.filter(F.col("event") == 1).select("time", "w", "_x")
    joined = events.join(means, "time", "inner")
    residual = F.zip_with("_x", "_xbar", lambda x, m: x - m)
    scale = float(fit.n_event)
    scaled = F.array(
        *[
            F.lit(float(fit.beta[j])) + F.lit(scale) * F.aggregate(
                F.zip_with(F.col("_r"), F.array(*[F.lit(float(v)) for v in fit.cov[j]]), lambda a, b: a * b),
                F.lit(0.0),
                lambda acc, v: acc + v,
            )
            for j in range(p)
        ]
    )
    with_r = joined.select("time", "transformed_time", F.col("w").alias("n"), residual.alias("_r"))
    terms = F.array(*[F.lit(t) for t in fit.spec.terms])
    long = with_r.select(
        "time", "transformed_time", "n",
        F.inline(F.arrays_zip(terms.alias("term"), F.col("_r").alias("residual"), scaled.alias("scaled"))),
    )
    return long.select("time", "transformed_time", "term", "residual", "scaled", F.col("n").cast("long").alias("n"))
