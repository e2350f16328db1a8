"""Tables reporting a fitted Cox model: coefficients, tests, counts, forest data, risk table, scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewise.survival.cox import CoxFit
from carewise.survival.stats import Z_95, chi2_upper_tail, normal_two_sided_p, significance_mark

COEFFICIENT_SCHEMA = (
    "term string, coef double, exp_coef double, se double, z double, p double, "
    "exp_neg_coef double, lower_95 double, upper_95 double, signif string"
)


def _finite(v: float) -> float | None:
    return float(v) if v is not None and math.isfinite(v) else None


def _safe_exp(v: float) -> float | None:
    """exp, infinite where it exceeds the range of doubles; None if ``v`` is not a number."""
    try:
        return None if math.isnan(v) else math.exp(v)
    except OverflowError:
        return math.inf


def coefficient_rows(fit: CoxFit) -> list[tuple]:
    rows = []
    for term, b, se in zip(fit.spec.terms, fit.beta, fit.se):
        z = b / se if se > 0 else float("nan")
        p = normal_two_sided_p(z) if math.isfinite(z) else float("nan")
        rows.append(
            (
                term, _finite(b), _safe_exp(b), _finite(se), _finite(z), _finite(p), _safe_exp(-b),
                _safe_exp(b - Z_95 * se), _safe_exp(b + Z_95 * se), significance_mark(p),
            )
        )
    return rows


def coefficients(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Coefficient, hazard ratio, standard error, z, p, inverse ratio, 95% limits and significance mark."""
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def coefficients_by_ties(spark: SparkSession, fits: dict[str, CoxFit]) -> DataFrame:
    """One row per term with coefficient, standard error, hazard ratio and p of each fit, side by side.

    ``fits`` maps a label (such as ``efron`` or ``breslow``) to a fit of the
    same terms; each label becomes a column suffix, in the order given.
    """
    labels = list(fits)
    terms = fits[labels[0]].spec.terms
    for label in labels[1:]:
        if fits[label].spec.terms != terms:
            raise ValueError("the fits do not share their terms")
    per_fit = {label: coefficient_rows(fit) for label, fit in fits.items()}
    rows = []
    for i, term in enumerate(terms):
        row = [term]
        for label in labels:
            r = per_fit[label][i]
            row += [r[1], r[3], r[2], r[5]]
        rows.append(tuple(row))
    schema = ", ".join(
        ["term string"]
        + [f"{name}_{label} double" for label in labels for name in ("coef", "se", "hazard_ratio", "p")]
    )
    return spark.createDataFrame(rows, schema)


def fit_status(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """One row: whether the fit converged, its Newton steps, a singular information flag and the warnings."""
    return spark.createDataFrame(
        [(bool(fit.converged), int(fit.iterations), bool(fit.singular), list(fit.notes), int(fit.n), int(fit.n_event))],
        "converged boolean, iterations int, singular boolean, notes array<string>, n long, n_event long",
    )


def global_tests(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Likelihood-ratio, Wald and score tests, each chi-squared with one df per coefficient."""
    df = len(fit.beta)
    lr = 2.0 * (fit.loglik - fit.loglik_null)
    wald = float(fit.beta @ fit.info @ fit.beta)
    rows = [
        (name, float(stat), df, float(chi2_upper_tail(float(stat), df)), float(fit.loglik_null), float(fit.loglik))
        for name, stat in (("likelihood_ratio", lr), ("wald", wald), ("score", fit.score_test))
    ]
    return spark.createDataFrame(
        rows, "test string, statistic double, df int, p double, loglik_null double, loglik_fit double"
    )


def sample_counts(spells: DataFrame, model_variables: list[str], event: str) -> DataFrame:
    """Rows used by the model, their events, and spell rows dropped for a missing variable."""
    complete = F.lit(True)
    for v in model_variables:
        complete = complete & F.col(v).isNotNull()
    return spells.agg(
        F.count_if(complete).alias("n"),
        F.count_if(complete & (F.col(event) == 1)).alias("n_event"),
        F.count_if(~complete).alias("n_dropped"),
    )


def risk_table(rows: DataFrame, time: str, event: str) -> DataFrame:
    """At-risk, event and censored counts at each distinct time (right-censored data).

    Counts per time come from one grouped aggregate; the at-risk count is a
    reverse running sum over that result, which has one row per distinct time.
    """
    per_time = rows.groupBy(F.col(time).alias("time")).agg(
        F.count("*").alias("_n"),
        F.count_if(F.col(event) == 1).alias("n_event"),
        F.count_if(F.col(event) == 0).alias("n_censor"),
    )
    later_first = Window.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_time.select("time", F.sum("_n").over(later_first).alias("n_risk"), "n_event", "n_censor")


def risk_scores(rows: DataFrame, fit: CoxFit, keep: list[str]) -> DataFrame:
    """Each model row with its linear predictor (centred) and relative risk."""
    lp = fit.spec.linear_predictor(fit.beta, fit.means)
    return rows.select(*keep, lp.alias("lp")).withColumn("relative_risk", F.exp("lp"))


def forest_data(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """Every covariate level (baselines included) with its row count, hazard ratio, limits and p, plus AIC.

    Rows are counted from the fit's saved covariate patterns.
    """
    spec = fit.spec
    aic = -2.0 * fit.loglik + 2.0 * len(fit.beta)
    coef = {r[0]: r for r in coefficient_rows(fit)}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in spec.categorical]
    )
    counts = fit.collapsed.select("w", F.inline(pairs)).groupBy("variable", "level").agg(F.sum("w").alias("n"))
    info_rows = []
    for column in spec.numeric:
        r = coef[column]
        info_rows.append((column, None, fit.n, r[2], r[7], r[8], r[5]))
    for column in spec.categorical:
        for i, level in enumerate(spec.levels[column]):
            if i == 0:
                info_rows.append((column, level, None, 1.0, None, None, None))
            else:
                r = coef[f"{column}{level}"]
                info_rows.append((column, level, None, r[2], r[7], r[8], r[5]))
    info = spark.createDataFrame(
        info_rows,
        "variable string, level string, n_fixed long, hazard_ratio double, lower_95 double, upper_95 double, p double",
    )
    joined = info.join(counts, ["variable", "level"], "left")
    return joined.select(
        "variable", "level", F.coalesce("n_fixed", "n").cast("long").alias("n"),
        "hazard_ratio", "lower_95", "upper_95", "p", F.lit(float(aic)).alias("aic"),
    )
