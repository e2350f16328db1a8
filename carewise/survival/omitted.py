"""Would a covariate that a model leaves out still add to it?

Each candidate gets a model of its own: the given terms and the candidate, on
the rows where it is known. All these models are fitted together, so a Newton
step costs one Spark job however many candidates there are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.session import materialize
from carewise.survival.cox import in_few_tasks, model_totals, search_maxima, unbounded_terms
from carewise.survival.design import DesignSpec
from carewise.survival.stats import Z_95, normal_two_sided_p

SCHEMA = (
    "variable string, n long, n_event long, coef double, se double, hazard_ratio double, "
    "lower_95 double, upper_95 double, p double, note string"
)


def candidate_patterns(rows: DataFrame, spec: DesignSpec, candidates: dict[str, Column], time: str, event: str) -> DataFrame:
    """Distinct patterns of each candidate's model, numbered in ``_model``, with terms ``_x``, the candidate last.

    Every row counts once for each candidate that it has a value of, and the
    counts per pattern are all that is kept.
    """
    values = F.array(
        *[F.struct(F.lit(i).alias("_model"), value.cast("double").alias("_added")) for i, value in enumerate(candidates.values())]
    )
    counted = (
        rows.select(F.col(time).cast("double").alias("time"), F.col(event).cast("int").alias("event"), *spec.covariates, F.inline(values))
        .filter("_added IS NOT NULL")
        .groupBy("_model", "time", "event", "_added", *spec.covariates)
        .agg(F.count("*").alias("w"))
    )
    return counted.select("_model", "time", "event", "w", F.array(*spec.columns(), F.col("_added")).alias("_x"))


def omitted_covariates(
    spark: SparkSession, rows: DataFrame, spec: DesignSpec, candidates: dict[str, Column], time: str, event: str,
    ties: str = "efron", eps: float = 1e-9,
) -> DataFrame:
    """One row per candidate with the estimate of its term beside those of ``spec``.

    ``candidates`` maps a name to its value in ``rows``. Where no finite estimate
    exists, or none could be found, the estimates are null and ``note`` says why.
    """
    patterns = materialize(candidate_patterns(rows, spec, candidates, time, event))
    totals = model_totals(patterns, len(spec.terms) + 1)
    # A candidate without a known value or without events has no model.
    fitted = sorted(model for model, (counts, _, _) in totals.items() if counts["n_event"])
    out = [
        (name, *((totals[i][0]["n"], totals[i][0]["n_event"]) if i in totals else (0, 0)), *[None] * 6, "no events")
        for i, name in enumerate(candidates)
    ]
    if fitted:
        place = F.create_map(*(c for at, model in enumerate(fitted) for c in (F.lit(model), F.lit(at))))
        usable = patterns.filter(F.col("_model").isin(fitted)).withColumn("_model", place[F.col("_model")])
        usable = in_few_tasks(usable, sum(totals[m][0]["patterns"] for m in fitted))
        maxima = search_maxima(usable, np.array([totals[m][1] for m in fitted]), ties, eps, keep_sums=False)
        infinite = unbounded_terms(usable, maxima, np.array([totals[m][2] for m in fitted]))
        for at, model in enumerate(fitted):
            out[model] = (*out[model][:3], *_estimates(maxima[at], infinite[at][-1], totals[model][2][-1]))
    patterns.unpersist()
    return spark.createDataFrame(out, SCHEMA)


def _estimates(found, infinite: bool, span: float) -> tuple:
    """coef, se, hazard ratio, limits, p and note of a model's last term."""
    if infinite or span == 0 or not found.converged:
        note = "one value only" if span == 0 else "no finite estimate" if infinite else "did not converge"
        return (*[None] * 6, note)
    coef, se = float(found.beta[-1]), math.sqrt(found.covariance()[-1, -1])
    ratio, lower, upper = (math.exp(coef + z * se) for z in (0, -Z_95, Z_95))
    return coef, se, ratio, lower, upper, normal_two_sided_p(coef / se), None
