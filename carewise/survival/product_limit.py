"""Unadjusted product-limit (Kaplan-Meier) curves per group, with Greenwood errors.

Rows are first counted per (group, time), so every window below runs over
one row per distinct time of a group: a group holding a third of all rows
still has only as many window rows as it has distinct times. The at-risk
count is a running sum from the latest time down, survival a running product
of ``1 - d / n`` and the Greenwood sum a running sum of ``d / (n (n - d))``,
all built-in window aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.survival.report import Z_95


def kaplan_meier(rows: DataFrame, time: str, event: str, by: list[str] | None = None) -> DataFrame:
    """Survival at each distinct time of each group, for right-censored ``rows``.

    Columns: the ``by`` columns, ``time``, ``n_risk``, ``n_event``,
    ``n_censor``, ``surv``, ``cumhaz`` (Nelson-Aalen), ``std_err`` (Greenwood
    standard error of the log survival) and ``lower_95`` / ``upper_95``
    (limits on the log scale, capped at 1). Rows without a time are left out;
    a NULL group value is a group. Once every row at risk has failed, the
    survival is 0 and the error and limits are NULL.
    """
    by = by or []
    counted = rows.filter(F.col(time).isNotNull()).groupBy(*by, F.col(time).alias("time")).agg(
        F.count("*").alias("_n"),
        F.count_if(F.col(event) == 1).alias("n_event"),
        F.count_if(F.col(event) != 1).alias("n_censor"),
    )
    later_first = Window.partitionBy(*by).orderBy(F.desc("time")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_risk = counted.withColumn("n_risk", F.sum("_n").over(later_first))
    n, d = F.col("n_risk").cast("double"), F.col("n_event").cast("double")
    steps = at_risk.withColumns(
        {
            "_factor": F.lit(1.0) - d / n,
            "_hazard": d / n,
            "_greenwood": F.when(n > d, d / (n * (n - d))),
            "_emptied": (n == d) & (d > 0),
        }
    )
    so_far = Window.partitionBy(*by).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = steps.withColumns(
        {
            "surv": F.product("_factor").over(so_far),
            "cumhaz": F.sum("_hazard").over(so_far),
            "_gw": F.sum("_greenwood").over(so_far),
            "_ended": F.max(F.col("_emptied").cast("int")).over(so_far) == 1,
        }
    )
    std_err = F.when(~F.col("_ended"), F.sqrt("_gw"))
    limits = curve.withColumn("std_err", std_err).withColumns(
        {
            "lower_95": F.when(F.col("surv") > 0, F.col("surv") * F.exp(-F.lit(Z_95) * F.col("std_err"))),
            "upper_95": F.when(
                F.col("surv") > 0, F.least(F.lit(1.0), F.col("surv") * F.exp(F.lit(Z_95) * F.col("std_err")))
            ),
        }
    )
    return limits.select(
        *by, "time", F.col("n_risk").cast("long").alias("n_risk"), "n_event", "n_censor",
        "surv", "cumhaz", "std_err", "lower_95", "upper_95",
    )

