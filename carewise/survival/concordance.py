"""Concordance of a fitted model's linear predictor with observed times, without pairing rows.

A pair is comparable when one row has an event and the other a longer time,
or the same time without an event; it scores 1 when the event row has the
higher predictor, 1/2 when they are equal, else 0.

Rows are counted by (time, event, score). Each group then gets one row per
comparison key it belongs to, and running sums over the scores within each
key give every count. The keys split the comparable pairs so that each pair
meets under exactly one key: pairs at one time (an event against a row
without one) meet under that time's key, and pairs at different times meet at
the highest bit where the ranks of their distinct times differ, the earlier
event on the 0 side and the later row on the 1 side of that node. A group
therefore has at most one row per bit of the time ranks plus one, so the work
grows with groups times log2(distinct times), never with pairs. Some keys hold
nearly all scores, so the running sums are formed within ranges of scores and
continue from the totals of the lower ranges. The standard
error uses per-row influence: for each row the sum over its pairs of (s - c),
divided by the number of pairs, squared and summed over rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.survival.cox import CoxFit

# Distinct (time, event, score) groups per range of scores, about; a range of one key is summed by one task.
GROUPS_PER_RANGE = 100_000


def _score_ranges(groups: DataFrame) -> Bucketizer:
    """Adds ``range``, the number of the score's range: at least two ranges, of about equal numbers of groups."""
    n = math.ceil(groups.count() / GROUPS_PER_RANGE) + 1
    inner = groups.approxQuantile("score", [i / n for i in range(1, n)], 0.25 / n)
    return Bucketizer(splits=[-math.inf, *sorted(set(inner)), math.inf], inputCol="score", outputCol="range")


def _levels(n_times: int) -> int:
    """Bits needed for the ranks of ``n_times`` distinct times."""
    return max(1, math.ceil(math.log2(max(n_times, 2))))


def concordance(fit: CoxFit) -> DataFrame:
    """One row: concordant, discordant and tied pairs, the concordance ``c`` and its standard error."""
    spark = fit.collapsed.sparkSession
    lp = fit.spec.linear_predictor(fit.beta, fit.means)
    groups = (
        fit.collapsed.select("time", "event", lp.alias("score"), "w")
        .groupBy("time", "event", "score")
        .agg(F.sum("w").cast("double").alias("n"))
    )
    event_times = [float(t) for t, d in zip(fit.sums.time, fit.sums.d) if d > 0]
    if not event_times:
        return spark.createDataFrame(
            [(0, 0, 0, None, None)], "concordant long, discordant long, tied_risk long, c double, se double"
        )
    times = [float(t) for t in fit.sums.time]
    levels = _levels(len(times))
    # One row per distinct time of the fit.
    ranks = spark.createDataFrame(list(zip(times, range(len(times)))), "time double, _rank long")
    ranked = groups.join(ranks, "time", "inner")
    rank = F.col("_rank")
    same_time = F.struct(F.lit(-1).alias("level"), rank.cast("long").alias("node"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    by_level = ranked.select("time", "event", "score", "n", rank, level)
    # rank >> level and rank >> (level + 1); ranks are small non-negative integers, so dividing by a power
    # of two and truncating is exact.
    shifted = (rank / F.pow(F.lit(2.0), F.col("_level"))).cast("long")
    side = shifted % 2
    node = F.struct(F.col("_level").cast("int").alias("level"), (shifted / 2).cast("long").alias("node"))
    keep = ["time", "event", "score", "n"]
    events = ranked.filter(F.col("event") == 1).select(same_time.alias("T"), *keep).unionByName(
        by_level.filter((F.col("event") == 1) & (side == 0)).select(node.alias("T"), *keep)
    )
    partners = ranked.filter(F.col("event") == 0).select(same_time.alias("T"), *keep).unionByName(
        by_level.filter(side == 1).select(node.alias("T"), *keep)
    )
    by_time = _score_ranges(groups).transform(
        events.select("T", "score", F.col("n").alias("ev_n"), F.lit(0.0).alias("pa_n"))
        .unionByName(partners.select("T", "score", F.lit(0.0).alias("ev_n"), F.col("n").alias("pa_n")))
        .groupBy("T", "score")
        .agg(F.sum("ev_n").alias("ev_n"), F.sum("pa_n").alias("pa_n"))
    )
    # Events and partners up to the end of each range, and in the whole key: one row per key and range.
    whole = Window.partitionBy("T")
    upto = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        by_time.groupBy("T", "range")
        .agg(F.sum("ev_n").alias("ev"), F.sum("pa_n").alias("pa"))
        .select(
            "T", "range",
            (F.sum("ev").over(upto) - F.col("ev")).alias("ev_below"),
            (F.sum("pa").over(upto) - F.col("pa")).alias("pa_below"),
            F.sum("ev").over(whole).alias("ev_all"),
            F.sum("pa").over(whole).alias("pa_all"),
        )
    )
    ordered = Window.partitionBy("T", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev_upto = F.col("ev_below") + F.sum("ev_n").over(ordered)
    pa_upto = F.col("pa_below") + F.sum("pa_n").over(ordered)
    table = by_time.join(ranges, ["T", "range"]).select(
        "T", "score", "ev_n", "pa_n",
        (pa_upto - F.col("pa_n")).alias("pa_lt"),
        (F.col("pa_all") - pa_upto).alias("pa_gt"),
        (F.col("ev_all") - ev_upto).alias("ev_gt"),
        "pa_all", "ev_all",
    ).checkpoint(eager=True)
    totals = table.agg(
        F.sum(F.col("ev_n") * F.col("pa_lt")).alias("concordant"),
        F.sum(F.col("ev_n") * F.col("pa_gt")).alias("discordant"),
        F.sum(F.col("ev_n") * F.col("pa_n")).alias("tied"),
    ).first()
    concordant, discordant, tied = (float(totals[k] or 0.0) for k in ("concordant", "discordant", "tied"))
    pairs = concordant + discordant + tied
    if pairs == 0:
        return spark.createDataFrame(
            [(0, 0, 0, None, None)], "concordant long, discordant long, tied_risk long, c double, se double"
        )
    c = (concordant + 0.5 * tied) / pairs
    as_event = events.join(table, ["T", "score"], "inner").select(
        "time", "event", "score", "n",
        (F.col("pa_lt") + 0.5 * F.col("pa_n") - F.lit(c) * F.col("pa_all")).alias("part"),
    )
    as_partner = partners.join(table, ["T", "score"], "inner").select(
        "time", "event", "score", "n",
        (F.col("ev_gt") + 0.5 * F.col("ev_n") - F.lit(c) * F.col("ev_all")).alias("part"),
    )
    influence = as_event.unionByName(as_partner).groupBy("time", "event", "score", "n").agg(
        (F.sum("part") / F.lit(pairs)).alias("infl")
    )
    var = influence.agg(F.sum(F.col("n") * F.col("infl") * F.col("infl")).alias("v")).first()["v"] or 0.0
    return spark.createDataFrame(
        [(int(round(concordant)), int(round(discordant)), int(round(tied)), float(c), math.sqrt(var))],
        "concordant long, discordant long, tied_risk long, c double, se double",
    )
