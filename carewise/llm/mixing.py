"""Mix the sources of a corpus to target weights.

The mix has as many words as the corpus. Each source gets its weighted share,
but never more than ``max_epochs`` times its own words: sources above that cap
are clamped to it, and what they leave is shared among the others by weight
until none is above (capped water-filling).

A source's target is met by whole repetitions of all its documents plus a
fractional one. For the fractional one, documents are taken in a seeded random
order until the words suffice; the last of them is taken in part. Only word
sums per range of that order are grouped, so a source that holds most of the
corpus is spread over all tasks, and no text is shuffled.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewise.llm.common import SPACE_CLASS, written

# The random order is a 63-bit hash, searched by its first 10 bits, the next 10, and then the hash itself.
_SHIFTS = (53, 43, 0)


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, f"[^{SPACE_CLASS}]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words that the mix takes of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in
    binary order of their names, null last, get the ``weights`` in turn,
    starting again after the last. Adds ``target``. The windows run over one
    row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * float(max_epochs)
    ranked = sizes.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    ).withColumn("cap", cap)
    # Caps bind in order of cap per weight, so the level at which the rest is shared follows from running sums.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left)
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn(
        "target", F.least("cap", F.coalesce(F.max(free).over(whole) * F.col("weight"), F.col("cap")))
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words).

    ``taken`` counts repetitions: 2.5 times its size means two whole copies and
    half of a third. It is at most ``max_epochs`` times the size, and adds up to
    the source's target, rounded down to a word. A null or blank text has size
    0 and is never taken; a null source is a source. Documents with equal id
    and text are taken alike. Existing columns with the four names are
    replaced. The same input and seed give the same mix.
    """
    position = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), 1)
    source = F.col(f"`{source_col}`")
    sizes = written(
        docs.select(
            source.alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"), position.alias("position")
        ),
        "mixing-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = written(
        source_targets(totals, weights, max_epochs)
        .withColumn("copies", copies)
        .withColumn("need", F.floor(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")),
        "mixing-targets",
    )
    cut = _cut_positions(sizes, plan)
    plan = written(
        plan.alias("p")
        .join(cut.alias("c"), F.expr("p.source <=> c.source"), "left")
        .select("p.source", "source_size", "target", "copies", "prefix", "c.need", "group_size"),
        "mixing-plan",
    )
    plan = plan.withColumnsRenamed({c: f"__{c}" for c in plan.columns})

    own = docs.drop("size", "source_size", "target", "taken")
    sized = own.withColumns({"__size": word_count(F.col(f"`{text_col}`")), "__position": position})
    part = (
        F.when(F.col("__position") < F.col("__prefix"), F.col("__size"))
        .when(F.col("__position") == F.col("__prefix"), F.expr("__size * __need div __group_size"))
        .otherwise(0)
    )
    joined = sized.join(plan, source.eqNullSafe(F.col("__source")), "left")
    return joined.withColumns(
        {
            "size": F.col("__size"),
            "source_size": F.col("__source_size"),
            "target": F.col("__target"),
            "taken": (F.col("__copies") * F.col("__size") + part).cast("long"),
        }
    ).select(*(f"`{c}`" for c in own.columns), "size", "source_size", "target", "taken")


def _cut_positions(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the position at which the fractional repetition ends.

    Returns ``source``, ``prefix`` (that position), ``need`` (words still taken
    there) and ``group_size`` (words there). Each step finds the range that
    holds the end and looks only inside it, so a window holds at most 1,024
    sums per source, and in the last step one source's rows of a millionth of
    the order.
    """
    cut = plan.filter("need > 0").select("source", "need")
    for step, shift in enumerate(_SHIFTS):
        inside = F.expr("s.source <=> c.source")
        if step:
            inside &= F.shiftright("s.position", _SHIFTS[step - 1]) == F.col("c.prefix")
        sums = (
            sizes.alias("s")
            .join(cut.alias("c"), inside)
            .groupBy("s.source", F.shiftright("s.position", shift).alias("prefix"))
            .agg(F.first("c.need").alias("need"), F.sum("s.size").alias("group_size"))
        )
        earlier = Window.partitionBy("source").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        cut = written(
            sums.withColumn("before", F.coalesce(F.sum("group_size").over(earlier), F.lit(0)))
            .filter("before <= need AND need < before + group_size")
            .select("source", "prefix", (F.col("need") - F.col("before")).alias("need"), "group_size"),
            "mixing-cut",
        )
    return cut
