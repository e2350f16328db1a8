"""Cohorts of children, all decided by one aggregation per child.

Every cohort test of the study reduces to a conditional minimum or maximum of
the fiscal year per child, so ``child_summary`` computes all of them in a
single ``groupBy`` on the child id. Spark aggregates each partition before the
shuffle (partial aggregation), so a child with a huge number of rows costs one
row per map task in the exchange, not all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.columns import safe_ratio, utc_day
from carewise.operators.rules import DEFAULT_RULES, StudyRules

FLAG_COLUMNS = [
    "ever_undetermined",
    "always_adopted",
    "first_period_not_adopted",
    "no_prior_care",
    "seen_after_exit",
    "prior_outcome",
    "index_adopted",
    "returned",
]


def milestones(rules: StudyRules = DEFAULT_RULES) -> dict[str, tuple[Callable[..., Column], Column]]:
    """What decides a child's cohorts: an aggregate per name, and the value of a record that goes into it.

    Every aggregate can also be taken over its own results, so that parts of a history can be combined.
    """
    fy = F.col(rules.period)
    return {
        "min_fy": (F.min, fy),
        "max_fy": (F.max, fy),
        "ever_undetermined": (F.bool_or, F.coalesce(rules.undetermined(), F.lit(False))),
        "always_adopted": (F.bool_and, rules.adopted_before()),
        "first_not_adopted_fy": (F.min, F.when(rules.not_adoption_exit(), fy)),
        "first_exit_fy": (F.min, F.when(rules.verified_exit(), fy)),
        "anchor_fy": (F.min, F.when(rules.index_adoption(), fy)),
        "first_adopt_fy": (F.min, F.when(rules.adoption_exit(), fy)),
        "last_entry_fy": (F.max, F.when(rules.entry(), fy)),
    }


def with_cohort_flags(children: DataFrame) -> DataFrame:
    """``children`` with the cohort flags that follow from their ``milestones``, never null."""
    false = F.lit(False)
    return children.withColumns(
        {
            "first_period_not_adopted": F.coalesce(F.col("first_not_adopted_fy") == F.col("min_fy"), false),
            "seen_after_exit": F.coalesce(F.col("max_fy") > F.col("first_exit_fy"), false),
            "index_adopted": F.col("anchor_fy").isNotNull(),
            "returned": F.coalesce(F.col("last_entry_fy") > F.col("anchor_fy"), false),
        }
    ).withColumns(
        {
            "no_prior_care": F.col("always_adopted") & F.col("first_period_not_adopted"),
            "prior_outcome": (F.col("always_adopted") & F.col("first_period_not_adopted")) | F.col("seen_after_exit"),
        }
    )


def child_summary(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """One row per child with its milestones and every cohort flag.

    Columns: the id, ``min_fy``, ``max_fy``, ``first_not_adopted_fy``,
    ``first_exit_fy`` (first verified adoption exit), ``anchor_fy`` (first
    index adoption), ``first_adopt_fy`` (first adoption of any kind),
    ``last_entry_fy``, ``reentry_fy`` (latest entry, returners only, or the
    first one after ``anchor_fy`` if the rules say so) and the boolean flags of
    ``FLAG_COLUMNS``, never null.
    """
    # The set holds at most one value per fiscal year.
    entries = [F.collect_set(F.when(rules.entry(), F.col(rules.period))).alias("_entries")] if rules.first_return else []
    agg = panel.groupBy(rules.entity).agg(
        *(combine(value).alias(name) for name, (combine, value) in milestones(rules).items()), *entries
    )
    reentry = F.col("last_entry_fy")
    if rules.first_return:
        reentry = F.array_min(F.filter("_entries", lambda year: year > F.col("anchor_fy")))
    return with_cohort_flags(agg).withColumn("reentry_fy", F.when(F.col("returned"), reentry)).drop("_entries")


def figures_as_received(records: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """The study's counts at the end of each calendar year, from the records received by then.

    Each child is reduced to its milestones per year of arrival and to the
    years in which these change a count. The changes are added up over all
    children and then over the years, so no year reads the records again.
    """
    received = F.year(utc_day("received_at")).alias("year")
    panel = records.filter(F.col(rules.period).isNotNull())
    parts = milestones(rules)
    yearly = panel.groupBy(rules.entity, received).agg(*(f(value).alias(name) for name, (f, value) in parts.items()))
    by_year = Window.partitionBy(rules.entity).orderBy("year")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = with_cohort_flags(
        yearly.select(rules.entity, "year", *(f(F.col(name)).over(so_far).alias(name) for name, (f, _) in parts.items()))
    )
    counted = {
        "children": F.lit(1),
        "prior_outcome": F.col("prior_outcome").cast("int"),
        "index_children": F.col("index_adopted").cast("int"),
        "returned": F.col("returned").cast("int"),
    }
    changes = (
        known.select(rules.entity, "year", *(value.alias(name) for name, value in counted.items()))
        .select("year", *((F.col(c) - F.lag(c, 1, 0).over(by_year)).alias(c) for c in counted))
        .groupBy("year")
        .agg(*(F.sum(c).alias(c) for c in counted))
    )
    rows = records.groupBy(received).agg(F.count_if(F.col(rules.period).isNotNull()).alias("panel_rows"))
    # One row per calendar year from here on.
    total = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.filter("year IS NOT NULL")
        .join(changes, "year", "left")
        .select("year", *(F.coalesce(F.sum(c).over(total), F.lit(0)).alias(c) for c in ("panel_rows", *counted)))
        .withColumn("returned_pct", safe_ratio("returned", "index_children", 100.0))
    )


def cohort(summary: DataFrame, flag: str, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Ids of the children whose ``flag`` is true."""
    return summary.filter(F.col(flag)).select(rules.entity)


def membership_flags(summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Per child, which cohort tests it meets."""
    return summary.select(rules.entity, *FLAG_COLUMNS)


def not_always_adopted(summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Children with some record not coded 'adopted before', missing included."""
    return summary.filter(~F.col("always_adopted")).select(rules.entity)


def verified_exits(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Every record of an adoption exit that passes the five consistency tests."""
    return panel.filter(rules.verified_exit())


def with_child_columns(panel: DataFrame, summary: DataFrame, columns: list[str],
                       rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Attach per-child columns of ``summary`` to every record of the child.

    A shuffle join on the id. The summary holds one row per child, so a child
    with very many records is a skewed key only on the record side, which
    adaptive execution splits; when the summary is small enough at run time,
    adaptive execution broadcasts it instead.
    """
    return panel.join(summary.select(rules.entity, *columns), rules.entity, "inner")


def first_exit_year(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Each record with its child's first verified adoption-exit year, NULL if none."""
    tagged = with_child_columns(panel.select(rules.entity, rules.period), summary, ["first_exit_fy"], rules)
    return tagged.select(rules.entity, rules.period, "first_exit_fy")


def _stack(one_row: DataFrame, steps: list[str]) -> DataFrame:
    """Turn a one-row aggregate into (step, n) rows."""
    return one_row.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).cast("long").alias("n")) for s in steps]))
    )


def funnel_counts(panel: DataFrame, summary: DataFrame, spells: DataFrame, model_variables: list[str],
                  event: str = "reentered") -> DataFrame:
    """Children (or rows) left at each step of the cohort and spell selection.

    Each input is reduced by one global aggregate to a single row; the rows are
    stacked with a union, so nothing large is joined or collected. Model rows
    are the spells with every one of ``model_variables`` present, counted in the
    same pass as the spells.
    """
    def n_true(flag):
        return F.count_if(F.col(flag))

    complete = F.lit(True)
    for v in model_variables:
        complete = complete & F.col(v).isNotNull()

    child_steps = summary.agg(
        F.count("*").alias("children"),
        n_true("ever_undetermined").alias("ever_undetermined"),
        F.count_if(~F.col("always_adopted")).alias("not_always_flagged"),
        n_true("always_adopted").alias("always_flagged"),
        n_true("first_period_not_adopted").alias("first_period_not_adopted"),
        n_true("no_prior_care").alias("no_prior_care"),
        F.count_if(F.col("first_exit_fy").isNotNull()).alias("verified_exit"),
        n_true("seen_after_exit").alias("seen_after_exit"),
        n_true("prior_outcome").alias("prior_outcome"),
        n_true("index_adopted").alias("index"),
        n_true("returned").alias("returned"),
        F.count_if(F.col("index_adopted") & ~F.col("returned")).alias("stayed"),
    )
    parts = [
        _stack(panel.agg(F.count("*").alias("panel_rows")), ["panel_rows"]),
        _stack(child_steps, child_steps.columns),
        _stack(
            spells.agg(
                F.count("*").alias("spells"),
                F.count_if(complete).alias("model_rows"),
                F.count_if(complete & (F.col(event) == 1)).alias("model_events"),
            ),
            ["spells", "model_rows", "model_events"],
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
