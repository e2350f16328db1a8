"""Per-record views of child histories: spans, first records, index adoptions and stays.

Per-child values come from one aggregation (``cohorts.child_summary`` or a
small dedicated one) and are joined back to the records. Where the join also
matches the fiscal year, both keys are join keys, so the records of one child
spread over as many tasks as it has years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.key_marks import key_hashes, marked_rows
from carewise.operators.rules import DEFAULT_RULES, StudyRules


def entity_span(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Each record with its child's first and last fiscal year and number of distinct years."""
    years = panel.select(rules.entity, rules.period).distinct()
    spans = years.groupBy(rules.entity).agg(
        F.min(rules.period).alias("min_fy"),
        F.max(rules.period).alias("max_fy"),
        F.count("*").alias("n_years"),
    )
    return panel.select(rules.entity, rules.period).join(spans, rules.entity, "inner")


def rows_at_child_year(panel: DataFrame, summary: DataFrame, year_column: str,
                       columns: list[str], rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Records whose fiscal year equals the child's ``year_column``, with ``columns`` of the summary.

    All ties and exact copies at that year are kept.
    """
    keyed = summary.filter(F.col(year_column).isNotNull()).select(
        F.col(rules.entity).alias("_id"), F.col(year_column).alias("_year"), *columns
    )
    cond = (F.col(rules.entity) == F.col("_id")) & (F.col(rules.period) == F.col("_year"))
    return panel.join(keyed, cond, "inner").drop("_id", "_year")


def baseline_snapshot(panel: DataFrame, summary: DataFrame, flag: str = "prior_outcome",
                      in_label: str = "everadopted", out_label: str = "allfoster",
                      rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """First-year records of every child, labelled by cohort membership."""
    rows = rows_at_child_year(panel, summary, "min_fy", [flag], rules)
    population = F.when(F.col(flag), F.lit(in_label)).otherwise(F.lit(out_label))
    return rows.select(population.alias("population"), *panel.columns)


def index_adoptions(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Adoption records in the study states up to the last index year, each with its anchor year."""
    return panel.filter(rules.index_adoption()).select(
        rules.entity, rules.state, rules.period, F.col(rules.period).alias("FY_adopt")
    )


def index_child_records(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """All records of children with an index adoption, and by chance of few others.

    Few children have one. Histories and spells are the same made from these
    records as from the whole panel, which then isn't moved between machines.
    """
    return marked_rows(panel, [rules.entity], key_hashes(panel.filter(rules.index_adoption()), [rules.entity]))


def _index_histories(panel: DataFrame, summary: DataFrame, rules: StudyRules) -> DataFrame:
    per_child = summary.filter(F.col("index_adopted")).select(
        rules.entity, "returned", "anchor_fy", "min_fy", "first_adopt_fy", "reentry_fy"
    )
    return panel.join(per_child, rules.entity, "inner")


def reentry_history(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Every record of index children who entered care again after their anchor adoption."""
    rows = _index_histories(panel, summary, rules).filter(F.col("returned"))
    entry_row = F.coalesce(rules.entry() & (F.col(rules.period) > F.col("anchor_fy")), F.lit(False))
    return rows.select(
        *panel.columns, entry_row.cast("int").alias("entry_row"), F.lit(1).alias("reentered")
    )


def event_free_history(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Every record of index children who did not enter care again after adoption."""
    rows = _index_histories(panel, summary, rules).filter(~F.col("returned"))
    return rows.select(*panel.columns, F.lit(0).alias("reentered"))


def _milestone_columns() -> list:
    return [
        F.col("returned").cast("int").alias("reentered"),
        F.col("min_fy").alias("FY_entry"),
        F.col("first_adopt_fy").alias("FY_adopt"),
        F.col("reentry_fy").alias("FY_reentry"),
    ]


def entity_milestones(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Every history record of index children with first year, first adoption and latest re-entry.

    The two histories (returned and event-free) partition the index children,
    so one join yields their union without repeating any record.
    """
    rows = _index_histories(panel, summary, rules)
    return rows.select(rules.entity, rules.period, *_milestone_columns())


def snapshot_at_adoption(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Each index child's records in its first adoption year, with all columns and the milestones."""
    index_children = summary.filter(F.col("index_adopted"))
    rows = rows_at_child_year(
        panel, index_children, "first_adopt_fy", ["returned", "min_fy", "first_adopt_fy", "reentry_fy"], rules
    )
    return rows.select(*panel.columns, *_milestone_columns())


def care_stays(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Each child's stays as maximal runs of consecutive fiscal years.

    Records are first reduced to one row per child and year (at most one per
    year of the study period), so the per-child windows see a handful of rows
    however many records a child has.
    """
    years = panel.groupBy(rules.entity, rules.period).agg(
        F.bool_or(F.coalesce(rules.adoption_exit(), F.lit(False))).alias("_adopted")
    )
    by_child = Window.partitionBy(rules.entity).orderBy(rules.period)
    runs = years.withColumn("_run", F.col(rules.period) - F.row_number().over(by_child))
    stays = runs.groupBy(rules.entity, "_run").agg(
        F.min(rules.period).alias("first_fy"),
        F.max(rules.period).alias("last_fy"),
        F.bool_or("_adopted").alias("_adopted"),
    )
    stay_order = Window.partitionBy(rules.entity).orderBy("first_fy")
    return stays.select(
        rules.entity,
        F.row_number().over(stay_order).cast("int").alias("stay_no"),
        F.col("first_fy").cast("int").alias("first_fy"),
        F.col("last_fy").cast("int").alias("last_fy"),
        (F.col("last_fy") - F.col("first_fy") + 1).cast("int").alias("n_years"),
        (F.col("first_fy") - F.lag("last_fy").over(stay_order) - 1).cast("int").alias("gap_before"),
        F.col("_adopted").cast("int").alias("adopted_exit"),
    )


def first_seen_by_year(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Children counted once at their first fiscal year, under each state reporting them then."""
    first = rows_at_child_year(panel.select(rules.entity, rules.period, rules.state), summary, "min_fy", [], rules)
    return (
        first.select(rules.period, rules.state, rules.entity)
        .distinct()
        .groupBy(rules.period, rules.state)
        .agg(F.count("*").alias("n_children"))
    )
