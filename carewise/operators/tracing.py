"""How well earlier adoptions can be followed in the records, and who comes back after them.

Each job first reduces the panel to a few values per child, with partial
aggregation, and counts those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.key_marks import PARTS
from carewise.operators.rules import DEFAULT_RULES, StudyRules


def adopted_flag_changes(child_years: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Steps from one report of a child to its next, by state and previously-adopted code before and after.

    ``child_years`` holds one row per child and year. A missing code is a value
    of its own. ``n_after_adoption`` counts steps that follow an adoption exit;
    ``share`` is the part of the state's steps from the same code. Children are
    dealt into many parts, as each task sorts the reports of all its children.
    """
    by_year = Window.partitionBy(rules.entity).orderBy(rules.period)
    earlier = by_year.rowsBetween(Window.unboundedPreceding, -1)
    adopted = F.coalesce(rules.adoption_exit(), F.lit(False)).alias("_adoption")
    reports = child_years.select(rules.entity, rules.period, rules.state, rules.ever_adopted, adopted)
    steps = reports.repartition(PARTS, rules.entity).select(
        rules.state,
        F.lag(rules.ever_adopted).over(by_year).alias("from_code"),
        F.col(rules.ever_adopted).alias("to_code"),
        F.row_number().over(by_year).alias("_report"),
        F.bool_or("_adoption").over(earlier).alias("_adopted"),
    ).filter("_report > 1")
    counted = steps.groupBy(rules.state, "from_code", "to_code").agg(
        F.count("*").alias("n_steps"), F.count_if("_adopted").alias("n_after_adoption")
    )
    same_start = Window.partitionBy(rules.state, "from_code")
    return counted.withColumn("share", F.col("n_steps") / F.sum("n_steps").over(same_start))


def adoption_traceability(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Per state, children who enter as previously adopted, and those whose adoption is on record in an earlier year."""
    year = F.col(rules.period)
    by_state = panel.filter(F.col(rules.entity).isNotNull()).groupBy(rules.entity, rules.state).agg(
        F.max(F.when(rules.entry() & rules.adopted_before(), year)).alias("_flagged"),
        F.min(F.when(rules.adoption_exit(), year)).alias("_adopted"),
    )
    anywhere = F.min("_adopted").over(Window.partitionBy(rules.entity))
    flagged = by_state.withColumn("_adopted", anywhere).filter(F.col("_flagged").isNotNull())
    counts = flagged.groupBy(rules.state).agg(
        F.count("*").alias("n_flagged"), F.count_if(F.col("_adopted") < F.col("_flagged")).alias("n_traced")
    )
    return counts.select(
        rules.state,
        F.coalesce(F.col(rules.state).isin(rules.study_states), F.lit(False)).alias("in_study"),
        "n_flagged",
        "n_traced",
        (F.col("n_traced") / F.col("n_flagged")).alias("traced_share"),
    )


def returns_by_adoption_year(
    panel: DataFrame, first_fy: int = 2008, study_end: int = 2020, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Children by year of their first adoption in a study state, and how many had returned after each number of years.

    A row for every number of years up to ``study_end``, also where nobody
    returned. Only a child's first return counts.
    """
    year = F.col(rules.period)
    first_adoption = F.min(F.when(rules.adoption_exit() & F.col(rules.state).isin(rules.study_states), year))
    children = (
        panel.filter(year.between(first_fy, study_end) & F.col(rules.entity).isNotNull())
        .groupBy(rules.entity)
        # The set holds at most one value per year.
        .agg(first_adoption.alias("FY_adopt"), F.collect_set(F.when(rules.entry(), year)).alias("_entries"))
        .filter(F.col("FY_adopt") < study_end)
    )
    returned = F.array_min(F.filter("_entries", lambda entry: entry > F.col("FY_adopt")))
    counted = children.groupBy("FY_adopt", (returned - F.col("FY_adopt")).alias("_years")).count()
    cohorts = counted.groupBy("FY_adopt").agg(
        F.sum("count").alias("n_adopted"),
        F.map_from_entries(F.collect_list(F.when(F.col("_years").isNotNull(), F.struct("_years", "count")))).alias("_n"),
    )
    reach = F.explode(F.sequence(F.lit(1), F.lit(study_end) - F.col("FY_adopt"))).alias("years_since")
    so_far = Window.partitionBy("FY_adopt").orderBy("years_since")
    return (
        cohorts.select("FY_adopt", reach, "n_adopted", "_n")
        .withColumn("n_returned", F.coalesce(F.try_element_at("_n", "years_since"), F.lit(0).cast("long")))
        .withColumn("cum_returned", F.sum("n_returned").over(so_far))
        .withColumn("cum_rate", 100 * F.col("cum_returned") / F.col("n_adopted"))
        .drop("_n")
    )
