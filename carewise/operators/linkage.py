"""Links between ids that may belong to one child, by birth date, sex and race.

Many children share a birth date, sex and race, above all where a placeholder
date is common. So pairs of ids are counted, not listed: candidates are reduced
to counts per identity, and each child reads off its own. An id whose records
disagree has several identities, and a candidate may match more than one of
them; counts over all combinations of a child's identities, added and
subtracted in turn, still count it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.columns import id_prefix, parse_ymd
from carewise.operators.rules import DEFAULT_RULES, StudyRules
from carewise.session import materialize

# Ids with more identities than this (there are 2**n combinations of n) are compared pair by pair.
MAX_IDENTITIES = 6


def identities(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Distinct ``identity`` texts of each id: birth date, sex and race of a record that has all three."""
    parts = [parse_ymd("DOB"), F.col("SEX"), F.col("RaceEthn")]
    return panel.select(rules.entity, F.concat(*(F.concat(p.cast("string"), F.lit(" ")) for p in parts)).alias("identity")).filter(
        "identity IS NOT NULL"
    ).distinct()


def _combinations(column: str) -> Column:
    """All non-empty combinations of an array's elements."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(column)).cast("int") - 1)
    return F.transform(masks, lambda mask: F.filter(column, lambda _, i: F.bit_get(mask, i) == 1))


def _counted(known: DataFrame, rules: StudyRules) -> DataFrame:
    """Candidates per child, from counts of candidates per combination of identities."""
    sets = known.filter(F.col("n_identities") <= MAX_IDENTITIES).groupBy(
        rules.entity, "min_fy", "first_exit_fy", "enters", "leaves"
    ).agg(F.array_sort(F.collect_list("identity")).alias("all"))
    held = sets.withColumn("held", F.explode(_combinations("all"))).drop("all")

    state = id_prefix(rules.entity)
    per_year = held.filter("leaves").groupBy("held", "first_exit_fy", state.alias("state")).agg(
        F.count("*").alias("n"), F.min(rules.entity).alias("id")
    )
    # One row per combination, with an entry for each exit year and state.
    exits = per_year.groupBy("held").agg(F.collect_list(F.struct("first_exit_fy", "state", "n", "id")).alias("exits"))

    earlier = F.filter("exits", lambda e: e["first_exit_fy"] < F.col("min_fy"))
    found = held.filter("enters").join(exits, "held").select(
        rules.entity, state.alias("state"), F.when(F.size("held") % 2 == 1, 1).otherwise(-1).alias("sign"), earlier.alias("earlier")
    )

    def total(entries: Column) -> Column:
        return F.col("sign") * F.aggregate(entries, F.lit(0).cast("long"), lambda n, e: n + e["n"])

    return found.select(
        rules.entity,
        total(F.col("earlier")).alias("n"),
        total(F.filter("earlier", lambda e: e["state"] == F.col("state"))).alias("same_state"),
        F.array_min(F.col("earlier.id")).alias("id"),
    )


def _listed(known: DataFrame, rules: StudyRules) -> DataFrame:
    """Candidates per child where the child or the candidate has very many identities, pair by pair."""
    many = F.col("n_identities") > MAX_IDENTITIES
    children, candidates = known.filter("enters"), known.filter("leaves").select(
        F.col(rules.entity).alias("id"), F.col("first_exit_fy").alias("exit_fy"), "identity", "n_identities"
    )
    pairs = [
        (children.filter(many).drop("n_identities"), candidates.drop("n_identities")),
        (children.filter(~many).drop("n_identities"), candidates.filter(many).drop("n_identities")),
    ]
    left, right = (
        child.join(candidate, "identity").filter("exit_fy < min_fy").select(rules.entity, "id").distinct()
        for child, candidate in pairs
    )
    same = (id_prefix(rules.entity) == id_prefix("id")).cast("long")
    return left.unionByName(right).select(rules.entity, F.lit(1).cast("long").alias("n"), same.alias("same_state"), "id")


def prior_adoptions_under_other_ids(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """For each child adopted before it first entered care, the adoptions under other ids that may be its own.

    A candidate is an id whose records end with a verified adoption exit before
    the child's first year, and which shares a birth date, sex and race with
    the child in some record of each. ``only_candidate`` is given where there
    is just one.
    """
    people = summary.select(
        rules.entity, "min_fy", "first_exit_fy",
        F.col("no_prior_care").alias("enters"),
        F.coalesce(F.col("first_exit_fy") == F.col("max_fy"), F.lit(False)).alias("leaves"),
    ).filter("enters OR leaves")
    n_identities = F.count("*").over(Window.partitionBy(rules.entity))
    known = materialize(identities(panel, rules).join(people, rules.entity).withColumn("n_identities", n_identities))
    found = _counted(known, rules).unionByName(_listed(known, rules)).groupBy(rules.entity).agg(
        F.sum("n").alias("n"), F.sum("same_state").alias("same_state"), F.min("id").alias("id")
    )
    n = F.coalesce("n", F.lit(0)).cast("long")
    return people.filter("enters").join(found, rules.entity, "left").select(
        rules.entity,
        F.col("min_fy").alias("first_fy"),
        n.alias("n_candidates"),
        F.coalesce("same_state", F.lit(0)).cast("long").alias("n_same_state"),
        F.when(n == 1, F.col("id")).alias("only_candidate"),
    )
