"""Adoption spells of the return-to-care study, and rates over them.

A spell is a child's record set at its first adoption year, with ages derived
from the birth date, a return flag and a duration: years from adoption to the
latest re-entry for returners, else years until the censoring age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.columns import age_group, id_prefix, parse_ymd, race_group, safe_ratio, sex_label
from carewise.operators.history import snapshot_at_adoption
from carewise.operators.rules import DEFAULT_RULES, StudyRules
from carewise.sources.panel import CONDITION_FLAGS

# Codes carried from the adoption-year record into the spell, in stored order (SEX through HOUSING).
CARRIED_CODES = ["SEX", "RaceEthn", "EVERADPT", "CLINDIS", "MANREM", "EmotDist", *CONDITION_FLAGS]

SPELL_TAIL = [
    "TOTALREM", "reentered", "race", "DOB", "YOB", "age_at_adopt", "age_at_reentry", "age_group",
    "year_since_adopt", "FY_entry", "FY_adopt", "FY_reentry",
]
SPELL_COLUMNS = ["StFCID", "St", *CARRIED_CODES, *SPELL_TAIL]

MODEL_VARIABLES = ["year_since_adopt", "reentered", "age_at_adopt", "EmotDist", "SEX", "race", "St"]


def spells_from_snapshot(snapshot: DataFrame, carried: list[str] | None = None,
                         rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Derive ages, recodes and durations, keep the spell columns, and drop equal rows.

    Ages are fiscal year minus birth year. The duration is age at re-entry
    minus age at adoption, or the censoring age minus age at adoption when the
    child did not return (or the years from adoption to the end of the study,
    if the rules set one and it comes first); it is NULL without a birth date,
    and may be zero or negative. ``carried`` decides which codes are kept, and
    so which rows the final ``distinct`` merges.
    """
    carried = CARRIED_CODES if carried is None else carried
    dob = parse_ymd("DOB")
    step1 = snapshot.withColumns({"DOB": dob}).withColumns({"YOB": F.year("DOB")})
    step2 = step1.withColumns(
        {
            "age_at_adopt": F.col("FY_adopt") - F.col("YOB"),
            "age_at_reentry": F.col("FY_reentry") - F.col("YOB"),
        }
    )
    followed = F.lit(rules.censor_age) - F.col("age_at_adopt")
    if rules.study_end is not None:
        until_end = F.lit(rules.study_end) - F.col("FY_adopt")
        followed = F.when(until_end < followed, until_end).otherwise(followed)
    step3 = step2.withColumns(
        {
            "year_since_adopt": F.when(F.col("age_at_reentry").isNull(), followed).otherwise(
                F.col("age_at_reentry") - F.col("age_at_adopt")
            ),
            "SEX": sex_label("SEX"),
            "race": race_group("RaceEthn"),
            "age_group": age_group("age_at_adopt"),
            "St": id_prefix(rules.entity),
        }
    )
    return step3.select(rules.entity, "St", *carried, *SPELL_TAIL).distinct()


def reentry_spells(panel: DataFrame, summary: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """One row per adoption spell of index children."""
    return spells_from_snapshot(snapshot_at_adoption(panel, summary, rules), rules=rules)


def observed_spells(spells: DataFrame, study_end: int = 2020, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Spells followed only as far as the records reach, with the reason why each one ends.

    ``spells`` must hold first returns (``first_return`` in the rules that made
    them). A return after ``study_end`` is not observed. Without an age at
    adoption there is neither a duration nor a reason.
    """
    returned = F.coalesce(F.col("FY_reentry") <= study_end, F.lit(False))
    until_age, until_end = F.lit(rules.censor_age) - F.col("age_at_adopt"), F.lit(study_end) - F.col("FY_adopt")
    years = F.when(returned, F.col("FY_reentry") - F.col("FY_adopt")).otherwise(F.least(until_age, until_end))
    reason = (
        F.when(returned, "return").when(until_age <= until_end, f"age {rules.censor_age}").otherwise("study end")
    )
    known = F.col("age_at_adopt").isNotNull()
    return spells.select(
        rules.entity, "St", "SEX", "race", "EmotDist", "age_at_adopt", "FY_adopt",
        F.when(returned, F.col("FY_reentry")).alias("FY_return"),
        returned.cast("int").alias("returned"),
        F.when(known, years).alias("followup_years"),
        F.when(known, reason).alias("end_reason"),
    )


def model_rows(spells: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Spells with every model variable present (complete cases)."""
    return spells.dropna(subset=variables or MODEL_VARIABLES)


def reentry_rate_by_state(spells: DataFrame, state: str = "St", event: str = "reentered") -> DataFrame:
    """Per state: spells, returns and return percentage.

    A state lacking either outcome has a NULL count for the missing outcome,
    so its total and rate are NULL too, as in a cross-tabulation whose empty
    cell is missing.
    """
    counts = spells.groupBy(state).agg(
        F.count_if(F.col(event) == 0).alias("_stayed"), F.count_if(F.col(event) == 1).alias("_returned")
    )
    stayed = F.when(F.col("_stayed") > 0, F.col("_stayed"))
    returned = F.when(F.col("_returned") > 0, F.col("_returned"))
    out = counts.select(state, (stayed + returned).alias("adopted"), returned.alias("reentered"))
    out = out.withColumn("reentry_rate", safe_ratio("reentered", "adopted", 100.0))
    return out.orderBy(F.desc_nulls_last("reentered"), F.asc(state))


def reentry_rate_by_group(spells: DataFrame, by: str = "age_group", event: str = "reentered") -> DataFrame:
    """Spells, returns and return percentage per value of a spell column, NULL being a value."""
    counts = spells.groupBy(F.col(by).cast("string").alias("group_value")).agg(
        F.count("*").alias("adopted"), F.count_if(F.col(event) == 1).alias("reentered")
    )
    return counts.withColumn("reentry_rate", safe_ratio("reentered", "adopted", 100.0))


def reentry_rate_by_age_group_and_race(spells: DataFrame, event: str = "reentered") -> DataFrame:
    """Spells, returns and return percentage per race within each age group.

    Only combinations that have spells appear; a combination without returns
    shows 0 returns and a 0 rate. A spell without a birth date has a NULL age
    group, which is kept as a group of its own.
    """
    counts = spells.groupBy("age_group", "race").agg(
        F.count("*").alias("adopted"), F.count_if(F.col(event) == 1).alias("reentered")
    )
    return counts.withColumn("reentry_rate", safe_ratio("reentered", "adopted", 100.0))


def reentry_rate_by_state_and_year(spells: DataFrame, event: str = "reentered") -> DataFrame:
    """Spells, returns and return percentage per id state and adoption year."""
    counts = spells.groupBy("St", "FY_adopt").agg(
        F.count("*").alias("adopted"), F.count_if(F.col(event) == 1).alias("reentered")
    )
    return counts.withColumn("reentry_rate", safe_ratio("reentered", "adopted", 100.0))


def time_to_return_distribution(spells: DataFrame) -> DataFrame:
    """Durations among returners and censoring times among the rest, with shares within each group.

    The group totals are a window over the counted table (one row per status
    and duration), so the spells are read once.
    """
    counts = spells.groupBy("reentered", "year_since_adopt").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("reentered"))
    return counts.select("reentered", "year_since_adopt", "n", safe_ratio("n", total).alias("share"))


def model_covariate_completeness(spells: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Per model variable: spells missing it, spells missing only it, and all spells."""
    variables = variables or MODEL_VARIABLES
    n_null = sum((F.col(v).isNull().cast("int") for v in variables), F.lit(0))
    aggs = [F.count("*").alias("n_spells")]
    for v in variables:
        aggs.append(F.count_if(F.col(v).isNull()).alias(f"m_{v}"))
        aggs.append(F.count_if(F.col(v).isNull() & (n_null == 1)).alias(f"o_{v}"))
    wide = spells.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(f"m_{v}").alias("n_missing"),
                F.col(f"o_{v}").alias("n_only"),
                F.col("n_spells").alias("n_spells"),
            )
            for v in variables
        ]
    )
    return wide.select(F.inline(rows))


def approx_age_at_adopt_quantiles(spells: DataFrame, probabilities: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of age at adoption per id state, from mergeable sketches.

    ``percentile_approx`` keeps a bounded-size summary per group and per map
    task, so a state with most of the spells costs no more memory than a small
    one; ``accuracy`` 10000 bounds the rank error at 1/10000 of the count.
    """
    rows = spells.filter(F.col("age_at_adopt").isNotNull())
    probs = list(probabilities)
    per_state = rows.groupBy("St").agg(
        F.percentile_approx("age_at_adopt", probs, accuracy).alias("_values"),
        F.count("*").alias("n_spells"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_values").alias("value"))
    return per_state.select("St", F.inline(pairs), "n_spells").select(
        "St", F.col("q").cast("double").alias("q"), F.col("value").cast("int").alias("value"), "n_spells"
    )
