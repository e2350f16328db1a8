"""How common each code is, per population, at the children's first records.

The 24 profiled columns are unpivoted into (variable, number) pairs and
counted with partial aggregation, so the 24-fold long table is never
materialised: each map task emits at most one row per population, variable
and value it saw. Shares are computed on that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.functions.columns import parse_ymd, percent_label, safe_ratio
from carewise.operators.rules import DEFAULT_RULES, StudyRules

# The profiled columns of the population comparison, in report order.
PROFILE_VARIABLES = [
    "MR", "CLINDIS", "VISHEAR", "EmotDist", "OTHERMED", "MANREM", "CHBEHPRB", "PHYDIS",
    "CHILDIS", "SEX", "PHYABUSE", "SEXABUSE", "NEGLECT", "RELINQSH", "ABANDMNT", "PRTSDIED",
    "PRTSJAIL", "HOUSING", "NOCOPE", "AAPARENT", "DAPARENT", "RaceEthn", "DISREASN", "CURPLSET",
]

# Conditions of the cohort-to-comparison ratio table.
RATIO_VARIABLES = ["CLINDIS", "EmotDist", "CHBEHPRB", "OTHERMED", "MR", "VISHEAR"]

# Columns left out of the dot chart: demographics and the discharge reason.
DOT_EXCLUDED = ["RaceEthn", "SEX", "DISREASN"]


def _long_codes(df: DataFrame, variables: list[str], keys: list[str]) -> DataFrame:
    """(keys..., variable, number) rows; a NULL code stays a row."""
    pairs = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("number")) for v in variables]
    )
    return df.select(*keys, F.inline(pairs))


def prevalence(df: DataFrame, variables: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Count and share of every value of ``variables`` over all rows, per ``by`` group.

    ``total`` is the number of rows of the group, missing codes included, and
    ``prop = n / total``; per group and variable, ``n`` sums to ``total``.
    """
    variables = variables or PROFILE_VARIABLES
    by = by or []
    # Codes are counted by the place of their variable in the list, which is faster to compare than its name.
    codes = F.posexplode(F.array(*[F.col(v).cast("int") for v in variables])).alias("_place", "number")
    counted = df.select(*by, codes).groupBy(*by, "_place", "number").agg(F.count("*").alias("n"))
    names = F.array(*[F.lit(v) for v in variables])
    counts = counted.select(*by, F.get(names, "_place").alias("variable"), "number", "n")
    per_variable = Window.partitionBy(*by, "variable")
    with_total = counts.withColumn("total", F.sum("n").over(per_variable))
    return with_total.select(
        *by, "variable", F.col("total").cast("long").alias("total"), "number", "n",
        safe_ratio("n", "total").alias("prop"),
    )


def compare_populations(baseline: DataFrame, variables: list[str] | None = None,
                        population: str = "population") -> DataFrame:
    """``prevalence`` of the labelled first records, with the population as a key: one pass for both."""
    return prevalence(baseline, variables, [population])


def dot_chart_data(profile: DataFrame, code: int = 1, excluded: list[str] | None = None) -> DataFrame:
    """Share of ``code`` per variable and population, ordered by the mean share, with segment ends.

    The mean, range and rank are windows over the selected rows (one per
    variable and population), so the profile is computed once.
    """
    excluded = DOT_EXCLUDED if excluded is None else excluded
    rows = profile.filter((F.col("number") == code) & ~F.col("variable").isin(excluded))
    per_variable = Window.partitionBy("variable")
    summarised = rows.withColumns(
        {
            "_mean": F.avg("prop").over(per_variable),
            "prop_min": F.min("prop").over(per_variable),
            "prop_max": F.max("prop").over(per_variable),
        }
    )
    ranked = summarised.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.asc("_mean"), F.asc("variable"))).cast("int")
    )
    return ranked.select(
        "variable", "population", "prop", "rank", "prop_min", "prop_max", percent_label("prop").alias("label")
    ).orderBy("rank", "population")


def prevalence_ratio(profile: DataFrame, variables: list[str] | None = None, code: int = 1,
                     cohort: str = "everadopted", comparison: str = "allfoster") -> DataFrame:
    """Cohort share over comparison share of ``code`` per variable, largest first."""
    variables = variables or RATIO_VARIABLES
    rows = profile.filter((F.col("number") == code) & F.col("variable").isin(variables))
    wide = rows.groupBy("variable").pivot("population", [comparison, cohort]).agg(F.first("prop"))
    out = wide.select(
        "variable",
        F.col(comparison).alias(comparison),
        F.col(cohort).alias(cohort),
        safe_ratio(cohort, comparison).alias("ratio"),
    )
    return out.orderBy(F.desc_nulls_last("ratio"), F.asc("variable"))


def prevalence_by_state(baseline: DataFrame, variables: list[str] | None = None, code: int = 1,
                        state: str = "St", population: str = "population") -> DataFrame:
    """Share of ``code`` per variable within each state and population of the first records."""
    variables = variables or PROFILE_VARIABLES
    longed = _long_codes(baseline, variables, [state, population])
    counts = longed.groupBy(state, population, "variable").agg(
        F.count("*").alias("total"), F.count_if(F.col("number") == code).alias("n")
    )
    return counts.select(state, population, "variable", "total", "n", safe_ratio("n", "total").alias("prop"))


def label_codes(profile: DataFrame, code_book: DataFrame) -> DataFrame:
    """Attach the code-book meaning of each (variable, number); NULL if none or if the number is NULL.

    The code book is a small lookup; the planner broadcasts it when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    book = code_book.select(
        F.col("variable").alias("_variable"), F.col("code").alias("_code"), "label"
    ).dropDuplicates(["_variable", "_code"])
    cond = (F.col("variable") == F.col("_variable")) & (F.col("number") == F.col("_code"))
    return profile.join(book, cond, "left").drop("_variable", "_code")


def against_expected(baseline: DataFrame, variables: list[str] | None = None, cohort: str = "everadopted",
                     rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Conditions of the cohort against what children of the same state and age outside it would lead one to expect.

    ``baseline`` holds the labelled first records. Per variable, ``observed``
    counts the cohort's records with code 1 and ``expected`` applies the other
    children's shares, state by state and age by age. Only states and ages
    that both groups have count; a missing age is one of its own.
    """
    variables = variables or [v for v in PROFILE_VARIABLES if v not in DOT_EXCLUDED]
    inside = F.col("population") == cohort
    strata = (
        baseline.withColumn("_age", F.col(rules.period) - F.year(parse_ymd("DOB")))
        .groupBy(rules.state, "_age")
        .agg(
            F.count_if(inside).alias("_in"),
            F.count_if(~inside).alias("_out"),
            *[F.count_if(inside & (F.col(v) == 1)).alias(f"{v}_in") for v in variables],
            *[F.count_if(~inside & (F.col(v) == 1)).alias(f"{v}_out") for v in variables],
        )
        .filter("_in > 0 AND _out > 0")
    )

    def total(values):
        return F.coalesce(F.sum(values), F.lit(0))

    sums = strata.agg(
        total("_in").alias("n_rows"),
        *[total(f"{v}_in").alias(f"{v}_in") for v in variables],
        *[total(F.col("_in") * F.col(f"{v}_out") / F.col("_out")).alias(f"{v}_out") for v in variables],
    )
    per_variable = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"), "n_rows", F.col(f"{v}_in").alias("observed"), F.col(f"{v}_out").alias("expected")
            )
            for v in variables
        ]
    )
    width = F.when(F.col("observed") > 0, F.lit(1.959964) / F.sqrt("observed"))
    return (
        sums.select(F.inline(per_variable))
        .withColumn("ratio", safe_ratio("observed", "expected"))
        .withColumn("lower_95", F.col("ratio") * F.exp(-width))
        .withColumn("upper_95", F.col("ratio") * F.exp(width))
    )
