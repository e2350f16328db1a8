"""The return-to-care model: which spell columns it uses and how it is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.operators.spells import model_rows
from carewise.session import materialize
from carewise.sources.panel import CONDITION_FLAGS
from carewise.survival.cox import CoxFit, collapse, fit_patterns
from carewise.survival.design import DesignSpec, design_spec
from carewise.survival.omitted import omitted_covariates

NUMERIC = ["age_at_adopt", "EmotDist"]
CATEGORICAL = ["SEX", "race", "St"]
TIME = "year_since_adopt"
EVENT = "reentered"
VARIABLES = [TIME, EVENT, *NUMERIC, *CATEGORICAL]


# Carried by the spells but not in the model; a code counts as 1 or not, the number of removals as it is.
OMITTED_CODES = ["CLINDIS", "MANREM", *CONDITION_FLAGS]
OMITTED_NUMBERS = ["TOTALREM"]


def complete_rows(spells: DataFrame) -> DataFrame:
    """Spells with every model variable present."""
    return model_rows(spells, VARIABLES)


def in_whole_years(curve: DataFrame) -> DataFrame:
    """``curve`` with ``time`` as an integer: the model's durations are differences of years."""
    return curve.withColumn("time", F.col("time").cast("int"))


def reentry_patterns(spells: DataFrame) -> tuple[DataFrame, DataFrame, DesignSpec]:
    """Model rows, their saved table of distinct covariate patterns, and the model's terms.

    The rows are collapsed to distinct covariate patterns once and saved; the
    levels of the text covariates and every Newton step read that small table.
    """
    rows = complete_rows(spells)
    patterns = materialize(collapse(rows, [*NUMERIC, *CATEGORICAL], TIME, EVENT))
    return rows, patterns, design_spec(patterns, NUMERIC, CATEGORICAL)


def fit_reentry_model(spells: DataFrame, ties: str = "efron") -> tuple[DataFrame, CoxFit]:
    """Model rows and the Cox fit of time to return on age, diagnosis, sex, race and id state."""
    rows, patterns, spec = reentry_patterns(spells)
    return rows, fit_patterns(patterns, spec, ties=ties)


def fit_reentry_model_both_ties(spells: DataFrame) -> dict[str, CoxFit]:
    """The same model fitted with Efron's and with Breslow's handling of tied times, on one pattern table."""
    _, patterns, spec = reentry_patterns(spells)
    return {ties: fit_patterns(patterns, spec, ties=ties) for ties in ("efron", "breslow")}


def omitted_from_reentry_model(spark: SparkSession, spells: DataFrame) -> DataFrame:
    """Whether a recorded condition, removal reason or the number of removals would add to the model."""
    rows = complete_rows(spells).select(*VARIABLES, *OMITTED_CODES, *OMITTED_NUMBERS)
    candidates = {c: (F.col(c) == 1).cast("int") for c in OMITTED_CODES} | {c: F.col(c) for c in OMITTED_NUMBERS}
    return omitted_covariates(spark, rows, design_spec(rows, NUMERIC, CATEGORICAL), candidates, TIME, EVENT)
