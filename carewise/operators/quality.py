"""Data-quality reports over the raw records: copies, resubmissions, codes, lateness, ids, dates.

Each report is a grouped aggregate with partial aggregation; per-column
reports unpivot the columns inside the scan stage and count, so no wide
intermediate is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carewise.functions.columns import id_prefix, safe_ratio
from carewise.functions.key_marks import marked_rows, repeated_keys
from carewise.operators.rules import DEFAULT_RULES, StudyRules

ARRIVAL_COLUMNS = ["source_file", "received_at"]

# A well-formed child id: two ASCII upper-case letters, then exactly twelve ASCII digits.
CHILD_ID_PATTERN = "^[A-Z]{2}[0-9]{12}$"
CHILD_ID_LENGTH = 14

# Birth-date text layouts and the date pattern each one is parsed with.
DATE_LAYOUTS = [
    ("dash", "^[0-9]+-[0-9]+-[0-9]+$", "yyyy-M-d"),
    ("slash", "^[0-9]+/[0-9]+/[0-9]+$", "yyyy/M/d"),
    ("compact", "^[0-9]{8}$", "yyyyMMdd"),
    ("empty", "^ *$", None),
]


def _value_columns(df: DataFrame, rules: StudyRules) -> list[str]:
    return [c for c in df.columns if c not in (rules.entity, rules.period, *ARRIVAL_COLUMNS)]


def _resubmitted(panel: DataFrame, rules: StudyRules) -> DataFrame:
    """All records of child-years that have two or more, and by chance few others.

    Few child-years do, so they are found by their keys alone, and the other
    columns are compared for these records only.
    """
    key = [rules.entity, rules.period]
    return marked_rows(panel, key, repeated_keys(panel, key))


def duplicate_child_years(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Child-years with two or more records, how many distinct versions, and the latest arrival."""
    version = F.struct(*[F.col(c) for c in _value_columns(panel, rules)])
    keyed = _resubmitted(panel, rules).groupBy(rules.entity, rules.period).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.max("received_at").alias("latest_received"),
    ).filter("n_rows > 1")
    return keyed.select(
        rules.entity, rules.period, "n_rows", "n_versions",
        (F.col("n_versions") > 1).alias("conflicting"), "latest_received",
    )


def resubmission_changes(panel: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Per child-year with differing records, each changed column, its number of values and latest value.

    Records are first collapsed to distinct versions (all columns but the
    arrival ones) with their latest arrival; partial aggregation does this
    before the shuffle, so a child-year with a huge number of copies or
    resubmissions shrinks to its few versions. Each version is then compared
    with one that arrived last, and only the columns that differ from it become
    rows. The latest value of a column is the one on the versions that arrived
    last; if those disagree it is NULL.
    """
    key = [rules.entity, rules.period]
    columns = _value_columns(panel, rules)
    # Both uses of ``versions`` below share one plan, so its shuffle runs once.
    versions = _resubmitted(panel, rules).groupBy(*key, *columns).agg(F.max("received_at").alias("_arrived"))
    keyed = (
        versions.groupBy(*key)
        .agg(F.count("*").alias("_versions"), F.max(F.struct("_arrived", *columns)).alias("_last"))
        .filter(F.col("_versions") >= 2)
        .drop("_versions")
    )
    differing = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col(c).eqNullSafe(F.col(f"_last.{c}")),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("_value"),
                        F.col(f"_last.{c}").cast("string").alias("_last_value"),
                    ),
                )
                for c in columns
            ]
        )
    )
    is_latest = F.col("_arrived").eqNullSafe(F.col("_last._arrived"))
    longed = versions.join(keyed, key, "inner").select(*key, is_latest.alias("_is_latest"), F.inline(differing))
    values = longed.groupBy(*key, "column_name", "_last_value", "_value").agg(F.bool_or("_is_latest").alias("_in_latest"))
    return values.groupBy(*key, "column_name", "_last_value").agg(
        (F.count("*") + 1).alias("n_values"), F.bool_or("_in_latest").alias("_disputed")
    ).select(*key, "column_name", "n_values", F.when(~F.col("_disputed"), F.col("_last_value")).alias("latest_value"))


def coded_columns(records: DataFrame, code_book: DataFrame) -> list[str]:
    """Integer columns of ``records`` that the code book describes.

    The list of variable names is bounded by the width of the schema, so it is
    safe to bring to the driver to fix the report's columns.
    """
    ints = {f.name for f in records.schema.fields if isinstance(f.dataType, T.IntegerType)}
    named = {r["variable"] for r in code_book.select("variable").distinct().collect()}
    return [c for c in records.columns if c in ints and c in named]


def invalid_code_report(records: DataFrame, code_book: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-null values of coded columns that the code book does not define, with row counts."""
    columns = columns if columns is not None else coded_columns(records, code_book)
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("code")) for c in columns])
    seen = (
        records.select(F.inline(pairs))
        .filter(F.col("code").isNotNull())
        .groupBy("variable", "code")
        .agg(F.count("*").alias("n_rows"))
    )
    book = code_book.select("variable", "code")
    return seen.join(book, ["variable", "code"], "left_anti")


def late_arrivals_by_state_year(panel: DataFrame, lag_days: int = 180, fy_end_month: int = 10,
                                rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Rows per state and fiscal year, how many arrived more than ``lag_days`` after the year ended.

    The fiscal year ends at 00:00 UTC on the first day of ``fy_end_month``.
    Times are compared as microseconds since the epoch, so the result does not
    depend on the session time zone.
    """
    day_us = 86_400_000_000
    end_us = F.unix_date(F.make_date(F.col(rules.period), F.lit(fy_end_month), F.lit(1))).cast("long") * day_us
    received_us = F.unix_micros("received_at")
    counts = panel.groupBy(rules.state, rules.period).agg(
        F.count("*").alias("n_rows"),
        F.count_if(received_us > end_us + F.lit(lag_days * day_us)).alias("n_late"),
        F.max(received_us - end_us).alias("_max_delay_us"),
    )
    return counts.select(
        rules.state, rules.period, "n_rows", "n_late",
        F.floor(F.col("_max_delay_us") / F.lit(day_us)).cast("long").alias("max_delay_days"),
    )


def panel_counts_by_state_year(panel: DataFrame, state_codes: DataFrame,
                               rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Rows, children, entries, exits and adoptions per reporting state and fiscal year, with the state name."""
    counts = panel.groupBy(rules.state, rules.period).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(rules.entity).alias("n_children"),
        F.count_if(F.col(rules.entered) == 1).alias("n_entered"),
        F.count_if(F.col(rules.exited) == 1).alias("n_exited"),
        F.count_if(rules.adoption_exit()).alias("n_adopted"),
    )
    names = state_codes.select(F.col("st").alias("_st"), "state_name").dropDuplicates(["_st"])
    joined = counts.join(names, counts[rules.state] == names["_st"], "left")
    return joined.select(
        rules.state, rules.period, "state_name", "n_rows", "n_children", "n_entered", "n_exited", "n_adopted"
    )


def exit_reason_by_year(panel: DataFrame, code_book: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Discharge reasons per fiscal year, NULL being a reason, with code-book labels and shares."""
    counts = panel.groupBy(rules.period, rules.reason).agg(F.count("*").alias("n"))
    counts = counts.withColumn("_total", F.sum("n").over(Window.partitionBy(rules.period)))
    labels = (
        code_book.filter(F.col("variable") == rules.reason)
        .select(F.col("code").alias("_code"), "label")
        .dropDuplicates(["_code"])
    )
    out = counts.join(labels, F.col(rules.reason) == F.col("_code"), "left")
    return out.select(rules.period, rules.reason, "label", "n", safe_ratio("n", "_total").alias("share"))


def id_state_mismatch(records: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Records whose reporting state differs, exactly, from the id's two-letter prefix."""
    prefix = id_prefix(rules.entity)
    return records.filter(~F.col(rules.state).eqNullSafe(prefix)).select(
        rules.entity, rules.period, rules.state, prefix.alias("id_prefix")
    )


def malformed_child_ids(records: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Distinct ids that are not two upper-case letters and twelve digits, with row counts and lengths."""
    ident = F.col(rules.entity)
    well_formed = (F.length(ident) == CHILD_ID_LENGTH) & ident.rlike(CHILD_ID_PATTERN)
    bad = records.filter(~F.coalesce(well_formed, F.lit(False)))
    return bad.groupBy(rules.entity).agg(F.count("*").alias("n_rows")).select(
        rules.entity, "n_rows", F.length(rules.entity).cast("int").alias("n_chars")
    )


def birth_date_parse_audit(records: DataFrame, column: str = "DOB") -> DataFrame:
    """Rows, parsed and failed counts per text layout of the birth date."""
    text = F.col(column)
    layout = F.lit("other")
    parsed = F.lit(None).cast("date")
    for name, pattern, date_pattern in reversed(DATE_LAYOUTS):
        matches = text.rlike(pattern)
        layout = F.when(matches, F.lit(name)).otherwise(layout)
        if date_pattern is not None:
            parsed = F.when(matches, F.try_to_date(text, date_pattern)).otherwise(parsed)
    tagged = records.select(layout.alias("_layout"), parsed.isNotNull().alias("_ok"))
    names = [name for name, _, _ in DATE_LAYOUTS] + ["other"]
    aggs = []
    for name in names:
        aggs.append(F.count_if(F.col("_layout") == name).alias(f"r_{name}"))
        aggs.append(F.count_if((F.col("_layout") == name) & F.col("_ok")).alias(f"p_{name}"))
    wide = tagged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("layout"),
                F.col(f"r_{name}").alias("n_rows"),
                F.col(f"p_{name}").alias("n_parsed"),
                (F.col(f"r_{name}") - F.col(f"p_{name}")).alias("n_failed"),
            )
            for name in names
        ]
    )
    return wide.select(F.inline(rows))


def table_summary(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type, row count, NULL count and empty-text count.

    One aggregate computes every count in a single scan.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"_empty{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col("_rows").alias("n_rows"),
                F.col(f"_null{i}").alias("n_null"),
                (F.col(f"_empty{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")).alias(
                    "n_empty"
                ),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def approx_children_by_state(records: DataFrame, rsd: float = 0.01, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Estimated distinct children per reporting state (HyperLogLog++), with the exact row count.

    The sketch has a fixed size per group and merges across tasks, so the
    estimate costs the same memory for the largest state as for the smallest.
    """
    return records.groupBy(rules.state).agg(
        F.approx_count_distinct(rules.entity, rsd).alias("n_children"), F.count("*").alias("n_rows")
    )
