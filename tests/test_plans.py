"""Physical-plan checks: relational jobs stay in the JVM, filters reach the scan, columns are pruned."""

import pytest

from pyspark.sql import functions as F

from carewise.operators import cohorts, history, prevalence, quality, spells
from carewise.sources.panel import read_panel, table_path
from carewise.survival import product_limit

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return read_panel(spark, table_path(f"{data_dir}/sf0.01", "care_records"))


def relational_jobs(panel):
    summary = cohorts.child_summary(panel)
    spell_table = spells.reentry_spells(panel, summary)
    return {
        "cohort": cohorts.cohort(summary, "prior_outcome"),
        "prevalence": prevalence.compare_populations(history.baseline_snapshot(panel, summary)),
        "spells": spell_table,
        "rates": spells.reentry_rate_by_state(spell_table),
        "stays": history.care_stays(panel),
        "changes": quality.resubmission_changes(panel),
        "rates_by_age_and_race": spells.reentry_rate_by_age_group_and_race(spell_table),
        "return_times": spells.time_to_return_distribution(spell_table),
        "curves_by_state": product_limit.kaplan_meier(spell_table, "year_since_adopt", "reentered", ["St"]),
    }


def test_relational_jobs_run_without_python(panel):
    for name, df in relational_jobs(panel).items():
        plan = executed_plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_fiscal_year_filter_reaches_the_scan(panel):
    for name, df in relational_jobs(panel).items():
        assert "PushedFilters: [IsNotNull(FY)" in executed_plan(df), name


def test_cohort_scan_reads_only_the_columns_it_needs(spark, panel):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = executed_plan(cohorts.cohort(cohorts.child_summary(panel), "prior_outcome"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    columns = {part.split(":")[0] for part in schema.split(",")}
    assert columns == {"StFCID", "FY", "EVERADPT", "DISREASN", "Exited", "InAtEnd", "DoDFCDt", "TPRDate"}


def test_cohorts_need_one_shuffle(panel):
    plan = executed_plan(cohorts.membership_flags(cohorts.child_summary(panel)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan


def test_resubmission_report_reuses_its_version_shuffle(panel):
    df = quality.resubmission_changes(panel)
    df.collect()
    plan = executed_plan(df)
    assert "isFinalPlan=true" in plan
    assert "ReusedExchange" in plan


def test_prevalence_shares_sum_to_one(spark, data_dir):
    odd = read_panel(spark, table_path(f"{data_dir}/odd", "care_records"))
    profile = prevalence.compare_populations(history.baseline_snapshot(odd, cohorts.child_summary(odd)))
    sums = profile.groupBy("population", "variable").agg(F.sum("prop").alias("s"), F.sum("n").alias("n"), F.max("total").alias("t"))
    for row in sums.collect():
        assert abs(row["s"] - 1.0) < 1e-9, row
        assert row["n"] == row["t"], row
