"""The whole study in one run: cohort, comparison, spells, model and curves, every table written.

The per-child summary, the prevalence profile and the spell table are each
computed once and written as tables under the shared folder, and the model is
fitted once; every output is derived from those and written as Parquet under
``target``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewise.operators import cohorts, history, prevalence, spells
from carewise.plans import reentry_model
from carewise.session import written
from carewise.sources.panel import read_code_book, read_curve_profiles, read_panel, table_path
from carewise.survival import concordance, curves, diagnostics, product_limit, report
from carewise.survival.cox import CoxFit


def study_tables(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], CoxFit]:
    """Every output of the study, keyed by table name, sharing one summary, one spell table and one fit.

    Also returns the fit, to be released once the outputs are written.
    """
    panel = read_panel(spark, table_path(folder, "care_records"))
    summary = written(cohorts.child_summary(panel), "summary")
    # The summary has few bytes per child, so its part of a task is held in memory instead of sorting all records.
    baseline = history.baseline_snapshot(panel, summary.hint("shuffle_hash"))
    profile = written(prevalence.compare_populations(baseline), "profile")
    spell_table = written(spells.reentry_spells(history.index_child_records(panel), summary), "spells")
    rows, fit = reentry_model.fit_reentry_model(spell_table)
    profiles = read_curve_profiles(spark, table_path(folder, "curve_profiles"))
    at_times = curves.curves_at_times(fit, profiles, keep=["profile_id", "scenario", "profile_no"])
    code_book = read_code_book(spark, table_path(folder, "code_book"))
    scenarios = [r["scenario"] for r in profiles.select("scenario").distinct().collect()]
    out = {
        "prior_outcome_cohort": cohorts.cohort(summary, "prior_outcome"),
        "cohort_membership_flags": cohorts.membership_flags(summary),
        "population_prevalence": profile,
        "prevalence_labelled": prevalence.label_codes(profile, code_book),
        "prevalence_dot_data": prevalence.dot_chart_data(profile),
        "prevalence_ratio": prevalence.prevalence_ratio(profile),
        "reentry_spells": spell_table,
        "reentry_rate_by_state": spells.reentry_rate_by_state(spell_table),
        "reentry_rate_by_age_group": spells.reentry_rate_by_group(spell_table, "age_group"),
        "reentry_km_by_state": product_limit.kaplan_meier(
            spell_table, reentry_model.TIME, reentry_model.EVENT, ["St"]
        ),
        "reentry_km_by_age_group": product_limit.kaplan_meier(
            spell_table, reentry_model.TIME, reentry_model.EVENT, ["age_group"]
        ),
        "cox_sample_counts": report.sample_counts(spell_table, reentry_model.VARIABLES, reentry_model.EVENT),
        "reentry_cox_model": report.coefficients(spark, fit),
        "cox_global_tests": report.global_tests(spark, fit),
        "cox_ph_assumption_test": diagnostics.proportional_hazards_test(spark, fit),
        "cox_schoenfeld_residuals": diagnostics.schoenfeld_residuals(spark, fit),
        "cox_concordance": concordance.concordance(fit),
        "cox_forest_data": report.forest_data(spark, fit),
        "risk_table": report.risk_table(rows, reentry_model.TIME, reentry_model.EVENT),
        "adjusted_curves": reentry_model.in_whole_years(curves.adjusted_curves(fit, profiles, "default")),
        "adjusted_curves_product_limit": reentry_model.in_whole_years(curves.adjusted_curves(fit, profiles, "product_limit")),
        "curves_at_times": at_times.drop("scenario", "profile_no"),
        "cumhaz_plot_data": reentry_model.in_whole_years(curves.cumhaz_plot_data(fit, profiles)),
    }
    for scenario in sorted(scenarios):
        out[f"curve_relative_risk_{scenario}"] = curves.relative_risk(at_times, scenario)
    return out, fit


def run_study(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write every study table under ``target`` and return (table, path, n_rows) per table."""
    written = []
    outputs, fit = study_tables(spark, folder)
    for name, df in outputs.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    fit.release()
    return spark.createDataFrame(written, "table string, path string, n_rows long")
