"""Named analyses over a folder of tables.

Each function takes a session and a folder holding ``care_records.parquet``
(and, where needed, ``code_book``, ``state_codes`` and ``curve_profiles``) and
returns a DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewise.operators import cohorts, history, linkage, prevalence, quality, spells, tracing
from carewise.operators.rules import DEFAULT_RULES, StudyRules
from carewise.plans import reentry_model, study
from carewise.session import materialize, run_dir, written
from carewise.sources import ingest, tables
from carewise.sources.panel import (
    CARE_RECORDS_SCHEMA,
    read_care_records,
    read_code_book,
    read_curve_profiles,
    read_panel,
    read_state_codes,
    table_path,
)
from carewise.streaming import jobs as streaming_jobs
from carewise.survival import concordance, curves, design, diagnostics, product_limit, report


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel(spark, table_path(folder, "care_records"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_care_records(spark, table_path(folder, "care_records"))


def _record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The record table as a stream, stored as one file or as a folder of them.

    A plain path would have to be a folder, so the path is given as a pattern that only this name matches.
    """
    path = table_path(folder, "care_records")
    return streaming_jobs.record_stream(spark, f"{path[:-1]}[{path[-1]}]")


def _summary(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    panel = _panel(spark, folder)
    return panel, cohorts.child_summary(panel)


def _index_summary(spark: SparkSession, folder: str, rules: StudyRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Records and summary of the children that may have an index adoption; all who have one are among them."""
    panel = history.index_child_records(_panel(spark, folder), rules)
    return panel, cohorts.child_summary(panel, rules)


def study_spells(spark: SparkSession, folder: str) -> DataFrame:
    panel, summary = _index_summary(spark, folder)
    return spells.reentry_spells(panel, summary)


def _baseline(spark: SparkSession, folder: str) -> DataFrame:
    panel, summary = _summary(spark, folder)
    return history.baseline_snapshot(panel, summary)


# Cohorts


def ever_undetermined_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Children with a record coded 'unable to determine' for previous adoption."""
    return cohorts.cohort(_summary(spark, folder)[1], "ever_undetermined")


def always_adopted_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Children whose every record says 'adopted before'."""
    return cohorts.cohort(_summary(spark, folder)[1], "always_adopted")


def first_period_not_adopted_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Children with a first-year record whose known discharge reason is not adoption."""
    return cohorts.cohort(_summary(spark, folder)[1], "first_period_not_adopted")


def no_prior_care_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Children adopted before they first entered care."""
    return cohorts.cohort(_summary(spark, folder)[1], "no_prior_care")


def verified_adoption_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Adoption-exit records passing the five consistency tests."""
    return cohorts.verified_exits(_panel(spark, folder))


def first_exit_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its child's first verified adoption-exit year."""
    panel, summary = _summary(spark, folder)
    return cohorts.first_exit_year(panel, summary)


def seen_after_exit_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Children recorded in a later year than their first verified adoption exit."""
    return cohorts.cohort(_summary(spark, folder)[1], "seen_after_exit")


def prior_outcome_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The previously adopted cohort: no prior care, or seen again after an adoption exit; written as a table."""
    return written(cohorts.cohort(_summary(spark, folder)[1], "prior_outcome"), "prior_outcome_cohort")


def cohort_membership_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per child, every cohort test from one aggregation."""
    return cohorts.membership_flags(_summary(spark, folder)[1])


def cohort_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Children (or rows) left at each selection step."""
    panel, summary = _summary(spark, folder)
    spell_table = spells.reentry_spells(panel, summary)
    return cohorts.funnel_counts(panel, summary, spell_table, spells.MODEL_VARIABLES)


def study_figures_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """The study's key figures as they stood at the end of each calendar year."""
    return cohorts.figures_as_received(_records(spark, folder))


# Histories


def entity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its child's first and last fiscal year."""
    return history.entity_span(_panel(spark, folder))


def baseline_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """First-year records of every child, labelled by population."""
    return _baseline(spark, folder)


def index_adoptions(spark: SparkSession, folder: str) -> DataFrame:
    """Adoption records that index the return-to-care study."""
    return history.index_adoptions(_panel(spark, folder))


def reentry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full histories of index children who entered care again."""
    panel, summary = _index_summary(spark, folder)
    return history.reentry_history(panel, summary)


def event_free_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full histories of index children who did not enter care again."""
    panel, summary = _index_summary(spark, folder)
    return history.event_free_history(panel, summary)


def entity_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """History records of index children with their milestone years."""
    panel, summary = _index_summary(spark, folder)
    return history.entity_milestones(panel, summary)


def snapshot_at_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Index children's records in their first adoption year."""
    panel, summary = _index_summary(spark, folder)
    return history.snapshot_at_adoption(panel, summary)


def care_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays in care as runs of consecutive fiscal years."""
    return history.care_stays(_panel(spark, folder))


def first_seen_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Children by fiscal year and state of their first record."""
    panel, summary = _summary(spark, folder)
    return history.first_seen_by_year(panel, summary)


# Spells and rates


def reentry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per adoption spell of the study, written as a table."""
    return written(study_spells(spark, folder), "reentry_spells")


def reentry_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Spells, returns and return percentage per id state."""
    return spells.reentry_rate_by_state(study_spells(spark, folder))


def reentry_rate_by_group(spark: SparkSession, folder: str, by: str = "age_group") -> DataFrame:
    """Spells, returns and return percentage per value of a spell column."""
    return spells.reentry_rate_by_group(study_spells(spark, folder), by)


def reentry_rate_by_race_and_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Spells, returns and return percentage per race within each age group."""
    return spells.reentry_rate_by_age_group_and_race(study_spells(spark, folder))


def reentry_km_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Unadjusted product-limit curve of staying out of care after adoption, per id state.

    Every spell with a duration counts, whether or not its other model
    covariates are present; the event is a return to care.
    """
    return product_limit.kaplan_meier(study_spells(spark, folder), reentry_model.TIME, reentry_model.EVENT, ["St"])


def reentry_km_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Unadjusted product-limit curve of staying out of care after adoption, per age group at adoption.

    Spells without a birth date have neither an age group nor a duration, so
    they drop out with their missing time.
    """
    return product_limit.kaplan_meier(
        study_spells(spark, folder), reentry_model.TIME, reentry_model.EVENT, ["age_group"]
    )


def reentry_rate_by_state_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Spells, returns and return percentage per id state and adoption year."""
    return spells.reentry_rate_by_state_and_year(study_spells(spark, folder))


def time_to_return_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of durations by return status."""
    return spells.time_to_return_distribution(study_spells(spark, folder))


def model_covariate_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts per model variable over the spells."""
    return spells.model_covariate_completeness(study_spells(spark, folder))


def approx_age_at_adopt_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of age at adoption per id state."""
    return spells.approx_age_at_adopt_quantiles(study_spells(spark, folder))


# Prevalence


def _population_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return prevalence.compare_populations(_baseline(spark, folder))


def population_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Prevalence of every code of the 24 profiled columns, cohort against everyone else; written as a table."""
    return written(_population_prevalence(spark, folder), "population_prevalence")


def prevalence_profile(spark: SparkSession, folder: str, variables: list[str] | None = None) -> DataFrame:
    """Prevalence of every code over all panel records."""
    return prevalence.prevalence(_panel(spark, folder), variables)


def prevalence_against_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions of previously adopted children against those of other children of the same state and age."""
    return prevalence.against_expected(_baseline(spark, folder))


def prevalence_dot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Share of code 1 per condition and population, ordered for a dot chart."""
    return prevalence.dot_chart_data(_population_prevalence(spark, folder))


def prevalence_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort-to-comparison ratio of code-1 shares for six conditions."""
    return prevalence.prevalence_ratio(_population_prevalence(spark, folder))


def prevalence_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Population prevalence with code-book labels."""
    profile = _population_prevalence(spark, folder)
    labelled = prevalence.label_codes(profile, read_code_book(spark, table_path(folder, "code_book")))
    return labelled.select("population", "variable", "number", "label", "n", "prop")


def prevalence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Code-1 shares per condition within each state and population."""
    return prevalence.prevalence_by_state(_baseline(spark, folder))


# Data quality


def duplicate_child_years(spark: SparkSession, folder: str) -> DataFrame:
    """Child-years reported more than once."""
    return quality.duplicate_child_years(_panel(spark, folder))


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns a resubmission changed, per child-year."""
    return quality.resubmission_changes(_panel(spark, folder))


def invalid_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code values the code book does not define."""
    return quality.invalid_code_report(_records(spark, folder), read_code_book(spark, table_path(folder, "code_book")))


def late_arrivals_by_state_year(spark: SparkSession, folder: str, lag_days: int = 180) -> DataFrame:
    """Rows and late rows per state and fiscal year."""
    return quality.late_arrivals_by_state_year(_panel(spark, folder), lag_days)


def panel_counts_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, children, entries, exits and adoptions per state and fiscal year."""
    return quality.panel_counts_by_state_year(
        _panel(spark, folder), read_state_codes(spark, table_path(folder, "state_codes"))
    )


def exit_reason_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge reasons per fiscal year with labels and shares."""
    return quality.exit_reason_by_year(_panel(spark, folder), read_code_book(spark, table_path(folder, "code_book")))


def id_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose state differs from the id prefix."""
    return quality.id_state_mismatch(_records(spark, folder))


def malformed_child_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that are not two upper-case letters and twelve digits."""
    return quality.malformed_child_ids(_records(spark, folder))


def birth_date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Birth-date layouts with parsed and failed counts."""
    return quality.birth_date_parse_audit(_records(spark, folder))


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column type, NULL and empty counts of the record table."""
    return quality.table_summary(_records(spark, folder))


def approx_children_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct children per state."""
    return quality.approx_children_by_state(_records(spark, folder))


# Return-to-care model


def _fit(spark: SparkSession, folder: str):
    return reentry_model.fit_reentry_model(study_spells(spark, folder))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_curve_profiles(spark, table_path(folder, "curve_profiles"))


def reentry_cox_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients, hazard ratios and 95% limits of the return-to-care model, written as a table.

    Non-convergence, a singular information matrix and levels without events
    are raised as warnings and written beside the coefficients as the fit's
    status table.
    """
    _, fit = _fit(spark, folder)
    root = run_dir(spark, "reentry_cox_model")
    report.fit_status(spark, fit).write.mode("errorifexists").parquet(f"{root}/fit_status")
    report.coefficients(spark, fit).write.mode("errorifexists").parquet(f"{root}/coefficients")
    fit.release()
    return spark.read.parquet(f"{root}/coefficients")


def cox_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows used, events and rows dropped by the model."""
    return report.sample_counts(study_spells(spark, folder), reentry_model.VARIABLES, reentry_model.EVENT)


def cox_global_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood-ratio, Wald and score tests of the model."""
    _, fit = _fit(spark, folder)
    out = report.global_tests(spark, fit)
    fit.release()
    return out


def cox_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Concordance of the model's risk scores with observed times."""
    _, fit = _fit(spark, folder)
    out = concordance.concordance(fit)
    fit.release()
    return out


def cox_ph_assumption_test(spark: SparkSession, folder: str, transform: str = "km") -> DataFrame:
    """Whether each covariate's hazard ratio drifts with time: per-covariate and global score tests."""
    _, fit = _fit(spark, folder)
    out = diagnostics.proportional_hazards_test(spark, fit, transform)
    fit.release()
    return out


def cox_schoenfeld_residuals(spark: SparkSession, folder: str, transform: str = "km") -> DataFrame:
    """Scaled Schoenfeld residuals of the model per failing pattern and term, for plotting each effect over time."""
    _, fit = _fit(spark, folder)
    return diagnostics.schoenfeld_residuals(spark, fit, transform)


def cox_model_breslow_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The model's coefficients with Efron's and with Breslow's handling of tied times, side by side.

    Durations are whole years, so many returns share a time; the two methods
    differ by how much those ties move the estimates.
    """
    fits = reentry_model.fit_reentry_model_both_ties(study_spells(spark, folder))
    out = report.coefficients_by_ties(spark, fits)
    for fit in fits.values():
        fit.release()
    return out


def cox_forest_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every covariate level with count, hazard ratio, limits, p and the model AIC."""
    _, fit = _fit(spark, folder)
    return report.forest_data(spark, fit)


def risk_table(spark: SparkSession, folder: str) -> DataFrame:
    """At-risk, event and censored counts per duration of the model rows."""
    rows = reentry_model.complete_rows(study_spells(spark, folder))
    return report.risk_table(rows, reentry_model.TIME, reentry_model.EVENT)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric model matrix of the model rows, which are saved once for both their levels and the matrix."""
    rows = reentry_model.complete_rows(study_spells(spark, folder))
    rows = materialize(rows.select("StFCID", *reentry_model.VARIABLES))
    spec = design.design_spec(rows, reentry_model.NUMERIC, reentry_model.CATEGORICAL)
    return design.design_matrix(rows, spec, ["StFCID"], reentry_model.TIME, reentry_model.EVENT)


def reentry_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each model row with its fitted linear predictor and relative risk."""
    rows, fit = _fit(spark, folder)
    return report.risk_scores(rows, fit, ["StFCID", reentry_model.TIME, reentry_model.EVENT])


def adjusted_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted survival and cumulative hazard per profile, default estimator."""
    _, fit = _fit(spark, folder)
    return reentry_model.in_whole_years(curves.adjusted_curves(fit, _profiles(spark, folder), "default"))


def adjusted_curves_product_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted survival per profile, product-limit estimator."""
    _, fit = _fit(spark, folder)
    return reentry_model.in_whole_years(curves.adjusted_curves(fit, _profiles(spark, folder), "product_limit"))


def curves_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's curve read at whole years 0 to 13, by its scenario's estimator."""
    _, fit = _fit(spark, folder)
    return curves.curves_at_times(fit, _profiles(spark, folder))


def adjusted_curve_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's curve at whole years 0 to 13, with standard errors and 95% limits."""
    _, fit = _fit(spark, folder)
    return curves.curve_limits(fit, _profiles(spark, folder))


def cox_omitted_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded condition, removal reason and the number of removals as one more covariate of the model.

    Candidates without a finite estimate keep their row, with null estimates;
    the reasons are written beside the table.
    """
    root = run_dir(spark, "cox_omitted_covariates")
    reentry_model.omitted_from_reentry_model(spark, study_spells(spark, folder)).write.parquet(root)
    return spark.read.parquet(root).drop("note")


def curve_relative_risk(spark: SparkSession, folder: str, scenario: str = "diagnosis") -> DataFrame:
    """Two profiles of a scenario side by side, with their hazard ratio."""
    _, fit = _fit(spark, folder)
    return curves.relative_risk(curves.curves_at_times(fit, _profiles(spark, folder), keep=["profile_id", "scenario", "profile_no"]), scenario)


def cumhaz_plot_data(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled cumulative-hazard steps of each scenario's profiles, years 0 to 8."""
    _, fit = _fit(spark, folder)
    return reentry_model.in_whole_years(curves.cumhaz_plot_data(fit, _profiles(spark, folder)))


# Written tables and streams. Each run writes under a fresh folder in the
# cluster's shared folder (spark.checkpoint.dir) and returns what it wrote.


def ingest_care_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts with the declared schema, quarantine rows without FY, and return the written panel."""
    panel_path, _ = ingest.ingest_extracts(spark, table_path(folder, "care_records"), run_dir(spark, "ingest"))
    return ingest.read_written_panel(spark, panel_path)


def latest_child_year_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the extracts into a table keyed by child and year, latest arrival winning.

    First deliveries are merged before resubmissions. Those are few and a merge
    reads its rows several times, so they are kept once picked out of all records.
    """
    panel = _panel(spark, folder)
    table = run_dir(spark, "latest")
    resubmitted = F.col("source_file").contains("resubmissions/")
    first, again = panel.filter(~resubmitted), panel.filter(resubmitted)
    again.persist()
    for batch in (first, again):
        tables.upsert(table, batch, streaming_jobs.KEYS, streaming_jobs.ARRIVAL_ORDER, part=streaming_jobs.PERIOD,
                      cached=batch is again)
    again.unpersist()
    return tables.read_current(spark, table, CARE_RECORDS_SCHEMA, streaming_jobs.KEYS, streaming_jobs.ARRIVAL_ORDER)


def adopted_flag_changes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """How the previously-adopted code changes between a child's reports, and how often an adoption explains it."""
    child_years = tables.latest_rows(_panel(spark, folder), streaming_jobs.KEYS, streaming_jobs.ARRIVAL_ORDER)
    return tracing.adopted_flag_changes(child_years)


def adoption_traceability_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Which states' previously adopted children have that adoption on record under the same id."""
    return tracing.adoption_traceability(_panel(spark, folder))


def prior_adoptions_under_other_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier adoptions under other ids that may be those of children who enter care already adopted."""
    return linkage.prior_adoptions_under_other_ids(*_summary(spark, folder))


def observed_return_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Adoption spells followed to the first return, the 18th birthday or the end of the data."""
    rules = StudyRules(first_return=True)
    first_returns = spells.reentry_spells(*_index_summary(spark, folder, rules), rules)
    return spells.observed_spells(first_returns)


def returns_by_adoption_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of adopted children back in care after one, two and more years, per adoption year."""
    return tracing.returns_by_adoption_year(_panel(spark, folder))


def spells_export_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the spell table as one folder per id state, twice, and read it back.

    The second run replaces the first.
    """
    spell_table = materialize(study_spells(spark, folder))
    export = ingest.StateExport(spark, "spells_export")
    for _ in range(2):
        export.write(spell_table)
    return export.read(spark, spell_table.schema)


def streaming_latest_child_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into the latest-row table and return it after all input.

    The stream is started a second time on the same checkpoint, as after a
    stop; it finds nothing new and changes nothing.
    """
    root = run_dir(spark, "stream_latest")
    stream = _record_stream(spark, folder)
    for _ in range(2):
        streaming_jobs.await_all(
            streaming_jobs.latest_child_year(stream, f"{root}/table", f"{root}/quarantine", f"{root}/_checkpoint")
        )
    return streaming_jobs.read_latest_table(spark, f"{root}/table")


def streaming_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and distinct children per state and month of arrival, after all input and a restart."""
    root = run_dir(spark, "stream_arrivals")
    stream = _record_stream(spark, folder)
    for _ in range(2):
        streaming_jobs.await_all(streaming_jobs.arrivals_by_month(stream, f"{root}/totals", f"{root}/_checkpoint"))
    return streaming_jobs.read_arrivals(spark, f"{root}/totals")


def streaming_verified_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Verified adoption exits appended exactly once as their records stream in, across a restart."""
    root = run_dir(spark, "stream_exits")
    stream = _record_stream(spark, folder)
    for _ in range(2):
        streaming_jobs.await_all(streaming_jobs.verified_exits(stream, f"{root}/exits", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/exits")


def reentry_study_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole study once and list the tables it wrote."""
    return study.run_study(spark, folder, run_dir(spark, "study"))
