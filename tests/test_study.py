"""The whole study in one run writes every table, equal to the stand-alone queries."""

import uuid

from carewise.plans import catalog, study
from carewise.session import shared_dir
from frames import normalized_rows


def test_study_writes_every_table_like_the_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    target = f"{shared_dir(spark)}/carewise-tests/study-{uuid.uuid4().hex}"
    listed = {r["table"]: r for r in study.run_study(spark, folder, target).collect()}
    for name in ("prior_outcome_cohort", "reentry_spells", "reentry_km_by_state", "reentry_km_by_age_group",
                 "cox_ph_assumption_test", "cox_schoenfeld_residuals", "curves_at_times"):
        assert name in listed, name
    for name in ("reentry_spells", "reentry_km_by_state", "reentry_km_by_age_group", "reentry_rate_by_state"):
        written = spark.read.parquet(listed[name]["path"])
        expected = getattr(catalog, name)(spark, folder)
        assert listed[name]["n_rows"] == expected.count(), name
        assert normalized_rows(written.collect()) == normalized_rows(expected.collect()), name


def test_study_tables_share_stored_intermediates(spark, data_dir):
    outputs, fit = study.study_tables(spark, f"{data_dir}/sf0.001")
    fit.release()
    for name in ("cohort_membership_flags", "population_prevalence", "reentry_spells"):
        assert outputs[name].inputFiles(), name
