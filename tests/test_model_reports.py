import math

import pytest
from pyspark.sql import functions as F

from carewise.operators import cohorts, quality, spells
from carewise.plans import catalog, reentry_model
from carewise.sources.panel import read_panel, table_path
from carewise.survival import cox, curves, report
from carewise.survival.design import DesignSpec

SIX_ROWS = [(1.0, 1, 1.0), (1.0, 0, 1.0), (6.0, 1, 1.0), (6.0, 1, 0.0), (8.0, 0, 0.0), (9.0, 1, 0.0)]


@pytest.fixture(scope="module")
def six_fit(spark):
    df = spark.createDataFrame(SIX_ROWS, "time double, event int, x double")
    return cox.fit_cox(df, DesignSpec(("x",), (), {}), "time", "event")


def test_curves_read_at_whole_years(spark, six_fit):
    profiles = spark.createDataFrame(
        [(1, 0.0, "default"), (2, 0.0, "product_limit")], "profile_id int, x double, estimator string"
    )
    rows = {(r["profile_id"], r["time"]): r for r in curves.curves_at_times(six_fit, profiles).collect()}
    assert sorted({t for _, t in rows}) == list(range(0, 10))
    expected_counts = {0: (6, 0), 1: (6, 1), 2: (4, 0), 5: (4, 0), 6: (4, 2), 7: (2, 0), 8: (2, 0), 9: (1, 1)}
    for t, counts in expected_counts.items():
        assert (rows[(1, t)]["n_risk"], rows[(1, t)]["n_event"]) == counts
    assert rows[(1, 0)]["surv"] == 1.0 and rows[(1, 0)]["cumhaz"] == 0.0
    assert rows[(1, 5)]["cumhaz"] == pytest.approx(0.052504, abs=1e-6)
    assert rows[(1, 8)]["surv"] == pytest.approx(0.693820, abs=1e-6)
    assert rows[(2, 7)]["surv"] == pytest.approx(0.575914, abs=1e-6)
    assert rows[(2, 9)]["surv"] == 0.0


def test_relative_risk_and_plot_data(spark, six_fit):
    profiles = spark.createDataFrame(
        [(1, "s", 1, 0.0, "default"), (2, "s", 2, 1.0, "default")],
        "profile_id int, scenario string, profile_no int, x double, estimator string",
    )
    at_times = curves.curves_at_times(six_fit, profiles, keep=["profile_id", "scenario", "profile_no"])
    rr = {r["time"]: r for r in curves.relative_risk(at_times, "s").collect()}
    assert rr[0.0]["rel_risk"] is None
    assert rr[6.0]["rel_risk"] == pytest.approx(math.exp(six_fit.beta[0]), rel=1e-9)
    assert rr[6.0]["cumhaz_new1"] == pytest.approx(-math.log(rr[6.0]["surv_1"]), rel=1e-12)
    plot = curves.cumhaz_plot_data(six_fit, profiles).collect()
    assert sorted({(r["label"], r["time"]) for r in plot}) == [
        ("s 1", 0), ("s 1", 1), ("s 1", 6), ("s 2", 0), ("s 2", 1), ("s 2", 6)
    ]


def test_equal_covariates_get_equal_scores(spark, data_dir):
    scores = catalog.reentry_risk_scores(spark, f"{data_dir}/sf0.01")
    spell_rows = catalog.design_matrix(spark, f"{data_dir}/sf0.01")
    joined = scores.select("StFCID", "lp").join(spell_rows, "StFCID")
    per_pattern = joined.groupBy(*[c for c in spell_rows.columns if c not in ("StFCID", "time", "event")]).agg(
        F.count_distinct("lp").alias("k")
    )
    assert per_pattern.filter(F.col("k") > 1).count() == 0
    assert scores.filter(F.abs(F.exp("lp") - F.col("relative_risk")) > 1e-12).count() == 0


def test_forest_data_agrees_with_coefficients(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    forest = {(r["variable"], r["level"]): r for r in catalog.cox_forest_data(spark, folder).collect()}
    coefs = {r["term"]: r for r in catalog.reentry_cox_model(spark, folder).collect()}
    assert forest[("SEX", "female")]["hazard_ratio"] == 1.0
    assert forest[("SEX", "female")]["p"] is None
    assert forest[("SEX", "male")]["hazard_ratio"] == pytest.approx(coefs["SEXmale"]["exp_coef"], rel=1e-9)
    assert forest[("age_at_adopt", None)]["lower_95"] == pytest.approx(coefs["age_at_adopt"]["lower_95"], rel=1e-9)
    n = catalog.cox_sample_counts(spark, folder).first()["n"]
    assert forest[("age_at_adopt", None)]["n"] == n
    assert sum(r["n"] for k, r in forest.items() if k[0] == "race") == n
    assert len({r["aic"] for r in forest.values()}) == 1


def test_approximate_counts_stay_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = spark.read.parquet(table_path(folder, "care_records"))
    exact = {r["St"]: r["n"] for r in records.groupBy("St").agg(F.count_distinct("StFCID").alias("n")).collect()}
    approx = {r["St"]: r["n_children"] for r in quality.approx_children_by_state(records).collect()}
    close = sum(1 for st in exact if abs(approx[st] - exact[st]) <= 0.05 * exact[st])
    assert close >= 0.95 * len(exact)

    panel = read_panel(spark, table_path(folder, "care_records"))
    spell_table = spells.reentry_spells(panel, cohorts.child_summary(panel))
    ages = {}
    for r in spell_table.filter(F.col("age_at_adopt").isNotNull()).select("St", "age_at_adopt").collect():
        ages.setdefault(r["St"], []).append(r["age_at_adopt"])
    for r in spells.approx_age_at_adopt_quantiles(spell_table).collect():
        values = sorted(ages[r["St"]])
        n = len(values)
        assert r["n_spells"] == n
        low = sum(1 for v in values if v < r["value"])
        high = sum(1 for v in values if v <= r["value"])
        assert low - 0.01 * n <= r["q"] * n <= high + 0.01 * n + 1


def test_fit_status_reports_levels_without_events(spark, data_dir):
    _, fit = reentry_model.fit_reentry_model(catalog.study_spells(spark, f"{data_dir}/sf0.01"))
    status = report.fit_status(spark, fit).first()
    assert status["n"] == fit.n
    assert all("no events" in note or "converge" in note or "singular" in note for note in status["notes"])
