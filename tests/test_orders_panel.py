"""The whole pipeline on a panel derived from the ``orders`` table with integer hashing.

The derivation and the expected figures are fixed in advance: cohort sizes,
spell and model counts, state rates and the Efron coefficients of the model.
"""

import pytest
from pyspark.sql import functions as F

from carewise.operators import cohorts, spells
from carewise.plans import reentry_model
from carewise.sources.panel import CARE_RECORDS_SCHEMA, CONDITION_FLAGS


def h(x: str, s: int) -> str:
    a = f"((({x}) + 1) * 48271 + CAST({s} AS BIGINT) * 69621031) % 2147483647"
    return f"(({a}) * ({a})) % 2147483647"


def orders_panel(spark, folder):
    spark.read.parquet(f"{folder}/orders.parquet").createOrReplaceTempView("orders_src")
    flags = ",\n".join(
        f"CASE WHEN {h('k', 20 + i)} % 100 = 99 THEN NULL WHEN {h('k', 20 + i)} % 100 < {10 + 2 * i} THEN 1 ELSE 0 END AS {name}"
        for i, name in enumerate(CONDITION_FLAGS)
    )
    base = spark.sql(f"""
        WITH keyed AS (
            SELECT CAST(o_custkey AS BIGINT) * 4 + o_orderkey % 4 AS e,
                   least(2020, 2008 + 2 * (year(o_orderdate) - 1995) + CASE WHEN month(o_orderdate) > 6 THEN 1 ELSE 0 END) AS FY,
                   o_orderkey
            FROM orders_src),
        grouped AS (SELECT e, FY, min(o_orderkey) AS k FROM keyed GROUP BY e, FY),
        step1 AS (
            SELECT e, FY, k,
                   CASE {h('e', 1)} % 5 WHEN 0 THEN 'AZ' WHEN 1 THEN 'FL' WHEN 2 THEN 'KS' WHEN 3 THEN 'TX' ELSE 'CA' END AS St,
                   1994 + {h('e', 2)} % 14 AS yb,
                   CASE WHEN {h('k', 9)} % 20 = 0 THEN NULL WHEN {h('k', 9)} % 20 < 9 THEN 3 WHEN {h('k', 9)} % 20 < 12 THEN 1 ELSE 0 END AS DISREASN
            FROM grouped)
        SELECT concat(St, lpad(CAST(e AS STRING), 12, '0')) AS StFCID, FY, St,
               CASE WHEN {h('e', 3)} % 50 = 0 THEN '' ELSE concat(CAST(yb AS STRING), '-06-15') END AS DOB,
               CASE WHEN {h('e', 5)} % 100 = 0 THEN NULL ELSE 1 + {h('e', 4)} % 2 END AS SEX,
               CASE {h('e', 6)} % 10 WHEN 0 THEN NULL WHEN 1 THEN 99 WHEN 2 THEN 4 WHEN 3 THEN 7 WHEN 4 THEN 7
                    WHEN 5 THEN 2 WHEN 6 THEN 2 ELSE 1 END AS RaceEthn,
               CASE WHEN {h('k', 7)} % 50 = 0 THEN NULL WHEN {h('k', 7)} % 50 = 1 THEN 3 WHEN {h('e', 8)} % 10 = 0 THEN 1 ELSE 2 END AS EVERADPT,
               1 + {h('k', 16)} % 3 AS CLINDIS,
               1 + {h('k', 17)} % 3 AS MANREM,
               CASE WHEN {h('k', 10)} % 25 = 0 THEN NULL WHEN {h('e', 11)} % 4 = 0 THEN 1 ELSE 0 END AS EmotDist,
               {flags},
               1 + {h('k', 18)} % 8 AS CURPLSET,
               1 + {h('k', 19)} % 4 AS TOTALREM,
               DISREASN,
               CASE WHEN {h('k', 12)} % 100 < 8 + (2007 - yb) + CASE WHEN {h('e', 11)} % 4 = 0 THEN 10 ELSE 0 END THEN 1 ELSE 0 END AS Entered,
               CASE WHEN DISREASN > 0 THEN 1 ELSE 0 END AS Exited,
               CASE WHEN DISREASN > 0 AND {h('k', 13)} % 20 > 0 THEN 0 ELSE 1 END AS InAtEnd,
               CASE WHEN DISREASN > 0 AND {h('k', 14)} % 20 > 0 THEN concat(CAST(FY AS STRING), '-06-30') ELSE '' END AS DoDFCDt,
               CASE WHEN DISREASN = 3 AND {h('k', 15)} % 10 > 0 THEN concat(CAST(FY AS STRING), '-01-15') ELSE '' END AS TPRDate,
               'orders' AS source_file,
               TIMESTAMP '2021-01-01 00:00:00' AS received_at
        FROM step1""")
    return base.select(*[F.col(f.name).cast(f.dataType) for f in CARE_RECORDS_SCHEMA.fields])


@pytest.fixture(scope="module")
def derived(spark, data_dir):
    panel = orders_panel(spark, f"{data_dir}/sf0.01").persist()
    summary = cohorts.child_summary(panel).persist()
    spell_table = spells.reentry_spells(panel, summary).persist()
    return panel, summary, spell_table


def test_cohort_sizes(derived):
    panel, summary, spell_table = derived
    counts = {r["step"]: r["n"] for r in cohorts.funnel_counts(
        panel, summary, spell_table, reentry_model.VARIABLES).collect()}
    assert counts["panel_rows"] == 13618
    assert counts["children"] == 5482
    assert counts["ever_undetermined"] == 270
    assert counts["not_always_flagged"] == 5008
    assert counts["always_flagged"] == 474
    assert counts["first_period_not_adopted"] == 2966
    assert counts["no_prior_care"] == 259
    assert counts["verified_exit"] == 3221
    assert counts["seen_after_exit"] == 2064
    assert counts["prior_outcome"] == 2272
    assert counts["spells"] == 932
    assert counts["returned"] == 246
    assert counts["model_rows"] == 867
    assert counts["model_events"] == 233


def test_state_rates(derived):
    _, _, spell_table = derived
    got = [(r["St"], r["adopted"], r["reentered"]) for r in spells.reentry_rate_by_state(spell_table).collect()]
    assert got == [("FL", 240, 63), ("KS", 238, 63), ("TX", 228, 63), ("AZ", 226, 57)]


def test_efron_coefficients(derived):
    _, _, spell_table = derived
    _, fit = reentry_model.fit_reentry_model(spell_table)
    assert fit.converged
    assert fit.loglik_null == pytest.approx(-1475.532265, abs=1e-6)
    assert fit.loglik == pytest.approx(-1388.401175, abs=1e-6)
    expected = {
        "age_at_adopt": 0.234563, "EmotDist": 0.217169, "SEXmale": 0.084682, "raceblack": -0.189628,
        "racelatino": -0.207245, "raceother": -0.243379, "StFL": -0.169134, "StKS": -0.152931, "StTX": -0.049126,
    }
    got = dict(zip(fit.spec.terms, fit.beta))
    assert set(got) == set(expected)
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, abs=1e-6)
