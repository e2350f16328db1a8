import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carewise.operators import cohorts, history, prevalence, spells
from carewise.operators.rules import StudyRules
from carewise.sources.panel import CARE_RECORDS_SCHEMA
from panels import EDGE_ROWS, edge_panel, record


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_cohorts_follow_null_and_tie_rules(spark):
    panel = edge_panel(spark)
    summary = cohorts.child_summary(panel)
    assert ids(cohorts.cohort(summary, "always_adopted")) == ["TX01", "TX04", "TX05", "TX14"]
    assert ids(cohorts.cohort(summary, "no_prior_care")) == ["TX01", "TX14"]
    assert ids(cohorts.cohort(summary, "seen_after_exit")) == ["CA10", "KS07", "KS08", "TX06"]
    assert ids(cohorts.cohort(summary, "prior_outcome")) == ["CA10", "KS07", "KS08", "TX01", "TX06", "TX14"]
    assert ids(cohorts.cohort(summary, "ever_undetermined")) == ["TX02"]
    everyone = set(ids(summary))
    always = set(ids(cohorts.cohort(summary, "always_adopted")))
    assert always | set(ids(cohorts.not_always_adopted(summary))) == everyone
    assert not always & set(ids(cohorts.not_always_adopted(summary)))


def test_prevalence_counts_first_year_ties_and_keeps_nulls(spark):
    panel = edge_panel(spark)
    summary = cohorts.child_summary(panel)
    profile = prevalence.compare_populations(history.baseline_snapshot(panel, summary))
    rows = {
        (r["population"], r["number"]): (r["n"], r["total"])
        for r in profile.filter(F.col("variable") == "EmotDist").collect()
    }
    assert rows[("everadopted", 1)] == (2, 6)
    assert rows[("allfoster", 1)] == (1, 9)
    assert rows[("allfoster", None)] == (1, 9)
    sums = profile.groupBy("population", "variable").agg(F.sum("n").alias("s"), F.first("total").alias("t"))
    assert sums.filter(F.col("s") != F.col("t")).count() == 0


def test_spells_match_expected_durations(spark):
    panel = edge_panel(spark)
    spell_table = spells.reentry_spells(panel, cohorts.child_summary(panel))
    got = sorted(
        (r["StFCID"], r["FY_adopt"], r["FY_reentry"], r["reentered"], r["age_at_adopt"], r["year_since_adopt"])
        for r in spell_table.collect()
    )
    assert got == [
        ("AZ11", 2010, None, 0, None, None),
        ("AZ12", 2010, None, 0, 19, -1),
        ("KS07", 2008, 2009, 1, 7, 1),
        ("KS08", 2009, None, 0, 11, 7),
        ("KS09", 2010, 2012, 1, 6, 2),
        ("TX05", 2009, None, 0, 2, 16),
        ("TX06", 2008, 2015, 1, 5, 7),
        ("TX13", 2009, None, 0, 3, 15),
        ("TX13", 2009, None, 0, 3, 15),
    ]
    by_id = {r["StFCID"]: r for r in spell_table.collect()}
    assert by_id["AZ12"]["SEX"] is None
    assert by_id["KS09"]["race"] == "other"
    assert spell_table.columns[:4] == ["StFCID", "St", "SEX", "RaceEthn"]


def test_state_rates_leave_missing_outcomes_null(spark):
    panel = edge_panel(spark)
    rates = spells.reentry_rate_by_state(spells.reentry_spells(panel, cohorts.child_summary(panel)))
    got = {r["St"]: (r["adopted"], r["reentered"]) for r in rates.collect()}
    assert got == {"KS": (3, 2), "TX": (4, 1), "AZ": (None, None)}
    assert [r["St"] for r in rates.collect()] == ["KS", "TX", "AZ"]


def test_histories_partition_the_index_children(spark):
    panel = edge_panel(spark)
    summary = cohorts.child_summary(panel)
    returned = history.reentry_history(panel, summary)
    stayed = history.event_free_history(panel, summary)
    index_ids = set(ids(history.index_adoptions(panel).select("StFCID").distinct()))
    assert set(ids(returned.select("StFCID").distinct())) | set(ids(stayed.select("StFCID").distinct())) == index_ids
    assert returned.join(stayed, "StFCID", "left_semi").count() == 0
    milestones = history.entity_milestones(panel, summary)
    assert milestones.count() == returned.count() + stayed.count()


def test_results_do_not_depend_on_partitioning(spark):
    panel = edge_panel(spark)
    a = spells.reentry_spells(panel, cohorts.child_summary(panel)).collect()
    shuffled = panel.repartition(7).orderBy(F.rand(3))
    b = spells.reentry_spells(shuffled, cohorts.child_summary(shuffled)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_care_stays_split_on_gaps(spark):
    panel = edge_panel(spark)
    stays = {(r["StFCID"], r["stay_no"]): r for r in history.care_stays(panel).collect()}
    assert (stays[("TX06", 1)]["first_fy"], stays[("TX06", 1)]["last_fy"]) == (2008, 2008)
    assert stays[("TX06", 2)]["gap_before"] == 2
    assert stays[("TX06", 3)]["gap_before"] == 3
    assert stays[("KS07", 1)]["n_years"] == 3
    assert stays[("KS07", 1)]["adopted_exit"] == 1
    assert stays[("TX06", 1)]["gap_before"] is None


def durations(panel, rules):
    table = spells.reentry_spells(panel, cohorts.child_summary(panel, rules), rules)
    return {r["StFCID"]: (r["FY_reentry"], r["year_since_adopt"]) for r in table.collect()}


def test_study_end_stops_following_children_who_stay(spark):
    got = durations(edge_panel(spark), StudyRules(study_end=2020))
    assert got["TX05"] == (None, 11)  # adopted in 2009, 18 only in 2025
    assert got["KS08"] == (None, 7)  # 18 before the study ends
    assert got["AZ11"] == (None, None)  # no birth date
    assert got["TX06"] == (2015, 7)


def test_first_return_ends_the_spell_if_chosen(spark):
    earlier = ("TX06", 2012, 1, 0, 1, "open", "2003-06-15", 1, 2, 1)
    panel = spark.createDataFrame([record(*r) for r in [*EDGE_ROWS, earlier]], CARE_RECORDS_SCHEMA)
    latest, first = durations(panel, StudyRules()), durations(panel, StudyRules(first_return=True))
    assert latest["TX06"] == (2015, 7) and first["TX06"] == (2011, 3)
    assert {k: v for k, v in latest.items() if k != "TX06"} == {k: v for k, v in first.items() if k != "TX06"}


def test_figures_as_received_are_those_of_the_records_so_far(spark):
    """Each year's figures equal a summary of the rows received by then; a late row takes children out of cohorts."""
    rng = random.Random(8)
    rows = []
    for i in range(150):
        for fy in sorted(rng.sample(range(2008, 2014), rng.randint(1, 4))):
            arrival = dt.datetime(fy + rng.randint(0, 3), 12, 31, 23, 59, tzinfo=dt.timezone.utc)
            rows.append(
                record(f"TX{i}", fy if rng.random() > 0.05 else None, rng.choice([1, 1, 1, 2]), rng.choice([0, 1, 3, None]),
                       rng.randint(0, 1), rng.choice(["open", "full"]), "2005-01-01", 1, 1, 0, received_at=arrival)
            )
    rows.append(record("TX0", None, 1, 0, 1, "open", "", 1, 1, 0, received_at=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))
    records = spark.createDataFrame(rows, CARE_RECORDS_SCHEMA)
    got = {r.year: r for r in cohorts.figures_as_received(records).collect()}
    years = sorted({r[-1].year for r in rows})
    assert sorted(got) == years
    for year in years:
        panel = [r for r in rows if r[-1].year <= year and r[1] is not None]
        expected = [0, 0, 0, 0]
        if panel:
            flags = cohorts.child_summary(spark.createDataFrame(panel, CARE_RECORDS_SCHEMA)).collect()
            expected = [len(flags), *(sum(f[c] for f in flags) for c in ("prior_outcome", "index_adopted", "returned"))]
        assert list(got[year])[1:6] == [len(panel), *expected]
    last = got[years[-1]]
    assert last.returned_pct == pytest.approx(100 * last.returned / last.index_children)
