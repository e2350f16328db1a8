"""Cohort and spell rules on random small panels against a plain-Python reading of the rules.

The panels are made up for the test: few children and years, so that ties,
repeated rows, missing codes and empty dates occur often.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carewise.operators import cohorts, spells
from carewise.sources.panel import CARE_RECORDS_SCHEMA
from panels import record

STATES = ["TX", "KS", "CA", "tx"]


def row_strategy():
    return st.tuples(
        st.sampled_from(["TX1", "TX2", "KS3", "CA4", "tx5", "KS6"]),
        st.integers(2008, 2013),
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from([0, 1, 3, 3, None]),
        st.sampled_from([0, 1]),
        st.sampled_from(["open", "plain", "full"]),
        st.sampled_from(["2001-06-15", "", "20030101", "2005-02-30"]),
        st.sampled_from([1, 2, None]),
        st.sampled_from([1, 2, 7, 4, None]),
        st.sampled_from([0, 1, None]),
        st.sampled_from(STATES),
    )


def brute_force(rows):
    """The rules read literally, child by child."""
    by_child = {}
    for r in rows:
        by_child.setdefault(r[0], []).append(r)
    out = {}
    for child, rs in by_child.items():
        years = [r[1] for r in rs]
        first = min(years)
        always = all(r[2] == 1 for r in rs)
        first_not = any(r[1] == first and r[3] is not None and r[3] != 3 for r in rs)
        exits = [r[1] for r in rs if r[3] == 3 and r[5] == "full"]
        seen_after = bool(exits) and max(years) > min(exits)
        index = [r[1] for r in rs if r[10] in ("TX", "KS") and r[1] <= 2010 and r[3] == 3]
        returned = bool(index) and any(r[4] == 1 and r[1] > min(index) for r in rs)
        out[child] = {
            "always_adopted": always, "first_period_not_adopted": first_not,
            "no_prior_care": always and first_not, "seen_after_exit": seen_after,
            "prior_outcome": (always and first_not) or seen_after,
            "index_adopted": bool(index), "returned": returned,
        }
    return out


def brute_spells(rows):
    flags = brute_force(rows)
    out = set()
    for child, f in flags.items():
        if not f["index_adopted"]:
            continue
        rs = [r for r in rows if r[0] == child]
        fy_adopt = min(r[1] for r in rs if r[3] == 3)
        fy_reentry = max(r[1] for r in rs if r[4] == 1) if f["returned"] else None
        for r in rs:
            if r[1] != fy_adopt:
                continue
            text = r[6]
            yob = None
            for layout in ("%Y-%m-%d", "%Y%m%d"):
                try:
                    yob = dt.datetime.strptime(text, layout).year
                    break
                except ValueError:
                    pass
            age = None if yob is None else fy_adopt - yob
            age_re = None if yob is None or fy_reentry is None else fy_reentry - yob
            ysa = (18 - age if age is not None else None) if age_re is None else age_re - age
            sex = None if r[7] is None else ("male" if r[7] == 1 else "female")
            out.add((child, int(f["returned"]), age, ysa, sex, r[9]))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy(), min_size=1, max_size=30))
def test_rules_match_plain_python(spark, rows):
    records = [record(*r[:10], st=r[10]) for r in rows]
    panel = spark.createDataFrame(records, CARE_RECORDS_SCHEMA)
    summary = cohorts.child_summary(panel)
    got = {r["StFCID"]: r.asDict() for r in cohorts.membership_flags(summary).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for child, flags in want.items():
        for name, value in flags.items():
            assert got[child][name] == value, (child, name)
    spell_rows = spells.reentry_spells(panel, summary).collect()
    got_spells = {(r["StFCID"], r["reentered"], r["age_at_adopt"], r["year_since_adopt"], r["SEX"], r["EmotDist"])
                  for r in spell_rows}
    assert got_spells == brute_spells(rows)
