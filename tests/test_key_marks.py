"""Steps that concern the records of few keys leave all other records where they are."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from carewise.functions.key_marks import PARTS, key_hashes, marked_rows, repeated_keys
from carewise.operators import history, quality, tracing
from carewise.operators.rules import DEFAULT_RULES
from carewise.sources.panel import CARE_RECORDS_SCHEMA
from panels import record


def test_marked_rows_hold_every_wanted_key_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("a"), (F.col("id") % 7).alias("b"))
    wanted = rows.filter("a IS NULL OR a LIKE '%77'")
    kept = marked_rows(rows, ["a", "b"], key_hashes(wanted, ["a", "b"]))
    assert kept.columns == rows.columns
    assert wanted.exceptAll(kept).count() == 0
    assert kept.count() <= wanted.count() + 20
    assert repeated_keys(rows, ["a", "b"]).count() == 0
    assert repeated_keys(rows.union(wanted), ["a", "b"]).count() == wanted.count()


def children(spark, n=400):
    """Made-up children with one record each, and one adopted child with a later record and a resubmission."""
    rows = [record(f"CA{i:04}", 2012, 1, 0, 1, "open", "2005-06-15", 1, 1, 0) for i in range(n)]
    rows += [record("TX01", fy, 1, reason, 1, "open", "2005-06-15", 1, 1, 0) for fy, reason in ((2009, 3), (2012, 0), (2012, 1))]
    return spark.createDataFrame(rows, CARE_RECORDS_SCHEMA)


def test_histories_start_from_the_records_of_index_children(spark):
    kept = history.index_child_records(children(spark))
    assert kept.filter("StFCID = 'TX01'").count() == 3
    assert kept.count() <= 5


def test_resubmission_reports_compare_repeated_child_years_only(spark):
    panel = children(spark)
    assert quality._resubmitted(panel, DEFAULT_RULES).count() <= 4
    assert [(r.StFCID, r.FY, r.n_rows, r.n_versions) for r in quality.duplicate_child_years(panel).collect()] == [("TX01", 2012, 2, 2)]
    assert [(r.column_name, r.n_values) for r in quality.resubmission_changes(panel).collect()] == [("DISREASN", 2)]


def test_keys_are_compared_in_many_parts(spark):
    rows = spark.range(3000).selectExpr("id % 1500 AS a")
    places = repeated_keys(rows, ["a"]).select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    assert sum(r["count"] for r in places) == 1500
    assert max(r["count"] for r in places) < 50


def test_changes_with_missing_and_disputed_latest_values(spark):
    def resubmitted(place, second, **codes):
        made_up = {"StFCID": "TX01", "FY": 2012, "received_at": datetime(2013, 1, 1, 0, 0, second), "source_file": place}
        return tuple((made_up | codes).get(c) for c in CARE_RECORDS_SCHEMA.names)

    rows = [
        resubmitted("a", 1, SEX=1, MR=1, HOUSING=0, NEGLECT=1),
        resubmitted("b", 2, SEX=2, MR=None, HOUSING=1, NEGLECT=1),
        resubmitted("c", 2, SEX=3, MR=None, HOUSING=1, NEGLECT=1),
        resubmitted("d", 2, SEX=3, MR=None, HOUSING=1, NEGLECT=1),
    ]
    changes = quality.resubmission_changes(spark.createDataFrame(rows, CARE_RECORDS_SCHEMA))
    assert {(r.column_name, r.n_values, r.latest_value) for r in changes.collect()} == {
        ("SEX", 3, None), ("MR", 2, None), ("HOUSING", 2, "1"),
    }


def test_flag_changes_sort_the_reports_of_few_children_at_a_time(spark, capsys):
    changes = tracing.adopted_flag_changes(children(spark))
    changes.explain()
    assert re.search(rf"hashpartitioning\(StFCID#\d+, {PARTS}\)", capsys.readouterr().out)
