import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carewise.operators import quality
from carewise.plans import catalog
from carewise.sources import ingest
from carewise.sources.panel import CARE_RECORDS_SCHEMA
from carewise.streaming import jobs
from frames import normalized_rows
from panels import EDGE_ROWS, record

T0 = dt.datetime(2020, 11, 1, tzinfo=dt.timezone.utc)


def arrivals(spark):
    """Edge panel rows plus made-up resubmissions, late copies, exact copies and a row without FY."""
    rows = [record(*r, received_at=T0) for r in EDGE_ROWS]
    rows.append(record("TX01", 2013, 1, 3, 0, "full", "2005-06-15", 2, 1, 0, received_at=T0 + dt.timedelta(days=400),
                       source_file="resubmissions/a.dat"))
    rows.append(record("TX01", 2013, 1, 4, 0, "full", "2005-06-15", 2, 1, 0, received_at=T0 + dt.timedelta(days=400),
                       source_file="resubmissions/b.dat"))
    rows.append(record("KS08", 2010, 2, 0, 0, "open", "1998-06-15", 1, 4, 0, received_at=T0 + dt.timedelta(days=900),
                       source_file="resubmissions/c.dat", totalrem=3))
    rows.append(rows[0])
    rows.append(record("TX99", None, 1, 0, 1, "open", "2005-06-15", 2, 1, 0, received_at=T0))
    return spark.createDataFrame(rows, CARE_RECORDS_SCHEMA)


def panel_of(df):
    return df.filter(F.col("FY").isNotNull())


def split_into_files(df, folder, n):
    """Write ``df`` as up to ``n`` Parquet files under ``folder``."""
    df.repartition(n, "StFCID", "source_file").write.parquet(folder)


def test_stream_counts_and_exits_survive_restart(spark, tmp_path):
    data = arrivals(spark)
    landing = tmp_path / "landing"
    split_into_files(data.filter(F.col("source_file").contains("resub")), str(landing / "late"), 1)
    root = str(tmp_path / "s")
    split_into_files(data.filter(~F.col("source_file").contains("resub")), str(landing / "early"), 2)
    for _ in range(2):
        stream = jobs.record_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        jobs.await_all(jobs.arrivals_by_month(stream, f"{root}/totals", f"{root}/ck_a"))
        jobs.await_all(jobs.verified_exits(jobs.record_stream(spark, f"{landing}/*"), f"{root}/exits", f"{root}/ck_e"))
    months = {(r["St"], r["month_start"].isoformat()): (r["n_rows"], r["n_children"])
              for r in jobs.read_arrivals(spark, f"{root}/totals").collect()}
    assert months[("TX", "2020-11-01")] == (15, 9)
    assert sum(v[0] for v in months.values()) == data.count()
    exits = spark.read.parquet(f"{root}/exits")
    assert exits.count() == panel_of(data).filter(
        (F.col("DISREASN") == 3) & (F.col("InAtEnd") == 0) & (F.col("Exited") == 1)
        & (F.col("DoDFCDt") != "") & (F.col("TPRDate") != "")
    ).count()


def test_ingest_quarantines_and_keeps_every_row(spark, tmp_path):
    data = arrivals(spark)
    source = str(tmp_path / "src")
    data.coalesce(1).write.parquet(source)
    panel_path, quarantine_path = ingest.ingest_extracts(spark, source, str(tmp_path / "out"))
    panel = ingest.read_written_panel(spark, panel_path)
    quarantine = ingest.read_quarantine(spark, quarantine_path)
    assert panel.count() + quarantine.count() == data.count()
    assert normalized_rows(panel.collect()) == normalized_rows(panel_of(data).collect())
    assert panel.columns == CARE_RECORDS_SCHEMA.names


def test_ingest_rejects_a_file_that_does_not_fit(spark, tmp_path):
    source = str(tmp_path / "bad")
    arrivals(spark).drop("TPRDate").write.parquet(source)
    with pytest.raises(ValueError):
        ingest.ingest_extracts(spark, source, str(tmp_path / "out"))


@pytest.mark.parametrize("column", ["FY", "TPRDate", "received_at"])
@pytest.mark.parametrize("complete_first", [True, False])
def test_ingest_fails_if_one_file_lacks_a_column(spark, tmp_path, column, complete_first):
    data, source = arrivals(spark).coalesce(1), str(tmp_path / "src")
    files = [data, data.drop(column)]
    for rows in files if complete_first else reversed(files):
        rows.write.mode("append").parquet(source)
    with pytest.raises(Exception, match=f"lacks column {column}"):
        ingest.ingest_extracts(spark, source, str(tmp_path / "out"))
    with pytest.raises(Exception, match=f"lacks column {column}"):
        ingest.ingest_incremental(spark, source, str(tmp_path / "panel"))


def test_extreme_values_are_loaded_as_they_are(spark, tmp_path):
    source = str(tmp_path / "src")
    extreme = {"TOTALREM": -(2**31), "SEX": 2**31 - 1, "DOB": "<column absent from its file>", "St": "\0"}
    data = arrivals(spark).withColumns({c: F.lit(v) for c, v in extreme.items()})
    data = data.withColumn("received_at", F.expr("TIMESTAMP '0001-01-01 00:00:00Z'"))
    data.coalesce(1).write.parquet(source)
    panel, _ = ingest.ingest_extracts(spark, source, str(tmp_path / "out"))
    ingest.ingest_incremental(spark, source, str(tmp_path / "stream"))
    for path in (panel, str(tmp_path / "stream/panel")):
        assert ingest.read_written_panel(spark, path).exceptAll(panel_of(data)).count() == 0
        assert ingest.read_written_panel(spark, path).count() == panel_of(data).count()


def test_ingest_rejects_a_column_that_one_file_adds(spark, tmp_path):
    data, source = arrivals(spark).coalesce(1), str(tmp_path / "src")
    data.write.parquet(source)
    data.withColumn("more", F.lit(1)).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="more"):
        ingest.ingest_extracts(spark, source, str(tmp_path / "out"))


def test_table_summary_counts_nulls_and_empty_texts(spark):
    df = spark.createDataFrame([(1, ""), (None, "a"), (3, None), (None, "")], "n int, s string")
    assert [tuple(r) for r in quality.table_summary(df).orderBy("position").collect()] == [
        (1, "n", "int", 4, 2, 0),
        (2, "s", "string", 4, 1, 2),
    ]


def test_incremental_ingest_resumes_without_repeats(spark, tmp_path):
    data = arrivals(spark)
    landing, target = tmp_path / "landing", str(tmp_path / "panel")
    split_into_files(data.filter(~F.col("source_file").contains("resub")), str(landing / "w1"), 3)
    ingest.ingest_incremental(spark, f"{landing}/*", target, max_files_per_trigger=1)
    split_into_files(data.filter(F.col("source_file").contains("resub")), str(landing / "w2"), 1)
    ingest.ingest_incremental(spark, f"{landing}/*", target, max_files_per_trigger=1)
    ingest.ingest_incremental(spark, f"{landing}/*", target, max_files_per_trigger=1)
    panel = ingest.read_written_panel(spark, f"{target}/panel")
    assert normalized_rows(panel.collect()) == normalized_rows(panel_of(data).collect())
    assert ingest.read_quarantine(spark, f"{target}/quarantine").count() == 1


def test_export_by_state_replaces_on_rerun(spark):
    df = spark.createDataFrame([("TX1", "TX", 1), ("KS1", "KS", 0), ("tx2", "tx", 1)], "StFCID string, St string, reentered int")
    export = ingest.StateExport(spark, "export")
    export.write(df.filter("St = 'KS'"))
    export.write(df)
    back = export.read(spark, df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    plain = spark.read.parquet(export.path).select(*df.columns)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "query", [catalog.streaming_verified_exits, catalog.streaming_latest_child_year, catalog.streaming_arrivals_by_month]
)
def test_streams_read_a_table_of_one_file_or_many(spark, tmp_path, query):
    arrivals(spark).repartition(3).write.parquet(f"{tmp_path}/many/care_records.parquet")
    arrivals(spark).coalesce(1).write.parquet(f"{tmp_path}/one")
    (file,) = (tmp_path / "one").glob("part-*.parquet")
    file.rename(tmp_path / "one" / "care_records.parquet")
    many, one = (normalized_rows(query(spark, f"{tmp_path}/{kind}").collect()) for kind in ("many", "one"))
    assert many == one and len(one) > 0


@pytest.mark.parametrize("incremental", [False, True])
def test_ingest_deals_a_large_piece_of_a_file_among_tasks(spark, tmp_path, incremental):
    """A file in one piece is sorted and written by several tasks, each of which leaves a file of its own."""
    rows = [record(f"TX{i:05}", 2012, 1, 0, 1, "open", "2005-06-15", 1, 1, 0) for i in range(3000)]
    spark.createDataFrame(rows, CARE_RECORDS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "10k")
    try:
        if incremental:
            ingest.ingest_incremental(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        else:
            ingest.ingest_extracts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        for size in sizes:
            spark.conf.unset(size)
    written = ingest.read_written_panel(spark, f"{tmp_path}/out/panel")
    assert written.count() == 3000
    assert len(written.inputFiles()) > 1
