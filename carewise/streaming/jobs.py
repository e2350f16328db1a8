"""Structured Streaming jobs over arriving extract rows.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any time and restarted without losing or repeating rows:

- ``latest_child_year``: each micro-batch is reduced to the latest row per key
  and merged into a keyed table as a delta whose version number is the batch
  id, so a replayed batch is a no-op and a batch costs only its own size.
- ``arrivals_by_month``: running counts in Spark's state store (rows per state
  and month, and distinct children via streaming de-duplication), each batch's
  changed totals upserted into a small keyed table.
- ``verified_exits``: a stateless filter into Spark's file sink, whose
  metadata log commits each batch's files exactly once.

No watermark is set: late rows, however late, still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carewise.functions.columns import utc_month_start
from carewise.operators.rules import DEFAULT_RULES, StudyRules
from carewise.sources.ingest import QUARANTINE_SCHEMA, split_by_period
from carewise.sources.panel import CARE_RECORDS_SCHEMA
from carewise.sources.tables import committed_paths, read_current, upsert, write_version

PERIOD = "FY"
KEYS = ["StFCID", PERIOD]
ARRIVAL_ORDER = ["received_at", "source_file"]


def record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract rows arriving as Parquet files in ``folder`` (or a pattern), read with the declared schema."""
    reader = spark.readStream.schema(CARE_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def latest_child_year(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` holding the latest row per (StFCID, FY); rows without FY go to ``quarantine``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        panel, bad = split_by_period(batch)
        write_version(quarantine, bad, batch_id + 1)
        upsert(table, panel, KEYS, ARRIVAL_ORDER, version=batch_id + 1, part=PERIOD, cached=True)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_table(spark: SparkSession, table: str) -> DataFrame | None:
    return read_current(spark, table, CARE_RECORDS_SCHEMA, KEYS, ARRIVAL_ORDER)


def read_quarantine_versions(spark: SparkSession, quarantine: str) -> DataFrame:
    """All quarantined rows; each batch committed its own version folder once."""
    paths = committed_paths(spark, quarantine)
    if not paths:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)


def arrivals_by_month(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                      rules: StudyRules = DEFAULT_RULES) -> list[StreamingQuery]:
    """Running rows and distinct children per reporting state and UTC month of arrival."""
    monthly = stream.select(
        rules.state, utc_month_start("received_at").alias("month_start"), rules.entity
    )
    keys = [rules.state, "month_start"]
    counted = {
        "rows": monthly.groupBy(*keys).agg(F.count("*").alias("n")),
        "children": monthly.dropDuplicates([*keys, rules.entity]).groupBy(*keys).agg(F.count("*").alias("n")),
    }
    queries = []
    for name, totals in counted.items():
        table = f"{target}/{name}"

        def apply(batch: DataFrame, batch_id: int, table: str = table) -> None:
            batch.persist()
            upsert(table, batch, keys, ["n"], version=batch_id + 1, cached=True)
            batch.unpersist()

        writer = (
            totals.writeStream.outputMode("update")
            .foreachBatch(apply)
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_arrivals(spark: SparkSession, target: str, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    schema = T.StructType(
        [T.StructField(rules.state, T.StringType()), T.StructField("month_start", T.DateType()),
         T.StructField("n", T.LongType())]
    )
    keys = [rules.state, "month_start"]
    rows = read_current(spark, f"{target}/rows", schema, keys, ["n"])
    children = read_current(spark, f"{target}/children", schema, keys, ["n"])
    if rows is None or children is None:
        return spark.createDataFrame([], f"{rules.state} string, month_start date, n_rows long, n_children long")
    joined = rows.withColumnRenamed("n", "n_rows").join(children.withColumnRenamed("n", "n_children"), keys, "inner")
    return joined.select(*keys, "n_rows", "n_children")


def verified_exits(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                   rules: StudyRules = DEFAULT_RULES) -> StreamingQuery:
    """Append each verified adoption exit to ``target`` exactly once, as its record arrives."""
    exits = stream.filter(F.col(rules.period).isNotNull() & rules.verified_exit()).select(
        rules.entity, rules.period, rules.state, "received_at"
    )
    writer = exits.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(target)


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
