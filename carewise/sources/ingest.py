"""Loading extracts into the analysis panel, batch and incremental, and exporting spells.

The panel keeps every record with a fiscal year exactly as received (no
trimming, case folding or date parsing; copies and resubmissions stay, since
later jobs count rows). Records without a fiscal year go to a quarantine table
with the same columns plus ``reason``.
"""

from __future__ import annotations

import secrets
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carewise.session import run_dir
from carewise.sources.panel import CARE_RECORDS_SCHEMA

MISSING_FY = "missing FY"

QUARANTINE_SCHEMA = T.StructType([*CARE_RECORDS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def absent_values() -> dict[T.DataType, str]:
    """What a column reads as in the rows of a file that lacks it, by type, as SQL text.

    The values are drawn anew for each run, out of a billion or more, so that no
    value of a record is reserved: whatever a record holds, it can be loaded.
    """
    second = datetime(5000, 1, 1) + timedelta(seconds=secrets.randbelow(10**11))
    return {
        T.IntegerType(): str(-(2**30) - secrets.randbelow(2**30)),
        T.StringType(): f"'<no such column {uuid.uuid4()}>'",
        T.TimestampType(): f"TIMESTAMP '{second}.{secrets.randbelow(10**6):06}Z'",
    }


def check_schema(spark: SparkSession, path: str, schema: T.StructType = CARE_RECORDS_SCHEMA) -> None:
    """Fail if any stored file has a column that is not declared, or one of another type.

    Spark reads the footers of all files in parallel and merges them. Columns
    that only some files lack do not show in the merged schema;
    ``present_columns`` finds those while the rows are read.
    """
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if want != stored:
        missing = [n for n in want if n not in stored]
        extra = [n for n in stored if n not in want]
        changed = [n for n, t in want.items() if n in stored and stored[n] != t]
        raise ValueError(
            f"{path} does not match the record schema: missing {missing}, unexpected {extra}, retyped {changed}"
        )


def marked(schema: T.StructType, absent: dict[T.DataType, str]) -> T.StructType:
    """``schema`` with a default for files that lack a column, so that it does not read as NULL."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.dataType]}) for f in schema.fields]
    )


def present_columns(records: DataFrame, absent: dict[T.DataType, str]) -> DataFrame:
    """``records``, read with ``marked`` columns, failing at the first row whose file lacks one of them."""
    return records.select(
        *[
            F.when(F.col(f.name) == F.expr(absent[f.dataType]), F.raise_error(F.lit(f"a file lacks column {f.name}")))
            .otherwise(F.col(f.name))
            .alias(f.name)
            for f in records.schema.fields
        ]
    )


def split_by_period(records: DataFrame, period: str = "FY") -> tuple[DataFrame, DataFrame]:
    """(panel rows, quarantined rows with a reason)."""
    panel = records.filter(F.col(period).isNotNull())
    quarantine = records.filter(F.col(period).isNull()).withColumn("reason", F.lit(MISSING_FY))
    return panel, quarantine


def in_even_pieces(panel: DataFrame, period: str = "FY", entity: str = "StFCID") -> DataFrame:
    """``panel`` dealt into pieces of bounded size, as each task sorts its rows by year before it writes them.

    The pieces of a stored file can be as large as whoever wrote it chose.
    """
    return panel.hint("rebalance", period, entity)


def ingest_extracts(spark: SparkSession, source: str, target: str) -> tuple[str, str]:
    """Read extracts with the declared schema and write ``<target>/panel`` (by FY) and ``<target>/quarantine``.

    Returns the two paths. Both writes fail if the folder already exists, so a
    run never mixes with an earlier one. A file that lacks a declared column,
    or has another one, fails the job.
    """
    check_schema(spark, source)
    absent = absent_values()
    records = present_columns(spark.read.schema(marked(CARE_RECORDS_SCHEMA, absent)).parquet(source), absent)
    panel, quarantine = split_by_period(records)
    panel_path, quarantine_path = f"{target}/panel", f"{target}/quarantine"
    in_even_pieces(panel).write.mode("errorifexists").partitionBy("FY").parquet(panel_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return panel_path, quarantine_path


def read_written_panel(spark: SparkSession, path: str) -> DataFrame:
    """A panel written by the ingest jobs, columns in stored order (FY is a partition column on disk)."""
    return spark.read.schema(CARE_RECORDS_SCHEMA).parquet(path).select(*CARE_RECORDS_SCHEMA.names)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def ingest_incremental(spark: SparkSession, landing: str, target: str, max_files_per_trigger: int = 100) -> None:
    """Ingest every extract file now in ``landing`` that earlier runs have not, then stop.

    Two Structured Streaming queries read the landing folder, one writing the
    panel and one the quarantine, each through Spark's file sink. The source
    log in each checkpoint records which files were taken in which batch, and
    the sink's metadata log records which output files each batch committed,
    so a run stopped at any point resumes without losing or repeating a row,
    and a file already processed is skipped. A file that lacks a declared column
    or has one of another type stops the run; undeclared columns are not read.
    """
    absent = absent_values()
    stream = (
        spark.readStream.schema(marked(CARE_RECORDS_SCHEMA, absent))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    panel, quarantine = split_by_period(present_columns(stream, absent))
    queries = [
        in_even_pieces(panel).writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoints/panel")
        .partitionBy("FY")
        .trigger(availableNow=True)
        .start(f"{target}/panel"),
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start(f"{target}/quarantine"),
    ]
    for query in queries:
        query.awaitTermination()


class StateExport:
    """An exported table with one folder per state directly under ``path``.

    The export makes its own folder below the cluster's shared folder, and
    each ``write`` replaces what the one before it left there, so any Parquet
    reader finds exactly the latest rows.
    """

    def __init__(self, spark: SparkSession, name: str, state: str = "St"):
        self.path = f"{run_dir(spark, name)}/{name}"
        self.state = state

    def write(self, rows: DataFrame) -> None:
        """Rows are gathered by state, and large states are split, so each state gets few files."""
        gathered = rows.hint("rebalance", self.state)
        gathered.write.mode("overwrite").partitionBy(self.state).parquet(self.path)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The latest rows with their original column order and types."""
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)
