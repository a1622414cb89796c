"""Alerts for failed runs, raised as the run log is appended.

A run appends a ``running`` row and later one finish row, and the log may hold copies of a row.
Each failed run gives exactly one alert: copies are removed by a streaming de-duplication on
run_id (its state holds one entry per failed run, a small set), and the file sink's commit log
keeps alerts of committed micro-batches only, so a restart never repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge import schemas as S

ALERT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("batch_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("failed_checks", T.ArrayType(T.StringType())),
    T.StructField("finished_at", T.TimestampType()),
])


def read_run_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.RUN_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def failed_checks(checks: F.Column) -> F.Column:
    """Names of the checks whose ok is false, in list order; empty when there are none."""
    return F.transform(
        F.filter(F.coalesce(checks, F.array().cast(S.RUN_LOG_SCHEMA["checks"].dataType)), lambda c: c["ok"] == F.lit(False)),
        lambda c: c["check"],
    )


def alerts_of(log_rows: DataFrame) -> DataFrame:
    """One alert per failed run (works on a stream or a static frame)."""
    failed = log_rows.where(F.col("status") == "failed").dropDuplicates(["run_id"])
    return failed.select(
        "run_id", "batch_id", "error", failed_checks(F.col("checks")).alias("failed_checks"), "finished_at"
    )


def start_alerts(
    log_stream: DataFrame, alerts_folder: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    writer = (
        alerts_of(log_stream).writeStream.format("parquet")
        .option("path", alerts_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, alerts_folder: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_folder)
