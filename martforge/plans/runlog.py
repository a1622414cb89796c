"""The appended run log: current state per run, recent runs, last outcome, JSON metrics.

Each run appends a ``running`` row when it starts and a finish row (``success`` or ``failed``)
when it ends, so the log is never updated in place. Readers reduce it to one current row per
run: the finish row when there is one, else the start row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.functions.expressions import elapsed_seconds
from martforge.operators.dedup import keep_one_per_key
from martforge.session import tune
from martforge.sources.tables import read_run_history

LOG_COLUMNS = [f.name for f in S.RUN_LOG_SCHEMA.fields]


# Reference SQL (DuckDB, run_history registered as a view); tests compare the Spark query with it.
RUN_LOG_LATEST_SQL = f"""
SELECT {', '.join(LOG_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY status = 'running') AS _pick FROM run_history
) WHERE _pick = 1
"""

def run_log_latest_from(log: DataFrame) -> DataFrame:
    """One current row per run_id: its finish row if it ended, else its start row."""
    return keep_one_per_key(log, ["run_id"], prefer=["status <> 'running'"]).select(*LOG_COLUMNS)


def recent_runs_from(log: DataFrame, n: int = 20) -> DataFrame:
    cur = run_log_latest_from(log)
    return cur.orderBy(F.col("run_id").desc()).limit(n).select(
        "run_id", "batch_id", "load_method", "status", "started_at",
        elapsed_seconds("started_at", "finished_at").alias("seconds"),
    )


def last_run_outcome_from(log: DataFrame) -> DataFrame:
    """The newest run's status and error with one row per reconciliation check."""
    newest = run_log_latest_from(log).orderBy(F.col("run_id").desc()).limit(1)
    return newest.select("run_id", "status", "error", F.inline_outer("checks")).select(
        "run_id", "status", "error", "check", "source", "mart", "ok"
    )


def stage_seconds_json(load: F.Column, transform: F.Column, reconcile: F.Column) -> F.Column:
    """Stage timings as a JSON object; stages without a time are left out."""
    entries = F.array_compact(F.array(*[
        F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), v.alias("value")))
        for k, v in [("load", load), ("transform", transform), ("reconcile", reconcile)]
    ]))
    return F.to_json(F.map_from_entries(entries))


def run_metrics_json_from(log: DataFrame) -> DataFrame:
    """Each run's metrics written as JSON text and parsed back to the log's own types."""
    cur = run_log_latest_from(log)
    rc_type = S.RUN_LOG_SCHEMA["row_counts"].dataType
    ck_type = S.RUN_LOG_SCHEMA["checks"].dataType
    text = cur.select(
        "run_id",
        stage_seconds_json(F.col("load_seconds"), F.col("transform_seconds"), F.col("reconcile_seconds")).alias(
            "stage_seconds_json"
        ),
        F.to_json(F.map_from_entries("row_counts")).alias("row_counts_json"),
        F.to_json("checks").alias("checks_json"),
    )
    return text.select(
        "run_id", "stage_seconds_json", "row_counts_json", "checks_json",
        F.map_entries(F.from_json("row_counts_json", "map<string,bigint>")).cast(rc_type).alias("row_counts"),
        F.from_json("checks_json", ck_type).alias("checks"),
    )


def run_log_latest(spark: SparkSession, folder: str) -> DataFrame:
    return run_log_latest_from(read_run_history(tune(spark), folder))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return recent_runs_from(read_run_history(tune(spark), folder))


def last_run_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return last_run_outcome_from(read_run_history(tune(spark), folder))


def run_metrics_json(spark: SparkSession, folder: str) -> DataFrame:
    return run_metrics_json_from(read_run_history(tune(spark), folder))
