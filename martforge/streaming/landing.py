"""Continuous landing of raw rows, exactly once across restarts.

The Parquet file sink records every committed micro-batch in its own metadata log, and the file
source records which input files each micro-batch took in the checkpoint. A restarted query
resumes after the last committed micro-batch, and readers of the landed folder see only files of
committed micro-batches, so no source row is landed twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge import schemas as S
from martforge.functions.expressions import exact_sum


def start_landing(
    stream: DataFrame, raw_folder: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append streamed raw rows to ``raw_folder``, partitioned by extract id.

    With ``available_now`` the query takes what has arrived, in as many micro-batches as the
    source's limits need, and stops; otherwise it keeps running.
    """
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(S.BATCH)
        .option("path", raw_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, raw_folder: str, table: str) -> DataFrame:
    """Landed rows of committed micro-batches, with the extract id read back as text."""
    return spark.read.schema(S.raw_schema(table)).parquet(raw_folder).select(*S.raw_columns(table))


def landed_totals(landed_orders: DataFrame) -> DataFrame:
    """Rows and total cents per extract (repeats kept, NULL totals counting 0)."""
    return landed_orders.groupBy(S.BATCH).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("total_cents").alias("total_cents")
    )
