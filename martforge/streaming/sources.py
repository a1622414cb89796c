"""Stream sources: a folder that receives Parquet files of raw rows as extracts arrive.

Files are taken in arrival order; ``max_files_per_trigger`` bounds a micro-batch so a backlog is
worked off in steps. The schema is declared, never inferred, so a drifted file fails instead of
silently filling a column with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge import schemas as S


def read_arrivals(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of one source table's raw rows (contract columns, batch id, landing time)."""
    reader = spark.readStream.schema(S.raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
