"""Readers for the shop snapshot tables.

A snapshot folder holds one Parquet table per source entity (``shop_<entity>.parquet``) with every
extract's rows tagged by ``_batch_id`` and ``_loaded_at``, plus the ``extract_files`` listing and the
appended ``run_history`` log. Reads select the contract columns explicitly so the scan prunes
everything else, and conform types so that later unions and comparisons line up.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def changed_by_cast(name: str, stored: T.DataType, wanted: T.DataType) -> Column:
    """Whether a value fails to convert to another type or doesn't come back from it as it was."""
    value = F.col(f"`{name}`")
    return value.isNotNull() & ~value.eqNullSafe(value.try_cast(wanted).try_cast(stored))


def exact_cast(name: str, stored: T.DataType, wanted: T.DataType) -> Column:
    """The column in the wanted type. A value that the conversion would change fails the job; NULL stays NULL."""
    value = F.col(f"`{name}`")
    if stored.simpleString() == wanted.simpleString():
        return value.alias(name)
    if isinstance(wanted, (T.ArrayType, T.StructType)):
        return value.cast(wanted).alias(name)
    refusal = F.concat(F.lit(f"{name} can't be stored as {wanted.simpleString()} unchanged: "), value.cast("string"))
    return F.when(changed_by_cast(name, stored, wanted), F.raise_error(refusal)).otherwise(value.try_cast(wanted)).alias(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a schema's columns in order, in its types. Values that a conversion would change fail the job."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[exact_cast(f.name, stored[f.name], f.dataType) for f in schema.fields])


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source entity's raw rows, all extracts, contract columns plus batch id and landing time."""
    df = spark.read.parquet(table_path(folder, f"shop_{table}"))
    return conform(df, S.raw_schema(table))


@dataclass
class Extracts:
    """The five source entities' rows, each tagged with its extract id and landing time."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def map(self, fn) -> "Extracts":
        return Extracts(**{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})

    def without_batches(self, batches: DataFrame) -> "Extracts":
        drop = F.broadcast(batches.select(F.col(S.BATCH)).distinct())
        return self.map(lambda _, df: df.join(drop, S.BATCH, "left_anti"))


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(**{t: read_source(spark, folder, t) for t in S.SOURCE_TABLES})


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, "extract_files")), S.EXTRACT_FILES_SCHEMA)


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, "run_history")), S.RUN_LOG_SCHEMA)
