"""Small records on shared storage: appended one file at a time, read back as rows.

Parquet folders have no transactions. Jobs that must make several tables visible at once write them first and
then append one record that names them; a record appears whole or not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that Spark knows to be empty when it plans, so that joins with it cost nothing."""
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the class of its paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def append_record(spark: SparkSession, folder: str, name: str, record: dict) -> None:
    """Add one small JSON file to ``folder``; it gets its name only when it is complete."""
    fs, path = file_system(spark, folder)
    unfinished = path(f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(unfinished, False)
    try:
        stream.write(bytearray(json.dumps(record, default=str).encode()))
    finally:
        stream.close()
    if not fs.rename(unfinished, path(f"{folder}/{name}-{uuid.uuid4().hex[:8]}.json")):
        raise OSError(f"could not add {name} to {folder}")


def read_records(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All records appended to ``folder``; none if nothing was."""
    fs, path = file_system(spark, folder)
    if not fs.exists(path(folder)):
        return no_rows(spark, schema)
    return spark.read.schema(schema).json(folder)
