"""Reading the corpus tables and the text expressions several operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import checkpoint_dir
from martforge.sources.tables import table_path

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# ASCII white space as the inside of a regular expression class, and as plain characters.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def whole_text(column: Column | str) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character keeps its case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def kept(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder once and read them from there."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """As ``kept``, but in Parquet: smaller, and later steps read only the columns they need."""
    path = f"{checkpoint_dir(frame.sparkSession).rstrip('/')}/step-{uuid.uuid4().hex}"
    frame.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def step_database(spark: SparkSession) -> Iterator[str]:
    """A database in the shared checkpoint folder for the tables between a job's steps.

    Unlike ``stored`` rows, its tables can be bucketed, so that joins by the bucketed column leave them in place,
    and dropped as soon as the next step is written. What is left is dropped at the end.
    """
    name = f"steps_{uuid.uuid4().hex}"
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def hashed_sample(rows: DataFrame, key: str, size: int, group: str | None = None) -> DataFrame:
    """All rows, or about ``size`` of them if there are more: those whose hashed key is below a threshold.

    With a ``group`` column, that many of each of its values, which are few. No rows are sorted or gathered
    for the choice, and it is the same however the rows are dealt.
    """
    steps = 1 << 40
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps))
    if group is None:
        total = rows.count()
        return rows if total <= size else rows.where(place < steps * size // total)
    totals = rows.groupBy(group).agg(F.count("*").alias("_total"))
    return rows.join(F.broadcast(totals), group).where(place < F.lit(float(steps * size)) / F.col("_total")).drop("_total")


def row_with(columns: list[str], row: str = "_row", **made: Column) -> list[Column]:
    """The fields of the struct column ``row``, those named in ``made`` replaced, new ones appended."""
    own = [made.get(c, F.col(row)[c]).alias(c) for c in columns]
    return own + [made[c].alias(c) for c in made if c not in columns]
