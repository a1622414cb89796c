"""Read extracts from folders of part files, ``<root>/<extract>/<table>/part-*.parquet``.

Every file's own footer tells its columns, so a file that drifted is found before any row is read. Files of one
table that store their columns alike are then read together by Spark, whatever their number and size. A file may
store a column in another type than its table's contract as long as no value changes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import schemas as S
from martforge.sources.tables import changed_by_cast, conform

#: Footers read at the same time. Each is one small Spark task, so any store that Spark reads will do.
FOOTERS_AT_ONCE = 32


@dataclass(frozen=True)
class PartFile:
    extract: str
    table: str
    path: str
    schema: T.StructType

    @property
    def missing(self) -> list[str]:
        return sorted({*S.CONTRACT_COLUMNS[self.table]} - {*self.schema.names})

    @property
    def unexpected(self) -> list[str]:
        return sorted({*self.schema.names} - {*S.CONTRACT_COLUMNS[self.table]})


def part_files(spark: SparkSession, root: str) -> list[PartFile]:
    """Every part file under ``root`` with the columns that its footer names; other files are never opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "part-*.parquet"
    ).load(root).select("path")  # without the content column, files are listed but not read

    def described(path: str) -> PartFile:
        extract, table = path.split("/")[-3:-1]
        return PartFile(extract, table, path, spark.read.parquet(path).schema)

    paths = [r.path for r in listing.collect() if r.path.split("/")[-2] in S.SOURCE_TABLES]
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(described, sorted(paths)))


def _alike(spark: SparkSession, files: list[PartFile]) -> list[tuple[str, DataFrame]]:
    """Per table and set of stored columns: the rows of its files, with their extract."""
    groups: dict[tuple[str, str], list[PartFile]] = {}
    for f in files:
        groups.setdefault((f.table, f.schema.json()), []).append(f)
    # The path column is percent-encoded, and a plus sign stands for itself.
    folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
    extract = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return [
        (table, spark.read.schema(own[0].schema).parquet(*[f.path for f in own]).select("*", extract.alias(S.BATCH)))
        for (table, _), own in groups.items()
    ]


def _changed(rows: DataFrame, column: str, wanted: T.DataType) -> Column:
    stored = rows.schema[column].dataType
    try:
        changed = changed_by_cast(column, stored, wanted)
        rows.select(changed)
        return changed
    except AnalysisException:  # no conversion between these types
        return F.col(column).isNotNull()


def lossy_columns(spark: SparkSession, files: list[PartFile]) -> dict[tuple[str, str], list[str]]:
    """Per extract and table: the sorted columns with a value that conversion to the contract's type would change.

    Only columns stored in another type than the contract's are read.
    """
    found: dict[tuple[str, str], set[str]] = {}
    for table, rows in _alike(spark, files):
        other = [
            f for f in S.contract_schema(table).fields
            if f.name in rows.columns and rows.schema[f.name].dataType.simpleString() != f.dataType.simpleString()
        ]
        if other:
            changes = [F.coalesce(F.bool_or(_changed(rows, f.name, f.dataType)), F.lit(False)).alias(f.name) for f in other]
            for r in rows.groupBy(S.BATCH).agg(*changes).collect():  # one row per extract
                found.setdefault((r[S.BATCH], table), set()).update(f.name for f in other if r[f.name])
    return {key: sorted(columns) for key, columns in found.items() if columns}


def read_parts(spark: SparkSession, files: list[PartFile], table: str) -> DataFrame:
    """The rows of one table's sound part files, in the contract's types, with their extract."""
    wanted = T.StructType([*S.contract_schema(table).fields, T.StructField(S.BATCH, T.StringType())])
    parts = [conform(rows, wanted) for _, rows in _alike(spark, [f for f in files if f.table == table])]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], wanted)
