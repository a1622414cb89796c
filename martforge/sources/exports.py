"""Writers that hand raw rows to other systems: CSV files for a bulk loader and snapshot folders.

Both writers run as ordinary distributed Spark writes, one task per partition; the driver only
creates folders, moves finished folders into place and writes a small manifest per extract.
"""

from __future__ import annotations

import json
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge import schemas as S
from martforge.sources.records import file_system

# CSV dialect of the bulk loader: no header, comma, double quotes around fields that need them
# and doubled quotes inside. Spaces are kept as they are, timestamps carry microseconds and a UTC
# offset, a NULL is an empty field and an empty string is a quoted empty field.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Marker the reader puts in place of a quoted empty field, so that it can be told apart from an
# unquoted empty field (NULL) and turned back into an empty string afterwards.
_EMPTY_MARK = "\u0000empty\u0000"

# Reading back also accepts quoted fields that span lines.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}

# Snapshot table folder names, one per source entity.
SNAPSHOT_TABLES = list(S.SOURCE_TABLES)


def write_csv(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> None:
    """Write rows as headerless CSV part files into a new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option(
        "maxRecordsPerFile", max_rows_per_file
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headerless CSV part files back with a table's own column types.

    An unquoted empty field is NULL and a quoted empty field is an empty string.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema
        ]
    )


def csv_round_trip(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Write raw orders as CSV into ``path`` and return the rows read back from the files."""
    schema = S.raw_schema("orders")
    write_csv(orders.select(*schema.fieldNames()), path)
    return read_csv(spark, path, schema)


def write_snapshot_folders(
    spark: SparkSession, extracts: dict[str, DataFrame], out: str, max_rows: int = 100_000
) -> DataFrame:
    """Write ``out/<batch_id>/<table>/part-*.parquet`` for every extract plus a manifest per extract.

    Each table is written in one pass partitioned by extract into a staging folder, at most
    ``max_rows`` rows per file; the finished extract folders are then moved into place (a rename
    per extract and table). The manifest rows (extract, table, rows, files) are counted from the
    written files themselves, then each extract's ``_manifest.json`` is written.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be at least 1")
    out = out.rstrip("/")
    fs, Path = file_system(spark, out)
    if fs.exists(Path(out)):
        raise FileExistsError(out)
    staging = f"{out}/_staging"
    for table in SNAPSHOT_TABLES:
        cols = S.CONTRACT_COLUMNS[table] + [S.BATCH]
        extracts[table].select(*cols).write.partitionBy(S.BATCH).option("maxRecordsPerFile", max_rows).parquet(
            f"{staging}/{table}"
        )
        for status in fs.listStatus(Path(f"{staging}/{table}")):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(f"{S.BATCH}=")):
                continue
            batch = urllib.parse.unquote(name[len(S.BATCH) + 1:])
            fs.mkdirs(Path(f"{out}/{batch}"))
            if not fs.rename(status.getPath(), Path(f"{out}/{batch}/{table}")):
                raise OSError(f"could not move {status.getPath()} into {out}/{batch}/{table}")
    fs.delete(Path(staging), True)

    parts = None
    for table in SNAPSHOT_TABLES:
        if not fs.globStatus(Path(f"{out}/*/{table}")):
            continue
        files = spark.read.parquet(f"{out}/*/{table}").select(F.col("_metadata.file_path").alias("file"))
        per = files.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select(
            F.regexp_extract("file", rf"/([^/]+)/{table}/[^/]+$", 1).alias("enc_batch"),
            F.lit(table).alias("table_name"), "rows",
        )
        parts = per if parts is None else parts.unionByName(per)
    if parts is None:
        return spark.createDataFrame([], "batch_id string, table_name string, rows long, files int")
    manifest = (
        parts.groupBy("enc_batch", "table_name")
        .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("int").alias("files"))
        .select(F.url_decode("enc_batch").alias("batch_id"), "table_name", "rows", "files")
        .where(F.col("rows") > 0)
    )
    # One row per extract and table: a short list, written as one small JSON file per extract.
    rows = manifest.collect()
    by_batch: dict[str, dict[str, dict[str, int]]] = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, {})[r.table_name] = {"rows": r.rows, "files": r.files}
    for batch, tables in by_batch.items():
        stream = fs.create(Path(f"{out}/{batch}/_manifest.json"), False)
        try:
            body = {"batch_id": batch, "tables": {t: tables[t] for t in sorted(tables)}}
            stream.write(bytearray(json.dumps(body, sort_keys=True).encode("utf-8")))
        finally:
            stream.close()
    return spark.createDataFrame(
        [(r.batch_id, r.table_name, r.rows, r.files) for r in rows],
        "batch_id string, table_name string, rows long, files int",
    )


def read_manifests(spark: SparkSession, out: str) -> DataFrame:
    """The manifests of a snapshot folder as rows: extract, table, rows and files."""
    # Spark's file listing skips names starting with "_", so the manifests (one small JSON file per
    # extract, written by the driver above) are read back through the file system client.
    fs, Path = file_system(spark, out)
    rows = []
    for st in fs.globStatus(Path(f"{out.rstrip('/')}/*/_manifest.json")) or []:
        stream = fs.open(st.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        body = json.loads(text)
        for table, v in body["tables"].items():
            rows.append((body["batch_id"], table, int(v["rows"]), int(v["files"])))
    return spark.createDataFrame(rows, "batch_id string, table_name string, rows long, files int")
