"""CSV export round trip and per-extract snapshot folders."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.handoff import export_raw_csv, write_snapshot_folder
from martforge.sources.exports import csv_round_trip, read_manifests, write_snapshot_folders
from martforge.sources.tables import read_source


def _same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up order rows covering the awkward cases: empty and NULL strings, quotes, commas,
    # line breaks, edge spaces, non-ASCII text, microsecond timestamps and an exact repeat.
    ts = dt.datetime(2025, 3, 1, 2, 59, 59, 123456)
    rows = [
        (1, 10, ts, "", None, 100, 0, 0, 100, None, "snap_2025_03", ts),
        (2, None, None, '  say "hi", ok  ', "app", None, 1, 2, 3, ts, "snap_2025_03", ts),
        (3, 11, ts, "multi\nline", "web,store", 5, 5, 5, 5, ts, "snap_2025_03", ts),
        (4, 12, ts, "São Paulo ✓", " ", 0, 0, 0, 0, None, "snap_2025_03", ts),
        (4, 12, ts, "São Paulo ✓", " ", 0, 0, 0, 0, None, "snap_2025_03", ts),
        (5, 13, ts, "\\", '"', -1, -2, -3, -4, ts, "snap_2025_03", ts),
    ]
    src = spark.createDataFrame(rows, S.raw_schema("orders"))
    back = csv_round_trip(spark, src, f"{scratch_dir}/csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in src.schema]
    assert back.count() == len(rows)
    assert _same_multiset(back, src)
    files = [f for f in os.listdir(f"{scratch_dir}/csv") if f.startswith("part-")]
    first = open(f"{scratch_dir}/csv/{sorted(files)[0]}", encoding="utf-8").read()
    assert not first.startswith("order_id")


def test_export_raw_csv_equals_source(spark, data_dir):
    folder = str(data_dir / "odd")
    assert _same_multiset(export_raw_csv(spark, folder), read_source(spark, folder, "orders"))


def test_snapshot_folders_and_manifests(spark, data_dir, scratch_dir):
    folder = str(data_dir / "odd")
    extracts = {t: read_source(spark, folder, t) for t in S.SOURCE_TABLES}
    out = f"{scratch_dir}/snap"
    manifest = write_snapshot_folders(spark, extracts, out, max_rows=400)
    expected = None
    for t, df in extracts.items():
        c = df.groupBy(F.col(S.BATCH).alias("batch_id")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "table_name", F.lit(t)
        )
        expected = c if expected is None else expected.unionByName(c)
    got = {(r.batch_id, r.table_name): (r.rows, r.files) for r in manifest.collect()}
    want = {(r.batch_id, r.table_name): r.rows for r in expected.collect()}
    assert {k: v[0] for k, v in got.items()} == want
    for rows, files in got.values():
        assert files >= -(-rows // 400)
    # Files hold the contract columns only, and each extract folder carries its manifest.
    batch, table = sorted(got)[0]
    part = spark.read.parquet(f"{out}/{batch}/{table}")
    assert part.columns == S.CONTRACT_COLUMNS[table]
    body = json.load(open(f"{out}/{batch}/_manifest.json"))
    assert body["tables"][table]["rows"] == got[(batch, table)][0]
    assert {(r.batch_id, r.table_name): (r.rows, r.files) for r in read_manifests(spark, out).collect()} == got
    # Rows written equal the source rows of that extract, repeats kept.
    src = extracts[table].where(F.col(S.BATCH) == batch).select(*S.CONTRACT_COLUMNS[table])
    assert _same_multiset(part, src)


def test_write_snapshot_folder_query(spark, data_dir):
    m = write_snapshot_folder(spark, str(data_dir / "odd"))
    assert m.columns == ["batch_id", "table_name", "rows", "files"]
    assert m.where("rows <= 0 OR files < 1").count() == 0
