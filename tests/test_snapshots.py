"""Snapshot folders load back as they were written; values that a conversion would change are found everywhere."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import schemas as S
from martforge.sources.exports import write_snapshot_folders
from martforge.sources.snapshots import lossy_columns, part_files, read_parts
from martforge.sources.tables import conform, read_source


def test_written_folders_read_back_equal(spark, data_dir, scratch_dir):
    source = {t: read_source(spark, str(data_dir / "odd"), t) for t in S.SOURCE_TABLES}
    write_snapshot_folders(spark, source, f"{scratch_dir}/out", max_rows=500)
    files = part_files(spark, f"{scratch_dir}/out")
    assert not any(f.missing or f.unexpected for f in files)
    assert lossy_columns(spark, files) == {}
    for t in S.SOURCE_TABLES:
        back, want = read_parts(spark, files, t), source[t].drop(S.LOADED)
        assert back.count() == want.count() > 0
        assert back.exceptAll(want).count() == 0


def test_each_file_is_judged_by_its_own_footer(spark, scratch_dir):
    """Made-up payments: one file with another name for a column, one with whole and one with broken cents."""
    row = spark.range(3).selectExpr(
        "id AS payment_id", "id AS order_id", "'card' AS method", "1 AS installments", "'paid' AS status",
        "id AS amount_cents", "timestamp'2025-01-01' AS paid_at",
    )
    folder = f"{scratch_dir}/in/jan+feb 1/payments"
    row.withColumnRenamed("status", "Status").coalesce(1).write.parquet(folder)
    row.withColumn("amount_cents", F.expr("CAST(order_id AS double)")).coalesce(1).write.mode("append").parquet(folder)
    half = row.withColumn("amount_cents", F.expr("order_id + 0.5")).withColumn("paid_at", F.array("paid_at"))
    half.coalesce(1).write.parquet(f"{scratch_dir}/in/march/payments")
    files = part_files(spark, f"{scratch_dir}/in")
    assert sorted((f.extract, f.missing, f.unexpected) for f in files) == [
        ("jan+feb 1", [], []), ("jan+feb 1", ["status"], ["Status"]), ("march", [], []),
    ]
    assert lossy_columns(spark, files) == {("march", "payments"): ["amount_cents", "paid_at"]}
    sound = [f for f in files if f.extract != "march" and not f.missing]
    got = read_parts(spark, sound, "payments")
    assert {tuple(r) for r in got.select("amount_cents", S.BATCH).collect()} == {(i, "jan+feb 1") for i in range(3)}


@pytest.mark.parametrize("value, stored, wanted, kept", [
    (1.0, "double", "bigint", 1),
    (None, "double", "bigint", None),
    (1.5, "double", "bigint", "fails"),
    (float("nan"), "double", "bigint", "fails"),
    (40_000, "int", "smallint", "fails"),
    (2, "int", "boolean", "fails"),
    ("7", "string", "bigint", 7),
    ("x", "string", "bigint", "fails"),
    (7, "int", "string", "7"),
])
def test_conversions_keep_values_or_fail(spark, value, stored, wanted, kept):
    rows = spark.createDataFrame([(value,)], f"v {stored}")
    target = T.StructType.fromDDL(f"v {wanted}")
    if kept == "fails":
        with pytest.raises(PySparkException, match="can't be stored"):
            conform(rows, target).collect()
    else:
        assert conform(rows, target).first().v == kept
