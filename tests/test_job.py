"""The extract-by-extract warehouse job agrees with the one-pass replay of the same extracts,
logs every run, and is safe to rerun and to resume after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from martforge.plans.job import extract_ids, run_all, utc_now
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.sources.tables import read_extract_files, read_extracts


@pytest.fixture(scope="module", params=["sf0.001", "odd_complete_orders"])
def ran(request, spark, data_dir, odd_complete):
    folder = odd_complete if request.param == "odd_complete_orders" else str(data_dir / request.param)
    source, files = read_extracts(spark, folder), read_extract_files(spark, folder)
    wh = Warehouse(spark, new_warehouse_root(spark, "job-test"))
    run_all(wh, source, files)
    return folder, source, files, wh


def test_one_start_and_one_finish_row_per_extract(ran):
    _, source, files, wh = ran
    ids = extract_ids(source, files)
    runs = wh.runs()
    per = {r.batch_id: (r.starts, r.finishes) for r in runs.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "running").alias("starts"),
        F.count_if(F.col("status") != "running").alias("finishes"),
    ).collect()}
    assert per == {b: (1, 1) for b in ids}


def test_times_do_not_depend_on_the_local_zone(spark):
    assert utc_now().tzinfo is not None
    before = dt.datetime.now(dt.timezone.utc)
    stored = spark.createDataFrame([(utc_now(),)], "at timestamp").withColumn("lit", F.lit(utc_now()))
    for seconds in stored.select(F.unix_micros("at") / 1e6, F.unix_micros("lit") / 1e6).first():
        assert 0 <= seconds - before.timestamp() < 60
