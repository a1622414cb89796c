"""Steps that meet every row of the mart read and move only what their reader asks for."""

from __future__ import annotations

from pathlib import Path

import pytest

from martforge.operators.asof import asof_join
from martforge.operators.dedup import keep_one_per_key, newest_per_key
from martforge.plans.job import land_sources, missing_required
from martforge.plans.mart import failed_extracts, kept_rows, replay_mart, with_buyer
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.sources.tables import read_extracts

from small import extracts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merged_mart_table_reads_only_the_asked_columns(spark):
    wh = Warehouse(spark, new_warehouse_root(spark))
    for total in (1, 2):
        version = wh.new_version()
        columns = wh.empty_mart().fact_orders.schema.fields
        values = {"order_id": 7, "total_cents": total}
        row = spark.range(1).selectExpr(*[f"CAST({values.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS {c.name}" for c in columns])
        wh.write("mart", "fact_orders", version, row)
        wh.publish("mart", version, ["fact_orders"])
    totals = wh.mart_table("fact_orders").select("order_id", "total_cents")
    assert [tuple(r) for r in totals.collect()] == [(7, 2)]
    assert "shipping_cents" not in _plan(totals)


def test_line_facts_do_not_read_payments(spark, data_dir):
    mart = replay_mart(read_extracts(spark, str(data_dir / "sf0.001")))
    files = " ".join(mart.fact_order_items.inputFiles())
    assert "shop_orders" in files and "shop_payments" not in files


def test_newest_row_of_each_key(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", None), (2, "a", 6)], "k int, seq string, v int")
    assert sorted(tuple(r) for r in newest_per_key(rows, "k", "seq").collect()) == [(1, "b", None), (2, "a", 6)]


def test_preferred_column_keeps_its_value(spark):
    rows = spark.createDataFrame([(1, 9, 2), (1, 3, 4), (2, 1, None)], "k int, v int, at int")
    assert sorted(tuple(r) for r in keep_one_per_key(rows, ["k"], prefer=["at"]).collect()) == [(1, 3, 4), (2, 1, None)]


def test_requests_take_the_version_of_their_time(spark):
    versions = spark.createDataFrame([(1, "b", 10), (1, "d", None), (2, "c", 30)], "k int, seq string, v int")
    requests = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (1, "c"), (1, "e"), (2, "b"), (None, "e")], "k int, seq string")
    found = asof_join(requests, versions, "k", "seq", ["v"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "a", None, False), (1, "b", 10, True), (1, "c", 10, True), (1, "c", 10, True), (1, "e", None, True),
        (2, "b", None, False), (None, "e", None, False),
    ], key=str)


def test_only_kept_orders_fail_an_extract(spark):
    rows = [("x", 1, 1, None), ("x", 1, 2, "paid"), ("y", 1, 2, None), ("y", 1, 1, "paid"), ("z", 1, 1, "paid")]
    orders = spark.createDataFrame(rows, "_batch_id string, order_id long, at long, status string").selectExpr(
        "*", "timestamp_seconds(at) AS _loaded_at", "timestamp_seconds(0) AS ordered_at", "0L AS subtotal_cents",
        "0L AS discount_cents", "0L AS shipping_cents", "0L AS total_cents",
    )
    assert failed_extracts(orders) == ["y"]
    assert [missing_required(orders.where(f"_batch_id = '{b}'")) for b in "xyz"] == [{}, {"status": 1}, {}]


def test_joins_with_an_extract_are_planned_by_its_own_size(spark):
    orders = [{"batch": "2025_01", "id": i} for i in range(5000)] + [{"batch": "2025:02", "id": 1}]
    wh = Warehouse(spark, new_warehouse_root(spark))
    land_sources(wh, extracts(spark, orders=orders), ["snap_2025_01", "snap_2025:02"])

    def planned_size(batch: str) -> int:
        return int(str(wh.raw("orders", batch)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    assert wh.raw("orders", "snap_2025:02").count() == 1 and wh.raw("payments", "snap_2025:02").count() == 0
    assert 2 * planned_size("snap_2025:02") < planned_size("snap_2025_01")


@pytest.fixture()
def shared_shuffles_shown(spark):
    """Without adaptive execution, a plan names its shared shuffles before it runs."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_orders_find_their_buyers_with_one_shuffle_of_raw_orders(spark, data_dir, shared_shuffles_shown):
    raw = read_extracts(spark, str(data_dir / "sf0.001")).orders
    customers = spark.range(5).selectExpr("id AS customer_id", "id AS customer_key", "'' AS first_seq")
    assert "ReusedExchange" in _plan(with_buyer(kept_rows(raw, "order_id"), customers))


def test_lines_find_their_order_and_product_with_one_shuffle_of_raw_lines(spark, data_dir, shared_shuffles_shown):
    plan = _plan(replay_mart(read_extracts(spark, str(data_dir / "sf0.001"))).fact_order_items)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "shop_order_items" in line]
    assert len(scans) == 1


def test_landing_shuffles_no_rows(spark):
    rows = extracts(spark, orders=[{"batch": f"2025_0{i % 2 + 1}", "id": i} for i in range(40)]).orders.repartition(4)
    wh = Warehouse(spark, new_warehouse_root(spark))
    wh.write("raw", "orders", "1", rows)
    assert len(list(Path(wh.root.removeprefix("file:")).glob("raw/orders/*/_batch_id=snap_2025_01/*.parquet"))) == 4
