"""Guarding, explaining, comparing, restating and rebuilding the mart, on hand-written rows."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from small import extracts, moment

from martforge.operators.asof import first_after
from martforge.operators.keys import assign_keys
from martforge.plans import states
from martforge.plans.costs import margin_at_cost_when_sold_from, product_history_from
from martforge.plans.diagnosis import explain_failed_checks_from
from martforge.plans.job import build_extract, merge_versions, publish_mart, stage_extracts, utc_now
from martforge.plans.mart import replay_mart
from martforge.plans.repair import repair_references
from martforge.plans.warehouse import Warehouse, new_warehouse_root


@pytest.fixture(scope="module")
def shop(spark):
    """Two months: order 2 comes after its line, customer 2 after their order, product 2 after its line."""
    return extracts(
        spark,
        customers=[{"id": 1, "batch": "2025_01"}, {"id": 2, "batch": "2025_02"}],
        products=[{"id": 1, "batch": "2025_01"}, {"id": 2, "batch": "2025_02"}],
        orders=[{"id": 1, "batch": "2025_01", "customer_id": 2}, {"id": 2, "batch": "2025_02", "ordered_at": moment("2025-02-03")}],
        order_items=[
            {"id": 10, "batch": "2025_01"}, {"id": 11, "batch": "2025_01", "order_id": 2, "line_total_cents": 7},
            {"id": 12, "batch": "2025_01", "order_id": None}, {"id": 13, "batch": "2025_01", "product_id": 2},
            {"id": 14, "batch": "2025_02", "order_id": 9}, {"id": 15, "batch": "2025_02", "order_id": 2, "product_id": None},
        ],
        payments=[{"id": 20, "batch": "2025_01"}],
    )


def store(spark, source) -> Warehouse:
    wh = Warehouse(spark, new_warehouse_root(spark, "upkeep"))
    publish_mart(wh, replay_mart(source))
    return wh


def test_every_difference_is_explained(spark, shop):
    rows = {tuple(r) for r in explain_failed_checks_from(shop).collect()}
    assert rows == {
        ("snap_2025_01", "items_row_count", 11, 2, 7, "snap_2025_02"),
        ("snap_2025_01", "items_row_count", 12, None, 100, None),
        ("snap_2025_01", "items_unknown_product", 13, 2, 100, "snap_2025_02"),
        ("snap_2025_01", "orders_unknown_customer", 1, 2, 100, "snap_2025_02"),
        ("snap_2025_02", "items_row_count", 14, 9, 100, None),
        ("snap_2025_02", "items_unknown_product", 15, None, 100, None),
    }


def test_first_after_looks_only_forward(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "d"), (None, "z")], "k int, at string")
    asked = spark.createDataFrame([(1, "a"), (1, "b"), (1, "d"), (2, "a"), (None, "a")], "k int, at string")
    got = {(r.k, r.at): r.found for r in first_after(asked, rows, "k", "at", "found").collect()}
    assert got == {(1, "a"): "b", (1, "b"): "d", (1, "d"): None, (2, "a"): None, (None, "a"): None}


def test_margin_takes_the_cost_of_the_month_of_sale(spark):
    """Costs 10 from February, 20 from May; the March extract lacks the product. All lines load with cost 20."""
    days = {1: "2025-01-05", 2: "2025-02-05", 3: "2025-03-05", 4: "2025-05-05", 5: "2025-12-05"}
    source = extracts(
        spark,
        products=[{"id": 1, "batch": "2025_02"}, {"id": 1, "batch": "2025_05", "cost_cents": 20}, {"id": 2, "batch": "2025_12", "cost_cents": None}],
        orders=[{"id": i, "batch": "2025_12", "ordered_at": moment(day)} for i, day in days.items()],
        order_items=[{"id": i, "batch": "2025_12", "order_id": i, "quantity": 2} for i in days]
        + [{"id": 6, "batch": "2025_12", "product_id": 2}, {"id": 7, "batch": "2025_12", "product_id": 3}],
    )
    history = product_history_from(source.products)
    assert sorted(map(tuple, history.collect())) == [(1, 202502, 202504, 10), (1, 202505, None, 20), (2, 202512, None, None)]
    got = {r.product_id: tuple(r)[1:] for r in margin_at_cost_when_sold_from(replay_mart(source), history).collect()}
    assert got == {1: (5, 500, 300, 500 - 3 * 20 - 2 * 40, 3), 2: (1, 100, 100, 100, 0)}


def test_states_differ_in_the_rows_that_changed(spark):
    columns = "k int, a string, b int, updated_at int"
    old = spark.createDataFrame([(1, "x", 1, 1), (2, "x", None, 1), (3, None, 3, 1), (4, "gone", 1, 1)], columns)
    new = spark.createDataFrame([(1, "x", 1, 2), (2, "X", 5, 1), (3, None, None, 1), (5, "new", 1, 1)], columns)
    got = {tuple(map(str, r)) for r in states.changed_rows(old, new, "k").collect()}
    assert got == {
        ("2", "changed", "['a', 'b']"), ("3", "changed", "['b']"), ("4", "removed", "[]"), ("5", "added", "[]"),
    }


def test_applying_an_old_extract_again_returns_its_values(spark):
    source = extracts(
        spark, customers=[{"id": 1, "batch": "2025_06"}, {"id": 1, "batch": "2025_07", "state": "RJ"}],
        orders=[{"id": 1, "batch": "2025_06"}, {"id": 1, "batch": "2025_07", "status": "sent"}, {"id": 2, "batch": "2025_07"}],
    )
    wh = states.store_mart(spark, source)
    before = wh.state()
    build_extract(wh, "snap_2025_06", utc_now())
    got = {tuple(map(str, r)) for r in states.mart_changes(wh.mart(before), wh.mart()).collect()}
    assert got == {
        ("dim_customer", "1", "changed", "['state']"), ("fact_orders", "1", "changed", "['_batch_id', 'status']"),
    }
    assert {tuple(map(str, r)) for r in states.changes_since(wh, before).collect()} == got
    assert wh.written_since("fact_orders", before).count() == 1  # order 2 isn't compared
    build_extract(wh, "snap_2025_07", utc_now())
    assert states.changes_since(wh, before).count() == 0
    publish_mart(wh, replay_mart(source.map(lambda _, rows: rows.where("_batch_id = 'snap_2025_06'"))))
    assert ("fact_orders", 2, "removed") in {tuple(r)[:3] for r in states.changes_since(wh, before).collect()}


def test_rebuilding_drops_facts_without_raw_rows(spark, shop):
    reloaded = shop.orders.where("_batch_id = 'snap_2025_02' AND order_id <> 2")
    got = {r.table_name: tuple(r)[1:] for r in states.rebuild_after_reload(shop, "snap_2025_02", reloaded).collect()}
    # Order 2 and its line go; its day, the only one of February, goes with it.
    assert got == {
        "dim_date": (2, 1, 1), "dim_customer": (3, 3, 0), "dim_product": (3, 3, 0), "fact_orders": (2, 1, 1),
        "fact_order_items": (3, 2, 1),
    }


def test_merged_versions_hold_the_same_mart(spark, shop):
    wh = Warehouse(spark, new_warehouse_root(spark, "upkeep"))
    staged = stage_extracts(wh, shop, ["snap_2025_01", "snap_2025_02"])
    for batch in ("snap_2025_01", "snap_2025_02"):
        wh.land(batch, staged)
        build_extract(wh, batch, utc_now())
    before = wh.state()
    merge_versions(wh)
    assert len(wh.mart_versions("fact_orders")) == 1 < len(wh.mart_versions("fact_orders", before))
    assert states.mart_changes(wh.mart(before), wh.mart()).count() == 0
    assert Warehouse(spark, wh.root).mart()["fact_orders"].count() == 2  # a new session reads the records


def test_keys_do_not_depend_on_the_number_of_ranges(spark):
    new = spark.range(1000).selectExpr("id * 7 AS id", "CAST(id % 3 AS string) AS extract")
    one, many = (assign_keys(new, "id", "key", "extract", ranges=n) for n in (1, 500))
    assert one.exceptAll(many).count() == 0
    assert sorted(r.key for r in one.collect()) == list(range(1, 1001))
    assert one.groupBy("extract").agg(F.max("key")).where("extract = '0'").first()[1] == 334


def test_late_references_are_repaired_once(spark, shop):
    wh = states.store_mart(spark, shop)
    got = {tuple(r) for r in repair_references(wh).collect()}
    assert got == {
        ("fact_orders", 1, False, 2, None, None), ("fact_order_items", 10, False, 2, 1, 90),
        ("fact_order_items", 13, False, 2, 2, 90), ("fact_order_items", 11, True, 1, 1, -3),
    }
    lines = {r.order_item_id: r for r in wh.mart()["fact_order_items"].collect()}
    assert (lines[11].date_key, lines[11]._batch_id, lines[13].line_cost_cents) == (20250203, "snap_2025_01", 10)
    assert repair_references(wh).count() == 0
