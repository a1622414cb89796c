"""Reconciliation, run-log and raw-layer results against values written by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from small import extracts, moment

from martforge import schemas as S
from martforge.plans import reports, runlog
from martforge.plans.job import build_extract, land_sources, run_extract, stage_extracts, utc_now
from martforge.plans.mart import Mart
from martforge.plans.raw_reports import product_heavy_hitters_approx_from
from martforge.plans.warehouse import Warehouse, new_warehouse_root


@pytest.fixture(scope="module")
def shop(spark):
    """January is complete; February has a line without an order, and a buyer and a product nobody knows."""
    return extracts(
        spark,
        customers=[{"id": 1, "batch": "2025_01"}],
        products=[{"id": 1, "batch": "2025_01"}],
        orders=[
            {"id": 1, "batch": "2025_01", "total_cents": 300}, {"id": 2, "batch": "2025_02", "customer_id": 8, "total_cents": 50},
            {"id": 2, "batch": "2025_02", "customer_id": 8, "total_cents": 50}, {"id": 3, "batch": "2025_02", "total_cents": 7},
        ],
        order_items=[
            {"id": 10, "batch": "2025_01", "line_total_cents": 200}, {"id": 11, "batch": "2025_01", "line_total_cents": 100},
            {"id": 12, "batch": "2025_02", "order_id": 2, "product_id": 9, "line_total_cents": 50},
            {"id": 13, "batch": "2025_02", "order_id": 99, "line_total_cents": 5},
        ],
    )


JANUARY = {
    "orders_row_count": (1, 1, True), "orders_total_cents": (300, 300, True), "items_row_count": (2, 2, True),
    "items_line_total_cents": (300, 300, True), "items_unknown_product": (0, 0, True), "orders_unknown_customer": (0, 0, True),
}
FEBRUARY = {
    "orders_row_count": (2, 2, True), "orders_total_cents": (57, 57, True), "items_row_count": (2, 1, False),
    "items_line_total_cents": (55, 50, False), "items_unknown_product": (0, 1, False), "orders_unknown_customer": (0, 1, False),
}


def test_runs_log_their_checks_and_leave_the_mart_changed(spark, shop):
    wh = Warehouse(spark, new_warehouse_root(spark, "values"))
    staged = stage_extracts(wh, shop, ["snap_2025_01", "snap_2025_02"])
    assert run_extract(wh, "snap_2025_01", staged)["status"] == "success"
    with pytest.raises(Exception, match="items_row_count"):
        run_extract(wh, "snap_2025_02", staged)
    last = {r.check: (r.source, r.mart, r.ok) for r in runlog.last_run_outcome_from(wh.runs()).collect()}
    assert last == FEBRUARY
    assert {r.order_id: r.customer_key for r in wh.mart()["fact_orders"].collect()}[2] == -1
    assert wh.mart()["fact_orders"].count() == 3


def test_landed_rows_and_the_built_mart(spark, shop):
    wh = Warehouse(spark, new_warehouse_root(spark, "values"))
    landed = land_sources(wh, shop, ["snap_2025_01", "snap_2025_02"])
    assert landed["snap_2025_02"] == {"customers": 0, "products": 0, "orders": 3, "order_items": 2, "payments": 0}
    assert wh.raw("orders", "snap_2025_02").count() == 3
    for batch in landed:
        build_extract(wh, batch, utc_now())
    summary = {r.table_name: tuple(r)[1:] for r in reports.mart_summary_from(Mart(**wh.mart())).collect()}
    # The Unknown customer and product count; all orders are of one day.
    assert summary == {
        "dim_date": (1, None, None), "dim_customer": (2, None, None), "dim_product": (2, None, None),
        "fact_orders": (3, Decimal(357), 3), "fact_order_items": (3, None, None),
    }


def _run(run_id: int, status: str, **values) -> tuple:
    row = {"run_id": run_id, "batch_id": f"snap_{run_id}", "load_method": "bulk", "status": status, "started_at": moment("2025-01-01")}
    return tuple((row | values).get(f.name) for f in S.RUN_LOG_SCHEMA)


@pytest.fixture(scope="module")
def log(spark):
    end = moment("2025-01-01") + dt.timedelta(seconds=61, microseconds=125_000)
    check = {"check": "orders_row_count", "source": 3, "mart": 2, "ok": False}
    rows = [_run(i, "running") for i in range(1, 26)] + [_run(i, "success", finished_at=end) for i in range(1, 24)]
    rows.append(_run(24, "failed", finished_at=end, error="reconciliation failed", checks=[check], load_seconds=1.5,
                     row_counts=[{"table_name": "orders", "rows": 3}]))
    return spark.createDataFrame(rows, S.RUN_LOG_SCHEMA)


def test_recent_runs_are_the_twenty_newest(log):
    got = [(r.run_id, r.status, r.seconds) for r in runlog.recent_runs_from(log).collect()]
    assert [g[0] for g in got] == list(range(25, 5, -1))
    assert got[:3] == [(25, "running", None), (24, "failed", Decimal("61.13")), (23, "success", Decimal("61.13"))]


def test_outcome_of_the_newest_run(log):
    assert [tuple(r) for r in runlog.last_run_outcome_from(log).collect()] == [(25, "running", None, None, None, None, None)]
    ended = log.where("run_id < 25")
    assert [tuple(r) for r in runlog.last_run_outcome_from(ended).collect()] == [
        (24, "failed", "reconciliation failed", "orders_row_count", 3, 2, False)
    ]


def test_metrics_survive_as_json(log):
    got = {r.run_id: r for r in runlog.run_metrics_json_from(log).collect()}
    failed = got[24]
    assert json.loads(failed.stage_seconds_json) == {"load": 1.5}
    assert json.loads(failed.row_counts_json) == {"orders": 3}
    assert json.loads(failed.checks_json) == [{"check": "orders_row_count", "source": 3, "mart": 2, "ok": False}]
    assert [tuple(c) for c in failed.checks] == [("orders_row_count", 3, 2, False)]
    assert [tuple(c) for c in failed.row_counts] == [("orders", 3)]
    assert (got[25].row_counts, got[25].checks) == (None, None)


def test_heavy_hitters_hold_every_frequent_product(spark):
    # Product 1 has half of the lines, products 2 to 11 have 2 percent each, 600 others the rest.
    ids = [1] * 1000 + [p for p in range(2, 12) for _ in range(40)] + list(range(100, 700))
    got = product_heavy_hitters_approx_from(spark.createDataFrame([(i,) for i in ids], "product_id long").repartition(4))
    assert {tuple(r) for r in got.collect()} == {(1, 1000), *((p, 40) for p in range(2, 12))}
