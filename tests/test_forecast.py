"""Demand forecasts against a plain-Python model, and drawn test snapshots against counts of the source."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F
from small import extracts, moment

from martforge import schemas as S
from martforge.plans.forecast import LOOK_BACK, forecast_product_demand_from
from martforge.plans.handoff import draw_orders, is_drawn, rows_per_order, write_test_snapshot
from martforge.plans.mart import replay_mart
from martforge.plans.warehouse import stored_mart
from martforge.sources.tables import read_extracts


def guess(history: list[int], months: int) -> float:
    return max(median(history[-months:]), 0)


def learned(series: list[list[int]]) -> int:
    def missed(n: int) -> float:
        return sum(abs(s[t] - guess(s[:t], n)) for s in series for t in range(1, len(s)))

    return min(LOOK_BACK, key=lambda n: (missed(n), -n))


@pytest.mark.parametrize("name", ["sf0.001", "odd_complete"])
def test_forecasts_equal_a_plain_model(spark, data_dir, odd_complete, name):
    folder = odd_complete if name == "odd_complete" else str(data_dir / name)
    mart = stored_mart(spark, replay_mart(read_extracts(spark, folder)))
    ids = {r.product_key: r.product_id for r in mart.dim_product.collect()}
    lines = [(r.product_key, r.date_key // 10000 * 12 + r.date_key // 100 % 100, r.quantity or 0) for r in mart.fact_order_items.collect()]
    last, sold = max(month for _, month, _ in lines), {}
    for key, month, quantity in lines:
        months = sold.setdefault(key, {})
        months[month] = months.get(month, 0) + quantity
    series = {ids[k]: [m.get(t, 0) for t in range(min(m), last + 1)] for k, m in sold.items() if k != -1 and min(m) < last}
    before, after = learned([s[:-1] for s in series.values()]), learned(list(series.values()))
    got = {r.product_id: (r.units, r.backtest, r.forecast) for r in forecast_product_demand_from(mart).collect()}
    assert got == {p: (s[-1], guess(s[:-1], before), guess(s, after)) for p, s in series.items()}
    assert sum(abs(units - backtest) for units, backtest, _ in got.values()) <= 0.8 * sum(units for units, *_ in got.values())


def test_products_sold_in_one_month_only(spark):
    """Product 1 sells from January, product 2 from March, the last month; product 3 is unknown."""
    days = {1: "2025-01-05", 2: "2025-03-05"}
    source = extracts(
        spark, products=[{"id": 1, "batch": "2025_03"}, {"id": 2, "batch": "2025_03"}],
        orders=[{"id": i, "batch": "2025_03", "ordered_at": moment(d)} for i, d in days.items()],
        order_items=[{"id": 1, "batch": "2025_03", "quantity": 4}] + [{"id": 1 + p, "batch": "2025_03", "order_id": 2, "product_id": p} for p in (2, 3)],
    )
    assert [tuple(r) for r in forecast_product_demand_from(replay_mart(source)).collect()] == [(1, 0, 2.0, 0.0)]
    assert forecast_product_demand_from(replay_mart(extracts(spark))).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_drawn_orders_come_with_all_their_rows(spark, data_dir, name):
    folder = str(data_dir / name)
    source = read_extracts(spark, folder)
    got = {r.order_id: tuple(r)[1:] for r in write_test_snapshot(spark, folder, share=0.05, seed=7).collect()}
    every = source.orders.select("order_id").union(source.order_items.select("order_id")).union(source.payments.select("order_id")).dropna().distinct()
    expected = 0.05 * every.count()
    assert abs(len(got) - expected) <= 1 + 5 * expected**0.5
    assert set(got) == {r.order_id for r in every.where(is_drawn(F.col("order_id"), 0.05, 7)).collect()}
    want = {r.order_id: tuple(r)[1:] for r in rows_per_order(source).collect() if r.order_id in got}
    assert got == want


def test_counts_of_a_small_draw(spark):
    """Order 1 changes its buyer between extracts; line 11 names no product; order 2 has a payment only."""
    source = extracts(
        spark,
        customers=[{"id": 1, "batch": "2025_01"}, {"id": 1, "batch": "2025_01"}, {"id": 2, "batch": "2025_02"}, {"id": 3, "batch": "2025_02"}],
        products=[{"id": 1, "batch": "2025_01"}, {"id": 2, "batch": "2025_01"}],
        orders=[{"id": 1, "batch": "2025_01"}, {"id": 1, "batch": "2025_02", "customer_id": 2}],
        order_items=[{"id": 10, "batch": "2025_01"}, {"id": 10, "batch": "2025_02"}, {"id": 11, "batch": "2025_02", "product_id": None}],
        payments=[{"id": 20, "batch": "2025_01", "order_id": 2}, {"id": 21, "batch": "2025_01", "order_id": None}],
    )
    drawn = draw_orders(source, 1.0, 1)
    assert {tuple(r) for r in rows_per_order(drawn).collect()} == {(1, 2, 3, 0, 3, 1), (2, 0, 0, 1, 0, 0)}
    assert {t: drawn.table(t).count() for t in S.SOURCE_TABLES} == {"customers": 3, "products": 1, "orders": 2, "order_items": 3, "payments": 1}
    assert all(draw_orders(source, 0.0, 1).table(t).count() == 0 for t in S.SOURCE_TABLES)
