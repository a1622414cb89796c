"""The one-pass mart build agrees with a naive extract-by-extract model on every natural key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.mart import replay_mart
from martforge.sources.tables import read_extracts
from tests.brute_mart import brute_mart


@pytest.fixture(scope="module", params=["sf0.001", "odd", "odd_complete_orders"])
def both(request, spark, data_dir, odd_complete):
    folder = odd_complete if request.param == "odd_complete_orders" else str(data_dir / request.param)
    return replay_mart(read_extracts(spark, folder)), brute_mart(folder)


def test_failed_extracts(both):
    mart, brute = both
    assert mart.failed == sorted(brute["failed"])


def test_dim_customer(both):
    mart, brute = both
    rows = mart.dim_customer.collect()
    got = {r.customer_id: tuple(r[a] for a in S.DIM_CUSTOMER_ATTRS) for r in rows}
    want = {k: tuple(v[a] for a in S.DIM_CUSTOMER_ATTRS) for k, v in brute["dim_customer"].items()}
    assert got == want
    keys = [r.customer_key for r in rows]
    assert len(set(keys)) == len(keys)
    assert all(r.customer_key > 0 for r in rows if r.customer_id != -1)


def test_dim_product(both):
    mart, brute = both
    got = {r.product_id: tuple(r[a] for a in S.DIM_PRODUCT_ATTRS) for r in mart.dim_product.collect()}
    want = {k: tuple(v[a] for a in S.DIM_PRODUCT_ATTRS) for k, v in brute["dim_product"].items()}
    assert got == want


def test_dim_date(both):
    mart, brute = both
    assert {r.full_date for r in mart.dim_date.collect()} == brute["dim_date"]


def _key_maps(mart):
    c = {r.customer_key: r.customer_id for r in mart.dim_customer.select("customer_key", "customer_id").collect()}
    p = {r.product_key: r.product_id for r in mart.dim_product.select("product_key", "product_id").collect()}
    return c, p


def test_fact_orders(both):
    mart, brute = both
    cmap, _ = _key_maps(mart)
    got = {}
    for r in mart.fact_orders.collect():
        d = r.asDict()
        d["customer_id"] = cmap[d.pop("customer_key")]
        got[r.order_id] = d
    assert set(got) == set(brute["fact_orders"])
    for oid, want in brute["fact_orders"].items():
        assert got[oid] == want, oid


def test_fact_order_items(both):
    mart, brute = both
    cmap, pmap = _key_maps(mart)
    got = {}
    for r in mart.fact_order_items.collect():
        d = r.asDict()
        d["customer_id"] = cmap[d.pop("customer_key")]
        d["product_id"] = pmap[d.pop("product_key")]
        got[r.order_item_id] = d
    assert set(got) == set(brute["fact_order_items"])
    for iid, want in brute["fact_order_items"].items():
        assert got[iid] == want, iid


def test_fact_columns_and_types(both):
    mart, _ = both
    assert mart.fact_orders.columns == S.FACT_ORDERS_COLUMNS
    assert mart.fact_order_items.columns == S.FACT_ORDER_ITEMS_COLUMNS
    assert dict(mart.fact_orders.dtypes)["delivery_days"] == "decimal(6,2)"
    assert dict(mart.dim_date.dtypes)["year"] == "smallint"


def test_keys_follow_first_extract(both):
    mart, _ = both
    dc = mart.dim_customer.where(F.col("customer_id") != -1)
    if dc.count() == 0:
        return
    assert dc.agg(F.min("customer_key")).first()[0] == 1
    assert dc.agg(F.max("customer_key")).first()[0] == dc.count()
