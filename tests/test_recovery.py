"""Corrected extracts come back without undoing newer loads; erased customers never come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from small import extracts, moment

from martforge import schemas as S
from martforge.plans.erasure import erase_customers, inactive_customers, rebuild_customers
from martforge.plans.job import Rules, run_all, utc_now
from martforge.plans.mart import replay_mart
from martforge.plans.recovery import recover_extracts, recover_rejected_extracts, rejected_runs
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.sources.tables import read_extracts


def listing(spark, sound: list[str], drifted: list[str]):
    """One data file of orders per extract; a drifted one lacks every column but two."""
    at = dt.datetime(2025, 1, 1)
    rows = [
        (i, f"snap_{b}", "orders", "part-0.parquet", ["order_id", "coupon"] if b in drifted else S.CONTRACT_COLUMNS["orders"], 1, 1, at)
        for i, b in enumerate(sound + drifted)
    ]
    return spark.createDataFrame(rows, S.EXTRACT_FILES_SCHEMA)


def test_a_recovered_extract_fills_gaps_only(spark):
    """Extracts 02 and 04 are rejected at first. The second can't be built after its correction, either."""
    source = extracts(
        spark,
        customers=[
            {"id": 1, "batch": "2025_01"}, {"id": 1, "batch": "2025_02", "state": "RJ"}, {"id": 2, "batch": "2025_02", "state": "BA"},
            {"id": 2, "batch": "2025_03", "state": "CE"}, {"id": 3, "batch": "2025_02"}, {"id": 4, "batch": "2025_04"},
        ],
        products=[{"id": 1, "batch": "2025_01"}],
        orders=[
            {"id": 1, "batch": "2025_01"}, {"id": 1, "batch": "2025_02", "status": "sent"}, {"id": 2, "batch": "2025_02"},
            {"id": 2, "batch": "2025_03"}, {"id": 3, "batch": "2025_02", "customer_id": 3, "ordered_at": moment("2025-01-12")},
            {"id": 4, "batch": "2025_04", "status": None},
        ],
        order_items=[
            {"id": 10, "batch": "2025_01"}, {"id": 10, "batch": "2025_02", "quantity": 2}, {"id": 11, "batch": "2025_02", "order_id": 2},
            {"id": 11, "batch": "2025_03", "order_id": 2}, {"id": 12, "batch": "2025_02", "order_id": 3}, {"id": 13, "batch": "2025_02", "order_id": 9},
            {"id": 14, "batch": "2025_02", "order_id": 9}, {"id": 14, "batch": "2025_02", "order_id": 3, "quantity": 1},
        ],
    )
    wh = Warehouse(spark, new_warehouse_root(spark, "recovery"))
    run_all(wh, source, listing(spark, ["2025_01", "2025_03"], ["2025_02", "2025_04"]), rules=Rules(placed_lines=True))
    assert rejected_runs(wh) == ["snap_2025_02", "snap_2025_04"]
    got = {(r.batch_id, r.table_name): tuple(r)[2:] for r in recover_extracts(wh, source, rejected_runs(wh)).collect()}
    assert got == {("snap_2025_02", t): n for t, n in {
        "dim_date": (2, 0, 1, 0), "dim_customer": (1, 1, 1, 0), "dim_product": (0, 0, 0, 0), "fact_orders": (1, 1, 1, 0),
        "fact_order_items": (2, 1, 1, 1),
    }.items()}

    mart = wh.mart()
    assert {(r.order_id, r._batch_id[-2:], r.status) for r in mart["fact_orders"].collect()} == {(1, "02", "sent"), (2, "03", "paid"), (3, "02", "paid")}
    assert {r.customer_id: r.state for r in mart["dim_customer"].collect()} == {-1: None, 1: "RJ", 2: "CE", 3: "SP"}
    lines = {r.order_item_id: (r.order_id, r._batch_id[-2:]) for r in mart["fact_order_items"].collect()}
    assert lines == {10: (1, "02"), 11: (2, "03"), 12: (3, "02"), 14: (3, "02")}
    runs = wh.runs().groupBy("batch_id").agg(F.count_distinct("run_id").alias("runs")).collect()
    assert {r.batch_id[-2:]: r.runs for r in runs} == {"01": 1, "02": 2, "03": 1, "04": 2}
    assert rejected_runs(wh) == [] and recover_extracts(wh, source, []).count() == 0


def test_recovered_keys_are_all_accounted_for(spark, odd_complete):
    got = {(r.batch_id, r.table_name): r for r in recover_rejected_extracts(spark, odd_complete).collect()}
    source, batches = read_extracts(spark, odd_complete), {b for b, _ in got}
    assert len(got) == len(batches) * len(S.MART_TABLES) > 0
    for table, key in list(S.MART_KEYS.items())[1:]:
        raw = source.table({"dim_customer": "customers", "dim_product": "products", "fact_orders": "orders", "fact_order_items": "order_items"}[table])
        keys = dict(raw.groupBy(S.BATCH).agg(F.count_distinct(key)).collect())
        assert {b: sum(tuple(got[b, table])[2:]) for b in batches} == {b: keys.get(b, 0) for b in batches}
        if table == "fact_orders":  # newer facts are those of orders that a later extract holds
            last = raw.groupBy(key).agg(F.max(S.BATCH).alias("last"))
            newer = dict(raw.select(S.BATCH, key).distinct().join(last, key).where(F.col("last") > F.col(S.BATCH)).groupBy(S.BATCH).count().collect())
            # All later extracts were applied before, but for those recovered afterwards.
            assert got[max(batches), table].kept == newer.get(max(batches), 0)


def customers_on_disk(spark, wh: Warehouse) -> set:
    """Every customer name in any version that is stored, published or not."""
    found = [spark.read.parquet(f"{wh.root}/{t}").select("full_name") for t in ("raw/customers", "mart/dim_customer")]
    return {r.full_name for r in found[0].union(found[1]).collect()}


def test_erased_customers_stay_erased(spark):
    """Customer 1 is inactive; 2 ordered last, 3 exactly 365 days before, 4 never."""
    names = {1: "Invented One", 2: "Invented Two", 3: "Invented Three", 4: "Invented Four"}  # made up for this test
    source = extracts(
        spark,
        customers=[{"id": i, "batch": b, "full_name": n} for i, n in names.items() for b in ("2025_01", "2025_02")],
        orders=[
            {"id": 1, "batch": "2025_01", "ordered_at": moment("2024-01-10")}, {"id": 2, "batch": "2025_01", "customer_id": 2, "ordered_at": moment("2025-01-10")},
            {"id": 3, "batch": "2025_01", "customer_id": 3, "ordered_at": moment("2024-01-11")}, {"id": 4, "batch": "2025_01", "customer_id": 4, "ordered_at": None},
            {"id": 5, "batch": "2025_02", "customer_id": None, "ordered_at": moment("2024-01-01")},
        ],
    )
    inactive = inactive_customers(source.orders, 365)
    assert [r.customer_id for r in inactive.collect()] == [1]
    wh = Warehouse(spark, new_warehouse_root(spark, "erasure"))

    def land() -> None:
        staged = wh.stage({"customers": source.customers}, utc_now())
        for batch in ("snap_2025_01", "snap_2025_02"):
            wh.land(batch, staged)

    land()
    rebuild_customers(wh)
    keys = {r.customer_id: r.customer_key for r in wh.mart()["dim_customer"].collect()}
    assert "Invented One" in customers_on_disk(spark, wh)
    assert erase_customers(wh, inactive) == []
    assert customers_on_disk(spark, wh) == {None, "Unknown", *names.values()} - {"Invented One"}
    land()
    rebuild_customers(wh)
    assert "Invented One" not in customers_on_disk(spark, wh)
    rows = {r.customer_id: r for r in wh.mart()["dim_customer"].collect()}
    assert {i: r.customer_key for i, r in rows.items()} == keys
    assert (rows[1].full_name, rows[1].email, rows[1].state) == (None, None, "SP") and rows[2].full_name == "Invented Two"
    assert wh.raw("customers").count() == 8

    # A later job can't remove what earlier ones wrote: it names their folders.
    later = Warehouse(spark, wh.root)
    left = erase_customers(later, spark.createDataFrame([(2,)], "customer_id long"))
    assert {folder.split("/")[-2] for folder in left} == {"customers", "dim_customer"}
    assert {r.customer_id for r in later.mart()["dim_customer"].where("full_name IS NULL").collect()} == {1, 2}


def test_an_empty_shop_has_no_inactive_customers(spark):
    assert inactive_customers(extracts(spark).orders, 365).count() == 0
    assert replay_mart(extracts(spark)).dim_customer.count() == 1
