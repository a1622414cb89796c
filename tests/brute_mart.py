"""A plain-Python model of the mart build, applying extracts one at a time.

It follows the build rules literally (per extract: keep one row per key, upsert
dimensions, extend the calendar, refuse the facts if a kept order lacks a required value, upsert order facts,
then line facts against the order facts as they stand). It is deliberately naive and only meant
for the small test folders; the Spark build must agree with it on every natural key.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

from martforge import schemas as S

UTC = dt.timezone.utc


def _rows(folder: str, table: str) -> list[dict]:
    t = pq.read_table(f"{folder}/shop_{table}.parquet", columns=S.raw_columns(table))
    rows = t.to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return rows


def _order_key(values) -> tuple:
    """Greatest-row order with NULL lowest, as a struct comparison does."""
    return tuple((0,) if v is None else (1, v) for v in values)


def keep_one(rows: list[dict], key: str, table: str, prefer: tuple = (S.LOADED,)) -> dict:
    """Per key value, the greatest row by (prefer..., other columns in table order)."""
    cols = [c for c in S.raw_columns(table) if c not in (key, S.BATCH)]
    out: dict = {}
    for r in rows:
        k = r[key]
        rank = _order_key([r[p] for p in prefer] + [r[c] for c in cols])
        if k not in out or rank > out[k][0]:
            out[k] = (rank, r)
    return {k: v[1] for k, v in out.items()}


def business_date(ts: dt.datetime) -> dt.date:
    return (ts - dt.timedelta(hours=3)).date()


def date_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def delivery_days(a, b):
    from decimal import ROUND_HALF_UP, Decimal

    if a is None or b is None:
        return None
    micros = (b - a) // dt.timedelta(microseconds=1)
    return (Decimal(micros) / Decimal(86_400_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_mart(folder: str) -> dict:
    data = {t: _rows(folder, t) for t in S.SOURCE_TABLES}
    by_batch = {t: defaultdict(list) for t in S.SOURCE_TABLES}
    for t, rows in data.items():
        for r in rows:
            by_batch[t][r[S.BATCH]].append(r)
    batches = sorted(set().union(*[set(b) for b in by_batch.values()]))

    dim_c = {-1: {"key": -1, "full_name": "Unknown", "email": None, "state": None, "signup_at": None}}
    dim_p = {-1: {"key": -1, "name": "Unknown", **{a: None for a in S.DIM_PRODUCT_ATTRS if a != "name"}}}
    next_c = next_p = 1
    days: set = set()
    fact_o: dict = {}
    fact_i: dict = {}
    failed = []
    for b in batches:
        orders = keep_one(by_batch["orders"][b], "order_id", "orders")
        for cid, r in sorted(keep_one(by_batch["customers"][b], "customer_id", "customers").items()):
            attrs = {a: r[a] for a in S.DIM_CUSTOMER_ATTRS}
            if cid in dim_c:
                dim_c[cid].update(attrs)
            else:
                dim_c[cid] = {"key": next_c, **attrs}
                next_c += 1
        for pid, r in sorted(keep_one(by_batch["products"][b], "product_id", "products").items()):
            attrs = {a: r[a] for a in S.DIM_PRODUCT_ATTRS}
            if pid in dim_p:
                dim_p[pid].update(attrs)
            else:
                dim_p[pid] = {"key": next_p, **attrs}
                next_p += 1
        bds = [business_date(r["ordered_at"]) for r in by_batch["orders"][b] if r["ordered_at"] is not None]
        if bds:
            d, hi = min(bds), max(bds)
            while d <= hi:
                days.add(d)
                d += dt.timedelta(days=1)
        if any(any(o[c] is None for c in S.ORDER_REQUIRED) for o in orders.values()):
            failed.append(b)
            continue
        item_ids = defaultdict(set)
        for r in by_batch["order_items"][b]:
            if r["order_id"] is not None:
                item_ids[r["order_id"]].add(r["order_item_id"])
        pays: dict = {}
        for r in by_batch["payments"][b]:
            if r["order_id"] is None:
                continue
            rank = _order_key([r["paid_at"], r["payment_id"], r["method"], r["status"], r["installments"]])
            if r["order_id"] not in pays or rank > pays[r["order_id"]][0]:
                pays[r["order_id"]] = (rank, r)
        for oid, o in orders.items():
            p = pays.get(oid, (None, {}))[1]
            cid = o["customer_id"]
            fact_o[oid] = {
                "order_id": oid,
                "date_key": date_key(business_date(o["ordered_at"])),
                "customer_id": cid if cid in dim_c and cid is not None else -1,
                "status": o["status"], "channel": o["channel"],
                "item_count": len(item_ids.get(oid, ())),
                **{c: o[c] for c in ["subtotal_cents", "discount_cents", "shipping_cents", "total_cents"]},
                "payment_method": p.get("method"), "payment_status": p.get("status"),
                "installments": p.get("installments"),
                "ordered_at": o["ordered_at"], "paid_at": p.get("paid_at"), "delivered_at": o["delivered_at"],
                "delivery_days": delivery_days(o["ordered_at"], o["delivered_at"]),
                S.BATCH: b,
            }
        for iid, r in keep_one(by_batch["order_items"][b], "order_item_id", "order_items").items():
            if r["order_id"] is None or r["order_id"] not in fact_o:
                continue
            o = fact_o[r["order_id"]]
            pid = r["product_id"]
            known = pid is not None and pid in dim_p
            unit_cost = dim_p[pid]["cost_cents"] if known else None
            cost = (r["quantity"] * (unit_cost or 0)) if r["quantity"] is not None else 0
            fact_i[iid] = {
                "order_item_id": iid, "order_id": r["order_id"], "date_key": o["date_key"],
                "customer_id": o["customer_id"], "product_id": pid if known else -1,
                "quantity": r["quantity"], "unit_price_cents": r["unit_price_cents"],
                "line_total_cents": r["line_total_cents"], "line_cost_cents": cost,
                "gross_margin_cents": None if r["line_total_cents"] is None else r["line_total_cents"] - cost,
                S.BATCH: b,
            }
    return {"dim_customer": dim_c, "dim_product": dim_p, "dim_date": days,
            "fact_orders": fact_o, "fact_order_items": fact_i, "failed": failed}
