"""Small extracts from hand-written rows: name what matters, the rest gets a plain value."""

from __future__ import annotations

import datetime as dt

from martforge import schemas as S
from martforge.sources.tables import Extracts


def moment(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")


PLAIN = {
    "customers": {"full_name": "Ann", "email": "a@b", "state": "SP", "signup_at": moment("2024-01-01")},
    "products": {"sku": "s", "name": "n", "category": "c", "brand": "b", "price_cents": 100, "cost_cents": 10, "active": True},
    "orders": {
        "customer_id": 1, "ordered_at": moment("2025-01-10"), "status": "paid", "channel": "web", "subtotal_cents": 100,
        "discount_cents": 0, "shipping_cents": 0, "total_cents": 100, "delivered_at": None,
    },
    "order_items": {"order_id": 1, "product_id": 1, "quantity": 1, "unit_price_cents": 100, "line_total_cents": 100},
    "payments": {"order_id": 1, "method": "card", "installments": 1, "status": "paid", "amount_cents": 100, "paid_at": None},
}


def extracts(spark, **tables: list[dict]) -> Extracts:
    """Rows per table, each with ``batch`` (the extract's month, as ``2025_01``) and its id as ``id``."""
    frames = {}
    for table, plain in PLAIN.items():
        rows = []
        for row in tables.get(table, []):
            values = plain | {S.NATURAL_KEYS[table]: row["id"], S.BATCH: f"snap_{row['batch']}", S.LOADED: moment("2026-01-01")} | row
            rows.append(tuple(values[c] for c in S.raw_columns(table)))
        frames[table] = spark.createDataFrame(rows, S.raw_schema(table))
    return Extracts(**frames)
