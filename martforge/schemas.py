"""Column contracts and table types of the shop warehouse.

Every source entity is declared once here: its natural key, the ordered list
of contract columns a data file must carry, and the Spark types the raw layer
stores. Raw rows add ``_batch_id`` (the extract id) and ``_loaded_at`` (one
landing instant per extract).
"""

from __future__ import annotations

from pyspark.sql import types as T

BATCH = "_batch_id"
LOADED = "_loaded_at"

# Contract columns of each source table, in their declared order.
CONTRACT_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "full_name", "email", "state", "signup_at"],
    "products": [
        "product_id", "sku", "name", "category", "brand",
        "price_cents", "cost_cents", "active",
    ],
    "orders": [
        "order_id", "customer_id", "ordered_at", "status", "channel",
        "subtotal_cents", "discount_cents", "shipping_cents", "total_cents",
        "delivered_at",
    ],
    "order_items": [
        "order_item_id", "order_id", "product_id", "quantity",
        "unit_price_cents", "line_total_cents",
    ],
    "payments": [
        "payment_id", "order_id", "method", "installments", "status",
        "amount_cents", "paid_at",
    ],
}

SOURCE_TABLES = list(CONTRACT_COLUMNS)

# Natural key of each source table (its first contract column).
NATURAL_KEYS = {name: cols[0] for name, cols in CONTRACT_COLUMNS.items()}

_L, _S, _TS, _B, _SH = T.LongType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.ShortType()

_TYPES: dict[str, dict[str, T.DataType]] = {
    "customers": {"customer_id": _L, "full_name": _S, "email": _S, "state": _S, "signup_at": _TS},
    "products": {
        "product_id": _L, "sku": _S, "name": _S, "category": _S, "brand": _S,
        "price_cents": _L, "cost_cents": _L, "active": _B,
    },
    "orders": {
        "order_id": _L, "customer_id": _L, "ordered_at": _TS, "status": _S, "channel": _S,
        "subtotal_cents": _L, "discount_cents": _L, "shipping_cents": _L, "total_cents": _L,
        "delivered_at": _TS,
    },
    "order_items": {
        "order_item_id": _L, "order_id": _L, "product_id": _L, "quantity": _L,
        "unit_price_cents": _L, "line_total_cents": _L,
    },
    "payments": {
        "payment_id": _L, "order_id": _L, "method": _S, "installments": _SH, "status": _S,
        "amount_cents": _L, "paid_at": _TS,
    },
}


def contract_schema(table: str) -> T.StructType:
    """Schema of a source data file: contract columns only."""
    return T.StructType(
        [T.StructField(c, _TYPES[table][c], c != NATURAL_KEYS[table]) for c in CONTRACT_COLUMNS[table]]
    )


def raw_schema(table: str) -> T.StructType:
    """Schema of the raw layer: contract columns plus extract id and landing time."""
    return T.StructType(
        contract_schema(table).fields
        + [T.StructField(BATCH, _S, False), T.StructField(LOADED, _TS, False)]
    )


def raw_columns(table: str) -> list[str]:
    return CONTRACT_COLUMNS[table] + [BATCH, LOADED]


# Mart tables, as written by the builds.
DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month", "day", "iso_weekday", "is_weekend",
]
DIM_CUSTOMER_ATTRS = ["full_name", "email", "state", "signup_at"]
DIM_PRODUCT_ATTRS = ["sku", "name", "category", "brand", "price_cents", "cost_cents", "active"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", *DIM_CUSTOMER_ATTRS, "updated_at"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", *DIM_PRODUCT_ATTRS, "updated_at"]
FACT_ORDERS_COLUMNS = [
    "order_id", "date_key", "customer_key", "status", "channel", "item_count",
    "subtotal_cents", "discount_cents", "shipping_cents", "total_cents",
    "payment_method", "payment_status", "installments",
    "ordered_at", "paid_at", "delivered_at", "delivery_days", BATCH,
]
FACT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "date_key", "customer_key", "product_key",
    "quantity", "unit_price_cents", "line_total_cents", "line_cost_cents",
    "gross_margin_cents", BATCH,
]
# The column that identifies a row of each mart table across builds.
MART_KEYS = {
    "dim_date": "date_key", "dim_customer": "customer_id", "dim_product": "product_id",
    "fact_orders": "order_id", "fact_order_items": "order_item_id",
}
MART_TABLES = list(MART_KEYS)

# Order columns a fact row cannot do without; a kept raw order lacking one fails its extract.
ORDER_REQUIRED = [
    "ordered_at", "status", "subtotal_cents", "discount_cents", "shipping_cents", "total_cents",
]

UNKNOWN_KEY = -1

CHECK_STRUCT = T.StructType([
    T.StructField("check", _S), T.StructField("source", _L),
    T.StructField("mart", _L), T.StructField("ok", _B),
])
ROW_COUNT_STRUCT = T.StructType([T.StructField("table_name", _S), T.StructField("rows", _L)])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", _L, False),
    T.StructField("batch_id", _S, False),
    T.StructField("load_method", _S, False),
    T.StructField("status", _S, False),
    T.StructField("started_at", _TS, False),
    T.StructField("finished_at", _TS),
    T.StructField("load_seconds", T.DoubleType()),
    T.StructField("transform_seconds", T.DoubleType()),
    T.StructField("reconcile_seconds", T.DoubleType()),
    T.StructField("row_counts", T.ArrayType(ROW_COUNT_STRUCT)),
    T.StructField("checks", T.ArrayType(CHECK_STRUCT)),
    T.StructField("error", _S),
])

EXTRACT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", _L, False),
    T.StructField("batch_id", _S, False),
    T.StructField("table_name", _S, False),
    T.StructField("file_name", _S, False),
    T.StructField("column_names", T.ArrayType(_S)),
    T.StructField("row_count", _L),
    T.StructField("size_bytes", _L, False),
    T.StructField("written_at", _TS, False),
])
