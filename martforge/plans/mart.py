"""The star-schema mart, computed as the state after applying every extract in order.

The warehouse job applies extracts one at a time (see ``plans.job``). Reports and checks that
only need the end state compute it here in one pass instead, with no loop over extracts:

* dimensions (type 1): each natural key's last version; keys numbered by first extract;
  updated_at from the last version that changed something (``operators.merge.scd1_replay``);
* dim_date: every day of every extract's business-date range, distinct;
* fact_orders: one version per (order, extract) with that extract's item count, chosen payment
  and the customer key as it stood then; the fact is the latest version;
* fact_order_items: each line version takes the order fact and the product as they stood at its
  extract (``operators.asof.asof_join``); lines whose order did not exist yet are skipped;
  the fact is the latest applied version.

An extract whose kept orders lack a required value writes no facts; its customers, products and
days still enter the dimensions. Per-extract versions are kept so reconciliation can compare each
extract's raw rows with the facts it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.functions.expressions import (
    business_date,
    calendar_columns,
    date_key,
    delivery_days,
    line_cost,
)
from martforge.operators.asof import asof_join
from martforge.operators.dedup import keep_one_per_key, newest_per_key
from martforge.operators.merge import scd1_replay
from martforge.sources.tables import Extracts

# Extract id of the Unknown members' seed rows: sorts before every real extract id.
SEED_BATCH = ""
SEED_TIME = "1970-01-01 00:00:00"


@dataclass
class Mart:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    # What only a replay knows. One row per (order_id, extract) / (order_item_id, extract) that an extract wrote.
    order_versions: DataFrame | None = None
    line_versions: DataFrame | None = None
    # Raw rows reduced to one per key and extract, all extracts (the reconciliation source side).
    kept_orders: DataFrame | None = None
    kept_lines: DataFrame | None = None
    # Extract ids whose facts were refused, ascending.
    failed: list[str] = field(default_factory=list)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def kept_rows(df: DataFrame, key: str) -> DataFrame:
    """One raw row per (extract, key), latest landing first; the choice every build shares."""
    return keep_one_per_key(df, [S.BATCH, key], prefer=[S.LOADED])


def failed_extracts(orders: DataFrame) -> list[str]:
    """The extracts with a kept order that lacks a value the order fact requires, ascending.

    Only an extract with such a raw row can have one, so the others are not de-duplicated for it.
    """
    missing = reduce(or_, [F.col(c).isNull() for c in S.ORDER_REQUIRED])

    def extracts(rows: DataFrame) -> list[str]:
        return sorted(r[0] for r in rows.where(missing).select(S.BATCH).distinct().collect())

    suspects = extracts(orders)
    return suspects and extracts(kept_rows(orders.where(F.col(S.BATCH).isin(suspects)), "order_id"))


def latest_payments(payments: DataFrame) -> DataFrame:
    """One payment attempt per (extract, order): latest paid_at, attempts without one last.

    Status is ignored. Ties on paid_at go to the highest payment_id. ``attempts`` counts the
    extract's rows for the order, repeats included.
    """
    p = payments.where(F.col("order_id").isNotNull())
    picked = keep_one_per_key(
        p.select(S.BATCH, "order_id", "paid_at", "payment_id", "method", "status", "installments"),
        [S.BATCH, "order_id"],
        prefer=["paid_at", "payment_id"],
        count_as="attempts",
    )
    return picked.select(
        S.BATCH, "order_id", "payment_id", "method", "status", "installments", "paid_at", "attempts"
    )


def items_per_order(order_items: DataFrame) -> DataFrame:
    """Distinct line ids per (extract, order), before de-duplication; lines without order skipped."""
    return (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy(S.BATCH, "order_id")
        .agg(F.count_distinct("order_item_id").cast("int").alias("item_count"))
    )


def _seed(df: DataFrame, values: dict) -> DataFrame:
    """A one-row frame with ``df``'s schema: the given values, NULL elsewhere."""
    spark = df.sparkSession
    cols = [
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ]
    return spark.range(1).select(*cols)


def replay_dimension(kept: DataFrame, table: str) -> DataFrame:
    """Type 1 dimension over kept source rows of every extract, Unknown member seeded."""
    nk = S.NATURAL_KEYS[table]
    if table == "customers":
        attrs, key, name_col = S.DIM_CUSTOMER_ATTRS, "customer_key", "full_name"
    else:
        attrs, key, name_col = S.DIM_PRODUCT_ATTRS, "product_key", "name"
    versions = kept.select(nk, S.BATCH, F.col(S.LOADED).alias("_changed_at"), *attrs)
    seed = _seed(
        versions,
        {nk: S.UNKNOWN_KEY, S.BATCH: SEED_BATCH, "_changed_at": SEED_TIME, name_col: "Unknown"},
    )
    return scd1_replay(
        versions.unionByName(seed), nk, S.BATCH, "_changed_at", key, attrs, S.UNKNOWN_KEY, S.UNKNOWN_KEY
    )


def build_dim_date(orders: DataFrame) -> DataFrame:
    """Every day between each extract's first and last business date of ordered_at, distinct."""
    bd = business_date("ordered_at")
    bounds = (
        orders.where(F.col("ordered_at").isNotNull())
        .groupBy(S.BATCH)
        .agg(F.min(bd).alias("lo"), F.max(bd).alias("hi"))
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d")).distinct()
    return days.select(*calendar_columns("d"))


def with_buyer(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Kept orders with the key of their customer as it stood at their extract, and their date key.

    Only ids travel to the customers and back; the other columns stay with the order's id.
    """
    cust = dim_customer.select("customer_id", F.col("customer_key").alias("_ck"), F.col("first_seq").alias("_cfirst"))
    buyers = orders.select(S.BATCH, "order_id", "customer_id").join(cust, "customer_id", "left")
    known = F.when(F.col("_cfirst") <= F.col(S.BATCH), F.col("_ck"))
    # Every order finds itself again. As an inner join, both sides share one shuffle of the raw orders.
    return orders.join(buyers.select(S.BATCH, "order_id", known.alias("_known")), [S.BATCH, "order_id"]).withColumns({
        "date_key": date_key(business_date("ordered_at")),
        "customer_key": F.coalesce("_known", F.lit(S.UNKNOWN_KEY)).cast("long"),
    })


def order_versions(
    kept_orders: DataFrame, order_items: DataFrame, payments: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Order fact rows as each extract wrote them, one per (order_id, extract)."""
    items = items_per_order(order_items)
    pay = latest_payments(payments).select(
        S.BATCH, "order_id",
        F.col("method").alias("payment_method"),
        F.col("status").alias("payment_status"),
        "installments", "paid_at",
    )
    orders = with_buyer(kept_orders, dim_customer)
    return orders.join(items, [S.BATCH, "order_id"], "left").join(pay, [S.BATCH, "order_id"], "left").select(
        "order_id", "date_key", "customer_key", "status", "channel",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("int").alias("item_count"),
        "subtotal_cents", "discount_cents", "shipping_cents", "total_cents",
        "payment_method", "payment_status", "installments",
        "ordered_at", "paid_at", "delivered_at",
        delivery_days("ordered_at", "delivered_at").alias("delivery_days"),
        S.BATCH,
    )


def placed_lines(kept_lines: DataFrame, orders_written: DataFrame, values: list[str]) -> DataFrame:
    """Lines with the values of their order as it stood after their extract; lines without an order by then are skipped."""
    lines = kept_lines.where(F.col("order_id").isNotNull())
    return asof_join(lines, orders_written, "order_id", S.BATCH, values).where("found").drop("found")


def line_versions(
    kept_lines: DataFrame, orders_written: DataFrame, kept_products: DataFrame, dim_product: DataFrame, newest: bool = False
) -> DataFrame:
    """Line fact rows as each extract wrote them, one per (order_item_id, extract), or only the ``newest`` of each line.

    A line joins the order fact as it stood after its extract (the latest order version at or
    before it); without one it is skipped. Product key and unit cost are the product's as of the
    same extract; an unknown product gives key -1 and cost 0.

    Only ids travel to the orders and products and back; the amounts stay with the line's id.
    """
    # Always true of raw lines. Said once for both uses of them, it lets these share one shuffle.
    kept_lines = kept_lines.where(F.col(S.BATCH).isNotNull() & F.col("order_item_id").isNotNull())
    ids = kept_lines.select(S.BATCH, "order_item_id", "order_id", "product_id")
    placed = placed_lines(ids, orders_written, ["date_key", "customer_key"])
    if newest:
        placed = newest_per_key(placed, "order_item_id", S.BATCH)
    keys = dim_product.select("product_id", "product_key")
    prod = kept_products.select("product_id", S.BATCH, "cost_cents")
    prod = prod.unionByName(_seed(prod, {"product_id": S.UNKNOWN_KEY, S.BATCH: SEED_BATCH}))
    prod = prod.join(keys, "product_id")
    found = asof_join(placed, prod, "product_id", S.BATCH, ["product_key", "cost_cents"])
    j = kept_lines.join(found.drop("order_id", "product_id", "found"), [S.BATCH, "order_item_id"])
    cost = line_cost("quantity", "cost_cents")
    return j.select(
        "order_item_id", "order_id", "date_key", "customer_key",
        F.coalesce(F.col("product_key"), F.lit(S.UNKNOWN_KEY)).cast("long").alias("product_key"),
        "quantity", "unit_price_cents", "line_total_cents",
        cost.alias("line_cost_cents"),
        (F.col("line_total_cents") - cost).alias("gross_margin_cents"),
        S.BATCH,
    )


def replay_mart(ex: Extracts) -> Mart:
    """The mart after applying every extract of ``ex`` in ascending extract-id order."""
    kept_orders_all = kept_rows(ex.orders, "order_id")
    kept_lines_all = kept_rows(ex.order_items, "order_item_id")
    # At most one id per extract, found once: as part of every fact's plan it would be found again.
    failed = failed_extracts(ex.orders)
    accepted = ~F.col(S.BATCH).isin(failed) if failed else F.lit(True)

    kept_customers = kept_rows(ex.customers, "customer_id")
    kept_products = kept_rows(ex.products, "product_id")
    dim_customer = replay_dimension(kept_customers, "customers")
    dim_product = replay_dimension(kept_products, "products")
    dim_date = build_dim_date(ex.orders)

    kept_orders = kept_orders_all.where(accepted)
    ov = order_versions(kept_orders, ex.order_items.where(accepted), ex.payments.where(accepted), dim_customer)
    kept_lines = kept_lines_all.where(accepted)
    # Lines take only the day and the buyer of their order, which need neither its payments nor its items.
    lines_of = kept_lines, with_buyer(kept_orders, dim_customer), kept_products, dim_product
    lv = line_versions(*lines_of)

    # Ids alone tell an order's last extract, so that its versions aren't shuffled again to find the newest.
    last = ex.orders.where(accepted).groupBy("order_id").agg(F.max(S.BATCH).alias(S.BATCH))
    fact_orders = ov.join(last, [S.BATCH, "order_id"]).select(*S.FACT_ORDERS_COLUMNS)
    fact_items = line_versions(*lines_of, newest=True).select(*S.FACT_ORDER_ITEMS_COLUMNS)
    return Mart(
        dim_date=dim_date,
        dim_customer=dim_customer.select(*S.DIM_CUSTOMER_COLUMNS),
        dim_product=dim_product.select(*S.DIM_PRODUCT_COLUMNS),
        fact_orders=fact_orders,
        fact_order_items=fact_items,
        order_versions=ov,
        line_versions=lv,
        kept_orders=kept_orders_all,
        kept_lines=kept_lines_all,
        failed=failed,
    )


def apply_lines(kept_lines: DataFrame, fact_orders_now: DataFrame, dim_product_now: DataFrame) -> DataFrame:
    """Line fact rows one extract writes against the current order fact and product dimension.

    Lines without an order fact are skipped.
    """
    orders = fact_orders_now.select("order_id", "date_key", "customer_key")
    return line_facts(kept_lines.where(F.col("order_id").isNotNull()).join(orders, "order_id"), dim_product_now)


def line_facts(placed_lines: DataFrame, dim_product_now: DataFrame) -> DataFrame:
    """Line fact rows of lines that have the day and buyer of their order. Unknown or NULL products give key -1 and cost 0."""
    prods = dim_product_now.select("product_id", "product_key", F.col("cost_cents").alias("_unit_cost"))
    j = placed_lines.join(prods, "product_id", "left")
    cost = line_cost("quantity", "_unit_cost")
    return j.select(
        "order_item_id", "order_id", "date_key", "customer_key",
        F.coalesce(F.col("product_key"), F.lit(S.UNKNOWN_KEY)).cast("long").alias("product_key"),
        "quantity", "unit_price_cents", "line_total_cents",
        cost.alias("line_cost_cents"),
        (F.col("line_total_cents") - cost).alias("gross_margin_cents"),
        S.BATCH,
    )
