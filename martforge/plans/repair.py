"""Mend facts whose customer, product or order arrived after them.

A build can only look up what its extract and the earlier ones brought. Rows that came too early point at the
Unknown member, and lines without their order are not loaded at all. Once the missing rows are there, one repair
sets these facts right without applying any extract again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.operators.dedup import keep_one_per_key
from martforge.plans.job import publish_tables
from martforge.plans.mart import apply_lines, failed_extracts, kept_rows
from martforge.plans.states import store_mart
from martforge.plans.warehouse import Warehouse
from martforge.sources.tables import read_extracts

_AMOUNTS = ["quantity", "unit_price_cents", "line_total_cents"]


def _late_orders(orders: DataFrame, raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts of unknown buyers with the customer that their raw row names, if known by now."""
    lost = orders.where(F.col("customer_key") == S.UNKNOWN_KEY)
    named = kept_rows(raw_orders.join(lost.select("order_id", S.BATCH), ["order_id", S.BATCH], "left_semi"), "order_id")
    found = named.select("order_id", "customer_id").join(customers.select("customer_id", "customer_key"), "customer_id")
    return lost.drop("customer_key").join(found.where(F.col("customer_key") != S.UNKNOWN_KEY), "order_id").select(orders.columns)


def repair_references(wh: Warehouse) -> DataFrame:
    """Repair both fact tables, publish them together and return one row per fact changed or loaded.

    In this order: unknown buyers of orders; unknown buyers of lines, from their order; unknown products of
    lines, with their present cost; lines that had no order when they came, from the latest extract that holds
    them complete. A second repair finds nothing to do.
    """
    mart, raw, version = wh.mart(), wh.raw_extracts(), wh.new_version()
    wh.write("mart", "fact_orders", version, _late_orders(mart["fact_orders"], raw.orders, mart["dim_customer"]))
    orders = wh.mart_table("fact_orders", unpublished=version)

    # A repaired line is built again, by the usual rules, from the raw row behind it.
    usable = raw.order_items.where(~F.col(S.BATCH).isin(failed_extracts(raw.orders)))
    lines = mart["fact_order_items"]
    absent = usable.dropna(subset=_AMOUNTS).join(lines, "order_item_id", "left_anti").join(orders, "order_id", "left_semi")
    absent = keep_one_per_key(absent, ["order_item_id"], prefer=[S.BATCH, S.LOADED])
    loaded = apply_lines(absent, orders, mart["dim_product"]).withColumn("loaded", F.lit(True))

    unknown = lines.where((F.col("product_key") == S.UNKNOWN_KEY) | (F.col("customer_key") == S.UNKNOWN_KEY))
    rows = usable.join(unknown.select("order_item_id", "order_id", S.BATCH), ["order_item_id", "order_id", S.BATCH], "left_semi")
    now = apply_lines(kept_rows(rows, "order_item_id"), orders, mart["dim_product"]).select(
        "order_item_id", F.col("customer_key").alias("_customer"), F.col("product_key").alias("_product"), F.col("line_cost_cents").alias("_cost"),
    )
    buyer = F.when(F.col("customer_key") == S.UNKNOWN_KEY, F.col("_customer")).otherwise(F.col("customer_key"))
    new_product = (F.col("product_key") == S.UNKNOWN_KEY) & (F.col("_product") != S.UNKNOWN_KEY)
    cost = F.when(new_product, F.col("_cost")).otherwise(F.col("line_cost_cents"))
    mended = unknown.join(now, "order_item_id").where(new_product | (buyer != F.col("customer_key"))).withColumns({
        "customer_key": buyer, "product_key": F.when(new_product, F.col("_product")).otherwise(F.col("product_key")),
        "line_cost_cents": cost, "gross_margin_cents": F.when(new_product, F.col("line_total_cents") - cost).otherwise(F.col("gross_margin_cents")),
    }).withColumn("loaded", F.lit(False))
    changed = loaded.unionByName(mended.select(loaded.columns))
    wh.write("mart", "fact_order_items", version, changed.select(S.FACT_ORDER_ITEMS_COLUMNS))
    publish_tables(wh, version, ["fact_orders", "fact_order_items"])

    written = {t: wh.rows("mart", t, [version]) for t in ("fact_orders", "fact_order_items")}
    customers = mart["dim_customer"].select("customer_key", "customer_id")
    products = mart["dim_product"].select("product_key", "product_id")
    none = F.lit(None).cast("long")
    return written["fact_orders"].join(customers, "customer_key").select(
        F.lit("fact_orders").alias("table_name"), F.col("order_id").alias("row_id"), F.lit(False).alias("loaded"),
        "customer_id", none.alias("product_id"), none.alias("gross_margin_cents"),
    ).unionByName(
        written["fact_order_items"].join(customers, "customer_key").join(products, "product_key")
        .join(lines.select("order_item_id", F.lit(False).alias("new")), "order_item_id", "left").select(
            F.lit("fact_order_items").alias("table_name"), F.col("order_item_id").alias("row_id"),
            F.coalesce("new", F.lit(True)).alias("loaded"), "customer_id", "product_id", "gross_margin_cents",
        )
    )


def repair_late_references(spark: SparkSession, folder: str) -> DataFrame:
    """Store the mart of all extracts and repair it."""
    return repair_references(store_mart(spark, read_extracts(spark, folder)))
