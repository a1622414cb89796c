"""Explain what reconciliation found: the rows behind each difference and where their missing part turns up.

A line without an order, or a fact without its customer or product, is usually early: the extract that brings
the missing row comes later. Knowing that extract tells whether to wait, to reload or to ask the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.operators.asof import first_after
from martforge.plans.mart import replay_mart
from martforge.session import tune
from martforge.sources.tables import Extracts, read_extracts


def explain_failed_checks_from(source: Extracts) -> DataFrame:
    """One row per extract, check and row behind a difference of three checks:

    * ``items_row_count``: lines that got no fact, because they name no order or none that existed then;
    * ``items_unknown_product``, ``orders_unknown_customer``: facts that point at the Unknown member.

    ``missing_id`` is what the row names and the mart did not have, and ``found_in`` the next extract that
    holds it. Extracts whose build failed were never checked and are left out.
    """
    mart = replay_mart(source)
    checked = ~F.col(S.BATCH).isin(mart.failed) if mart.failed else F.lit(True)

    facts = mart.line_versions.select("order_item_id", S.BATCH, "product_key")
    lines = mart.kept_lines.where(checked).join(facts, ["order_item_id", S.BATCH], "left")
    lost = lines.where(F.col("product_key").isNull())
    unknown_product = lines.where(F.col("product_key") == S.UNKNOWN_KEY)
    unknown_customer = mart.kept_orders.where(checked).join(
        mart.order_versions.where(F.col("customer_key") == S.UNKNOWN_KEY).select("order_id", S.BATCH), ["order_id", S.BATCH]
    )

    def explained(check: str, rows: DataFrame, row: str, missing: str, cents: str, holders: DataFrame) -> DataFrame:
        behind = rows.select(
            S.BATCH, F.lit(check).alias("check"), F.col(row).alias("row_id"), F.col(missing).alias("missing_id"),
            F.col(cents).alias("cents"),
        )
        holders = holders.select(F.col(missing).alias("missing_id"), S.BATCH)
        return first_after(behind, holders, "missing_id", S.BATCH, "found_in")

    rows = explained("items_row_count", lost, "order_item_id", "order_id", "line_total_cents", source.orders)
    rows = rows.unionByName(explained(
        "items_unknown_product", unknown_product, "order_item_id", "product_id", "line_total_cents", source.products
    )).unionByName(explained(
        "orders_unknown_customer", unknown_customer, "order_id", "customer_id", "total_cents", source.customers
    ))
    return rows.select(F.col(S.BATCH).alias("batch_id"), "check", "row_id", "missing_id", "cents", "found_in")


def explain_failed_checks(spark: SparkSession, folder: str) -> DataFrame:
    return explain_failed_checks_from(read_extracts(tune(spark), folder))
