"""Build the mart with incomplete rows set aside, so that a missing value doesn't fail its whole extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.job import publish_mart
from martforge.plans.mart import kept_rows, placed_lines, replay_mart
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.sources.tables import Extracts, read_extracts

REQUIRED = {"orders": S.ORDER_REQUIRED, "order_items": ["quantity", "unit_price_cents", "line_total_cents"]}

# Reference SQL (tables registered as views under their own names).
LOAD_WITH_QUARANTINE_SQL = f"""
WITH o AS (SELECT *, {" OR ".join(f"{c} IS NULL" for c in REQUIRED["orders"])} AS aside FROM shop_orders),
l AS (SELECT *, {" OR ".join(f"{c} IS NULL" for c in REQUIRED["order_items"])} AS aside FROM shop_order_items),
per_order AS (
  SELECT _batch_id, order_id, count_if(aside) AS aside, bool_and(aside) AS lost FROM o GROUP BY ALL
),
orders AS (
  SELECT _batch_id, sum(aside) AS aside, count_if(NOT lost) AS loaded, count_if(lost) AS lost FROM per_order GROUP BY ALL
),
first_loaded AS (SELECT order_id, min(_batch_id) AS since FROM per_order WHERE NOT lost GROUP BY ALL),
kept_lines AS (
  SELECT _batch_id, order_id FROM l WHERE NOT aside
  QUALIFY row_number() OVER (
    PARTITION BY _batch_id, order_item_id ORDER BY _loaded_at DESC NULLS LAST, order_id DESC NULLS LAST) = 1
),
lines AS (
  SELECT k._batch_id, count(*) AS loaded FROM kept_lines k JOIN first_loaded f
  ON k.order_id = f.order_id AND f.since <= k._batch_id GROUP BY ALL
),
line_rows AS (SELECT _batch_id, count_if(aside) AS aside FROM l GROUP BY ALL)
SELECT _batch_id, CAST(coalesce(orders.aside, 0) AS BIGINT) AS order_rows_aside,
       coalesce(line_rows.aside, 0) AS line_rows_aside, coalesce(orders.loaded, 0) AS orders_loaded,
       coalesce(orders.lost, 0) AS orders_lost, coalesce(lines.loaded, 0) AS lines_loaded
FROM orders FULL JOIN line_rows USING (_batch_id) LEFT JOIN lines USING (_batch_id)
"""


def missing_columns(table: str) -> Column:
    """The names of a row's required columns that are NULL."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[table]]))


def written_ids(complete: Extracts) -> tuple[DataFrame, DataFrame]:
    """The ids of the orders and lines that each extract wrote, found by ids alone instead of building the facts again.

    No complete order is refused, so all were written; of the lines, those whose order was there by then.
    """
    orders = complete.orders.where(F.col(S.BATCH).isNotNull()).select(S.BATCH, "order_id").distinct()
    # The landing time and then the order id decide which row of a line is kept, so the other columns aren't needed.
    lines = kept_rows(complete.order_items.select("order_item_id", "order_id", S.BATCH, S.LOADED), "order_item_id")
    return orders, placed_lines(lines, orders.withColumn("written", F.lit(True)), ["written"])


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart of all complete rows and store the others with the names of their missing columns.

    Per extract: rows set aside, orders and lines that it wrote, and orders lost because all their rows
    there were incomplete. A lost order keeps the fact that an earlier extract gave it.
    """
    wh = Warehouse(spark, new_warehouse_root(spark))
    source = read_extracts(spark, folder)
    aside, counts = {}, []
    for table in REQUIRED:
        rows = source.table(table).withColumn("missing", missing_columns(table)).where("size(missing) > 0")
        path = f"{wh.root}/quarantine/{table}"
        rows.write.parquet(path)
        aside[table] = spark.read.schema(rows.schema).parquet(path)
    complete = source.map(lambda t, rows: rows.dropna(subset=REQUIRED[t]) if t in REQUIRED else rows)
    publish_mart(wh, replay_mart(complete))

    orders, lines = written_ids(complete)
    lost = aside["orders"].select(S.BATCH, "order_id").distinct().join(orders, [S.BATCH, "order_id"], "left_anti")
    for name, rows in {
        "order_rows_aside": aside["orders"], "line_rows_aside": aside["order_items"],
        "orders_loaded": orders, "orders_lost": lost, "lines_loaded": lines,
    }.items():
        counts.append(rows.groupBy(S.BATCH).agg(F.count("*").alias("n")).withColumn("measure", F.lit(name)))
    extracts = source.orders.select(S.BATCH).union(source.order_items.select(S.BATCH)).distinct()
    result = extracts.select(S.BATCH, F.lit(0).cast("long").alias("n"), F.lit("orders_loaded").alias("measure"))
    for part in counts:
        result = result.unionByName(part)
    measures = ["order_rows_aside", "line_rows_aside", "orders_loaded", "orders_lost", "lines_loaded"]
    return result.groupBy(S.BATCH).pivot("measure", measures).agg(F.sum("n")).fillna(0)
