"""Margins at the cost that held when a line was sold.

The mart values a line at the cost known when its extract was loaded, so a re-sent line takes a later cost.
The product history restates it: one row per product and cost, with the months in which that cost held.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.functions.expressions import exact_sum
from martforge.operators.asof import asof_lookup
from martforge.plans.mart import Mart, kept_rows, replay_mart
from martforge.session import checkpoint_dir, tune
from martforge.sources.tables import read_extracts


def covered_month(extract: str) -> F.Column:
    """The month that an extract covers as yyyymm, from an id that ends with its year and month."""
    return F.regexp_replace(F.regexp_extract(extract, r"(\d{4}_\d{2})$", 1), "_", "").try_cast("int")


def product_history_from(products: DataFrame) -> DataFrame:
    """One row per product and extract that holds it: its cost, and the first and last month (yyyymm) it held.

    A cost holds until the month before the next extract with the product; the last one has no last month.
    """
    month = covered_month(S.BATCH)
    given = kept_rows(products, "product_id").select("product_id", month.alias("first_month"), S.BATCH, "cost_cents")
    # Two extracts of one month: the later one counts.
    per_month = given.where("first_month IS NOT NULL").groupBy("product_id", "first_month").agg(
        F.max_by("cost_cents", S.BATCH).alias("cost_cents")
    )
    following = F.lead("first_month").over(Window.partitionBy("product_id").orderBy("first_month"))
    last = F.when(following % 100 == 1, following - 89).otherwise(following - 1)
    return per_month.select("product_id", "first_month", last.alias("last_month"), "cost_cents")


def margin_at_cost_when_sold_from(mart: Mart, history: DataFrame) -> DataFrame:
    """Per product with line facts: its revenue and its margin in the mart and at the cost when sold.

    A sale before a product's first known month takes its first cost, and an unknown cost counts 0. Each
    product and month of sale is looked up once, so lines meet one cost, never the whole history.
    """
    first = F.min("first_month").over(Window.partitionBy("product_id"))
    since = F.when(F.col("first_month") == first, 0).otherwise(F.col("first_month"))
    costs = history.select("product_id", since.cast("int").alias("month"), F.coalesce("cost_cents", F.lit(0)).alias("cost"))
    products = mart.dim_product.where(F.col("product_key") != S.UNKNOWN_KEY).select("product_key", "product_id")
    lines = mart.fact_order_items.join(products, "product_key").withColumn("month", F.floor(F.col("date_key") / 100).cast("int"))
    when_sold = asof_lookup(lines, costs, "product_id", "month", ["cost"])
    at_cost = F.col("quantity") * F.coalesce("cost", F.lit(0))
    return lines.join(when_sold, ["product_id", "month"], "left").groupBy("product_id").agg(
        F.count("*").alias("lines"), exact_sum("line_total_cents").alias("revenue_cents"),
        exact_sum("gross_margin_cents").alias("mart_margin_cents"),
        (exact_sum("line_total_cents") - exact_sum(at_cost)).cast("decimal(38,0)").alias("sold_margin_cents"),
        F.count_if(F.col("line_cost_cents") != F.coalesce(at_cost, F.lit(0))).alias("changed_lines"),
    )


def margin_at_cost_when_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product history as a table and restate every product's margin with it."""
    source = read_extracts(tune(spark), folder)
    path = f"{checkpoint_dir(spark).rstrip('/')}/product-history-{uuid.uuid4().hex[:12]}"
    history = product_history_from(source.products)
    history.write.parquet(path)
    return margin_at_cost_when_sold_from(replay_mart(source), spark.read.schema(history.schema).parquet(path))
