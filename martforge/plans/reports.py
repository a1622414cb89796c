"""Business reports over the star-schema mart.

Each ``*_from`` function takes a ``Mart`` (see ``plans.mart``) and returns a lazy DataFrame.
The same-named function taking ``(spark, folder)`` reads a snapshot folder, replays its extracts
into the mart and runs the report; Catalyst prunes the parts of the mart a report never reads.

Joins of facts to a dimension aggregate the facts to the dimension's grain first, so the hot
member (a shared guest account, a best-selling product) is combined map-side and the join is
dimension-sized. dim_date is broadcast: it holds one row per calendar day of the extracts'
ranges, bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.functions.expressions import (
    cents_to_units,
    date_key_month,
    date_key_year,
    exact_sum,
    margin_percent,
    ratio,
    round_ratio,
)
from martforge.operators.rank import cut_values
from martforge.plans.mart import Mart, replay_mart
from martforge.session import checkpoint_dir, tune
from martforge.sources.tables import read_extracts


def mart_of(spark: SparkSession, folder: str) -> Mart:
    tune(spark)
    return replay_mart(read_extracts(spark, folder))


def _dates(m: Mart) -> DataFrame:
    return F.broadcast(m.dim_date)


# --- category, product and brand revenue -------------------------------------------------------


def category_revenue_margin_from(m: Mart, year: int | None = None) -> DataFrame:
    """Revenue, distinct orders and margin percent per business year and product category."""
    lines = m.fact_order_items.join(_dates(m).select("date_key", "year"), "date_key")
    if year is not None:
        lines = lines.where(F.col("year") == year)
    prod = m.dim_product.select("product_key", "category")
    j = lines.join(prod, "product_key", "left")
    agg = j.groupBy("year", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        exact_sum("line_total_cents").alias("_rev"),
        exact_sum("gross_margin_cents").alias("_margin"),
    )
    return agg.select(
        F.col("year").cast("short").alias("year"),
        "category",
        F.col("orders").cast("long").alias("orders"),
        cents_to_units(F.col("_rev")).alias("revenue_brl"),
        margin_percent(F.col("_margin"), F.col("_rev")).alias("margin_pct"),
    )


def top_categories_from(m: Mart, year: int = 2025, n: int = 5) -> DataFrame:
    """The n categories with the highest revenue in one business year (ties broken by name)."""
    per_cat = category_revenue_margin_from(m, year).drop("year")
    return per_cat.orderBy(F.col("revenue_brl").desc(), F.col("category").asc_nulls_first()).limit(n)


def _product_totals(m: Mart, lines: DataFrame | None = None) -> DataFrame:
    lines = m.fact_order_items if lines is None else lines
    return lines.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("line_total_cents").alias("revenue_cents"),
        exact_sum("line_cost_cents").alias("cost_cents_sum"),
        exact_sum("gross_margin_cents").alias("margin_cents"),
        F.sum("quantity").alias("units"),
    )


def top_products_per_category_from(m: Mart, year: int = 2025, n: int = 5) -> DataFrame:
    """Per category, every product ranked n or better by the year's line revenue, ties kept."""
    lo, hi = year * 10000 + 101, year * 10000 + 1231
    lines = m.fact_order_items.where(F.col("date_key").between(lo, hi))
    tot = _product_totals(m, lines).join(
        m.dim_product.select("product_key", "product_id", "name", "category"), "product_key"
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue_cents").desc())
    ranked = tot.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        "category", "product_id", "name", "revenue_cents", F.col("units").cast("long"), "rank"
    )


def brand_margin_from(m: Mart) -> DataFrame:
    """Line revenue, cost and margin percent per brand across the whole mart."""
    tot = _product_totals(m).join(m.dim_product.select("product_key", "brand"), "product_key", "left")
    agg = tot.groupBy("brand").agg(
        F.sum("lines").alias("lines"),
        exact_sum("revenue_cents").alias("revenue_cents"),
        exact_sum("cost_cents_sum").alias("cost_cents"),
        exact_sum("margin_cents").alias("margin_cents"),
    )
    return agg.select(
        "brand", F.col("lines").cast("long"), "revenue_cents", "cost_cents", "margin_cents",
        margin_percent(F.col("margin_cents"), F.col("revenue_cents")).alias("margin_pct"),
    )


def negative_margin_products_from(m: Mart) -> DataFrame:
    """Products whose line margins sum below zero, with current list price and cost."""
    tot = _product_totals(m).where(F.col("margin_cents") < 0)
    j = tot.join(
        m.dim_product.select("product_key", "product_id", "name", "cost_cents", "price_cents"), "product_key"
    )
    return j.select(
        "product_id", "name", "cost_cents", "price_cents",
        F.col("lines").cast("long"), "revenue_cents", "margin_cents",
    )


def product_pairs_from(m: Mart, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs held together by at least ``min_orders`` orders.

    Products held by fewer than ``min_orders`` orders cannot be in such a pair, so they are
    pruned before pairing. Pairs are formed within each order (an order holds few distinct
    products) and counted with a partial aggregate.
    """
    held = (
        m.fact_order_items.join(m.dim_product.select("product_key", "product_id"), "product_key")
        .where(F.col("product_id") != S.UNKNOWN_KEY)
        .select("order_id", "product_id")
        .distinct()
    )
    support = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = support.where(F.col("orders") >= min_orders)
    h = held.join(frequent.select("product_id"), "product_id", "left_semi")
    a = h.select("order_id", F.col("product_id").alias("product_a"))
    b = h.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "together", "orders_a", "orders_b",
        ratio(F.col("together"), F.col("orders_a")).alias("confidence"),
    )


# --- order-level reports -----------------------------------------------------------------------


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", date_key_year("date_key")).withColumn("month", date_key_month("date_key"))


def revenue_by_business_month_from(m: Mart) -> DataFrame:
    """Orders, distinct known buyers, revenue and average order value per business month."""
    agg = _by_month(m.fact_orders).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.when(F.col("customer_key") != S.UNKNOWN_KEY, F.col("customer_key"))).alias("buyers"),
        exact_sum("total_cents").alias("total_cents"),
    )
    return agg.select(
        "year", "month", "orders", F.col("buyers").cast("long"), "total_cents",
        round_ratio(F.col("total_cents"), F.col("orders")).alias("avg_order_cents"),
    )


def channel_mix_by_month_from(m: Mart) -> DataFrame:
    """Orders, revenue and order share per sales channel in each business month."""
    agg = _by_month(m.fact_orders).groupBy("year", "month", "channel").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total_cents").alias("total_cents")
    )
    month = Window.partitionBy("year", "month")
    return agg.select(
        "year", "month", "channel", "orders", "total_cents",
        ratio(F.col("orders"), F.sum("orders").over(month)).alias("order_share"),
    )


def order_funnel_by_channel_from(m: Mart) -> DataFrame:
    """Share of orders in each current status per sales channel."""
    agg = m.fact_orders.groupBy("channel", "status").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total_cents").alias("total_cents")
    )
    ch = Window.partitionBy("channel")
    return agg.select(
        "channel", "status", "orders", "total_cents",
        ratio(F.col("orders"), F.sum("orders").over(ch)).alias("share"),
    )


def discount_bands_from(m: Mart) -> DataFrame:
    """Orders and revenue by discount band: 5-percent steps of discount over subtotal, floored."""
    num = F.col("discount_cents") * 100
    den = F.col("subtotal_cents") * 5
    a = F.when(den < 0, -num).otherwise(num)
    b = F.abs(den)
    floor_q = (a - F.pmod(a, b)) / b
    band = F.when(F.col("subtotal_cents") != 0, (floor_q * 5).cast("int"))
    agg = m.fact_orders.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_cents").alias("total_cents"),
        exact_sum("discount_cents").alias("discount_cents"),
    )
    return agg.select(
        "band", "orders", "total_cents", "discount_cents",
        round_ratio(F.col("total_cents"), F.col("orders")).alias("avg_total_cents"),
    )


def unpaid_orders_from(m: Mart) -> DataFrame:
    """Order facts without a payment time: no attempt in their extract, or none succeeded."""
    f = m.fact_orders.where(F.col("paid_at").isNull())
    attempt = (
        F.col("payment_method").isNotNull() | F.col("payment_status").isNotNull() | F.col("installments").isNotNull()
    )
    return f.select("order_id", "status", "total_cents", "ordered_at", attempt.alias("has_attempt"))


def daily_revenue_calendar_from(m: Mart) -> DataFrame:
    """Orders and revenue for every calendar day, zero on days without orders."""
    per_day = m.fact_orders.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_orders"), exact_sum("total_cents").alias("_total")
    )
    j = m.dim_date.select("date_key", "full_date", "iso_weekday").join(per_day, "date_key", "left")
    return j.select(
        "date_key", "full_date", "iso_weekday",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(38,0)").alias("total_cents"),
    )


def weekday_revenue_profile_from(m: Mart) -> DataFrame:
    """Average orders and revenue per ISO weekday across the calendar, weekend flagged."""
    cal = daily_revenue_calendar_from(m).join(_dates(m).select("date_key", "is_weekend"), "date_key")
    agg = cal.groupBy("iso_weekday", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").alias("orders"),
        exact_sum("total_cents").alias("total_cents"),
    )
    return agg.select(
        "iso_weekday", "is_weekend", "days", F.col("orders").cast("long"), "total_cents",
        ratio(F.col("orders"), F.col("days")).alias("avg_orders_per_day"),
    )


# --- customer-level reports --------------------------------------------------------------------


def _customer_totals(m: Mart, facts: DataFrame | None = None) -> DataFrame:
    f = m.fact_orders if facts is None else facts
    return f.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_cents").alias("total_cents"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.max("date_key").alias("last_date_key"),
        F.count_if(F.lower(F.trim(F.col("status"))) == "canceled").alias("canceled_orders"),
    )


def revenue_by_state_from(m: Mart) -> DataFrame:
    """Orders and revenue per customer state; Unknown-member buyers fall in the NULL state."""
    tot = _customer_totals(m).join(m.dim_customer.select("customer_key", "state"), "customer_key", "left")
    known = F.col("customer_key") != S.UNKNOWN_KEY
    agg = tot.select(F.when(known, F.col("state")).alias("state"), "customer_key", "orders", "total_cents").groupBy(
        "state"
    ).agg(
        F.sum("orders").alias("orders"),
        F.count_if(F.col("customer_key") != S.UNKNOWN_KEY).alias("customers"),
        exact_sum("total_cents").alias("total_cents"),
    )
    every = Window.partitionBy()
    return agg.select(
        "state", F.col("orders").cast("long"), "customers", "total_cents",
        ratio(F.col("orders"), F.sum("orders").over(every)).alias("share"),
    )


def delivery_days_by_state_from(m: Mart) -> DataFrame:
    """Delivered orders, mean and max delivery time and share above ten days per customer state."""
    f = m.fact_orders.where(F.col("delivery_days").isNotNull())
    per_cust = f.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delivery_days").alias("s"),
        F.max("delivery_days").alias("mx"),
        F.count_if(F.col("delivery_days") > 10).alias("late"),
    )
    j = per_cust.join(m.dim_customer.select("customer_key", "state"), "customer_key", "left")
    j = j.withColumn("state", F.when(F.col("customer_key") != S.UNKNOWN_KEY, F.col("state")))
    agg = j.groupBy("state").agg(
        F.sum("n").alias("delivered_orders"), F.sum("s").alias("s"),
        F.max("mx").alias("max_delivery_days"), F.sum("late").alias("late"),
    )
    return agg.select(
        "state", F.col("delivered_orders").cast("long"),
        ratio(F.col("s"), F.col("delivered_orders")).alias("avg_delivery_days"),
        F.col("max_delivery_days").cast("decimal(6,2)"),
        ratio(F.col("late"), F.col("delivered_orders")).alias("late_share"),
    )


def customer_value_summary_from(m: Mart) -> DataFrame:
    """Lifetime orders, revenue, first and last purchase per known customer."""
    tot = _customer_totals(m, m.fact_orders.where(F.col("customer_key") != S.UNKNOWN_KEY))
    j = tot.join(m.dim_customer.select("customer_key", "customer_id"), "customer_key")
    return j.select(
        "customer_id", "orders", "total_cents",
        round_ratio(F.col("total_cents"), F.col("orders")).alias("avg_order_cents"),
        "first_ordered_at", "last_ordered_at", "canceled_orders",
    )


def rfm_scores_from(m: Mart, as_of: str = "2025-12-31") -> DataFrame:
    """Recency, frequency and monetary value per known customer, each scored 1-5 by position."""
    tot = _customer_totals(m, m.fact_orders.where(F.col("customer_key") != S.UNKNOWN_KEY))
    j = tot.join(m.dim_customer.select("customer_key", "customer_id"), "customer_key")
    last = F.to_date(F.col("last_date_key").cast("string"), "yyyyMMdd")
    base = j.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), last).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_cents").alias("monetary_cents"),
    )
    # Read twice, for the cuts and for the scores: the mart is computed once and stored.
    checkpoint_dir(base.sparkSession)
    ranked = base.withColumn("_recent", -F.col("recency_days")).checkpoint()
    cuts = cut_values(ranked, ["_recent", "frequency", "monetary_cents"], 5)

    def score(c: str) -> F.Column:
        return sum((F.when(F.col(c) >= cut, 1).otherwise(0) for cut in cuts[c]), F.lit(1)).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary_cents",
        score("_recent").alias("r_score"), score("frequency").alias("f_score"), score("monetary_cents").alias("m_score"),
    )


def cohort_retention_from(m: Mart) -> DataFrame:
    """Share of each first-order-month cohort that orders again n months later."""
    f = m.fact_orders.where(F.col("customer_key") != S.UNKNOWN_KEY)
    mi = date_key_year("date_key") * 12 + date_key_month("date_key") - 1
    active = f.select("customer_key", mi.alias("mi")).distinct()
    first = active.groupBy("customer_key").agg(F.min("mi").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_key")
        .groupBy("cohort", (F.col("mi") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    j = counts.join(sizes, "cohort")
    return j.select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        "cohort_size", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def delivery_days_percentiles_from(m: Mart, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per business month.

    ``percentile_approx`` keeps a bounded sketch per group and returns one of the group's values
    whose rank is within n / accuracy of the exact rank.
    """
    f = _by_month(m.fact_orders.where(F.col("delivery_days").isNotNull()))
    agg = f.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "year", "month", "delivered_orders",
        F.col("q")[0].cast("decimal(6,2)").alias("p50_days"),
        F.col("q")[1].cast("decimal(6,2)").alias("p90_days"),
    )


def mart_summary_from(m: Mart) -> DataFrame:
    """Row counts of every mart table, with order totals on the fact_orders row."""
    none_dec = F.lit(None).cast("decimal(38,0)")
    none_long = F.lit(None).cast("long")

    def count_row(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", none_dec.alias("total_cents"), none_long.alias("item_count")
        )

    orders = m.fact_orders.agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("total_cents").alias("total_cents"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("long").alias("item_count"),
    ).select(F.lit("fact_orders").alias("table_name"), "rows", "total_cents", "item_count")
    out = count_row("dim_date", m.dim_date)
    for name in ["dim_customer", "dim_product"]:
        out = out.unionByName(count_row(name, m.table(name)))
    return out.unionByName(orders).unionByName(count_row("fact_order_items", m.fact_order_items))


# --- (spark, folder) entry points -------------------------------------------------------------


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return top_categories_from(mart_of(spark, folder))


def category_revenue_margin(spark: SparkSession, folder: str) -> DataFrame:
    return category_revenue_margin_from(mart_of(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_per_category_from(mart_of(spark, folder))


def brand_margin(spark: SparkSession, folder: str) -> DataFrame:
    return brand_margin_from(mart_of(spark, folder))


def negative_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    return negative_margin_products_from(mart_of(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return product_pairs_from(mart_of(spark, folder))


def revenue_by_business_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_business_month_from(mart_of(spark, folder))


def channel_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return channel_mix_by_month_from(mart_of(spark, folder))


def order_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return order_funnel_by_channel_from(mart_of(spark, folder))


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return discount_bands_from(mart_of(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return unpaid_orders_from(mart_of(spark, folder))


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_calendar_from(mart_of(spark, folder))


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_revenue_profile_from(mart_of(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_state_from(mart_of(spark, folder))


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_days_by_state_from(mart_of(spark, folder))


def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value_summary_from(mart_of(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_scores_from(mart_of(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention_from(mart_of(spark, folder))


def delivery_days_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_days_percentiles_from(mart_of(spark, folder))


def mart_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mart_summary_from(mart_of(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return mart_of(spark, folder).dim_date


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return mart_of(spark, folder).dim_customer


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return mart_of(spark, folder).dim_product


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return mart_of(spark, folder).fact_orders


def build_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return mart_of(spark, folder).fact_order_items
