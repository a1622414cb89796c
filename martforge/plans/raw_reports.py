"""Reports over the raw landing layer: de-duplication, profiles, change history, payments.

They read the extracts as landed (every extract's rows, repeats kept) and never need the mart.
Per-key histories (status transitions, price changes, customer changes) first reduce each key to
one row per extract, so a key's window holds at most one row per extract however many repeats
it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.functions.expressions import business_date, elapsed_seconds, exact_sum
from martforge.operators.dedup import keep_one_per_key
from martforge.plans.mart import items_per_order as _items_per_order
from martforge.plans.mart import kept_rows, latest_payments
from martforge.session import tune
from martforge.sources.tables import Extracts, read_extracts, read_source


# Reference SQL (DuckDB, tables registered as views under their own names) for the reports whose
# result is fully determined; tests compare the Spark queries with them.

# Business date: the UTC instant moved back three hours, then its calendar date.
_BUSINESS_DATE_SQL = "CAST(timezone('UTC', ordered_at) - INTERVAL 3 HOUR AS DATE)"

RAW_CONTROL_TOTALS_SQL = """
SELECT 'orders' AS table_name, _batch_id, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
       CAST(coalesce(sum(total_cents), 0) AS DECIMAL(38, 0)) AS cents
FROM shop_orders GROUP BY _batch_id
UNION ALL
SELECT 'order_items', _batch_id, count(*), count(DISTINCT order_item_id),
       CAST(coalesce(sum(line_total_cents), 0) AS DECIMAL(38, 0))
FROM shop_order_items GROUP BY _batch_id
UNION ALL
SELECT 'payments', _batch_id, count(*), count(DISTINCT payment_id),
       CAST(coalesce(sum(amount_cents), 0) AS DECIMAL(38, 0))
FROM shop_payments GROUP BY _batch_id
"""

BATCH_DATE_BOUNDS_SQL = f"""
SELECT _batch_id, min({_BUSINESS_DATE_SQL}) AS first_date, max({_BUSINESS_DATE_SQL}) AS last_date,
       count(*) AS order_rows
FROM shop_orders GROUP BY _batch_id
"""

ITEMS_PER_ORDER_SQL = """
SELECT _batch_id, order_id, CAST(count(DISTINCT order_item_id) AS INTEGER) AS item_count
FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY _batch_id, order_id
"""

# Columns the mart requires, per raw table, in the order they are reported.
REQUIRED_COLUMNS = {
    "orders": ["order_id", "ordered_at", "status", "subtotal_cents", "discount_cents", "shipping_cents",
               "total_cents"],
    "order_items": ["order_item_id", "quantity", "unit_price_cents", "line_total_cents"],
}

RAW_REQUIRED_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, _batch_id, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM shop_{t} GROUP BY _batch_id"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
)

# Whole-row copies are counted with GROUP BY ALL, where NULLs group together.
DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, _batch_id, CAST(sum(r) AS BIGINT) AS rows, count(*) AS distinct_keys,
       CAST(sum(r) - sum(v) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
FROM (SELECT _batch_id, {k}, sum(c) AS r, count(*) AS v
      FROM (SELECT *, count(*) AS c FROM shop_{t} GROUP BY ALL) GROUP BY _batch_id, {k})
GROUP BY _batch_id"""
    for t, k in S.NATURAL_KEYS.items()
)

def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    tune(spark)
    return read_source(spark, folder, table)


def month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def batch_month_index(batch: F.Column) -> F.Column:
    """Month an extract id ``snap_YYYY_MM`` covers, as year*12 + month - 1."""
    y = F.regexp_extract(batch, r"(\d{4})_(\d{2})$", 1).cast("int")
    mo = F.regexp_extract(batch, r"(\d{4})_(\d{2})$", 2).cast("int")
    return y * 12 + mo - 1


def batch_date_bounds_from(orders: DataFrame) -> DataFrame:
    bd = business_date("ordered_at")
    return orders.groupBy(S.BATCH).agg(
        F.min(bd).alias("first_date"), F.max(bd).alias("last_date"), F.count(F.lit(1)).alias("order_rows")
    )


def raw_control_totals_from(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    specs = [("orders", orders, "order_id", "total_cents"),
             ("order_items", items, "order_item_id", "line_total_cents"),
             ("payments", payments, "payment_id", "amount_cents")]
    out = None
    for name, df, key, money in specs:
        agg = df.groupBy(S.BATCH).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
            exact_sum(money).alias("cents"),
        ).select(F.lit(name).alias("table_name"), S.BATCH, "rows", "distinct_keys", "cents")
        out = agg if out is None else out.unionByName(agg)
    return out


def duplicate_profile_from(table: str, df: DataFrame) -> DataFrame:
    """Rows, distinct keys, exact repeats and keys with conflicting versions per extract."""
    key = S.NATURAL_KEYS[table]
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = whole.groupBy(S.BATCH, key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    agg = per_key.groupBy(S.BATCH).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("_versions").alias("_distinct_rows"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    )
    return agg.select(
        F.lit(table).alias("table_name"), S.BATCH,
        F.col("rows").cast("long"),
        F.col("distinct_keys").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeats"),
        F.col("conflicting_keys").cast("long"),
    )


def raw_required_nulls_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    specs = [
        ("orders", orders, ["order_id", "ordered_at", "status", "subtotal_cents", "discount_cents",
                            "shipping_cents", "total_cents"]),
        ("order_items", items, ["order_item_id", "quantity", "unit_price_cents", "line_total_cents"]),
    ]
    out = None
    for name, df, cols in specs:
        agg = df.groupBy(S.BATCH).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = agg.select(
            F.lit(name).alias("table_name"), S.BATCH,
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                               for c in cols])),
        )
        out = long if out is None else out.unionByName(long)
    return out


def late_arriving_orders_from(orders: DataFrame) -> DataFrame:
    """Per extract: orders seen for the first time, those whose business month had already ended,
    and the largest lag in months."""
    o = orders.where(F.col("ordered_at").isNotNull())
    first = o.groupBy("order_id").agg(
        F.min(S.BATCH).alias(S.BATCH), F.min("ordered_at").alias("ordered_at")
    )
    lag = batch_month_index(F.col(S.BATCH)) - month_index(business_date("ordered_at"))
    per_batch = first.withColumn("_lag", lag).groupBy(S.BATCH).agg(
        F.count(F.lit(1)).alias("new_orders"),
        F.count_if(F.col("_lag") > 0).alias("late_orders"),
        F.coalesce(F.max(F.when(F.col("_lag") > 0, F.col("_lag"))), F.lit(0)).cast("int").alias("max_lag_months"),
    )
    batches = o.select(S.BATCH).distinct()
    j = batches.join(per_batch, S.BATCH, "left")
    return j.select(
        S.BATCH,
        F.coalesce(F.col("new_orders"), F.lit(0)).cast("long").alias("new_orders"),
        F.coalesce(F.col("late_orders"), F.lit(0)).cast("long").alias("late_orders"),
        F.coalesce(F.col("max_lag_months"), F.lit(0)).cast("int").alias("max_lag_months"),
    )


def _with_previous(kept: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each kept row with the batch id and values of the previous extract holding the same key."""
    w = Window.partitionBy(key).orderBy(S.BATCH)
    prev = [F.lag(c).over(w).alias(f"_old_{c}") for c in cols]
    return kept.select(key, S.BATCH, *cols, F.lag(S.BATCH).over(w).alias("previous_batch_id"), *prev)


def order_status_transitions_from(orders: DataFrame) -> DataFrame:
    kept = keep_one_per_key(orders.select("order_id", S.BATCH, "status"), ["order_id", S.BATCH])
    h = _with_previous(kept, "order_id", ["status"]).where(F.col("previous_batch_id").isNotNull())
    moved = h.where(~F.col("_old_status").eqNullSafe(F.col("status")))
    return moved.groupBy(F.col("_old_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def product_price_history_from(products: DataFrame) -> DataFrame:
    kept = keep_one_per_key(products, ["product_id", S.BATCH], prefer=[S.LOADED])
    h = _with_previous(kept, "product_id", ["price_cents", "cost_cents"]).where(F.col("previous_batch_id").isNotNull())
    changed = ~F.struct("_old_price_cents", "_old_cost_cents").eqNullSafe(F.struct("price_cents", "cost_cents"))
    return h.where(changed).select(
        "product_id", S.BATCH, "previous_batch_id",
        F.col("_old_price_cents").alias("old_price_cents"), F.col("price_cents").alias("new_price_cents"),
        F.col("_old_cost_cents").alias("old_cost_cents"), F.col("cost_cents").alias("new_cost_cents"),
    )


# Business month of ordered_at (three hours back) against the month ``snap_YYYY_MM`` covers.
LATE_ARRIVING_ORDERS_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE ordered_at IS NOT NULL),
first AS (
    SELECT order_id, min(_batch_id) AS _batch_id, min(ordered_at) AS ordered_at FROM o GROUP BY order_id
),
lagged AS (
    SELECT _batch_id,
           CAST(regexp_extract(_batch_id, '(\\d{4})_(\\d{2})$', 1) AS INTEGER) * 12
             + CAST(regexp_extract(_batch_id, '(\\d{4})_(\\d{2})$', 2) AS INTEGER)
             - (year(ordered_at - INTERVAL 3 HOUR) * 12 + month(ordered_at - INTERVAL 3 HOUR)) AS lag
    FROM first
),
per_batch AS (
    SELECT _batch_id, count(*) AS new_orders, count(*) FILTER (WHERE lag > 0) AS late_orders,
           max(lag) FILTER (WHERE lag > 0) AS max_lag
    FROM lagged GROUP BY _batch_id
)
SELECT b._batch_id,
       CAST(coalesce(new_orders, 0) AS BIGINT) AS new_orders,
       CAST(coalesce(late_orders, 0) AS BIGINT) AS late_orders,
       CAST(coalesce(max_lag, 0) AS INTEGER) AS max_lag_months
FROM (SELECT DISTINCT _batch_id FROM o) AS b LEFT JOIN per_batch USING (_batch_id)
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH kept AS (SELECT order_id, _batch_id, max(status) AS status FROM shop_orders GROUP BY order_id, _batch_id),
paired AS (
    SELECT status,
           lag(status) OVER w AS old_status,
           lag(_batch_id) OVER w AS previous_batch_id
    FROM kept WINDOW w AS (PARTITION BY order_id ORDER BY _batch_id)
)
SELECT old_status AS from_status, status AS to_status, count(*) AS orders
FROM paired
WHERE previous_batch_id IS NOT NULL AND old_status IS DISTINCT FROM status
GROUP BY old_status, status
"""

# The kept row per product and extract: latest landed, then the greatest remaining columns.
PRODUCT_PRICE_HISTORY_SQL = """
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id, _batch_id
            ORDER BY _loaded_at DESC NULLS LAST, sku DESC NULLS LAST, name DESC NULLS LAST,
                     category DESC NULLS LAST, brand DESC NULLS LAST, price_cents DESC NULLS LAST,
                     cost_cents DESC NULLS LAST, active DESC NULLS LAST
        ) AS rn
        FROM shop_products
    ) WHERE rn = 1
),
paired AS (
    SELECT product_id, _batch_id,
           lag(_batch_id) OVER w AS previous_batch_id,
           lag(price_cents) OVER w AS old_price_cents, price_cents AS new_price_cents,
           lag(cost_cents) OVER w AS old_cost_cents, cost_cents AS new_cost_cents
    FROM kept WINDOW w AS (PARTITION BY product_id ORDER BY _batch_id)
)
SELECT * FROM paired
WHERE previous_batch_id IS NOT NULL
  AND (old_price_cents IS DISTINCT FROM new_price_cents OR old_cost_cents IS DISTINCT FROM new_cost_cents)
"""


def customer_changes_between_extracts_from(customers: DataFrame) -> DataFrame:
    attrs = sorted(S.DIM_CUSTOMER_ATTRS)
    kept = keep_one_per_key(customers, ["customer_id", S.BATCH], prefer=[S.LOADED])
    h = _with_previous(kept, "customer_id", attrs).where(F.col("previous_batch_id").isNotNull())
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"_old_{a}").eqNullSafe(F.col(a)), F.lit(a)) for a in attrs
    ]))
    return h.select("customer_id", S.BATCH, "previous_batch_id", F.array_sort(names).alias("changed_columns")).where(
        F.size("changed_columns") > 0
    )


# The kept row per customer and extract (latest landed, then the greatest remaining columns),
# compared with the previous extract's; changed names listed in ascending order.
CUSTOMER_CHANGES_BETWEEN_EXTRACTS_SQL = """
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, _batch_id
            ORDER BY _loaded_at DESC NULLS LAST, full_name DESC NULLS LAST, email DESC NULLS LAST,
                     state DESC NULLS LAST, signup_at DESC NULLS LAST
        ) AS rn
        FROM shop_customers
    ) WHERE rn = 1
),
paired AS (
    SELECT customer_id, _batch_id, email, full_name, signup_at, state,
           lag(_batch_id) OVER w AS previous_batch_id,
           lag(email) OVER w AS old_email, lag(full_name) OVER w AS old_full_name,
           lag(signup_at) OVER w AS old_signup_at, lag(state) OVER w AS old_state
    FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY _batch_id)
),
named AS (
    SELECT customer_id, _batch_id, previous_batch_id,
           list_filter([
               CASE WHEN old_email IS DISTINCT FROM email THEN 'email' END,
               CASE WHEN old_full_name IS DISTINCT FROM full_name THEN 'full_name' END,
               CASE WHEN old_signup_at IS DISTINCT FROM signup_at THEN 'signup_at' END,
               CASE WHEN old_state IS DISTINCT FROM state THEN 'state' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM paired WHERE previous_batch_id IS NOT NULL
)
SELECT * FROM named WHERE len(changed_columns) > 0
"""


# The kept row per payment_id as ``latest_payment_rows`` picks it: latest extract, then the
# greatest row by the remaining columns in table order, NULL lowest.
_LATEST_PAYMENT_ROWS_SQL = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_id
        ORDER BY _batch_id DESC NULLS LAST, _loaded_at DESC NULLS LAST, order_id DESC NULLS LAST,
                 method DESC NULLS LAST, installments DESC NULLS LAST, status DESC NULLS LAST,
                 amount_cents DESC NULLS LAST, paid_at DESC NULLS LAST
    ) AS rn
    FROM shop_payments
) WHERE rn = 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH kept AS ({_LATEST_PAYMENT_ROWS_SQL})
SELECT method,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE status = 'paid'), 0) AS DECIMAL(38, 0)) AS paid_cents,
       avg(CAST(installments AS DOUBLE)) AS avg_installments,
       CAST(count(*) FILTER (WHERE status = 'paid') AS DOUBLE) / count(*) AS success_rate
FROM kept GROUP BY method
"""

PAYMENT_ATTEMPT_OUTCOMES_SQL = f"""
WITH kept AS ({_LATEST_PAYMENT_ROWS_SQL}),
per_order AS (
    SELECT order_id, count(DISTINCT payment_id) AS attempts, bool_or(status = 'paid') AS paid
    FROM kept WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(attempts AS BIGINT) AS attempts,
       count(*) AS orders,
       count(*) FILTER (WHERE paid) AS paid_orders,
       CAST(count(*) FILTER (WHERE paid) AS DOUBLE) / count(*) AS paid_share
FROM per_order GROUP BY attempts
"""

# Per extract and order: the attempt with the latest paid_at (NULL last), then the highest
# payment_id, then the greatest remaining columns; attempts counts the extract's rows.
LATEST_PAYMENT_PER_ORDER_SQL = """
SELECT _batch_id, order_id, payment_id, method, status, installments, paid_at, attempts FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY _batch_id, order_id
               ORDER BY paid_at DESC NULLS LAST, payment_id DESC NULLS LAST, method DESC NULLS LAST,
                        status DESC NULLS LAST, installments DESC NULLS LAST
           ) AS rn,
           count(*) OVER (PARTITION BY _batch_id, order_id) AS attempts
    FROM shop_payments WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

# Per extract and order: the latest landed row, then the greatest remaining columns in table order.
DEDUP_RAW_ORDERS_SQL = """
SELECT order_id, customer_id, ordered_at, status, channel, subtotal_cents, discount_cents,
       shipping_cents, total_cents, delivered_at, _batch_id, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY _batch_id, order_id
        ORDER BY _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, ordered_at DESC NULLS LAST,
                 status DESC NULLS LAST, channel DESC NULLS LAST, subtotal_cents DESC NULLS LAST,
                 discount_cents DESC NULLS LAST, shipping_cents DESC NULLS LAST,
                 total_cents DESC NULLS LAST, delivered_at DESC NULLS LAST
    ) AS rn
    FROM shop_orders
) WHERE rn = 1
"""


def latest_payment_rows(payments: DataFrame) -> DataFrame:
    """One row per payment_id from the latest extract holding it."""
    return keep_one_per_key(payments, ["payment_id"], prefer=[S.BATCH, S.LOADED])


def payment_method_mix_from(payments: DataFrame) -> DataFrame:
    p = latest_payment_rows(payments)
    paid = F.col("status") == "paid"
    agg = p.groupBy("method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(paid).alias("paid"),
        exact_sum(F.when(paid, F.col("amount_cents"))).alias("paid_cents"),
        F.avg(F.col("installments").cast("double")).alias("avg_installments"),
    )
    return agg.select(
        "method", "attempts", "paid", "paid_cents", "avg_installments",
        (F.col("paid") / F.col("attempts")).cast("double").alias("success_rate"),
    )


def payment_attempt_outcomes_from(payments: DataFrame) -> DataFrame:
    p = latest_payment_rows(payments).where(F.col("order_id").isNotNull())
    per_order = p.groupBy("order_id").agg(
        F.count_distinct("payment_id").alias("attempts"),
        F.max((F.col("status") == "paid").cast("int")).alias("_paid"),
    )
    agg = per_order.groupBy("attempts").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_paid") == 1).alias("paid_orders")
    )
    return agg.select(
        F.col("attempts").cast("long"), "orders", "paid_orders",
        (F.col("paid_orders") / F.col("orders")).cast("double").alias("paid_share"),
    )


def monthly_distinct_customers_approx_from(orders: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Distinct buying customers per business month from one theta sketch per month.

    A sketch is exact up to 2 ** ``log2_entries`` customers and within about one percent above.
    """
    bd = business_date("ordered_at")
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    months = rows.groupBy(F.year(bd).alias("year"), F.month(bd).alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.theta_sketch_agg("customer_id", log2_entries).alias("_sketch"),
    )
    return months.select(
        "year", "month", "order_rows", F.theta_sketch_estimate("_sketch").cast("long").alias("approx_customers")
    )


def product_heavy_hitters_approx_from(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all lines.

    A frequent-items pass (bounded counters per partition) proposes at most 2 / support
    candidates that include every product above support / 2; they are then counted exactly in a
    second pass against the broadcast candidate set, whose size the bound fixes.
    """
    candidates = (
        items.select("product_id").freqItems(["product_id"], support / 2)
        .select(F.explode("product_id_freqItems").alias("product_id"))
        .where(F.col("product_id").isNotNull())
    )
    n = items.agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        items.select("product_id")
        .join(F.broadcast(candidates), "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return counts.crossJoin(F.broadcast(n)).where(F.col("approx_lines") >= F.col("_n") * support).select(
        "product_id", "approx_lines"
    )


def extract_freshness_from(ex: Extracts, max_lag_seconds: int = 86_400) -> DataFrame:
    """Per extract, the lag between its newest source row and its landing; stale above ``max_lag_seconds``.

    Sign-ups, purchases and payments date a row. An extract without any such time is stale.
    """
    dated = {"customers": "signup_at", "orders": "ordered_at", "payments": "paid_at"}
    rows = None
    for t in S.SOURCE_TABLES:
        at = F.col(dated[t]) if t in dated else F.lit(None).cast("timestamp")
        part = ex.table(t).groupBy(S.BATCH).agg(F.max(S.LOADED).alias("landed_at"), F.max(at).alias("newest_at"))
        rows = part if rows is None else rows.unionByName(part)
    per = rows.groupBy(S.BATCH).agg(F.max("landed_at").alias("landed_at"), F.max("newest_at").alias("newest_at"))
    lag = elapsed_seconds("newest_at", "landed_at")
    return per.select(
        S.BATCH, "landed_at", "newest_at", lag.alias("lag_seconds"),
        F.coalesce(lag > max_lag_seconds, F.lit(True)).alias("stale"),
    )


EXTRACT_FRESHNESS_SQL = """
WITH rows AS (
  SELECT _batch_id, _loaded_at, signup_at AS moment FROM shop_customers
  UNION ALL SELECT _batch_id, _loaded_at, ordered_at FROM shop_orders
  UNION ALL SELECT _batch_id, _loaded_at, paid_at FROM shop_payments
  UNION ALL SELECT _batch_id, _loaded_at, NULL FROM shop_products
  UNION ALL SELECT _batch_id, _loaded_at, NULL FROM shop_order_items),
per AS (SELECT _batch_id, max(_loaded_at) AS landed_at, max(moment) AS newest_at FROM rows GROUP BY _batch_id)
SELECT *, round((epoch_us(landed_at) - epoch_us(newest_at))::DECIMAL(20, 0) / 1000000, 2)::DECIMAL(20, 2) AS lag_seconds,
       coalesce(lag_seconds > 86400, true) AS stale
FROM per
"""


# --- (spark, folder) entry points -------------------------------------------------------------


def dedup_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kept_rows(_source(spark, folder, "orders"), "order_id")


def latest_payment_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return latest_payments(_source(spark, folder, "payments"))


def items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return _items_per_order(_source(spark, folder, "order_items"))


def batch_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return batch_date_bounds_from(_source(spark, folder, "orders"))


def raw_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return raw_control_totals_from(
        _source(spark, folder, "orders"), _source(spark, folder, "order_items"), _source(spark, folder, "payments")
    )


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    ex = read_extracts(tune(spark), folder)
    out = None
    for t in S.SOURCE_TABLES:
        p = duplicate_profile_from(t, ex.table(t))
        out = p if out is None else out.unionByName(p)
    return out


def raw_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return raw_required_nulls_from(_source(spark, folder, "orders"), _source(spark, folder, "order_items"))


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    return late_arriving_orders_from(_source(spark, folder, "orders"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_transitions_from(_source(spark, folder, "orders"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return product_price_history_from(_source(spark, folder, "products"))


def customer_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_changes_between_extracts_from(_source(spark, folder, "customers"))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return payment_method_mix_from(_source(spark, folder, "payments"))


def payment_attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return payment_attempt_outcomes_from(_source(spark, folder, "payments"))


def monthly_distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_distinct_customers_approx_from(_source(spark, folder, "orders"))


def product_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return product_heavy_hitters_approx_from(_source(spark, folder, "order_items"))


def extract_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return extract_freshness_from(read_extracts(tune(spark), folder))
