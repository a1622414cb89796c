"""The mart's reports and checks stated in plain SQL (DuckDB) over its five tables.

They say what each report in ``plans.reports`` and each check in ``plans.checks`` returns, and are what
those are tested against. ``half_away(n, d)`` is n / d rounded half away from zero, see ``MACROS_SQL``.
"""

MACROS_SQL = """
CREATE MACRO half_away(n, d) AS CASE WHEN d <> 0 THEN
  (CASE WHEN (n < 0) = (d < 0) THEN 1 ELSE -1 END)
  * ((2 * abs(n::HUGEINT) + abs(d::HUGEINT)) // (2 * abs(d::HUGEINT))) END;
CREATE MACRO total(x) AS coalesce(sum(x), 0)::HUGEINT;
"""

CATEGORY_REVENUE_MARGIN_SQL = """
SELECT year, category, count(DISTINCT order_id) AS orders, half_away(total(line_total_cents), 100) AS revenue_brl,
       half_away(1000 * total(gross_margin_cents), total(line_total_cents)) / 10 AS margin_pct
FROM fact_order_items JOIN dim_date USING (date_key) LEFT JOIN dim_product USING (product_key)
GROUP BY year, category
"""

TOP_CATEGORIES_SQL = f"""
SELECT * EXCLUDE year FROM ({CATEGORY_REVENUE_MARGIN_SQL}) WHERE year = 2025
ORDER BY revenue_brl DESC, category NULLS FIRST LIMIT 5
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, product_id, name, total(line_total_cents) AS revenue_cents, sum(quantity) AS units,
       rank() OVER (PARTITION BY category ORDER BY total(line_total_cents) DESC) AS rank
FROM fact_order_items JOIN dim_product USING (product_key)
WHERE date_key // 10000 = 2025
GROUP BY category, product_id, name QUALIFY rank <= 5
"""

BRAND_MARGIN_SQL = """
SELECT brand, count(*) AS lines, total(line_total_cents) AS revenue_cents, total(line_cost_cents) AS cost_cents,
       total(gross_margin_cents) AS margin_cents,
       half_away(1000 * total(gross_margin_cents), total(line_total_cents)) / 10 AS margin_pct
FROM fact_order_items LEFT JOIN dim_product USING (product_key) GROUP BY brand
"""

NEGATIVE_MARGIN_PRODUCTS_SQL = """
SELECT product_id, name, p.cost_cents, price_cents, count(*) AS lines, total(line_total_cents) AS revenue_cents,
       total(gross_margin_cents) AS margin_cents
FROM fact_order_items JOIN dim_product p USING (product_key)
GROUP BY ALL HAVING total(gross_margin_cents) < 0
"""

PRODUCT_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM fact_order_items JOIN dim_product USING (product_key)
              WHERE product_id <> -1),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, any_value(na.orders) AS orders_a,
       any_value(nb.orders) AS orders_b, count(*) / any_value(na.orders)::DOUBLE AS confidence
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 5
"""

REVENUE_BY_BUSINESS_MONTH_SQL = """
SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, count(*) AS orders,
       count(DISTINCT customer_key) FILTER (customer_key <> -1) AS buyers, total(total_cents) AS total_cents,
       half_away(total(total_cents), count(*)) AS avg_order_cents
FROM fact_orders f GROUP BY 1, 2
"""

CHANNEL_MIX_BY_MONTH_SQL = """
SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, channel, count(*) AS orders,
       total(f.total_cents) AS total_cents, count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS order_share
FROM fact_orders f GROUP BY 1, 2, channel
"""

ORDER_FUNNEL_BY_CHANNEL_SQL = """
SELECT channel, status, count(*) AS orders, total(f.total_cents) AS total_cents,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM fact_orders f GROUP BY channel, status
"""

DISCOUNT_BANDS_SQL = """
SELECT CASE WHEN subtotal_cents <> 0 THEN 5 * floor(20 * discount_cents / subtotal_cents::DOUBLE) END AS band,
       count(*) AS orders, total(f.total_cents) AS total_cents, total(f.discount_cents) AS discount_cents,
       half_away(total(f.total_cents), count(*)) AS avg_total_cents
FROM fact_orders f GROUP BY 1
"""

UNPAID_ORDERS_SQL = """
SELECT order_id, status, total_cents, ordered_at,
       coalesce(payment_method, payment_status, installments::VARCHAR) IS NOT NULL AS has_attempt
FROM fact_orders WHERE paid_at IS NULL
"""

DAILY_REVENUE_CALENDAR_SQL = """
SELECT date_key, full_date, iso_weekday, count(order_id) AS orders, total(f.total_cents) AS total_cents
FROM dim_date LEFT JOIN fact_orders f USING (date_key) GROUP BY date_key, full_date, iso_weekday
"""

WEEKDAY_REVENUE_PROFILE_SQL = """
SELECT iso_weekday, is_weekend, count(DISTINCT date_key) AS days, count(order_id) AS orders,
       total(f.total_cents) AS total_cents, count(order_id) / count(DISTINCT date_key)::DOUBLE AS avg_orders_per_day
FROM dim_date LEFT JOIN fact_orders f USING (date_key) GROUP BY iso_weekday, is_weekend
"""

REVENUE_BY_STATE_SQL = """
SELECT CASE WHEN customer_key <> -1 THEN state END AS state, count(*) AS orders,
       count(DISTINCT customer_key) FILTER (customer_key <> -1) AS customers, total(f.total_cents) AS total_cents,
       count(*) / sum(count(*)) OVER () AS share
FROM fact_orders f LEFT JOIN dim_customer USING (customer_key) GROUP BY 1
"""

DELIVERY_DAYS_BY_STATE_SQL = """
SELECT CASE WHEN customer_key <> -1 THEN state END AS state, count(*) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days, max(delivery_days) AS max_delivery_days,
       count(*) FILTER (delivery_days > 10) / count(*)::DOUBLE AS late_share
FROM fact_orders LEFT JOIN dim_customer USING (customer_key) WHERE delivery_days IS NOT NULL GROUP BY 1
"""

CUSTOMER_VALUE_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, total(f.total_cents) AS total_cents,
       half_away(total(f.total_cents), count(*)) AS avg_order_cents, min(ordered_at) AS first_ordered_at,
       max(ordered_at) AS last_ordered_at, count(*) FILTER (lower(trim(status)) = 'canceled') AS canceled_orders
FROM fact_orders f JOIN dim_customer USING (customer_key) WHERE customer_key <> -1 GROUP BY customer_id
"""

COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_key, date_key // 10000 * 12 + date_key // 100 % 100 - 1 AS month
                FROM fact_orders WHERE customer_key <> -1),
first AS (SELECT customer_key, min(month) AS cohort FROM active GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT cohort // 12 AS cohort_year, cohort % 12 + 1 AS cohort_month, month - cohort AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size::DOUBLE AS retention
FROM active JOIN first USING (customer_key) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""

DELIVERY_DAYS_PERCENTILES_SQL = """
SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month, count(*) AS delivered_orders,
       quantile_disc(delivery_days, 0.5) AS p50_days, quantile_disc(delivery_days, 0.9) AS p90_days
FROM fact_orders WHERE delivery_days IS NOT NULL GROUP BY 1, 2
"""

MART_SUMMARY_SQL = """
SELECT 'dim_date' AS table_name, count(*) AS rows, NULL::HUGEINT AS total_cents, NULL::HUGEINT AS item_count FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'fact_orders', count(*), total(f.total_cents), total(f.item_count) FROM fact_orders f
UNION ALL SELECT 'fact_order_items', count(*), NULL, NULL FROM fact_order_items
"""


def _uniqueness(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1))
         AS duplicate_values,
       (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_values"""


MART_KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    _uniqueness(table, column)
    for table, columns in {
        "dim_date": ["date_key", "full_date"], "dim_customer": ["customer_key", "customer_id"],
        "dim_product": ["product_key", "product_id"], "fact_orders": ["order_id"], "fact_order_items": ["order_item_id"],
    }.items()
    for column in columns
)

ORPHAN_FACTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{fact}.{key}->{target}' AS reference, count(*) AS facts,
       count(*) FILTER ({key} IS NULL OR {key} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphans
FROM {fact}"""
    for fact, key, target in [
        ("fact_orders", "date_key", "dim_date"), ("fact_orders", "customer_key", "dim_customer"),
        ("fact_order_items", "date_key", "dim_date"), ("fact_order_items", "customer_key", "dim_customer"),
        ("fact_order_items", "product_key", "dim_product"), ("fact_order_items", "order_id", "fact_orders"),
    ]
)

MARGIN_CONSISTENCY_SQL = """
SELECT count(*) AS lines,
       count(*) FILTER (gross_margin_cents IS DISTINCT FROM line_total_cents - line_cost_cents) AS mismatches,
       count(*) FILTER (gross_margin_cents < 0) AS negative_margin_lines,
       count(*) FILTER (line_cost_cents = 0) AS zero_cost_lines, total(gross_margin_cents) AS margin_cents
FROM fact_order_items
"""

ITEM_COUNT_CONSISTENCY_SQL = """
SELECT count(n) AS orders_checked, count(*) FILTER (n <> item_count) AS mismatches,
       count(*) FILTER (n IS NULL) AS orders_without_lines
FROM fact_orders LEFT JOIN (SELECT order_id, count(*) AS n FROM fact_order_items GROUP BY order_id) USING (order_id)
"""

NEGATIVE_DELIVERIES_SQL = """
SELECT order_id, ordered_at, delivered_at, delivery_days FROM fact_orders WHERE delivery_days < 0
"""

BUSINESS_DATE_CONSISTENCY_SQL = """
WITH f AS (SELECT date_key, (ordered_at AT TIME ZONE 'UTC')::TIMESTAMP AS moment FROM fact_orders)
SELECT count(*) AS orders,
       count(*) FILTER (date_key IS DISTINCT FROM strftime(moment - INTERVAL 3 HOUR, '%Y%m%d')::INT) AS mismatches,
       count(*) FILTER ((moment - INTERVAL 3 HOUR)::DATE < moment::DATE) AS shifted_orders,
       count(*) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)) AS missing_dates
FROM f
"""
