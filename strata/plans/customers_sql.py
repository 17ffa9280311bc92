"""Reference SQL (DuckDB dialect) for the reports on customers."""

from strata.plans.retail_sql import SILVER_ORDERS_CLEANED_SQL
from strata.plans.sales_sql import WEB_SALES_FACT_SQL

_ROW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "ingested_at order_id customer_id product_id store_id order_datetime quantity unit_price discount_percent total_amount "
    "payment_method source_system source_file").split())


def _last_deliveries(known: str) -> str:
    """Each order's last delivery among those for which ``known`` holds."""
    latest = f"""(SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0 AND {known}
                  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ROW_DESC}) = 1)"""
    return SILVER_ORDERS_CLEANED_SQL.replace("FROM shop_orders", f"FROM {latest}")


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', order_ts)::DATE AS m, net_amount::DECIMAL(28,2) AS net
           FROM ({_last_deliveries('true')}) WHERE order_ts IS NOT NULL AND customer_id <> 'CUST999999'),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention_rate,
       coalesce(sum(net)::DOUBLE, 0) AS revenue
FROM o JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

# a snapshot looks only at what had come in before it, so each one is computed by itself
CUSTOMER_MONTHLY_FEATURES_SQL = f"""
WITH s AS (SELECT DISTINCT date_trunc('month', ingested_at) + INTERVAL 1 MONTH AS s FROM shop_orders
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0),
d AS (SELECT * FROM s JOIN shop_orders ON ingested_at < s WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0
      QUALIFY row_number() OVER (PARTITION BY s, order_id ORDER BY {_ROW_DESC}) = 1),
o AS ({SILVER_ORDERS_CLEANED_SQL.replace('SELECT order_id', 'SELECT s, order_id').replace('FROM shop_orders', 'FROM d')})
SELECT s::DATE AS snapshot_date, customer_id, count(*) AS orders_total, coalesce(sum(net_amount::DECIMAL(28,2))::DOUBLE, 0) AS revenue_total,
       count(*) FILTER (order_ts >= s - INTERVAL 90 DAY) AS orders_90d,
       coalesce((sum(net_amount::DECIMAL(28,2)) FILTER (order_ts >= s - INTERVAL 90 DAY))::DOUBLE, 0) AS revenue_90d,
       date_diff('day', max(order_ts)::DATE, s::DATE)::INTEGER AS days_since_last_order
FROM o WHERE order_ts < s AND customer_id <> 'CUST999999' GROUP BY s, customer_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT sales_order_id, product_id FROM ({WEB_SALES_FACT_SQL})),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, na.n AS orders_a, nb.n AS orders_b,
       count(*) * (SELECT count(DISTINCT sales_order_id) FROM b) / (na.n * nb.n) AS lift
FROM b a JOIN b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2, 4, 5
"""
