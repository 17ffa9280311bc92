"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Views are named after the raw tables. Money is computed in decimals and
rounded half away from zero, as the Spark jobs do.
"""

_CUST_COLS = ("customer_id, first_name, last_name, email, phone, city, state, country, registration_date, "
              "customer_segment")
_CUST_ROW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (_CUST_COLS + ", source_file, ingested_at").split(", "))

LATEST_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY ingested_at DESC, source_file DESC NULLS LAST, {_CUST_ROW_DESC}) AS rn
  FROM shop_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

SILVER_CUSTOMERS_CLEAN_SQL = f"""
SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, phone, city, state, country,
       registration_date, customer_segment, ingested_at
FROM ({LATEST_CUSTOMERS_SQL})
"""

ORDER_TS_SQL = """coalesce(try_strptime(order_datetime, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S'))"""

SILVER_ORDERS_CLEANED_SQL = f"""
SELECT order_id, customer_id, product_id, store_id, order_datetime,
       CAST({ORDER_TS_SQL} AS TIMESTAMPTZ) AS order_ts, quantity, unit_price, discount_percent,
       CAST(round(quantity * CAST(unit_price AS DECIMAL(17,2)), 2) AS DOUBLE) AS total_amount,
       CAST(round(quantity * CAST(unit_price AS DECIMAL(17,2)) * discount_percent * 0.01, 2) AS DOUBLE)
         AS discount_amount,
       CAST(round(round(quantity * CAST(unit_price AS DECIMAL(17,2)), 2)
                  - round(quantity * CAST(unit_price AS DECIMAL(17,2)) * discount_percent * 0.01, 2), 2) AS DOUBLE)
         AS net_amount,
       payment_method
FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0
"""

DAILY_ORDERS_SQL = f"""
SELECT CAST(order_ts AS DATE) AS order_date, count(order_id) AS order_count,
       CAST(sum(CAST(net_amount AS DECIMAL(17,2))) AS DOUBLE) AS total_revenue,
       CASE WHEN count(net_amount) > 0 THEN
         sign(sum(CAST(net_amount AS DECIMAL(17,2))))
         * ((2 * CAST(abs(sum(CAST(net_amount AS DECIMAL(17,2)))) * 100 AS HUGEINT) + count(net_amount))
            // (2 * count(net_amount))) / 100.0 END AS avg_order_value
FROM ({SILVER_ORDERS_CLEANED_SQL}) GROUP BY 1
"""

DROP_RULES_SQL = """order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND quantity <> 0 AND unit_price IS NOT NULL AND unit_price >= 0"""

SILVER_ORDERS_FLAGGED_SQL = f"""
SELECT order_id, customer_id, product_id, store_id, CAST({ORDER_TS_SQL} AS TIMESTAMPTZ) AS order_ts,
       CAST({ORDER_TS_SQL} AS DATE) AS order_date,
       CAST(strftime(CAST({ORDER_TS_SQL} AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key,
       quantity, unit_price, discount_percent,
       CAST(quantity * CAST(unit_price AS DECIMAL(17,2)) AS DOUBLE) AS gross_amount,
       CAST(quantity * CAST(unit_price AS DECIMAL(17,2)) * discount_percent * 0.01 AS DOUBLE) AS discount_amount,
       CAST(quantity * CAST(unit_price AS DECIMAL(17,2))
            - quantity * CAST(unit_price AS DECIMAL(17,2)) * discount_percent * 0.01 AS DOUBLE) AS net_amount,
       coalesce(payment_method, 'Unknown') AS payment_method_code, source_system,
       CASE WHEN quantity < 0 OR total_amount < 0 THEN 1 ELSE 0 END AS is_return,
       CASE WHEN CAST({ORDER_TS_SQL} AS DATE) > DATE '2026-01-01' THEN 1 ELSE 0 END AS is_future_dated,
       CASE WHEN customer_id = 'CUST999999' THEN 1 ELSE 0 END AS is_unknown_customer,
       CASE WHEN product_id = 'PROD999999' THEN 1 ELSE 0 END AS is_unknown_product
FROM shop_orders WHERE {DROP_RULES_SQL}
"""

DROP_RULE_FILTER_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (WHERE {DROP_RULES_SQL}) AS rows_kept,
       count(*) - count(*) FILTER (WHERE {DROP_RULES_SQL}) AS rows_dropped
FROM shop_orders
"""

_PROD_COLS = "product_id, product_name, subcategory_code, brand, unit_cost, list_price, weight_kg, status"
_PROD_ROW_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (_PROD_COLS + ", source_file, ingested_at").split(", "))

DEDUP_LATEST_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC, {_PROD_ROW_DESC}) AS rn
  FROM shop_products) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT {_PROD_COLS}, CASE WHEN upper(status) IN ('ACTIVE', 'AVAILABLE') THEN 1 ELSE 0 END AS is_active,
       0 AS is_unknown
FROM ({DEDUP_LATEST_PRODUCTS_SQL})
UNION ALL
SELECT 'UNKNOWN', 'Unknown product', 'UNKNOWN', 'Unknown', NULL, NULL, NULL, 'Unknown', 0, 1
"""

DIM_STORE_SQL = f"""
SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id, store_id AS store_code
FROM (SELECT DISTINCT store_id FROM ({SILVER_ORDERS_FLAGGED_SQL}) WHERE store_id IS NOT NULL)
UNION ALL SELECT -1, 'UNKNOWN', 'UNKNOWN'
"""

DIM_PAYMENT_METHOD_SQL = f"""
SELECT CASE WHEN code = 'Unknown' THEN -1 ELSE row_number() OVER (PARTITION BY code = 'Unknown' ORDER BY code) END
         AS payment_method_key,
       code AS payment_method_code,
       CASE code WHEN 'Credit Card' THEN 'Card' WHEN 'Debit Card' THEN 'Card' WHEN 'Cash' THEN 'Cash'
                 WHEN 'PayPal' THEN 'Digital wallet' ELSE 'Other' END AS payment_method_group
FROM (SELECT payment_method_code AS code FROM ({SILVER_ORDERS_FLAGGED_SQL}) UNION SELECT 'Unknown')
"""

ORDERS_DECIMAL_TOTAL_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, CAST({ORDER_TS_SQL} AS DATE) AS order_date,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(quantity * CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(31,2)) AS total_amount
FROM shop_orders WHERE customer_id IS NOT NULL
"""

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH o AS (SELECT * FROM ({DEDUP_LATEST_PRODUCTS_SQL.replace('FROM shop_products', "FROM shop_products WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")})),
n AS ({DEDUP_LATEST_PRODUCTS_SQL}),
j AS (SELECT coalesce(o.product_id, n.product_id) AS pid, o, n FROM o FULL JOIN n ON o.product_id = n.product_id)
SELECT pid, 'insert', (n).product_name, (n).subcategory_code, (n).brand, (n).unit_cost, (n).list_price, (n).weight_kg, (n).status FROM j WHERE o IS NULL
UNION ALL
SELECT pid, 'delete', (o).product_name, (o).subcategory_code, (o).brand, (o).unit_cost, (o).list_price, (o).weight_kg, (o).status FROM j WHERE n IS NULL
UNION ALL
SELECT pid, 'update_preimage', (o).product_name, (o).subcategory_code, (o).brand, (o).unit_cost, (o).list_price, (o).weight_kg, (o).status FROM j
WHERE o IS NOT NULL AND n IS NOT NULL AND ((o).product_name, (o).subcategory_code, (o).brand, (o).unit_cost, (o).list_price, (o).weight_kg, (o).status)
      IS DISTINCT FROM ((n).product_name, (n).subcategory_code, (n).brand, (n).unit_cost, (n).list_price, (n).weight_kg, (n).status)
UNION ALL
SELECT pid, 'update_postimage', (n).product_name, (n).subcategory_code, (n).brand, (n).unit_cost, (n).list_price, (n).weight_kg, (n).status FROM j
WHERE o IS NOT NULL AND n IS NOT NULL AND ((o).product_name, (o).subcategory_code, (o).brand, (o).unit_cost, (o).list_price, (o).weight_kg, (o).status)
      IS DISTINCT FROM ((n).product_name, (n).subcategory_code, (n).brand, (n).unit_cost, (n).list_price, (n).weight_kg, (n).status)
"""

MERGE_UPSERT_CUSTOMERS_SQL = f"""
WITH t AS (SELECT * FROM ({LATEST_CUSTOMERS_SQL.replace('WHERE customer_id IS NOT NULL', "WHERE customer_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")})),
s AS (SELECT * FROM ({LATEST_CUSTOMERS_SQL.replace('WHERE customer_id IS NOT NULL', "WHERE customer_id IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")}))
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE t.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.city ELSE t.city END AS city,
       CASE WHEN s.customer_id IS NOT NULL THEN s.customer_segment ELSE t.customer_segment END AS customer_segment,
       CASE WHEN s.customer_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE t.ingested_at END AS updated_at
FROM t FULL JOIN s ON t.customer_id = s.customer_id
"""

COLUMN_MASKING_SQL = f"""
SELECT customer_id, CASE WHEN first_name IS NOT NULL THEN '[REDACTED]' END AS first_name,
       CASE WHEN last_name IS NOT NULL THEN '[REDACTED]' END AS last_name, sha256(email) AS email,
       repeat('*', greatest(length(phone) - 4, 0)) || right(phone, 4) AS phone, city, customer_segment
FROM ({SILVER_CUSTOMERS_CLEAN_SQL})
"""

ENTITLED_ROWS_FILTER_SQL = f"""
SELECT customer_id, first_name, last_name, city, country FROM ({SILVER_CUSTOMERS_CLEAN_SQL})
WHERE country IN ('Veltoria', 'Norland')
"""

RETAIL_BATCH_SUMMARY_SQL = f"""
WITH o AS ({SILVER_ORDERS_CLEANED_SQL}), c AS ({SILVER_CUSTOMERS_CLEAN_SQL})
SELECT o.customer_id, c.first_name, c.last_name, c.customer_segment, count(o.order_id) AS total_orders,
       CAST(sum(CAST(o.net_amount AS DECIMAL(17,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(o.net_amount AS DECIMAL(17,2))) AS DOUBLE) / count(o.net_amount) AS avg_order_value,
       max(o.order_ts) AS last_order_date
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
GROUP BY o.customer_id, c.first_name, c.last_name, c.customer_segment
"""

ORDER_APPEND_FLOWS_SQL = f"""
SELECT order_id, customer_id, product_id, store_id, CAST({ORDER_TS_SQL} AS TIMESTAMPTZ) AS order_datetime,
       CAST(quantity AS INTEGER) AS quantity, unit_price, CAST(discount_percent AS INTEGER) AS discount_percent,
       total_amount, payment_method, source_system, source_file AS source_file_path, ingested_at AS ingestion_ts
FROM shop_orders
"""

STABLE_SURROGATE_KEYS_SQL = """
WITH first AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key
               FROM (SELECT DISTINCT product_id FROM shop_products
                     WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AND product_id IS NOT NULL)),
fresh AS (SELECT DISTINCT product_id FROM shop_products
          WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM first))
SELECT product_id, product_key FROM first
UNION ALL
SELECT product_id, (SELECT coalesce(max(product_key), 0) FROM first) + row_number() OVER (ORDER BY product_id)
FROM fresh
"""

_HIST_TRACKED = "first_name, last_name, email, phone, city, state, country, registration_date, customer_segment"
_HIST_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in (_HIST_TRACKED + ", source_file").split(", "))

CUSTOMER_HISTORY_SQL = f"""
WITH ev AS (SELECT * FROM (
    SELECT customer_id, ingested_at, {_HIST_TRACKED},
           row_number() OVER (PARTITION BY customer_id, ingested_at ORDER BY {_HIST_DESC}) AS rn
    FROM shop_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT *, lag(struct_pack({_HIST_TRACKED})) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS prev FROM ev),
k AS (SELECT * FROM m WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_HIST_TRACKED}))
SELECT customer_id, {_HIST_TRACKED}, ingested_at AS __START_AT,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS __END_AT
FROM k
"""

DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, first_name, last_name, email, phone,
       city, state, country, registration_date, customer_segment
FROM ({CUSTOMER_HISTORY_SQL}) WHERE __END_AT IS NULL
UNION ALL
SELECT -1, 'UNKNOWN', 'Unknown', 'Unknown', 'unknown@unknown.com', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, 'Unknown'
"""

DIM_PRODUCT_SQL = f"""
SELECT CASE WHEN is_unknown = 1 THEN -1 ELSE row_number() OVER (PARTITION BY is_unknown ORDER BY product_id) END
         AS product_key, *
FROM ({SILVER_PRODUCTS_SQL})
"""

FACT_CUSTOMER_AS_OF_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_ts, o.net_amount, h.city, h.customer_segment
FROM ({SILVER_ORDERS_FLAGGED_SQL}) o
LEFT JOIN ({CUSTOMER_HISTORY_SQL}) h
  ON o.customer_id = h.customer_id AND h.__START_AT <= o.order_ts AND (h.__END_AT IS NULL OR o.order_ts < h.__END_AT)
"""

_SCD2_T = LATEST_CUSTOMERS_SQL.replace(
    "WHERE customer_id IS NOT NULL", "WHERE customer_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'")
_SCD2_S = LATEST_CUSTOMERS_SQL.replace(
    "WHERE customer_id IS NOT NULL", "WHERE customer_id IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2023-02-01 00:00:00+00' "
    "AND ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'")

SCD2_MANUAL_MERGE_SQL = f"""
WITH t AS ({_SCD2_T}), s AS ({_SCD2_S}),
chg AS (SELECT s.customer_id FROM s JOIN t USING (customer_id)
        WHERE (s.first_name, s.last_name, s.city, s.email) IS DISTINCT FROM (t.first_name, t.last_name, t.city, t.email))
SELECT customer_id, first_name, last_name, city, email, ingested_at AS valid_from,
       CASE WHEN customer_id IN (SELECT customer_id FROM chg) THEN TIMESTAMPTZ '2024-01-01 00:00:00+00' END AS valid_to,
       customer_id NOT IN (SELECT customer_id FROM chg) AS is_current
FROM t
UNION ALL
SELECT customer_id, first_name, last_name, city, email, TIMESTAMPTZ '2024-01-01 00:00:00+00', NULL, true
FROM s WHERE customer_id IN (SELECT customer_id FROM chg) OR customer_id NOT IN (SELECT customer_id FROM t)
"""

NEW_CUSTOMER_ANTI_JOIN_SQL = f"""
SELECT customer_id, first_name, last_name, city, email, ingested_at FROM ({_SCD2_S})
WHERE customer_id NOT IN (SELECT customer_id FROM ({_SCD2_T}))
"""

QUARANTINE_SPLIT_SQL = """
SELECT order_id, quantity, unit_price, order_datetime, len(failed) > 0 AS is_quarantined, failed AS failed_rules
FROM (SELECT *, list_filter([CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                             CASE WHEN coalesce(quantity > 0, false) = false THEN 'valid_quantity' END,
                             CASE WHEN coalesce(unit_price >= 0, false) = false THEN 'valid_price' END,
                             CASE WHEN order_datetime IS NULL THEN 'valid_date' END], lambda x: x IS NOT NULL) AS failed
      FROM shop_orders)
"""

FACT_SALES_SQL = f"""
WITH so AS ({SILVER_ORDERS_FLAGGED_SQL}),
ds AS ({DIM_STORE_SQL}), dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL}), dpm AS ({DIM_PAYMENT_METHOD_SQL}),
f AS (
  SELECT so.*, coalesce(ds.store_key, -1) AS store_key, coalesce(dc.customer_key, -1) AS customer_key,
         coalesce(dp.product_key, -1) AS product_key, coalesce(dpm.payment_method_key, -1) AS payment_method_key,
         so.quantity * CAST(so.unit_price AS DECIMAL(17,2))
           - so.quantity * CAST(so.unit_price AS DECIMAL(17,2)) * so.discount_percent * 0.01 AS net_dec,
         coalesce(CAST(dp.unit_cost AS DECIMAL(17,2)), 0) * so.quantity AS cost_dec
  FROM so LEFT JOIN ds ON so.store_id = ds.store_id LEFT JOIN dc ON so.customer_id = dc.customer_id
          LEFT JOIN dp ON so.product_id = dp.product_id LEFT JOIN dpm ON so.payment_method_code = dpm.payment_method_code)
SELECT order_id, store_key, customer_key, product_key, payment_method_key, order_date_key, order_ts, quantity,
       unit_price, discount_percent, gross_amount, discount_amount, net_amount, CAST(cost_dec AS DOUBLE) AS total_cost,
       CAST(net_dec - cost_dec AS DOUBLE) AS profit_amount,
       CASE WHEN net_amount > 0 THEN CAST(net_dec - cost_dec AS DOUBLE) / net_amount * 100 ELSE 0 END AS margin_percent,
       is_return, is_future_dated, is_unknown_customer, is_unknown_product, source_system
FROM f
"""

WARN_RULE_COUNTS_SQL = f"""
WITH f AS ({FACT_SALES_SQL})
SELECT * FROM (VALUES
  ('valid_store_key', (SELECT count(*) FILTER (WHERE coalesce(store_key >= -1, false)) FROM f)),
  ('valid_customer_key', (SELECT count(*) FILTER (WHERE coalesce(customer_key >= -1, false)) FROM f)),
  ('valid_product_key', (SELECT count(*) FILTER (WHERE coalesce(product_key >= -1, false)) FROM f)),
  ('valid_payment_key', (SELECT count(*) FILTER (WHERE coalesce(payment_method_key >= -1, false)) FROM f)),
  ('valid_date_key', (SELECT count(*) FILTER (WHERE order_date_key IS NOT NULL) FROM f)),
  ('valid_amounts', (SELECT count(*) FILTER (WHERE coalesce(gross_amount >= 0 AND net_amount >= 0, false)) FROM f)),
  ('valid_quantity', (SELECT count(*) FILTER (WHERE coalesce(quantity <> 0, false)) FROM f))
) AS t(rule_name, passed_records), (SELECT count(*) AS n FROM f)
"""
WARN_RULE_COUNTS_SQL = f"SELECT rule_name, passed_records, n - passed_records AS failed_records FROM ({WARN_RULE_COUNTS_SQL})"

STAR_QUERY_NAMED_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL}),
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date
        FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))
SELECT f.order_id, dc.first_name || ' ' || dc.last_name AS customer_name, dp.product_name, cal.date, f.quantity,
       f.net_amount
FROM f LEFT JOIN dc ON f.customer_key = dc.customer_key LEFT JOIN dp ON f.product_key = dp.product_key
       LEFT JOIN cal ON f.order_date_key = cal.date_key
"""

WRITE_ORDERS_PARTITIONED_SQL = f"""
SELECT CAST({ORDER_TS_SQL} AS DATE) AS order_date, count(*) AS row_count FROM shop_orders GROUP BY 1
"""

EXPORT_ORDERS_FILES_SQL = """
SELECT order_id, customer_id, order_datetime, quantity, unit_price, payment_method FROM shop_orders
"""

CLUSTER_LAYOUT_REWRITE_SQL = "SELECT * FROM shop_orders"

ORDER_WINDOW_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(ingested_at) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(ingested_at) / 30) * 30 + 30) AS window_end, customer_id, count(*) AS order_count
FROM shop_orders GROUP BY ALL
"""

ORDER_ENRICHMENT_STREAM_SQL = f"""
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.total_amount, o.ingested_at,
       c.first_name, c.last_name, c.city, c.customer_segment
FROM shop_orders o LEFT JOIN ({SILVER_CUSTOMERS_CLEAN_SQL}) c ON o.customer_id = c.customer_id
"""

RULE_METRICS_PER_RUN_SQL = """
WITH r AS (SELECT CASE WHEN ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END AS run, * FROM shop_orders),
c AS (
  SELECT run, 'valid_order_id' AS rule_name, count(*) FILTER (WHERE order_id IS NOT NULL) AS p, count(*) AS n FROM r GROUP BY run
  UNION ALL SELECT run, 'valid_customer', count(*) FILTER (WHERE customer_id IS NOT NULL), count(*) FROM r GROUP BY run
  UNION ALL SELECT run, 'valid_product', count(*) FILTER (WHERE product_id IS NOT NULL), count(*) FROM r GROUP BY run
  UNION ALL SELECT run, 'valid_quantity', count(*) FILTER (WHERE quantity IS NOT NULL AND quantity <> 0), count(*) FROM r GROUP BY run
  UNION ALL SELECT run, 'valid_unit_price', count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price >= 0), count(*) FROM r GROUP BY run)
SELECT CAST(run AS INTEGER) AS run, rule_name, p AS passed_records, n - p AS failed_records FROM c
"""

LATEST_ORDERS_TOP_K_TIMES_SQL = "SELECT ingested_at FROM shop_orders ORDER BY ingested_at DESC LIMIT 5"

MONTHLY_BRAND_PROFIT_SQL = f"""
SELECT date_trunc('month', f.order_ts)::DATE AS order_month, p.brand, count(*) AS sales_count,
       sum(f.quantity)::BIGINT AS units, sum(f.net_amount::DECIMAL(28,6))::DOUBLE AS net_revenue,
       sum(f.profit_amount::DECIMAL(28,6))::DOUBLE AS profit,
       CASE WHEN sum(f.net_amount::DECIMAL(28,6)) > 0
            THEN sum(f.profit_amount::DECIMAL(28,6))::DOUBLE / sum(f.net_amount::DECIMAL(28,6))::DOUBLE * 100
            ELSE 0 END AS margin_percent
FROM ({FACT_SALES_SQL}) f LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_key)
GROUP BY 1, 2
"""

DIM_DATE_CALENDAR_SQL = f"""
WITH span AS (SELECT min(order_date) AS a, max(order_date) AS b FROM ({SILVER_ORDERS_FLAGGED_SQL})
              WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'),
days AS (SELECT unnest(generate_series(make_date(year(a), 1, 1)::TIMESTAMP, make_date(year(b), 12, 31)::TIMESTAMP,
                                       INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, day(d)::INT AS day, strftime(d, '%a') AS day_of_week,
       (dayofweek(d) + 1)::INT AS day_of_week_num, weekofyear(d)::INT AS week_of_year,
       strftime(d, '%B') AS month_name, (dayofweek(d) IN (0, 6))::INT AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) < 6 THEN 'Spring'
            WHEN month(d) < 9 THEN 'Summer' ELSE 'Fall' END AS season
FROM days
"""
