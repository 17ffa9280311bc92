"""Reference SQL (DuckDB dialect) for the web-shop and trip jobs."""

SALES_PRODUCT_DIMENSION_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC,
             name DESC NULLS LAST, product_number DESC NULLS LAST, color DESC NULLS LAST, standard_cost DESC NULLS LAST,
             list_price DESC NULLS LAST, size DESC NULLS LAST, weight DESC NULLS LAST, product_category_id DESC NULLS LAST,
             product_model_id DESC NULLS LAST, sell_start_date DESC NULLS LAST, sell_end_date DESC NULLS LAST,
             discontinued_date DESC NULLS LAST, thumbnail_photo_file_name DESC NULLS LAST) AS rn FROM catalog_products) WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_category_id ORDER BY modified_date DESC,
             parent_product_category_id DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM product_categories) WHERE rn = 1)
SELECT p.product_id, p.name AS product_name, p.product_number, p.color, p.standard_cost, p.list_price, c.name AS category_name
FROM p LEFT JOIN c ON p.product_category_id = c.product_category_id
"""

DIM_DATE_OBSERVED_SQL = """
SELECT d AS DateKey, year(d) AS Year, month(d) AS Month, day(d) AS Day, quarter(d) AS Quarter,
       dayofweek(d) + 1 AS DayOfWeek, monthname(d) AS MonthName, dayname(d) AS DayName
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM order_headers WHERE total_due > 0)
"""

WEB_SALES_FACT_SQL = """
SELECT DISTINCT d.sales_order_id, d.sales_order_detail_id, h.order_date, h.customer_id, d.product_id, d.order_qty,
       d.unit_price, d.unit_price_discount, d.line_total, h.status
FROM order_details d JOIN (SELECT DISTINCT sales_order_id, order_date, customer_id, status FROM order_headers
                           WHERE total_due > 0) h ON d.sales_order_id = h.sales_order_id
"""

TRIP_METRICS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       round((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0, 2)
         AS trip_duration_minutes,
       CAST(CASE WHEN trip_distance > 0 THEN round(CAST(CAST(fare_amount / trip_distance AS VARCHAR) AS DECIMAL(38,18)), 2)
                 ELSE 0 END AS DOUBLE) AS cost_per_mile,
       '2025-04-01' AS processing_date
FROM taxi_trips
"""

TRIP_REPORT_SQL = """
SELECT count(*) AS total_trips,
       round(CAST(sum(CAST(fare_amount AS DECIMAL(17,2))) AS DOUBLE), 2) AS total_revenue,
       CAST(round(CAST(CAST(CAST(sum(CAST(fare_amount AS DECIMAL(17,2))) AS DOUBLE) / count(fare_amount) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(CAST(CAST(CAST(sum(CAST(trip_distance AS DECIMAL(17,2))) AS DOUBLE) / count(trip_distance) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_distance,
       max(fare_amount) AS max_fare
FROM taxi_trips
"""

SALES_CUSTOMER_DIMENSION_SQL = """
WITH ev AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, modified_date ORDER BY name_style DESC NULLS LAST,
             title DESC NULLS LAST, first_name DESC NULLS LAST, middle_name DESC NULLS LAST, last_name DESC NULLS LAST,
             suffix DESC NULLS LAST, company_name DESC NULLS LAST, sales_person DESC NULLS LAST,
             email_address DESC NULLS LAST, phone DESC NULLS LAST, password_hash DESC NULLS LAST,
             password_salt DESC NULLS LAST) AS rn FROM web_customers) WHERE rn = 1),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC) AS r2 FROM ev)
         WHERE r2 = 1)
SELECT customer_id, first_name, last_name, company_name, email_address, phone FROM last
"""

SILVER_HEADER_DETAIL_SQL = """
SELECT sales_order_id, customer_id, total_due, order_date, status FROM order_headers WHERE total_due > 0
"""

DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT f.order_date::DATE AS order_date, p.category_name, count(DISTINCT f.sales_order_id) AS order_count,
       sum(f.order_qty)::BIGINT AS units_sold, sum(f.line_total::DECIMAL(28,6))::DOUBLE AS revenue
FROM ({WEB_SALES_FACT_SQL}) f LEFT JOIN ({SALES_PRODUCT_DIMENSION_SQL}) p USING (product_id)
GROUP BY 1, 2
"""
