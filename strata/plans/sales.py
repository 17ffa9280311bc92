"""Web-shop sales star: customers (type 2), products and categories (type 1),
checked order headers, order lines and the date dimension.

Inputs: ``web_customers``, ``catalog_products``, ``product_categories``,
``order_headers`` and ``order_details``. Exact repeated rows are re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions import calendar, money
from strata.operators import cdc, quality
from strata.sources.tables import read_table

HEADER_RULES = [
    quality.Rule("valid_amount", "total_due > 0", "drop"),
    quality.Rule("valid_customer", "customer_id IS NOT NULL", "fail"),
]
DETAIL_COLUMNS = ["sales_order_id", "sales_order_detail_id", "order_qty", "product_id", "unit_price",
                  "unit_price_discount", "line_total", "modified_date"]


def checked_headers(headers: DataFrame, event_log: str | None = None) -> DataFrame:
    """Headers with total_due > 0; any header without a customer fails the update first."""
    return quality.enforce(headers, HEADER_RULES, event_log, "order_headers")


def silver_header_detail(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Silver headers; writes the silver ``order_details`` and an ``event_log`` with the dropped headers under ``target``."""
    target = target or session.workspace(spark, "web_silver")
    headers = checked_headers(read_table(spark, base_dir, "order_headers"), f"{target}/event_log")
    silver_details(read_table(spark, base_dir, "order_details")).write.mode("overwrite").parquet(f"{target}/order_details")
    return headers.select("sales_order_id", "customer_id", "total_due", "order_date", "status",
                          F.current_timestamp().alias("processed_at"))


def silver_details(details: DataFrame) -> DataFrame:
    return details.select(*DETAIL_COLUMNS)


def customer_history(customers: DataFrame) -> DataFrame:
    tracked = [c for c in customers.columns if c not in ("customer_id", "modified_date")]
    return cdc.scd2_history(customers, ["customer_id"], "modified_date", tracked)


def customer_dimension(customers: DataFrame) -> DataFrame:
    return cdc.current_versions(customer_history(customers)).select(
        "customer_id", "first_name", "last_name", "company_name", "email_address", "phone")


def sales_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_dimension(read_table(spark, base_dir, "web_customers"))


def latest_state(df: DataFrame, key: str) -> DataFrame:
    """Type 1 state by modified_date; ties by the greatest whole row."""
    cols = [c for c in df.columns if c not in (key, "modified_date")]
    return cdc.scd1_latest(df, [key], "modified_date", cols,
                           tiebreak=[c for c in df.columns if c != "modified_date"])


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    p = latest_state(products, "product_id")
    c = latest_state(categories, "product_category_id").select(
        "product_category_id", F.col("name").alias("category_name"))
    return p.join(c, "product_category_id", "left").select(
        "product_id", F.col("name").alias("product_name"), "product_number", "color", "standard_cost",
        "list_price", "category_name")


def sales_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_dimension(read_table(spark, base_dir, "catalog_products"),
                             read_table(spark, base_dir, "product_categories"))


def observed_date_dimension(headers: DataFrame) -> DataFrame:
    return calendar.observed_dates(headers.select(F.to_date("order_date").alias("DateKey")))


def dim_date_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    return observed_date_dimension(checked_headers(read_table(spark, base_dir, "order_headers")))


def sales_fact(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines of kept headers; repeated deliveries of a header or line count once."""
    h = headers.select("sales_order_id", "order_date", "customer_id", "status").distinct()
    lines = details.select(*DETAIL_COLUMNS[:-1]).distinct()
    return lines.join(h, "sales_order_id").select(
        "sales_order_id", "sales_order_detail_id", "order_date", "customer_id", "product_id", "order_qty",
        "unit_price", "unit_price_discount", "line_total", "status")


def category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and exact revenue per order date and current category name; an unknown category is NULL."""
    lines = fact.join(products.select("product_id", "category_name"), "product_id", "left")
    per_order = (lines.groupBy(F.to_date("order_date").alias("order_date"), "category_name", "sales_order_id")
                 .agg(F.sum("order_qty").alias("units"), money.exact_sum("line_total").alias("total")))
    return (per_order.groupBy("order_date", "category_name")
            .agg(F.count("*").alias("order_count"), F.sum("units").cast("bigint").alias("units_sold"),
                 F.sum("total").cast("double").alias("revenue")))


def daily_category_revenue(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Web-shop revenue per day and category, written to ``target``, which each run replaces.

    A header without a customer fails the run before anything is written.
    """
    target = target or f"{session.workspace(spark, 'web_marts')}/daily_category_revenue"
    headers = checked_headers(read_table(spark, base_dir, "order_headers"))
    fact = sales_fact(headers, read_table(spark, base_dir, "order_details"))
    category_revenue(fact, sales_product_dimension(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
