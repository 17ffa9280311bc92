"""Reports on how customers behave: returning cohorts, monthly model features and shared baskets.

Retail orders come from ``shop_orders``, where a corrected order is delivered again; each order
counts once. Baskets come from the web shop's order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions import money
from strata.plans import retail, sales
from strata.sources import fs
from strata.sources.tables import read_table

#: Days before a snapshot whose orders count as recent.
RECENT_DAYS = 90
#: Most deliveries, each counted once per snapshot that may know it, for one task that makes snapshots.
ROWS_PER_TASK = 1_000_000
FEATURES = ("customer_id string, orders_total bigint, revenue_total double, orders_90d bigint, revenue_90d double, "
            "days_since_last_order int, snapshot_date date")


def _of_known_customers(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_ts").isNotNull() & (F.col("customer_id") != retail.UNKNOWN_CUSTOMER))


def _month(day) -> F.Column:
    return F.trunc(day, "month")


def _sum_or_zero(amount: F.Column) -> F.Column:
    return F.coalesce(amount.cast("double"), F.lit(0.0))


# ---------------------------------------------------------------- cohorts

def cohort_retention(restated: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers order again in later months, and for how much.

    ``restated`` is the table that ``retail.restate_orders`` keeps. Orders are first summed per
    customer and month, so that a customer with very many orders weighs no more than others.
    """
    orders = _of_known_customers(retail.cleaned_orders(restated.select("current.delivery.*")))
    monthly = orders.groupBy("customer_id", _month("order_ts").alias("month")).agg(money.exact_sum("net_amount").alias("net"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    active = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("net").alias("net")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), _sum_or_zero(F.col("net")).alias("revenue"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_retention(retail.restate_orders(retail.usable_deliveries(read_table(spark, base_dir, "shop_orders"))))


# ---------------------------------------------------------------- features

def features_at(deliveries: DataFrame, snapshots: list[dt.date], tasks: int = 1) -> DataFrame:
    """Each customer's orders as they were known at the start of each day in ``snapshots``, all first days of a month.

    A delivery is its order's last known one from the month after it came in until a later one
    replaces it. Orders of a customer that count in the same snapshots are summed before they are
    spread over them. That is done where all of a customer's sums are, in ``tasks`` parts.
    """
    after = lambda day: F.add_months(_month(day), 1)
    row = F.struct("ingested_at", F.struct(*deliveries.columns).alias("delivery"))
    last = deliveries.groupBy("order_id", after("ingested_at").alias("known_from")).agg(F.max(row).alias("last"))
    spans = last.withColumn("known_to", F.lead("known_from").over(Window.partitionBy("order_id").orderBy("known_from")))
    orders = _of_known_customers(retail.cleaned_orders(spans.select("last.delivery.*", "known_from", "known_to"), keep=["known_from", "known_to"]))
    summed = (orders.groupBy("customer_id", F.greatest("known_from", after("order_ts")).alias("counts_from"), "known_to",
                             _month(F.date_add("order_ts", RECENT_DAYS)).alias("recent_to"))
              .agg(F.count("*").alias("n"), money.exact_sum("net_amount").alias("net"), F.max(F.to_date("order_ts")).alias("last_day")))
    counting = F.filter(F.array(*map(F.lit, snapshots)).cast("array<date>"),
                        lambda s: (s >= F.col("counts_from")) & F.coalesce(s < F.col("known_to"), F.lit(True)))
    recent = F.col("snapshot_date") <= F.col("recent_to")
    found = summed.repartition(tasks, "customer_id").withColumn("snapshot_date", F.explode(counting)).groupBy("snapshot_date", "customer_id").agg(
        F.sum("n").alias("orders_total"), F.sum("net").alias("net"), F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("orders_90d"),
        F.sum(F.when(recent, F.col("net"))).alias("recent_net"), F.max("last_day").alias("last_day"))
    return found.select("customer_id", "orders_total", _sum_or_zero(F.col("net")).alias("revenue_total"), "orders_90d",
                        _sum_or_zero(F.col("recent_net")).alias("revenue_90d"), F.datediff("snapshot_date", "last_day").alias("days_since_last_order"), "snapshot_date")


def update_features(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Bring the stored snapshots in the folder ``table`` up to date and return them all.

    There is one snapshot for each month in which orders came in. Stored ones stay as they are, but for the latest:
    its month may not have been over. Deliveries are stamped as they come in, so new ones can't change the others.
    """
    months = deliveries.groupBy(F.add_months(_month("ingested_at"), 1).alias("s")).count().where("s IS NOT NULL").collect()
    stored = spark.read.schema(FEATURES).parquet(table).agg(F.max("snapshot_date")).first()[0] if fs.exists(spark, table) else None
    due = sorted(r.s for r in months if stored is None or r.s >= stored)
    if due:
        spread = sum(r["count"] * sum(s >= r.s for s in due) for r in months)
        tasks = max(spark.sparkContext.defaultParallelism, -(-spread // ROWS_PER_TASK))
        (features_at(deliveries, due, tasks).repartition("snapshot_date", F.pmod(F.xxhash64("customer_id"), F.lit(16)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(table))
    return spark.read.schema(FEATURES).parquet(table).select("snapshot_date", *[c.split()[0] for c in FEATURES.split(", ")[:-1]])


def customer_monthly_features(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    deliveries = retail.usable_deliveries(read_table(spark, base_dir, "shop_orders"))
    return update_features(spark, deliveries, table or f"{session.workspace(spark, 'customer_features')}/features")


# ---------------------------------------------------------------- baskets

def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than by chance (``lift``)."""
    held = fact.select("sales_order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    side = lambda name: held.select("sales_order_id", F.col("product_id").alias(f"product_{name}"))
    pairs = (side("a").join(side("b"), "sales_order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count("*").alias("n"))
    of = lambda name: orders.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))
    total = fact.agg(F.countDistinct("sales_order_id").cast("double").alias("total"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(F.broadcast(total)).select(   # total is one row
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * F.col("total") / chance).alias("lift"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    headers = sales.checked_headers(read_table(spark, base_dir, "order_headers"))
    return bought_together(sales.sales_fact(headers, read_table(spark, base_dir, "order_details")))
