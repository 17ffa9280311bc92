"""Retail customers, orders and products: silver tables, dimensions and facts.

Inputs: ``shop_customers`` (customer rows with file lineage; a change feed by
ingested_at), ``shop_orders`` (order rows; one customer holds a large share)
and ``shop_products`` (product snapshots).

There are two silver order tables on purpose: ``cleaned_orders`` feeds the
nightly batch marts (rounded amounts), ``flagged_orders`` feeds the star
schema (unrounded amounts, returns kept and flagged).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions import calendar, money
from strata.functions.rows import latest_by
from strata.functions.timeparse import parse_ts
from strata.operators import cdc, eventlog, keys, quality
from strata.operators.merge import WhenMatched, WhenNotMatched, merge
from strata.sources import fs
from strata.sources.tables import read_table
from strata.streaming.writers import batch_dir, write_batch_once

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country",
                    "registration_date", "customer_segment"]
PRODUCT_COLUMNS = ["product_id", "product_name", "subcategory_code", "brand", "unit_cost", "list_price",
                   "weight_kg", "status"]

# The star schema's five drop rules on raw orders.
ORDER_DROP_RULES = [
    quality.Rule("valid_order_id", "order_id IS NOT NULL", "drop"),
    quality.Rule("valid_customer", "customer_id IS NOT NULL", "drop"),
    quality.Rule("valid_product", "product_id IS NOT NULL", "drop"),
    quality.Rule("valid_quantity", "quantity IS NOT NULL AND quantity <> 0", "drop"),
    quality.Rule("valid_unit_price", "unit_price IS NOT NULL AND unit_price >= 0", "drop"),
]

# The sales fact's rules: a NULL order id fails the update; seven warnings.
FACT_FAIL_RULES = [quality.Rule("valid_order_id", "order_id IS NOT NULL", "fail")]
FACT_WARN_RULES = [
    quality.Rule("valid_store_key", "store_key IS NOT NULL AND store_key >= -1"),
    quality.Rule("valid_customer_key", "customer_key IS NOT NULL AND customer_key >= -1"),
    quality.Rule("valid_product_key", "product_key IS NOT NULL AND product_key >= -1"),
    quality.Rule("valid_payment_key", "payment_method_key IS NOT NULL AND payment_method_key >= -1"),
    quality.Rule("valid_date_key", "order_date_key IS NOT NULL"),
    quality.Rule("valid_amounts", "gross_amount >= 0 AND net_amount >= 0"),
    quality.Rule("valid_quantity", "quantity IS NOT NULL AND quantity <> 0"),
]

FACT_COLUMNS = ["order_id", "store_key", "customer_key", "product_key", "payment_method_key", "order_date_key",
                "order_ts", "quantity", "unit_price", "discount_percent", "gross_amount", "discount_amount", "net_amount",
                "total_cost", "profit_amount", "margin_percent", "is_return", "is_future_dated", "is_unknown_customer",
                "is_unknown_product", "source_system"]

# Payment method groups: exact, case-sensitive codes.
PAYMENT_GROUPS = {"Credit Card": "Card", "Debit Card": "Card", "Cash": "Cash", "PayPal": "Digital wallet"}
UNKNOWN_CUSTOMER = "CUST999999"
UNKNOWN_PRODUCT = "PROD999999"
DEFAULT_AS_OF = "2026-01-01"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ---------------------------------------------------------------- customers

def latest_customers(customers: DataFrame) -> DataFrame:
    """Latest row per non-NULL customer_id: greatest ingested_at, then source_file, then the whole row."""
    keyed = customers.where(F.col("customer_id").isNotNull())
    return latest_by(keyed, ["customer_id"], ["ingested_at", "source_file"])


def clean_customers(customers: DataFrame) -> DataFrame:
    """Silver customers: latest row per key, email trimmed and lower-cased."""
    latest = latest_customers(customers)
    return latest.select(*[F.lower(F.trim(F.col("email"))).alias("email") if c == "email" else F.col(c)
                           for c in CUSTOMER_COLUMNS], "ingested_at")


def silver_customers_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_customers(_table(spark, base_dir, "shop_customers"))


def customer_history(customers: DataFrame) -> DataFrame:
    """Type 2 customer history: key customer_id, sequence ingested_at, lineage not tracked."""
    tracked = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    keyed = customers.where(F.col("customer_id").isNotNull())
    return cdc.scd2_history(keyed, ["customer_id"], "ingested_at", tracked, tiebreak=tracked + ["source_file"])


# ---------------------------------------------------------------- orders

def order_ts(c: str = "order_datetime") -> Column:
    return parse_ts(c)


def usable_deliveries(orders: DataFrame) -> DataFrame:
    """Order rows with ids and a positive quantity."""
    return orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & (F.col("quantity") > 0))


def cleaned_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Batch-mart silver orders: ids present, positive quantity, amounts rounded to cents; ``keep`` names further columns to carry."""
    kept = usable_deliveries(orders)
    total = money.round2(money.gross("quantity", "unit_price"))
    disc = money.round2(money.discount("quantity", "unit_price", "discount_percent"))
    return kept.select(
        "order_id", "customer_id", "product_id", "store_id", "order_datetime",
        order_ts().alias("order_ts"), "quantity", "unit_price", "discount_percent",
        total.cast("double").alias("total_amount"),
        disc.cast("double").alias("discount_amount"),
        money.round2(total - disc).cast("double").alias("net_amount"),
        "payment_method", *keep)


def silver_orders_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_orders(_table(spark, base_dir, "shop_orders"))


def daily_orders_mart(silver: DataFrame) -> DataFrame:
    """Per order date: order count, revenue and average order value rounded to cents."""
    agg = (silver.groupBy(F.to_date("order_ts").alias("order_date"))
           .agg(F.count("order_id").alias("order_count"),
                F.sum(F.col("net_amount").cast(money.PRICE)).cast(money.SUM).alias("_rev"),
                F.count("net_amount").alias("_n")))
    return agg.select("order_date", "order_count", F.col("_rev").cast("double").alias("total_revenue"),
                      money.div_round_cents(F.col("_rev"), F.col("_n")).cast("double").alias("avg_order_value"))


def daily_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_orders_mart(cleaned_orders(_table(spark, base_dir, "shop_orders")))


def customer_summary_mart(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per customer_id of the orders: counts, revenue, mean order value and the latest order time."""
    per = (silver_orders.groupBy("customer_id")
           .agg(F.count("order_id").alias("total_orders"),
                F.sum(F.col("net_amount").cast(money.PRICE)).cast(money.SUM).alias("_rev"),
                F.count("net_amount").alias("_n"),
                F.max("order_ts").alias("last_order_date")))
    cust = silver_customers.select("customer_id", "first_name", "last_name", "customer_segment")
    return (per.join(cust, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "customer_segment", "total_orders",
                    F.col("_rev").cast("double").alias("total_revenue"),
                    (F.col("_rev").cast("double") / F.col("_n")).alias("avg_order_value"),
                    "last_order_date"))


def _flag(cond: Column) -> Column:
    """1 when the condition is TRUE, else 0."""
    return F.when(cond, 1).otherwise(0)


def flagged_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Star-schema silver orders: five drop rules, typed time and date key, exact amounts, 0/1 flags."""
    kept = quality.drop_violations(orders, ORDER_DROP_RULES)
    ts = order_ts()
    d = F.to_date(ts)
    g = money.gross("quantity", "unit_price")
    disc = money.discount("quantity", "unit_price", "discount_percent")
    return kept.select(
        "order_id", "customer_id", "product_id", "store_id",
        ts.alias("order_ts"), d.alias("order_date"), calendar.date_key(d).alias("order_date_key"),
        "quantity", "unit_price", "discount_percent",
        g.cast("double").alias("gross_amount"), disc.cast("double").alias("discount_amount"),
        (g - disc).cast("double").alias("net_amount"),
        F.coalesce(F.col("payment_method"), F.lit("Unknown")).alias("payment_method_code"),
        "source_system",
        _flag((F.col("quantity") < 0) | (F.col("total_amount") < 0)).alias("is_return"),
        _flag(d > F.to_date(F.lit(as_of))).alias("is_future_dated"),
        _flag(F.col("customer_id") == UNKNOWN_CUSTOMER).alias("is_unknown_customer"),
        _flag(F.col("product_id") == UNKNOWN_PRODUCT).alias("is_unknown_product"),
    )


def silver_orders_flagged(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          event_log: str | None = None) -> DataFrame:
    """Flagged orders; how many rows each drop rule rejects is recorded in ``event_log``."""
    orders = _table(spark, base_dir, "shop_orders")
    quality.enforce(orders, ORDER_DROP_RULES, event_log or f"{session.workspace(spark, 'shop_orders')}/event_log", "silver_orders")
    return flagged_orders(orders, as_of)


def drop_rule_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, kept and dropped under the five drop rules, counted in one pass."""
    orders = _table(spark, base_dir, "shop_orders")
    keep = F.lit(True)
    for r in ORDER_DROP_RULES:
        keep = keep & r.passed()
    return orders.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(keep).alias("rows_kept")).select(
        "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def orders_decimal_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders: order date, two-place decimal price and exact decimal total; no NULL customers."""
    orders = _table(spark, base_dir, "shop_orders").where(F.col("customer_id").isNotNull())
    price = F.col("unit_price").cast("decimal(10,2)")
    return orders.select("order_id", "customer_id", "product_id", "quantity",
                         F.to_date(order_ts()).alias("order_date"),
                         price.alias("unit_price"),
                         (F.col("quantity").cast("decimal(20,0)") * price).cast("decimal(31,2)").alias("total_amount"))


# ---------------------------------------------------------------- products

def latest_products(products: DataFrame) -> DataFrame:
    """Latest snapshot row per product_id; ties by the greatest whole row."""
    return latest_by(products, ["product_id"], ["ingested_at"])


def dedup_latest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_products(_table(spark, base_dir, "shop_products"))


UNKNOWN_PRODUCT_ROW = {"product_id": "UNKNOWN", "product_name": "Unknown product", "subcategory_code": "UNKNOWN",
                       "brand": "Unknown", "status": "Unknown", "is_active": 0, "is_unknown": 1}


def products_silver(products: DataFrame) -> DataFrame:
    """Latest products with an is_active flag (ACTIVE or AVAILABLE, untrimmed) and one unknown row."""
    latest = latest_products(products)
    silver = latest.select(*PRODUCT_COLUMNS,
                           F.when(F.upper("status").isin("ACTIVE", "AVAILABLE"), 1).otherwise(0).alias("is_active"),
                           F.lit(0).alias("is_unknown"))
    return keys.with_unknown(silver, UNKNOWN_PRODUCT_ROW)


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_silver(_table(spark, base_dir, "shop_products"))


def snapshot_change_feed(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Inserts, deletes and update images between the product snapshot before ``cutoff`` and the latest."""
    from strata.operators.merge import change_feed
    products = _table(spark, base_dir, "shop_products")
    old = latest_products(products.where(F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))))
    new = latest_products(products)
    return change_feed(old, new, ["product_id"], PRODUCT_COLUMNS[1:])


def stable_surrogate_keys(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Build 1 numbers products landed before ``cutoff``; build 2 keeps those keys and numbers the rest after them."""
    products = _table(spark, base_dir, "shop_products")
    first = keys.assign_keys(products.where(F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))),
                             "product_id", "product_key")
    return keys.assign_keys(products, "product_id", "product_key", existing=first)


# ---------------------------------------------------------------- dimensions

UNKNOWN_CUSTOMER_ROW = {"customer_key": -1, "customer_id": "UNKNOWN", "first_name": "Unknown",
                        "last_name": "Unknown", "email": "unknown@unknown.com", "phone": "Unknown",
                        "city": "Unknown", "state": "Unknown", "country": "Unknown",
                        "customer_segment": "Unknown"}


def customer_dimension(current: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Current customers with surrogate keys, plus the unknown member -1."""
    current = current.select(*CUSTOMER_COLUMNS)
    ids = keys.assign_keys(current, "customer_id", "customer_key", existing)
    dim = current.join(ids, "customer_id").select("customer_key", *CUSTOMER_COLUMNS)
    return keys.with_unknown(dim, UNKNOWN_CUSTOMER_ROW)


def product_dimension(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Silver products keyed 1..n by product_id; the unknown product is -1."""
    known = silver.where(F.col("is_unknown") == 0)
    ids = keys.assign_keys(known, "product_id", "product_key", existing)
    dim = known.join(ids, "product_id").select("product_key", *silver.columns)
    unknown = silver.where(F.col("is_unknown") == 1).select(F.lit(-1).cast("bigint").alias("product_key"),
                                                            *silver.columns)
    return dim.unionByName(unknown)


def store_dimension(silver_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct stores keyed 1..n by store_id, store_code = store_id, unknown store -1."""
    ids = keys.assign_keys(silver_orders, "store_id", "store_key", existing)
    dim = ids.select("store_key", "store_id", F.col("store_id").alias("store_code"))
    return keys.with_unknown(dim, {"store_key": -1, "store_id": "UNKNOWN", "store_code": "UNKNOWN"})


def payment_group(code: Column) -> Column:
    out = None
    for k, v in PAYMENT_GROUPS.items():
        out = F.when(code == k, v) if out is None else out.when(code == k, v)
    return out.otherwise("Other")


def payment_dimension(silver_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct payment codes keyed 1..n with their group; 'Unknown' once, as -1."""
    codes = silver_orders.where(F.col("payment_method_code") != "Unknown")
    ids = keys.assign_keys(codes, "payment_method_code", "payment_method_key", existing)
    dim = keys.with_unknown(ids.select("payment_method_key", "payment_method_code"),
                            {"payment_method_key": -1, "payment_method_code": "Unknown"})
    return dim.withColumn("payment_method_group", payment_group(F.col("payment_method_code")))


def date_dimension(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    return calendar.calendar(spark, start, end)


def costed(fact: DataFrame, unit_cost: str) -> DataFrame:
    """The fact rows with cost, profit and margin at what a unit of their product costs (0 if unknown)."""
    net = money.gross("quantity", "unit_price") - money.discount("quantity", "unit_price", "discount_percent")
    cost = F.coalesce(F.col(unit_cost).cast(money.PRICE), F.lit(0).cast(money.PRICE)) * money.qty("quantity")
    profit = net - cost
    margin = F.when(F.col("net_amount") > 0, profit.cast("double") / F.col("net_amount") * 100).otherwise(F.lit(0.0))
    return fact.withColumns({"total_cost": cost.cast("double"), "profit_amount": profit.cast("double"), "margin_percent": margin})


def sales_fact(silver_orders: DataFrame, dim_store: DataFrame, dim_customer: DataFrame,
               dim_product: DataFrame, dim_payment: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver orders with five surrogate keys (-1 when unmatched), cost, profit and margin, and the columns ``keep``."""
    f = keys.lookup_key(silver_orders, dim_store, "store_id", "store_id", "store_key")
    f = keys.lookup_key(f, dim_customer, "customer_id", "customer_id", "customer_key")
    prod = dim_product.select(F.col("product_id").alias("_pid"), F.col("product_key").alias("_pkey"),
                              F.col("unit_cost").alias("_cost"))
    f = f.join(prod, f["product_id"] == prod["_pid"], "left") \
         .withColumn("product_key", F.coalesce(F.col("_pkey"), F.lit(-1)).cast("bigint"))
    f = keys.lookup_key(f, dim_payment, "payment_method_code", "payment_method_code", "payment_method_key")
    return costed(f, "_cost").select(*FACT_COLUMNS, *keep)


class StarTables:
    """The star schema's silver tables and dimensions, built from the raw tables."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.orders = flagged_orders(_table(spark, base_dir, "shop_orders"), as_of)
        self.products = products_silver(_table(spark, base_dir, "shop_products"))
        self.customers = cdc.scd1_latest(_table(spark, base_dir, "shop_customers").where("customer_id IS NOT NULL"),
                                         ["customer_id"], "ingested_at", CUSTOMER_COLUMNS[1:])

    def dim_customer(self) -> DataFrame:
        return customer_dimension(self.customers)

    def dim_product(self) -> DataFrame:
        return product_dimension(self.products)

    def dim_store(self) -> DataFrame:
        return store_dimension(self.orders)

    def dim_payment_method(self) -> DataFrame:
        return payment_dimension(self.orders)

    def build(self, folder: str | None = None) -> dict[str, DataFrame]:
        """Write the silver orders, the dimensions and then the fact to ``folder``, and return them by name.

        A NULL order id stops the build before the fact is written. The warn rules are counted
        while the fact is written, and recorded in ``event_log`` beside it.
        """
        folder = folder or session.workspace(self.spark, "sales_star")

        def saved(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return self.spark.read.parquet(f"{folder}/{name}")

        def order_dimensions() -> tuple[DataFrame, ...]:
            self.orders = quality.write_checked(self.orders, FACT_FAIL_RULES, f"{folder}/silver_orders")   # the raw orders are read once
            return tuple(session.in_parallel(lambda: saved("dim_store", self.dim_store()),
                                             lambda: saved("dim_payment_method", self.dim_payment_method())))

        (store, payment), customer, product = session.in_parallel(
            order_dimensions, lambda: saved("dim_customer", self.dim_customer()), lambda: saved("dim_product", self.dim_product()))
        fact = quality.write_checked(sales_fact(self.orders, store, customer, product, payment), FACT_WARN_RULES, f"{folder}/fact_sales",
                                     event_log=f"{folder}/event_log", job_run_id="fact_sales")
        return {"fact_sales": fact, "dim_store": store, "dim_customer": customer, "dim_product": product,
                "dim_payment_method": payment}

    def fact(self) -> DataFrame:
        return self.build()["fact_sales"]


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return StarTables(spark, base_dir).dim_customer()


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return StarTables(spark, base_dir).dim_product()


def dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return StarTables(spark, base_dir).dim_store()


def dim_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return StarTables(spark, base_dir).dim_payment_method()


def fact_sales(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return StarTables(spark, base_dir, as_of).fact()


def warn_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = StarTables(spark, base_dir).fact()
    return quality.rule_counts(fact, FACT_WARN_RULES).select("rule_name", "passed_records", "failed_records")


def star_query_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact with customer name, product name and calendar date from the dimensions."""
    star = StarTables(spark, base_dir).build()
    fact = star["fact_sales"]
    cust = star["dim_customer"].select("customer_key", F.concat(F.col("first_name"), F.lit(" "),
                                                               F.col("last_name")).alias("customer_name"))
    prod = star["dim_product"].select("product_key", "product_name")
    cal = date_dimension(spark).select(F.col("date_key").alias("order_date_key"), "date")
    return (fact.join(cust, "customer_key", "left").join(prod, "product_key", "left")
            .join(cal, "order_date_key", "left")
            .select("order_id", "customer_name", "product_name", "date", "quantity", "net_amount"))


def monthly_brand_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, units, net revenue, profit and margin per month and product brand."""
    star = StarTables(spark, base_dir).build()
    net, profit = F.col("_net"), F.col("_profit")
    return (star["fact_sales"].join(star["dim_product"].select("product_key", "brand"), "product_key", "left")
            .groupBy(F.trunc("order_ts", "month").alias("order_month"), "brand")
            .agg(F.count("*").alias("sales_count"), F.sum("quantity").alias("units"),
                 money.exact_sum("net_amount").alias("_net"), money.exact_sum("profit_amount").alias("_profit"))
            .select("order_month", "brand", "sales_count", "units", net.cast("double").alias("net_revenue"),
                    profit.cast("double").alias("profit"),
                    F.when(net > 0, profit.cast("double") / net.cast("double") * 100).otherwise(F.lit(0.0)).alias("margin_percent")))


def dim_date_calendar(spark: SparkSession, base_dir: str, first: str = "2020-01-01", last: str = "2030-12-31") -> DataFrame:
    """Every day of the years with orders; order dates outside ``first`` to ``last`` don't count."""
    dates = flagged_orders(_table(spark, base_dir, "shop_orders")).where(F.col("order_date").between(first, last))
    span = dates.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b"))
    days = span.select(F.explode(F.expr("sequence(make_date(year(a), 1, 1), make_date(year(b), 12, 31))")).alias("date"))
    return (calendar.date_parts(days).withColumn("day_of_week", F.date_format("date", "EEE"))
            .withColumn("is_weekend", F.col("is_weekend").cast("int")))


def restate_orders(deliveries: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Each order's first delivery and current state, from new deliveries and the table kept so far.

    Deliveries are ordered by ingested_at, then by the whole row. Taking minima and maxima makes
    the result the same in whatever order and portions they arrive.
    """
    row = F.struct("ingested_at", F.struct(*deliveries.columns).alias("delivery"))
    new = deliveries.select("order_id", row.alias("first"), row.alias("current"))
    return ((new if kept is None else new.unionByName(kept)).groupBy("order_id")
            .agg(F.min("first").alias("first"), F.max("current").alias("current")))


def restated_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per day as first reported and as it stands now, from the table of ``restate_orders``."""
    def side(name: str) -> DataFrame:
        return cleaned_orders(orders.select(f"{name}.delivery.*")).select(
            "order_id", F.to_date("order_ts").alias(f"{name}_date"), F.col("net_amount").alias(f"{name}_net"))

    first, current = side("first"), side("current")
    both = first.join(current, "order_id")
    changed = ~F.col("first_net").eqNullSafe(F.col("current_net"))
    nothing = F.lit(None).cast("double")
    rows = both.select(F.col("current_date").alias("order_date"), F.lit(1).alias("n"), changed.cast("int").alias("corrected"),
                       nothing.alias("first_net"), "current_net").unionByName(
        both.select(F.col("first_date").alias("order_date"), F.lit(0).alias("n"), F.lit(0).alias("corrected"),
                    "first_net", nothing.alias("current_net")))
    return rows.groupBy("order_date").agg(
        F.sum("n").alias("order_count"), F.sum("corrected").alias("corrected_orders"),
        F.coalesce(money.exact_sum("first_net").cast("double"), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(money.exact_sum("current_net").cast("double"), F.lit(0.0)).alias("current_revenue"))


def order_corrections_restated(spark: SparkSession, base_dir: str, table: str | None = None,
                               previous: str | None = None) -> DataFrame:
    """Daily revenue restated for orders that were delivered again.

    Writes one current row per order to the new folder ``table``. ``previous`` names the folder an
    earlier run wrote; its orders are carried on, and days already reported are restated.
    """
    table = table or f"{session.workspace(spark, 'restated_orders')}/orders"
    usable = usable_deliveries(_table(spark, base_dir, "shop_orders"))
    restate_orders(usable, spark.read.parquet(previous) if previous else None).write.parquet(table)
    return restated_revenue(spark.read.parquet(table))


def fact_customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each silver order with the city and segment of the customer version valid at order time.

    An equi-join on customer_id plus the validity-interval condition; AQE splits
    the partitions of hot customers.
    """
    orders = flagged_orders(_table(spark, base_dir, "shop_orders")).select(
        "order_id", "customer_id", "order_ts", "net_amount")
    hist = customer_history(_table(spark, base_dir, "shop_customers")).select(
        F.col("customer_id").alias("_cid"), "city", "customer_segment", cdc.START_AT, cdc.END_AT)
    cond = ((orders["customer_id"] == hist["_cid"]) & (hist[cdc.START_AT] <= orders["order_ts"])
            & (hist[cdc.END_AT].isNull() | (orders["order_ts"] < hist[cdc.END_AT])))
    return orders.join(hist, cond, "left").select("order_id", "customer_id", "order_ts", "net_amount",
                                                  "city", "customer_segment")


# ---------------------------------------------------------------- merges

def _split(customers: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    c = customers.where(F.col("customer_id").isNotNull())
    if lo:
        c = c.where(F.col("ingested_at") >= F.to_timestamp(F.lit(lo)))
    if hi:
        c = c.where(F.col("ingested_at") < F.to_timestamp(F.lit(hi)))
    return latest_customers(c)


def merge_upsert_customers(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00",
                           as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Type 1 upsert: matched keys take the source email, city and segment; new keys are inserted."""
    customers = _table(spark, base_dir, "shop_customers")
    target = _split(customers, None, cutoff).select("customer_id", "email", "city", "customer_segment",
                                                    F.col("ingested_at").alias("updated_at"))
    source = _split(customers, cutoff, None)
    stamp = F.to_timestamp(F.lit(as_of))
    take = {c: (lambda t, s, c=c: s[c]) for c in ["customer_id", "email", "city", "customer_segment"]}
    take["updated_at"] = lambda t, s: stamp
    return merge(target, source, ["customer_id"],
                 matched=[WhenMatched(update=take)], not_matched=[WhenNotMatched(insert=take)])


MERGED = ["first_name", "last_name", "city", "email"]


def merge_quarters(spark: SparkSession, customers: DataFrame, root: str) -> DataFrame:
    """Merge each quarter's customers into the stored table under ``root``, oldest first; return its latest version.

    A merge publishes the whole next version by one rename, in a folder that names its quarter. So readers never see a part,
    a failed merge leaves the last version in place, and a quarter that was merged before is passed over.
    How many rows each version inserted and updated is recorded in ``event_log``.
    """
    table, quarter = f"{root}/customers", (F.year("ingested_at") * 10 + F.quarter("ingested_at")).alias("quarter")
    rows = customers.where(F.col("customer_id").isNotNull())
    schema = "customer_id string, first_name string, last_name string, city string, email string, inserted_version int, updated_version int"
    for q in sorted(r.quarter for r in rows.select(quarter).distinct().collect()):
        version = fs.published(spark, table, "b-")
        if fs.exists(spark, batch_dir(table, q)):
            continue
        stored = spark.read.schema(schema).parquet(batch_dir(table, version[-1])) if version else spark.createDataFrame([], schema)
        number = F.lit(len(version) + 1)
        take = {c: (lambda t, s, c=c: s[c]) for c in ["customer_id", *MERGED]} | {"updated_version": lambda t, s: number}
        merged = merge(stored, latest_customers(rows.where(quarter == q)), ["customer_id"], matched=[WhenMatched(update=take)],
                       not_matched=[WhenNotMatched(insert=take | {"inserted_version": lambda t, s: number})])
        write_batch_once(merged, table, q)
        counts = spark.read.schema(schema).parquet(batch_dir(table, q)).agg(
            F.count_if(F.col("inserted_version") == number).alias("inserted"),
            F.count_if((F.col("updated_version") == number) & (F.col("inserted_version") < number)).alias("updated"))
        eventlog.append_once(eventlog.event_from_metrics(counts.withColumn("version", number), f"customers:{q}", "merge", "COMPLETED"), f"{root}/event_log")
    return spark.read.schema(schema).parquet(batch_dir(table, fs.published(spark, table, "b-")[-1]))


def customer_merge_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_quarters(spark, _table(spark, base_dir, "shop_customers"), session.workspace(spark, "customer_versions"))


SCD2_TRACKED = ["first_name", "last_name", "city", "email"]


def _scd2_target_and_source(customers: DataFrame, start: str, effective_at: str):
    base = _split(customers, None, start)
    target = base.select("customer_id", *SCD2_TRACKED, F.col("ingested_at").alias("valid_from"),
                         F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    source = _split(customers, start, effective_at)
    return target, source


def scd2_manual_merge(spark: SparkSession, base_dir: str, start: str = "2023-02-01 00:00:00",
                      effective_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """One batch of customer changes applied to a type 2 table with one effective time."""
    from strata.operators.merge import scd2_merge
    target, source = _scd2_target_and_source(_table(spark, base_dir, "shop_customers"), start, effective_at)
    return scd2_merge(target, source, ["customer_id"], SCD2_TRACKED, F.to_timestamp(F.lit(effective_at)))


def new_customer_anti_join(spark: SparkSession, base_dir: str, start: str = "2023-02-01 00:00:00",
                           effective_at: str = "2024-01-01 00:00:00") -> DataFrame:
    from strata.operators.merge import new_members
    target, source = _scd2_target_and_source(_table(spark, base_dir, "shop_customers"), start, effective_at)
    return new_members(source, target, ["customer_id"]).select(
        "customer_id", "first_name", "last_name", "city", "email", "ingested_at")
