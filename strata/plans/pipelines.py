"""End-to-end pipelines: each is a plain function that runs the operators in
a fixed order and writes every layer under one pipeline root.

* ``retail_batch``  – nightly job: bronze customers and orders, silver, the
  customer summary and daily orders marts, then validation and audit.
* ``retail_star``   – bronze flows, SCD2 customers, flagged silver orders,
  products, five dimensions and the streaming sales fact with its rules.
* ``web_sales``     – five web-shop feeds to a header/detail star.
* ``account_marts`` – account CDC tables, checked orders and gold marts fed by
  a live flow and a one-time backfill.

Inputs are the raw tables in ``base_dir``; each raw file is loaded into bronze
once (re-runs add nothing), and streams keep their progress under the root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.session import in_parallel
from strata.operators import cdc, eventlog, keys, quality, validate
from strata.plans import accounts, retail, sales
from strata.plans.landing import BronzeTable
from strata.plans.retail_streams import FLOWS, run_order_flows
from strata.sources import copy_into as loads
from strata.sources import fs
from strata.sources.tables import read_table
from strata.streaming import flows, runs
from strata.streaming.cdc_stream import IncrementalHistory
from strata.streaming.writers import read_batches, write_batch_once


def load_raw(spark: SparkSession, base_dir: str, name: str, target: str, rules: list | None = None) -> DataFrame:
    """Append raw table ``name`` to a bronze folder once per new input file; return bronze.

    New rows that break a fail rule of ``rules`` stop the load before anything is written, so a
    corrected file loads later.
    """
    from strata.sources.tables import table_files
    folder, glob = table_files(spark, base_dir, name)

    def read_new(todo: list[str]) -> DataFrame:
        rows = spark.read.parquet(*[folder + p for p in todo])
        if rules:
            quality.check_fail_rules(rows, rules)
        return rows

    loads.copy_into(spark, target, folder, glob, read_new, zone=folder)
    return loads.read_target(spark, target)


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write a new version of table ``name``; readers take the latest version.

    Versions are kept; removing old ones is a retention job's decision.
    """
    n = fs.highest_version(df.sparkSession, f"{root}/{name}", "v") + 1
    path = f"{root}/{name}/v{n:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    n = fs.highest_version(spark, f"{root}/{name}", "v")
    return spark.read.parquet(f"{root}/{name}/v{n:06d}") if n else None


# ---------------------------------------------------------------- nightly retail batch

def retail_batch(spark: SparkSession, base_dir: str, root: str) -> dict[str, str]:
    """Bronze → silver → marts, then validate every written table and audit."""
    bronze_c, bronze_o = in_parallel(
        lambda: load_raw(spark, base_dir, "shop_customers", f"{root}/bronze/customers"),
        lambda: load_raw(spark, base_dir, "shop_orders", f"{root}/bronze/orders"))
    silver_c_path, silver_o_path = in_parallel(
        lambda: publish(retail.clean_customers(bronze_c), root, "silver/customers"),
        lambda: publish(retail.cleaned_orders(bronze_o), root, "silver/orders_cleaned"))
    out = {"silver_customers": silver_c_path, "silver_orders": silver_o_path}
    silver_c, silver_o = spark.read.parquet(silver_c_path), spark.read.parquet(silver_o_path)
    out["customer_orders_summary"], out["daily_orders"] = in_parallel(
        lambda: publish(retail.customer_summary_mart(silver_o, silver_c), root, "gold/customer_orders_summary"),
        lambda: publish(retail.daily_orders_mart(silver_o), root, "gold/daily_orders"))
    results = validate.validate_tables(spark, {**out, "bronze_customers": f"{root}/bronze/customers",
                                               "bronze_orders": f"{root}/bronze/orders"})
    validate.audit(results, f"{root}/event_log", "retail_batch", fail=True)
    return out


def retail_batch_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = retail_batch(spark, base_dir, session.workspace(spark, "retail_batch"))
    return spark.read.parquet(out["customer_orders_summary"])


# ---------------------------------------------------------------- retail star

def _dimension(spark, root, name, build, key, key_col):
    """Build a dimension keeping the keys of its previous version (new members numbered after them)."""
    prev = latest(spark, root, f"gold/{name}")
    existing = prev.where(F.col(key_col) > 0).select(key, key_col) if prev is not None else None
    return spark.read.parquet(publish(build(existing), root, f"gold/{name}"))


WAITING = {"customer_key": "customer_id", "product_key": "product_id"}   # members that may arrive after their orders


def retail_star(spark: SparkSession, base_dir: str, root: str, as_of: str = retail.DEFAULT_AS_OF) -> None:
    """One run of the star build; ``star_fact`` reads the fact.

    Orders whose customer or product isn't known yet wait beside the fact with their natural keys, and
    every run looks them up again.
    """
    orders_table = BronzeTable(spark, f"{root}/bronze/orders")
    bronze_c, bronze_p, _ = in_parallel(
        lambda: load_raw(spark, base_dir, "shop_customers", f"{root}/bronze/customers"),
        lambda: load_raw(spark, base_dir, "shop_products", f"{root}/bronze/products"),
        lambda: run_order_flows(spark, base_dir, orders_table))
    hist_path, products_path = in_parallel(
        lambda: publish(retail.customer_history(bronze_c), root, "silver/customers_scd2"),
        lambda: publish(retail.products_silver(bronze_p), root, "silver/products"))
    products = spark.read.parquet(products_path)

    # silver orders: a stream over both bronze flows, drop rules counted per batch
    bronze_cols = flows.read_flows(spark, orders_table.data(), FLOWS).schema
    streams = [spark.readStream.schema(bronze_cols).parquet(flows.flow_dir(orders_table.data(), f)) for f in FLOWS
               if fs.exists(spark, flows.flow_dir(orders_table.data(), f))]
    bronze_stream = streams[0]
    for s in streams[1:]:
        bronze_stream = bronze_stream.unionByName(s)
    raw_view = bronze_stream.select(
        "order_id", "customer_id", "product_id", "store_id",
        F.date_format("order_datetime", "yyyy-MM-dd HH:mm:ss").alias("order_datetime"),
        F.col("quantity").cast("bigint").alias("quantity"), "unit_price",
        F.col("discount_percent").cast("bigint").alias("discount_percent"), "total_amount", "payment_method",
        "source_system")
    silver_dir = f"{root}/silver/orders_flagged"

    def silver_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()   # read once for the rule counts and the write
        counts = quality.rule_counts(batch, retail.ORDER_DROP_RULES)
        eventlog.append_once(eventlog.event_from_metrics(counts, f"silver_orders:{batch_id}", "data_quality",
                                                    "COMPLETED"), f"{root}/event_log")
        write_batch_once(retail.flagged_orders(batch, as_of), silver_dir, batch_id)
        batch.unpersist()

    runs.foreach_batch(raw_view, silver_batch, f"{root}/_state/silver_orders")
    silver = read_batches(spark, silver_dir)

    hist = spark.read.parquet(hist_path)
    in_parallel(
        lambda: _dimension(spark, root, "dim_customer", lambda ex: retail.customer_dimension(cdc.current_versions(hist), ex),
                           "customer_id", "customer_key"),
        lambda: _dimension(spark, root, "dim_product", lambda ex: retail.product_dimension(products, ex),
                           "product_id", "product_key"),
        lambda: _dimension(spark, root, "dim_store", lambda ex: retail.store_dimension(silver, ex), "store_id",
                           "store_key"),
        lambda: _dimension(spark, root, "dim_payment_method", lambda ex: retail.payment_dimension(silver, ex),
                           "payment_method_code", "payment_method_key"))
    if latest(spark, root, "gold/dim_date") is None:
        publish(retail.date_dimension(spark), root, "gold/dim_date")

    fact_dir, waiting_dir = f"{root}/gold/fact_sales", f"{root}/silver/orders_waiting"

    def fact_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()   # read once for the fail check and the fact
        quality.check_fail_rules(batch, retail.FACT_FAIL_RULES)
        dims = {n: latest(spark, root, f"gold/{n}") for n in ("dim_store", "dim_customer", "dim_product",
                                                                "dim_payment_method")}
        fact = retail.sales_fact(batch, dims["dim_store"], dims["dim_customer"], dims["dim_product"],
                                 dims["dim_payment_method"], keep=tuple(WAITING.values())).persist()
        counts = quality.rule_counts(fact, retail.FACT_WARN_RULES)
        eventlog.append_once(eventlog.event_from_metrics(counts, f"fact_sales:{batch_id}", "data_quality",
                                                    "COMPLETED"), f"{root}/event_log")
        waits = (F.col("customer_key") == -1) | (F.col("product_key") == -1)
        write_batch_once(fact.where(waits), waiting_dir, batch_id)
        write_batch_once(fact.where(~waits).select(*retail.FACT_COLUMNS), fact_dir, batch_id)
        fact.unpersist()
        batch.unpersist()

    silver_schema = silver.schema
    runs.foreach_batch(spark.readStream.schema(silver_schema).option("recursiveFileLookup", "true")
                       .parquet(silver_dir), fact_batch, f"{root}/_state/fact_sales")
    waiting = read_batches(spark, waiting_dir)
    for key, member in WAITING.items():
        waiting = keys.lookup_key(waiting.drop(key), latest(spark, root, f"gold/dim_{key.removesuffix('_key')}"), member, member, key)
    publish(waiting.select(*retail.FACT_COLUMNS), root, "gold/fact_sales_late")


def star_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact as it stands: orders whose members were known at once and those looked up again, at the products' current costs."""
    fact = read_batches(spark, f"{root}/gold/fact_sales").unionByName(latest(spark, root, "gold/fact_sales_late"))
    costs = latest(spark, root, "gold/dim_product").select("product_key", F.col("unit_cost").alias("_cost"))
    return retail.costed(fact.join(costs, "product_key", "left"), "_cost").select(*retail.FACT_COLUMNS)


def retail_star_build(spark: SparkSession, base_dir: str) -> DataFrame:
    root = session.workspace(spark, "retail_star")
    retail_star(spark, base_dir, root)
    return star_fact(spark, root)


# ---------------------------------------------------------------- web-shop sales star

def web_sales(spark: SparkSession, base_dir: str, root: str) -> str:
    """Five feeds to bronze; SCD2 customers, SCD1 products and categories,
    checked headers, details, dimensions and the order-line fact."""
    checked = load_raw(spark, base_dir, "order_headers", f"{root}/bronze/order_headers", sales.HEADER_RULES)
    feeds = ("web_customers", "catalog_products", "product_categories", "order_details")
    b = dict(zip(feeds, in_parallel(*[(lambda n=n: load_raw(spark, base_dir, n, f"{root}/bronze/{n}"))
                                      for n in feeds])), order_headers=checked)
    counts = quality.rule_counts(b["order_headers"], sales.HEADER_RULES)
    eventlog.append(eventlog.event_from_metrics(counts, "web_sales", "data_quality", "COMPLETED"),
                    f"{root}/event_log")
    _, _, _, headers_path, details_path = in_parallel(
        lambda: publish(sales.customer_history(b["web_customers"]), root, "silver/customers_scd2"),
        lambda: publish(sales.latest_state(b["catalog_products"], "product_id"), root, "silver/products"),
        lambda: publish(sales.latest_state(b["product_categories"], "product_category_id"), root,
                        "silver/categories"),
        lambda: publish(quality.drop_violations(b["order_headers"], sales.HEADER_RULES), root,
                        "silver/order_headers"),
        lambda: publish(sales.silver_details(b["order_details"]), root, "silver/order_details"))
    headers, details = spark.read.parquet(headers_path), spark.read.parquet(details_path)
    *_, fact_path = in_parallel(
        lambda: publish(sales.customer_dimension(b["web_customers"]), root, "gold/dim_customer"),
        lambda: publish(sales.product_dimension(b["catalog_products"], b["product_categories"]), root,
                        "gold/dim_product"),
        lambda: publish(sales.observed_date_dimension(headers), root, "gold/dim_date"),
        lambda: publish(sales.sales_fact(headers, details), root, "gold/fact_sales"))
    return fact_path


def web_sales_star_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(web_sales(spark, base_dir, session.workspace(spark, "web_sales")))


# ---------------------------------------------------------------- account marts

def account_marts(spark: SparkSession, base_dir: str, root: str, cutoff: str = "1995-01-01") -> str:
    """Account CDC tables, checked orders, and marts fed by a live flow and a one-time backfill."""
    bronze_orders = load_raw(spark, base_dir, "order_feed", f"{root}/bronze/order_feed", accounts.ORDER_RULES)
    changes = load_raw(spark, base_dir, "account_changes", f"{root}/bronze/account_changes")
    orders = bronze_orders.select(*accounts.ORDER_COLUMNS)
    counts = quality.rule_counts(orders, accounts.ORDER_RULES)
    eventlog.append(eventlog.event_from_metrics(counts, "account_orders", "data_quality", "COMPLETED"),
                    f"{root}/event_log")
    scd1_path, *_ = in_parallel(
        lambda: publish(accounts.scd1_ignore_nulls(changes), root, "silver/customers_scd1"),
        lambda: publish(accounts.scd2_history(changes), root, "silver/customers_scd2"),
        lambda: publish(quality.drop_violations(orders, accounts.ORDER_RULES), root, "silver/orders_checked"))
    scd1 = spark.read.parquet(scd1_path)

    # the marts' orders follow bronze, where each input file appears once, under the same rules
    gold_orders, ordered = f"{root}/gold/orders", F.col("o_orderdate")
    cut = F.to_date(F.lit(cutoff))
    arriving = (spark.readStream.schema(bronze_orders.schema).option("recursiveFileLookup", "true")
                .parquet(f"{root}/bronze/order_feed"))
    flows.backfill_then_follow(bronze_orders, arriving, ordered < cut, ordered >= cut,
                               lambda rows: quality.drop_violations(rows.select(*accounts.ORDER_COLUMNS), accounts.ORDER_RULES),
                               gold_orders, f"{root}/_state/gold_orders")
    all_orders = flows.read_flows(spark, gold_orders, ["backfill", "live"])
    publish(accounts.customer_summary(all_orders, scd1), root, "gold/customer_orders_summary")
    return publish(accounts.daily_by_status(all_orders), root, "gold/daily_orders_by_status")


def account_cdc_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(account_marts(spark, base_dir, session.workspace(spark, "account_marts")))


# ---------------------------------------------------------------- incremental account tables

def _account_batches(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    """Account changes as they arrive: events before 2024, then from 2025, then the late 2024 events."""
    changes = read_table(spark, base_dir, "account_changes")
    ts = F.col(accounts.SEQ)
    early, late = F.to_timestamp(F.lit("2024-01-01 00:00:00")), F.to_timestamp(F.lit("2025-01-01 00:00:00"))
    return [changes.where(ts < early), changes.where(ts >= late), changes.where((ts >= early) & (ts < late))]


def streaming_cdc_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account history maintained batch by batch; a replayed batch changes nothing."""
    hist = IncrementalHistory(spark, session.workspace(spark, "account_history"), [accounts.KEY], accounts.SEQ, accounts.TRACKED)
    batches = _account_batches(spark, base_dir)
    for b in [*batches, batches[1]]:
        hist.apply(b)
    return hist.current().select(accounts.KEY, *accounts.TRACKED, cdc.START_AT, cdc.END_AT)


def scd1_incremental_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each batch of account changes inserted, updated and deleted in the kept account table."""
    state = accounts.kept_accounts(spark, session.workspace(spark, "account_state"))
    for i, b in enumerate(_account_batches(spark, base_dir), 1):
        state.apply(b, i)
    return state.changes().select("batch", accounts.KEY, "change_type", *accounts.TRACKED, accounts.SEQ)
