"""Streaming jobs over retail orders: named append flows, a one-time backfill,
per-run rule metrics, windowed counts, late data and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions.timeparse import parse_ts
from strata.operators import eventlog, quality, validate
from strata.plans import retail
from strata.plans.landing import BronzeTable
from strata.sources.tables import read_table, stream_table, table_path
from strata.streaming import flows, runs, windows
from strata.streaming.writers import read_batches, write_batch_once

BRONZE_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "store_id", "order_datetime", "quantity",
                        "unit_price", "discount_percent", "total_amount", "payment_method", "source_system",
                        "source_file_path", "ingestion_ts"]
FLOWS = ["backfill", "live"]


def bronze_orders(df: DataFrame) -> DataFrame:
    """Landed order rows typed for bronze, with lineage columns."""
    return df.select(
        "order_id", "customer_id", "product_id", "store_id",
        parse_ts("order_datetime").alias("order_datetime"),
        F.col("quantity").cast("int").alias("quantity"), F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount_percent").cast("int").alias("discount_percent"),
        F.col("total_amount").cast("double").alias("total_amount"), "payment_method", "source_system",
        F.col("source_file").alias("source_file_path"), F.col("ingested_at").alias("ingestion_ts"))


def run_order_flows(spark: SparkSession, base_dir: str, table: BronzeTable) -> None:
    """One run of the bronze order job: the one-time backfill of batch-system rows and the continuous
    flow of stream-system rows, which also takes batch-system rows that arrive later."""
    system = F.col("source_system")
    flows.backfill_then_follow(read_table(spark, base_dir, "shop_orders"), stream_table(spark, base_dir, "shop_orders"),
                               system == "batch", system == "stream", bronze_orders, table.data(), table.state())


def order_append_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    table = BronzeTable(spark, session.workspace(spark, "order_flows"))
    run_order_flows(spark, base_dir, table)
    return flows.read_flows(spark, table.data(), FLOWS).select(*BRONZE_ORDER_COLUMNS)


def historical_backfill_once(spark: SparkSession, base_dir: str, runs_: int = 3) -> DataFrame:
    """Run the flow job several times over unchanged input; rows per source_system in the target."""
    table = BronzeTable(spark, session.workspace(spark, "order_flows_once"))
    for _ in range(runs_):
        run_order_flows(spark, base_dir, table)
    return (flows.read_flows(spark, table.data(), FLOWS).groupBy("source_system")
            .agg(F.count(F.lit(1)).alias("row_count")))


def stream_rule_metrics(stream: DataFrame, rules, event_log: str, run_id: str, checkpoint: str) -> list[dict]:
    """Count each rule's passed and failed rows per micro-batch into the event log; a replayed batch counts once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = quality.rule_counts(batch, rules).select("rule_name", "passed_records", "failed_records")
        eventlog.append_once(eventlog.event_from_metrics(counts, f"{run_id}:{batch_id}", "flow_progress", "COMPLETED"), event_log)
    return runs.foreach_batch(stream, sink, checkpoint)


def metrics_from_log(spark: SparkSession, event_log: str) -> DataFrame:
    """Per (run, rule): passed and failed rows summed over the run's micro-batches."""
    schema = "array<struct<failed_records:bigint,passed_records:bigint,rule_name:string>>"
    ev = spark.read.parquet(event_log).where(F.col("event_type") == "flow_progress")
    rows = ev.select(F.split("job_run_id", ":")[0].cast("int").alias("run"),
                     F.explode(F.from_json("details", schema)).alias("m"))
    return rows.groupBy("run", F.col("m.rule_name").alias("rule_name")).agg(
        F.sum("m.passed_records").alias("passed_records"), F.sum("m.failed_records").alias("failed_records"))


def rule_metrics_per_run(spark: SparkSession, base_dir: str, split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    work = session.workspace(spark, "rule_metrics")
    cut = F.to_timestamp(F.lit(split_at))
    for run, cond in ((1, F.col("ingested_at") < cut), (2, ~(F.col("ingested_at") < cut))):
        stream = stream_table(spark, base_dir, "shop_orders").where(cond)
        stream_rule_metrics(stream, retail.ORDER_DROP_RULES, f"{work}/event_log", str(run), f"{work}/_state/{run}")
    return metrics_from_log(spark, f"{work}/event_log")


def order_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per customer in 30-second event-time windows, one-minute watermark, update mode."""
    work = session.workspace(spark, "window_counts")
    orders = stream_table(spark, base_dir, "shop_orders")
    counts = windows.windowed_counts(orders, "ingested_at", ["customer_id"], "30 seconds", "1 minute")
    windows.run_update_mode(counts, f"{work}/counts", f"{work}/_state")
    return windows.latest_counts(spark, f"{work}/counts", ["customer_id"])


def late_data_counts(orders: DataFrame, target: str, checkpoint: str, window: str = "1 hour",
                     lateness: str = "1 minute") -> DataFrame:
    """Order counts per event-time window (order time) of a stream delivered in
    landing order; rows later than ``lateness`` behind the latest event time
    seen are dropped."""
    events = orders.withColumn("order_ts", parse_ts("order_datetime")).where(F.col("order_ts").isNotNull())
    counts = windows.windowed_counts(events, "order_ts", [], window, lateness)
    windows.run_update_mode(counts, target, checkpoint)
    return windows.latest_counts(orders.sparkSession, target, [])


def order_enrichment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", "first_name", "last_name", "city", "customer_segment")
    return orders.select("order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
                         "ingested_at").join(cust, "customer_id", "left").select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "ingested_at",
        "first_name", "last_name", "city", "customer_segment")


def enrich_each_batch(orders: DataFrame, load_customers, target: str, checkpoint: str) -> list[dict]:
    """Join every micro-batch of orders with the customer table as it is at that
    batch (``load_customers()`` is called per batch) and append it idempotently.

    Each micro-batch is an ordinary batch query, so adaptive execution picks a
    broadcast when the customer table is small and splits a hot customer's
    orders over several tasks otherwise.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(order_enrichment(batch, load_customers()), target, batch_id)
    return runs.foreach_batch(orders, handle, checkpoint)


def order_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed orders left-joined to the current silver customers, appended to a table."""
    work = session.workspace(spark, "enrichment")
    enrich_each_batch(stream_table(spark, base_dir, "shop_orders"),
                      lambda: retail.clean_customers(read_table(spark, base_dir, "shop_customers")),
                      f"{work}/orders_enriched", f"{work}/_state")
    return read_batches(spark, f"{work}/orders_enriched")


def validate_and_audit(spark: SparkSession, base_dir: str,
                       names: tuple[str, ...] = ("shop_customers", "shop_orders", "shop_products", "missing_table"),
                       fail: bool = False) -> DataFrame:
    """Validate the listed tables and append one audit event; with ``fail`` the
    run raises after the event is written when any table fails."""
    work = session.workspace(spark, "validate")
    results = validate.validate_tables(spark, {n: table_path(base_dir, n) for n in names})
    return validate.audit(results, f"{work}/event_log", "validate_and_audit", fail=fail)
