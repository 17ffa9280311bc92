"""End-to-end pipelines equal their component jobs, and re-runs change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import session
from strata.plans import accounts, pipelines, retail, retail_sql, retail_streams, sales_sql
from tests.conftest import as_bag, duckdb_rows


def test_star_build_equals_fact_sales(spark, sf01):
    assert as_bag(pipelines.retail_star_build(spark, sf01).collect()) == as_bag(retail.fact_sales(spark, sf01).collect())


def test_star_build_rerun_adds_nothing(spark, sf01):
    root = session.workspace(spark, "star_rerun")
    pipelines.retail_star(spark, sf01, root)
    first = as_bag(pipelines.star_fact(spark, root).collect())
    pipelines.retail_star(spark, sf01, root)
    assert as_bag(pipelines.star_fact(spark, root).collect()) == first


def test_account_marts_equal_daily_by_status(spark, sf01):
    got = pipelines.account_cdc_marts(spark, sf01).collect()
    assert as_bag(got) == as_bag(accounts.daily_orders_by_status(spark, sf01).collect())


def test_incremental_history_equals_full(spark, sf01):
    got = pipelines.streaming_cdc_increments(spark, sf01).collect()
    assert as_bag(got) == as_bag(accounts.cdc_scd2_history(spark, sf01).collect())


def test_web_sales_fact(spark, sf01):
    got = pipelines.web_sales_star_build(spark, sf01).collect()
    want = duckdb_rows(sales_sql.WEB_SALES_FACT_SQL, sf01, ["order_details", "order_headers"])
    assert as_bag(got) == as_bag(want)


def test_append_flows_and_backfill_once(spark, sf01):
    got = retail_streams.order_append_flows(spark, sf01).collect()
    assert as_bag(got) == as_bag(duckdb_rows(retail_sql.ORDER_APPEND_FLOWS_SQL, sf01, ["shop_orders"]))
    counts = {r.source_system: r.row_count for r in retail_streams.historical_backfill_once(spark, sf01).collect()}
    want = dict(duckdb_rows("SELECT source_system, count(*) FROM shop_orders GROUP BY 1", sf01, ["shop_orders"]))
    assert counts == want


def test_full_refresh_reruns_backfill_once(spark, sf01):
    from strata.plans.landing import BronzeTable
    from strata.streaming import flows
    table = BronzeTable(spark, session.workspace(spark, "flows_refresh"))
    retail_streams.run_order_flows(spark, sf01, table)
    table.full_refresh()
    retail_streams.run_order_flows(spark, sf01, table)
    retail_streams.run_order_flows(spark, sf01, table)
    counts = {r.source_system: r["count"] for r in
              flows.read_flows(spark, table.data(), retail_streams.FLOWS).groupBy("source_system").count().collect()}
    want = dict(duckdb_rows("SELECT source_system, count(*) FROM shop_orders GROUP BY 1", sf01, ["shop_orders"]))
    assert counts == want


def _star(spark, root):
    """The fact with the natural keys of its members in place of their surrogate keys."""
    fact = pipelines.star_fact(spark, root)
    for name, member in (("store", "store_id"), ("customer", "customer_id"), ("product", "product_id"), ("payment_method", "payment_method_code")):
        members = pipelines.latest(spark, root, f"gold/dim_{name}").select(f"{name}_key", F.col(member).alias(f"{name}_member"))
        fact = fact.join(members, f"{name}_key", "left").drop(f"{name}_key")
    return as_bag(fact.collect())


@pytest.mark.parametrize("late", ["landed later", "members after their orders"])
def test_star_increments_equal_one_run(spark, sf01, tmp_path, late):
    later = F.col("ingested_at") >= F.to_timestamp(F.lit("2025-06-01 00:00:00"))
    hashed = lambda c: F.coalesce(F.pmod(F.xxhash64(c), F.lit(3)) == 0, F.lit(False))
    parts = {"shop_orders": later if late == "landed later" else F.lit(False), "shop_customers": later if late == "landed later" else hashed("customer_id"),
             "shop_products": later if late == "landed later" else hashed("product_id")}
    full, inc = str(tmp_path / "full"), str(tmp_path / "inc")
    for name, is_late in parts.items():
        rows = spark.read.parquet(f"{sf01}/{name}.parquet")
        rows.write.parquet(f"{full}/{name}.parquet/part=all")
        rows.where(~is_late).write.parquet(f"{inc}/{name}.parquet/part=1")
    root, whole = session.workspace(spark, "star_increments"), session.workspace(spark, "star_full")
    pipelines.retail_star(spark, inc, root)
    for name, is_late in parts.items():
        spark.read.parquet(f"{sf01}/{name}.parquet").where(is_late).write.parquet(f"{inc}/{name}.parquet/part=2")
    pipelines.retail_star(spark, inc, root)
    pipelines.retail_star(spark, full, whole)
    assert _star(spark, root) == _star(spark, whole)


def _increments(spark, sf01, tmp_path, name, early, run, read):
    """One run over all rows, and two runs over a split input with a third that finds nothing new."""
    rows = spark.read.parquet(f"{sf01}/{name}.parquet")
    rows.write.parquet(f"{tmp_path}/full/{name}.parquet/part=all")
    rows.where(early).write.parquet(f"{tmp_path}/inc/{name}.parquet/part=1")
    full = as_bag(read(run(f"{tmp_path}/full", session.workspace(spark, "full"))).collect())
    root = session.workspace(spark, "increments")
    run(f"{tmp_path}/inc", root)
    rows.where(~early).write.parquet(f"{tmp_path}/inc/{name}.parquet/part=2")
    second = as_bag(read(run(f"{tmp_path}/inc", root)).collect())
    return full, second, as_bag(read(run(f"{tmp_path}/inc", root)).collect())


def test_account_marts_count_every_order_once(spark, sf01, tmp_path):
    spark.read.parquet(f"{sf01}/account_changes.parquet").write.parquet(f"{tmp_path}/full/account_changes.parquet")
    spark.read.parquet(f"{sf01}/account_changes.parquet").write.parquet(f"{tmp_path}/inc/account_changes.parquet")
    early = F.pmod(F.xxhash64("o_orderkey"), F.lit(2)) == 0   # splits the history and the live period
    full, second, third = _increments(spark, sf01, tmp_path, "order_feed", early,
                                      lambda base, root: pipelines.account_marts(spark, base, root), spark.read.parquet)
    assert full == second == third


def test_order_flows_take_late_batch_rows(spark, sf01, tmp_path):
    from strata.plans.landing import BronzeTable

    def run(base, root):
        table = BronzeTable(spark, root)
        retail_streams.run_order_flows(spark, base, table)
        return table.data()

    early = F.col("ingested_at") < F.to_timestamp(F.lit("2024-06-01 00:00:00"))
    read = lambda data: pipelines.flows.read_flows(spark, data, retail_streams.FLOWS).drop("part")
    full, second, third = _increments(spark, sf01, tmp_path, "shop_orders", early, run, read)
    assert full == second == third


def test_failed_rule_leaves_no_bronze(spark, sf01, tmp_path):
    from strata.sources import fs
    for n in ("web_customers", "catalog_products", "product_categories", "order_details"):
        spark.read.parquet(f"{sf01}/{n}.parquet").write.parquet(f"{tmp_path}/{n}.parquet")
    headers = spark.read.parquet(f"{sf01}/order_headers.parquet")
    headers.withColumn("customer_id", F.lit(None).cast("long")).write.parquet(f"{tmp_path}/order_headers.parquet")
    root = session.workspace(spark, "failed")
    with pytest.raises(Exception):
        pipelines.web_sales(spark, str(tmp_path), root)
    assert not fs.exists(spark, f"{root}/bronze")
