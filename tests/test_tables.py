"""Raw tables stored as one file or as a folder of part files read the same way."""

from __future__ import annotations

from strata.plans import pipelines
from strata.sources.tables import stream_table
from strata.streaming import runs


def test_folder_tables_stream_and_load_once(spark, sf01, tmp_path):
    base = str(tmp_path / "raw")
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    orders.repartition(3).write.parquet(f"{base}/shop_orders.parquet")
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    runs.to_parquet(stream_table(spark, base, "shop_orders"), out, state)
    assert spark.read.parquet(out).count() == orders.count()
    bronze = pipelines.load_raw(spark, base, "shop_orders", str(tmp_path / "bronze"))
    assert bronze.count() == orders.count()
    assert pipelines.load_raw(spark, base, "shop_orders", str(tmp_path / "bronze")).count() == orders.count()
    single = pipelines.load_raw(spark, sf01, "shop_orders", str(tmp_path / "bronze_single"))
    assert single.count() == orders.count()


def test_views_for_sql(spark, sf01):
    from strata.sources.tables import register_views
    register_views(spark, sf01, ["order_feed", "account_changes"])
    n = spark.sql("SELECT count(*) AS n FROM order_feed o JOIN account_changes a ON o.o_custkey = a.c_custkey").first().n
    assert n > 0


def test_processing_time_trigger_runs_until_stopped(spark, sf01, tmp_path):
    from strata.sources.tables import stream_table
    from strata.streaming import runs
    q = runs.start_continuous(stream_table(spark, sf01, "taxi_trips"), str(tmp_path / "out"), str(tmp_path / "ck"),
                              every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{sf01}/taxi_trips.parquet").count()
