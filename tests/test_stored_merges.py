"""Rules counted while writing, and the customer table that each quarter is merged into."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from strata import session
from strata.operators import quality
from strata.plans import retail, retail_streams
from strata.sources import fs


def test_rules_are_counted_while_writing(spark):
    root = session.workspace(spark, "checked")
    rules = [quality.Rule("has_id", "id IS NOT NULL", "fail"), quality.Rule("positive", "n > 0", "drop"), quality.Rule("small", "n < 5", "warn")]
    rows = spark.createDataFrame([(1, 1), (2, 9), (3, -1), (4, None)], "id int, n int").repartition(3)
    kept = quality.write_checked(rows, rules, f"{root}/kept", ["id"], f"{root}/log", "run")
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    details = json.loads(spark.read.parquet(f"{root}/log").first().details)
    assert {d["rule_name"]: (d["passed_records"], d["failed_records"]) for d in details} == {"has_id": (4, 0), "positive": (2, 2), "small": (2, 2)}
    with pytest.raises(quality.RuleViolation):
        quality.write_checked(rows.unionByName(spark.createDataFrame([(None, -1)], "id int, n int")), rules, f"{root}/broken")
    assert sorted(fs.child_names(spark, root)) == ["kept", "log"]
    assert quality.write_checked(rows.where("id > 9"), rules, f"{root}/none").count() == 0
    assert quality.write_checked(spark.createDataFrame([], "id int, n int"), rules, f"{root}/empty").count() == 0


def test_each_quarter_publishes_one_version(spark, sf01):
    customers = spark.read.parquet(f"{sf01}/shop_customers.parquet")
    wanted, quarters = {}, {}
    for r in customers.where("customer_id is not null").collect():
        quarters.setdefault((r.ingested_at.year, (r.ingested_at.month + 2) // 3), []).append(r)
    order = lambda r: (r.ingested_at, r.source_file, *[(v is not None, v) if v is not None else (False,) for v in r])
    for n, q in enumerate(sorted(quarters), 1):
        for r in sorted(quarters[q], key=order):
            wanted[r.customer_id] = (r.customer_id, r.first_name, r.last_name, r.city, r.email, wanted.get(r.customer_id, (0,) * 5 + (n,))[5], n)
    root = session.workspace(spark, "versions")
    for _ in range(2):   # merging again changes nothing
        assert {r.customer_id: tuple(r) for r in retail.merge_quarters(spark, customers, root).collect()} == wanted
        assert len(fs.published(spark, f"{root}/customers", "b-")) == len(quarters)
    log = [json.loads(r.details)[0] for r in spark.read.parquet(f"{root}/event_log").collect()]
    assert sum(d["inserted"] for d in log) == len(wanted) and sorted(d["version"] for d in log) == list(range(1, len(quarters) + 1))


def test_a_replayed_batch_is_counted_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", "c", "p", 1, 1.0), (None, "c", "p", 1, 1.0)], "order_id string, customer_id string, product_id string, quantity int, unit_price double")
    rows.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")
    for checkpoint in ("first", "lost"):   # without its checkpoint a stream delivers the same batch again
        retail_streams.stream_rule_metrics(stream, retail.ORDER_DROP_RULES[:1], f"{tmp_path}/log", "1", f"{tmp_path}/{checkpoint}")
    found = retail_streams.metrics_from_log(spark, f"{tmp_path}/log").select("run", F.col("passed_records") + F.col("failed_records")).collect()
    assert [tuple(r) for r in found] == [(1, 2)]
