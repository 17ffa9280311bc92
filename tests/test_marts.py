"""Restated orders, recorded rule counts and guarded loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strata.operators.quality import RuleViolation
from strata.plans import accounts, retail


ORDER = ("order_id string, customer_id string, product_id string, store_id string, order_datetime string, quantity bigint, "
         "unit_price double, discount_percent bigint, payment_method string, ingested_at timestamp")


def order(key, day, quantity, hour):
    """A made-up delivery of an order at 10.0 a piece."""
    return (key, "C", "P", "S", f"2024-01-0{day} 08:00:00", quantity, 10.0, 0, "Cash", dt.datetime(2024, 2, 1, hour))


def test_corrected_orders_restate_their_days(spark):
    rows = [order("a", 1, 1, 1), order("a", 1, 9, 2), order("a", 2, 3, 3), order("b", 1, 2, 1), order("b", 1, 2, 1)]
    frame = lambda part: spark.createDataFrame(part, ORDER)
    want = {(dt.date(2024, 1, 1), 1, 0, 30.0, 20.0), (dt.date(2024, 1, 2), 1, 1, 0.0, 30.0)}
    assert {tuple(r) for r in retail.restated_revenue(retail.restate_orders(frame(rows))).collect()} == want
    kept = retail.restate_orders(frame(rows[2:]))   # the last delivery arrives first
    assert {tuple(r) for r in retail.restated_revenue(retail.restate_orders(frame(rows[:2]), kept)).collect()} == want


def test_gate_appends_or_raises(spark, tmp_path):
    fields = "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate date, o_orderpriority string"
    day, target = dt.date(2024, 1, 1), str(tmp_path / "target")
    good, bad = [(1, 1, "O", 5.0, day, "1"), (2, None, "O", 5.0, day, "1")], [(None, None, "O", 5.0, day, "1")]
    spark.createDataFrame(good, fields).write.parquet(f"{tmp_path}/a/order_feed.parquet")
    spark.createDataFrame(good + bad, fields).write.parquet(f"{tmp_path}/b/order_feed.parquet")
    assert [tuple(r) for r in accounts.fail_rule_gate(spark, f"{tmp_path}/a", target).collect()] == [(0, "PASS")]
    with pytest.raises(RuleViolation):
        accounts.fail_rule_gate(spark, f"{tmp_path}/b", target)
    assert spark.read.parquet(target).count() == 1

    log = str(tmp_path / "log")
    assert accounts.silver_orders_checked(spark, f"{tmp_path}/a", log).count() == 1
    counts = {r["rule_name"]: r["failed_records"] for r in json.loads(spark.read.parquet(log).first().details)}
    assert len(counts) == 7 and counts["valid_customer_key"] == 1 and sum(counts.values()) == 1
    with pytest.raises(RuleViolation):
        accounts.silver_orders_checked(spark, f"{tmp_path}/b", str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
