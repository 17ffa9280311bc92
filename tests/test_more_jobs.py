"""Streams, splits, gates and validation: DuckDB statements where results are
fixed, laws where they are not."""

from __future__ import annotations

import math

import pytest

from strata.plans import retail_sql, retail_streams, sales, sales_sql, trips
from tests.conftest import as_bag, duckdb_rows


def test_window_counts(spark, sf01):
    got = retail_streams.order_window_counts(spark, sf01).collect()
    assert as_bag(got) == as_bag(duckdb_rows(retail_sql.ORDER_WINDOW_COUNTS_SQL, sf01, ["shop_orders"]))


def test_enrichment_stream(spark, sf01):
    got = retail_streams.order_enrichment_stream(spark, sf01).collect()
    want = duckdb_rows(retail_sql.ORDER_ENRICHMENT_STREAM_SQL, sf01, ["shop_orders", "shop_customers"])
    assert as_bag(got) == as_bag(want)


def test_rule_metrics_per_run(spark, sf01):
    got = retail_streams.rule_metrics_per_run(spark, sf01).collect()
    assert as_bag(got) == as_bag(duckdb_rows(retail_sql.RULE_METRICS_PER_RUN_SQL, sf01, ["shop_orders"]))


def test_header_detail_columns(spark, sf01):
    got = sales.silver_header_detail(spark, sf01).drop("processed_at").collect()
    assert as_bag(got) == as_bag(duckdb_rows(sales_sql.SILVER_HEADER_DETAIL_SQL, sf01, ["order_headers"]))


def test_gate_passes_and_fails(spark, sf01):
    row = trips.min_row_gate(spark, sf01).first()
    assert row.status == "PASS" and row.row_count > 100
    with pytest.raises(trips.GateFailed):
        trips.min_row_gate(spark, sf01, min_rows=10**9)
    with pytest.raises(trips.GateFailed):
        trips.trip_report_run(spark, sf01, min_rows=10**9)


def test_validation_reports_missing_table(spark, sf01):
    rows = {r.table_name: r for r in retail_streams.validate_and_audit(spark, sf01).collect()}
    assert rows["missing_table"].status == "FAIL" and rows["missing_table"].row_count == 0
    assert rows["missing_table"].error and len(rows["missing_table"].error) <= 200
    assert all(rows[t].status == "PASS" for t in ("shop_customers", "shop_orders", "shop_products"))
    from strata.operators.validate import ValidationFailed
    with pytest.raises(ValidationFailed):
        retail_streams.validate_and_audit(spark, sf01, fail=True)
