"""Account CDC and order jobs against independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from strata.plans import accounts, accounts_sql
from tests.conftest import as_bag, duckdb_rows

CASES = [
    (accounts.cdc_scd1_latest, accounts_sql.CDC_SCD1_LATEST_SQL, ["account_changes"]),
    (accounts.cdc_scd2_history, accounts_sql.CDC_SCD2_HISTORY_SQL, ["account_changes"]),
    (accounts.cdc_apply_truncate, accounts_sql.CDC_APPLY_TRUNCATE_SQL, ["account_changes"]),
    (accounts.cdc_ignore_null_updates, accounts_sql.CDC_IGNORE_NULL_UPDATES_SQL, ["account_changes"]),
    (accounts.silver_orders_checked, accounts_sql.ORDER_FEED_CHECKED_SQL, ["order_feed"]),
    (accounts.daily_orders_by_status, accounts_sql.DAILY_ORDERS_BY_STATUS_SQL, ["order_feed"]),
    (accounts.rule_set_enforcement, accounts_sql.RULE_SET_ENFORCEMENT_SQL, ["order_feed"]),
    (accounts.customer_orders_summary, accounts_sql.CUSTOMER_ORDERS_SUMMARY_SQL, ["order_feed", "account_changes"]),
    (accounts.cdc_apply_deletes, accounts_sql.CDC_APPLY_DELETES_SQL, ["account_changes"]),
    (accounts.scd2_current_rows, accounts_sql.SCD2_CURRENT_ROWS_SQL, ["account_changes"]),
    (accounts.scd2_changed_key_history, accounts_sql.SCD2_CHANGED_KEY_HISTORY_SQL, ["account_changes"]),
    (accounts.scd2_version_counts, accounts_sql.SCD2_VERSION_COUNTS_SQL, ["account_changes"]),
    (accounts.modified_accounts_semi_join, accounts_sql.MODIFIED_ACCOUNTS_SEMI_JOIN_SQL, ["account_changes"]),
    (accounts.fail_rule_gate, accounts_sql.FAIL_RULE_GATE_SQL, ["order_feed"]),
    (accounts.merge_conditional_actions, accounts_sql.MERGE_CONDITIONAL_ACTIONS_SQL, ["account_changes"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, tables, scale):
    base = f"{data_root}/{scale}"
    got = as_bag(job(spark, base).collect())
    want = as_bag(duckdb_rows(sql, base, tables))
    assert len(got) == len(want)
    assert got == want
