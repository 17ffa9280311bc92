"""Customer reports over orders that arrive in portions, and erasing closed accounts from stored tables."""

from __future__ import annotations

import datetime as dt

from strata.plans import accounts, customers, retail
from tests.conftest import as_bag

ORDER = ("order_id string, customer_id string, product_id string, store_id string, order_datetime string, quantity bigint, "
         "unit_price double, discount_percent bigint, payment_method string, ingested_at timestamp")


def order(key, customer, day, quantity, came_in):
    """A made-up delivery of an order at 10.0 a piece."""
    return (key, customer, "P", "S", f"{day} 08:00:00", quantity, 10.0, 0, "Cash", dt.datetime.fromisoformat(came_in))


def test_a_late_order_moves_its_customer_to_an_earlier_cohort(spark):
    rows = [order("a", "x", "2024-02-03", 1, "2024-02-04"), order("b", "y", "2024-02-05", 1, "2024-02-06"), order("c", "x", "2024-01-09", 2, "2024-03-01")]
    frame = lambda part: spark.createDataFrame(part, ORDER)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    first = retail.restate_orders(frame(rows[:2]))
    assert as_bag(customers.cohort_retention(first).collect()) == [(february, 0, 2, 2, 1.0, 20.0)]
    both = customers.cohort_retention(retail.restate_orders(frame(rows[2:]), first))
    assert as_bag(both.collect()) == [(january, 0, 1, 1, 1.0, 20.0), (january, 1, 1, 1, 1.0, 10.0), (february, 0, 1, 1, 1.0, 10.0)]


def test_snapshots_know_only_what_had_come_in(spark, tmp_path):
    rows = [order("a", "x", "2024-01-30", 1, "2024-01-31"), order("a", "x", "2024-01-30", 5, "2024-03-02"),   # corrected in March
            order("b", "x", "2024-03-09", 2, "2024-02-20")]                                                  # dated ahead
    frame = lambda part: spark.createDataFrame(part, ORDER)
    table = str(tmp_path / "features")
    february, march, april = (dt.date(2024, m, 1) for m in (2, 3, 4))
    early = [(february, "x", 1, 10.0, 1, 10.0, 2), (march, "x", 1, 10.0, 1, 10.0, 31)]
    assert as_bag(customers.update_features(spark, frame([rows[0], rows[2]]), table).collect()) == early
    files = lambda day: {(f.name, f.stat().st_mtime_ns) for f in (tmp_path / "features" / f"snapshot_date={day}").iterdir()}
    before = files(february)
    assert as_bag(customers.update_features(spark, frame(rows), table).collect()) == [*early, (april, "x", 2, 70.0, 2, 70.0, 23)]
    assert files(february) == before


def test_erased_accounts_stay_erased(spark, sf001, tmp_path):
    changes = spark.read.parquet(f"{sf001}/account_changes.parquet")
    store = accounts.AccountStore(spark, str(tmp_path / "accounts"), bucket_rows=100)
    state = as_bag(accounts.scd1_ignore_nulls(changes).collect())
    store.load(changes)
    store.erase_closed()
    log = as_bag(store.log.read().collect())
    assert len(log) == changes.count() and log != as_bag(changes.collect())
    assert as_bag(accounts.scd1_ignore_nulls(store.log.read()).collect()) == state
    assert as_bag(store.history.read().collect()) == as_bag(accounts.scd2_history(store.log.read()).collect())
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    store.erase_closed()
    assert files() == before


def test_orders_spread_over_snapshots_are_not_shuffled(spark):
    rows = spark.createDataFrame([order("a", "x", "2024-01-30", 1, "2024-01-31")], ORDER)
    plan = customers.features_at(rows, [dt.date(2024, 2, 1)], tasks=3)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate explode", 1)
    assert "Exchange" not in above and "Exchange hashpartitioning(customer_id" in below
