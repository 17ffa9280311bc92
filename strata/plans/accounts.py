"""Account change feed and account orders.

Inputs: ``account_changes`` (a CDC feed keyed by c_custkey, sequenced by
processing_timestamp, with DELETE and TRUNCATE markers) and ``order_feed``.
Outputs: type 1 and type 2 account tables, rule-checked silver orders and the
customer-summary and daily-by-status marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions import money
from strata.operators import cdc, known_values, quality
from strata.operators.merge import WhenMatched, WhenNotMatched, merge
from strata.sources.tables import read_table
from strata.streaming.buckets import BucketedTable
from strata.streaming.cdc_stream import IncrementalState

KEY = "c_custkey"
SEQ = "processing_timestamp"
TRACKED = ["c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment", "record_type"]
PERSONAL = ["c_name", "c_address", "c_phone", "c_comment"]
ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]

# The account-order rule set: one fail, three drop and three warn rules.
ORDER_RULES = [
    quality.Rule("valid_order_key", "o_orderkey IS NOT NULL", "fail"),
    quality.Rule("valid_customer_key", "o_custkey IS NOT NULL", "drop"),
    quality.Rule("valid_total_price", "o_totalprice >= 0", "drop"),
    quality.Rule("valid_order_date", "o_orderdate IS NOT NULL", "drop"),
    quality.Rule("reasonable_price", "o_totalprice < 1000000", "warn"),
    quality.Rule("valid_order_status", "o_orderstatus IN ('O', 'F', 'P')", "warn"),
    quality.Rule("valid_priority", "o_orderpriority IS NOT NULL", "warn"),
]


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_changes")


def _is_delete() -> F.Column:
    return F.col("operation") == "DELETE"


def _is_truncate() -> F.Column:
    return F.col("operation") == "TRUNCATE"


# ---------------------------------------------------------------- CDC tables

def scd1_latest(changes: DataFrame) -> DataFrame:
    """Latest change per account; every row counts as an upsert, NULLs overwrite."""
    return cdc.scd1_latest(changes, [KEY], SEQ, TRACKED)


def scd1_ignore_nulls(changes: DataFrame) -> DataFrame:
    """Type 1 accounts where NULL values leave known values in place; deletes and truncates applied."""
    return cdc.scd1_state(changes, [KEY], SEQ, TRACKED, delete_when=_is_delete(),
                          truncate_when=_is_truncate(), ignore_null_updates=True)


def scd1_with_truncate(changes: DataFrame) -> DataFrame:
    """Type 1 accounts with deletes and truncates; NULL values overwrite."""
    return cdc.scd1_state(changes, [KEY], SEQ, TRACKED, delete_when=_is_delete(), truncate_when=_is_truncate())


def scd2_history(changes: DataFrame) -> DataFrame:
    """Type 2 account history; the operation column is ignored."""
    return cdc.scd2_history(changes, [KEY], SEQ, TRACKED)


def scd2_with_deletes(changes: DataFrame) -> DataFrame:
    """Type 2 account history in which DELETE closes the open version (TRUNCATE ignored)."""
    return cdc.scd2_history(changes, [KEY], SEQ, TRACKED, delete_when=_is_delete())


def scd2_ignore_nulls(changes: DataFrame) -> DataFrame:
    """Type 2 history of the accounts' last known values; deletes and truncates applied."""
    return known_values.scd2_known_values(changes, [KEY], SEQ, TRACKED, delete_when=_is_delete(), truncate_when=_is_truncate())


def kept_accounts(spark: SparkSession, root: str, **options) -> IncrementalState:
    """The stored table of ``scd1_ignore_nulls``, brought up to date by batches."""
    return IncrementalState(spark, root, [KEY], SEQ, TRACKED, _is_delete(), _is_truncate(), **options)


class AccountStore:
    """The stored change log of the accounts and the type 2 history derived from it, both in partitions by account."""

    def __init__(self, spark: SparkSession, root: str, **options):
        self.log, self.history = (BucketedTable(spark, f"{root.rstrip('/')}/{name}", [KEY], **options) for name in ("changes", "history"))

    def load(self, changes: DataFrame) -> None:
        """Store a first change log and its history."""
        self.log.replace(changes)
        self.history.create(scd2_history(self.log.read()), self.log.buckets())

    def erase_closed(self) -> None:
        """Remove the personal data of accounts that a delete or truncate ended, so that no rebuild brings it back.

        Only partitions with something left to erase are replaced. The history comes first: if the run stops
        half way, the log still shows what is to be done, and the next run does it.
        """
        session.shared_root(self.log.spark)   # where checkpoints go
        rows = self.log.read()
        named = rows.where(F.coalesce(*[F.col(c) for c in PERSONAL]).isNotNull()).select(KEY).distinct()
        closed = named.join(scd1_ignore_nulls(rows).select(KEY), KEY, "left_anti").withColumn("_closed", F.lit(True)).checkpoint()
        buckets = self.log.touched(closed)
        if not buckets:
            return
        erased = self.log.read(buckets).join(closed, KEY, "left").select(
            *[F.when(F.col("_closed").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in rows.columns])
        self.history.replace(scd2_history(erased))
        self.log.replace(erased)


def cdc_scd1_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd1_latest(_changes(spark, base_dir))


def cdc_ignore_null_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd1_ignore_nulls(_changes(spark, base_dir))


def cdc_apply_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd1_with_truncate(_changes(spark, base_dir))


def cdc_scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd2_history(_changes(spark, base_dir))


def scd2_ignore_null_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd2_ignore_nulls(_changes(spark, base_dir))


def erase_closed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored change log after the personal data of closed accounts was erased."""
    store = AccountStore(spark, session.workspace(spark, "account_store"))
    store.load(_changes(spark, base_dir))
    store.erase_closed()
    return store.log.read()


def cdc_apply_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd2_with_deletes(_changes(spark, base_dir))


def scd2_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = scd2_history(_changes(spark, base_dir))
    return cdc.current_versions(hist).select(KEY, *TRACKED, cdc.START_AT)


def scd2_changed_key_history(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = scd2_history(_changes(spark, base_dir))
    return cdc.changed_key_history(hist, [KEY]).select(
        KEY, "c_address", "c_mktsegment", cdc.START_AT, cdc.END_AT, "status")


def scd2_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = scd2_history(_changes(spark, base_dir))
    return cdc.version_counts(hist, [KEY]).orderBy(F.desc("version_count"), KEY)


def modified_accounts_semi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw change rows of accounts whose type 1 state came from a modification."""
    changes = _changes(spark, base_dir)
    keys = scd1_latest(changes).where(F.col("record_type") == "modified").select(KEY)
    return changes.join(keys, KEY, "left_semi").select(
        KEY, "record_type", "c_address", "c_mktsegment", SEQ, "operation")


def merge_conditional_actions(spark: SparkSession, base_dir: str,
                              cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """MERGE later account changes into the type 1 table of earlier ones.

    Delete on a DELETE marker, update only when a column changed, insert new
    accounts unless the change is a delete.
    """
    changes = _changes(spark, base_dir)
    cut = F.to_timestamp(F.lit(cutoff))
    cols = TRACKED + ["operation"]
    before = cdc.scd1_latest(changes.where(F.col(SEQ) < cut), [KEY], SEQ, cols, tiebreak=TRACKED)
    target = before.where(~F.coalesce(F.col("operation").isin("DELETE", "TRUNCATE"), F.lit(False)))
    source = cdc.scd1_latest(changes.where(F.col(SEQ) >= cut), [KEY], SEQ, cols, tiebreak=TRACKED)
    compared = ["c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment"]
    out_cols = [KEY] + compared + [SEQ]

    def changed(t, s):
        return ~F.struct(*[t[c] for c in compared]).eqNullSafe(F.struct(*[s[c] for c in compared]))

    take_source = {c: (lambda t, s, c=c: s[c]) for c in out_cols}
    return merge(
        target.select(*out_cols), source, [KEY],
        matched=[WhenMatched(condition=lambda t, s: s["operation"] == "DELETE", delete=True),
                 WhenMatched(condition=changed, update=take_source)],
        not_matched=[WhenNotMatched(condition=lambda t, s: ~s["operation"].eqNullSafe(F.lit("DELETE")),
                                    insert=take_source)],
    )


# ---------------------------------------------------------------- orders

def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed").select(*ORDER_COLUMNS)


def checked_orders(orders: DataFrame, event_log: str | None = None) -> DataFrame:
    """Orders after the rule set: raise on a NULL order key, drop three kinds of bad rows."""
    return quality.enforce(orders, ORDER_RULES, event_log, "account_orders").select(*ORDER_COLUMNS)


def silver_orders_checked(spark: SparkSession, base_dir: str, event_log: str | None = None) -> DataFrame:
    """Checked orders, written once; the violations of all seven rules are recorded in ``event_log``."""
    work = session.workspace(spark, "account_orders")
    return quality.write_checked(_orders(spark, base_dir), ORDER_RULES, f"{work}/orders_checked", ORDER_COLUMNS, event_log or f"{work}/event_log", "account_orders")


def rule_set_enforcement(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _orders(spark, base_dir)
    return quality.rule_counts(orders, ORDER_RULES).select("rule_name", "action", "failed_records")


def fail_rule_gate(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append the orders to ``target`` unless an order key is NULL.

    Keys are counted over every row, before any rule drops rows. A NULL key raises RuleViolation and
    leaves the target as it was; otherwise one row tells of 0 violations.
    """
    orders = _orders(spark, base_dir)
    violations = sum(quality.check_fail_rules(orders, ORDER_RULES).values())
    accepted = quality.drop_violations(orders, ORDER_RULES)
    accepted.write.mode("append").parquet(target or f"{session.workspace(spark, 'account_orders')}/orders")
    return spark.range(1).select(F.lit(violations).cast("bigint").alias("violations"), F.lit("PASS").alias("outcome"))


def daily_by_status(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(F.col("o_orderdate").alias("order_date"), "o_orderstatus")
            .agg(F.count("o_orderkey").alias("order_count"),
                 money.exact_sum("o_totalprice").alias("_rev"),
                 F.count("o_totalprice").alias("_n"))
            .select("order_date", "o_orderstatus", "order_count",
                    F.col("_rev").cast("double").alias("total_revenue"),
                    (F.col("_rev").cast("double") / F.col("_n")).alias("avg_order_value")))


def customer_summary(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Per o_custkey of the orders: counts, revenue, mean and last order date with name and segment."""
    per_cust = (silver.groupBy("o_custkey")
                .agg(F.count("o_orderkey").alias("total_orders"),
                     money.exact_sum("o_totalprice").alias("_rev"),
                     F.count("o_totalprice").alias("_n"),
                     F.max("o_orderdate").alias("last_order_date")))
    cust = customers.select(F.col(KEY).alias("o_custkey"), "c_name", "c_mktsegment")
    return (per_cust.join(cust, "o_custkey", "left")
            .select("o_custkey", "c_name", "c_mktsegment", "total_orders",
                    F.col("_rev").cast("double").alias("total_revenue"),
                    (F.col("_rev").cast("double") / F.col("_n")).alias("avg_order_value"),
                    "last_order_date"))


def daily_orders_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_by_status(checked_orders(_orders(spark, base_dir)))


def customer_orders_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = checked_orders(_orders(spark, base_dir))
    return customer_summary(silver, scd1_ignore_nulls(_changes(spark, base_dir)))
