"""Named data-quality rules with warn, drop and fail actions.

A rule passes only when its condition is TRUE; FALSE and NULL are violations.
Every rule sees every input row. Fail rules are counted in their own action
before anything is dropped or written, so no later filter or join can hide a
violation, and a failed update writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators import eventlog
from strata.sources import fs

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str | Column
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown rule action {self.action!r}")

    def passed(self) -> Column:
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(False))


class RuleViolation(RuntimeError):
    """Raised when a fail rule has violations; the update writes nothing."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}: {v} rows" for k, v in counts.items())
        super().__init__(f"fail rules violated ({detail}); update aborted")


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule_name, action, passed_records, failed_records.

    All rules are counted in a single aggregate pass over ``df``.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(~r.passed()).alias(f"_f{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 (F.col("_n") - F.col(f"_f{i}")).alias("passed_records"),
                 F.col(f"_f{i}").alias("failed_records"))
        for i, r in enumerate(rules)])
    return totals.select(F.inline(rows))


def check_fail_rules(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count fail-rule violations over every row; raise RuleViolation if any."""
    fail = [r for r in rules if r.action == "fail"]
    if not fail:
        return {}
    row = df.agg(*[F.count_if(~r.passed()).alias(r.name) for r in fail]).first()
    counts = {r.name: int(row[r.name]) for r in fail}
    bad = {k: v for k, v in counts.items() if v}
    if bad:
        raise RuleViolation(bad)
    return counts


def drop_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every drop rule; warn and fail rules remove nothing."""
    drop = [r for r in rules if r.action == "drop"]
    if not drop:
        return df
    cond = drop[0].passed()
    for r in drop[1:]:
        cond = cond & r.passed()
    return df.where(cond)


def enforce(df: DataFrame, rules: Sequence[Rule], event_log: str | None = None, job_run_id: str = "") -> DataFrame:
    """Check fail rules (raising before any write), then drop violating rows.

    With ``event_log`` the violations of every rule are recorded there; all are counted in one pass.
    """
    if not event_log:
        check_fail_rules(df, rules)
        return drop_violations(df, rules)
    counts = rule_counts(df, rules).collect()   # one row per rule
    broken = {r["rule_name"]: r["failed_records"] for r in counts if r["action"] == "fail" and r["failed_records"]}
    if broken:
        raise RuleViolation(broken)
    eventlog.append(eventlog.event_from_metrics(df.sparkSession.createDataFrame(counts), job_run_id, "data_quality",
                                                "COMPLETED"), event_log)
    return drop_violations(df, rules)


def write_checked(df: DataFrame, rules: Sequence[Rule], path: str, columns: Sequence[str] | None = None,
                  event_log: str | None = None, job_run_id: str = "") -> DataFrame:
    """Write the rows that no drop rule rejects to the new folder ``path``, and return them.

    Every rule is counted while the rows pass on their way to a staging folder, so the input is read once. A broken fail
    rule raises RuleViolation and publishes nothing; otherwise one rename does. With ``event_log`` the counts are recorded there.
    """
    spark, seen = df.sparkSession, Observation()
    counts = [F.count(F.lit(1)).alias("n"), *[F.count_if(~r.passed()).alias(f"f{i}") for i, r in enumerate(rules)]]
    kept = drop_violations(df.observe(seen, *counts), rules)
    kept = kept.select(*columns) if columns else kept
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    kept.write.parquet(staging)
    found = seen.get
    broken = {r.name: found[f"f{i}"] for i, r in enumerate(rules) if r.action == "fail" and found[f"f{i}"]}
    if broken:
        fs.delete(spark, staging)
        raise RuleViolation(broken)
    if not fs.rename(spark, staging, path):
        raise RuntimeError(f"could not publish {path}")
    if event_log:
        rows = [(r.name, r.action, found["n"] - found[f"f{i}"], found[f"f{i}"]) for i, r in enumerate(rules)]
        metrics = spark.createDataFrame(rows, "rule_name string, action string, passed_records bigint, failed_records bigint")
        eventlog.append(eventlog.event_from_metrics(metrics.coalesce(1), job_run_id, "data_quality", "COMPLETED"), event_log)
    return spark.read.schema(kept.schema).parquet(path)


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tag rows: is_quarantined and failed_rules (names in rule order)."""
    names = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules])
    return (df.withColumn("failed_rules", F.filter(names, lambda x: x.isNotNull()))
              .withColumn("is_quarantined", F.size("failed_rules") > 0))


def gate_min_rows(df: DataFrame, min_rows: int) -> tuple[int, str]:
    """Row count and PASS/FAIL against ``min_rows``."""
    n = df.count()
    return n, ("PASS" if n >= min_rows else "FAIL")
