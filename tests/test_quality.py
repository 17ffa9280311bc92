"""Data-quality rules: pass only when TRUE, fail rules counted before any drop."""

from __future__ import annotations

import pytest

from strata.operators import quality
from strata.operators.quality import Rule, RuleViolation

RULES = [Rule("has_id", "id IS NOT NULL", "fail"), Rule("positive", "qty > 0", "drop"),
         Rule("small", "qty < 100", "warn")]


def df(spark, rows):
    return spark.createDataFrame(rows, "id int, qty int")


def test_counts_pass_plus_fail_equals_rows(spark):
    d = df(spark, [(1, 5), (2, None), (3, -1), (4, 500)])
    counts = {r.rule_name: (r.passed_records, r.failed_records) for r in quality.rule_counts(d, RULES).collect()}
    assert counts == {"has_id": (4, 0), "positive": (2, 2), "small": (2, 2)}


def test_fail_rule_not_hidden_by_drop_rule(spark):
    # the NULL-id row also breaks the drop rule; the update must still fail
    d = df(spark, [(1, 5), (None, -3)])
    with pytest.raises(RuleViolation):
        quality.enforce(d, RULES)


def test_drop_keeps_only_true(spark):
    d = df(spark, [(1, 5), (2, None), (3, 0), (4, 500)])
    assert sorted(r.id for r in quality.enforce(d, RULES).collect()) == [1, 4]


def test_quarantine_partitions_input(spark):
    d = df(spark, [(1, 5), (None, 5), (3, None), (None, -1)])
    tagged = {(r.id, r.qty): (r.is_quarantined, list(r.failed_rules))
              for r in quality.quarantine(d, RULES).collect()}
    assert tagged == {(1, 5): (False, []), (None, 5): (True, ["has_id"]), (3, None): (True, ["positive", "small"]),
                      (None, -1): (True, ["has_id", "positive"])}
