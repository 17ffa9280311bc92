"""MERGE, SCD2 merge, change feeds and surrogate keys on small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import merge as m

CUST = "customer_id string, name string, city string, email string"


def test_upsert_updates_and_inserts(spark):
    # made-up customers: C2 moves and changes email, C4 is new
    target = spark.createDataFrame([("C1", "Ann", "Oslo", "a@x"), ("C2", "Bo", "Rome", "b@x"),
                                    ("C3", "Cy", "Kyiv", "c@x")], CUST)
    source = spark.createDataFrame([("C2", "Bo", "Lima", "bo@y"), ("C4", "Di", "Pune", "d@x")], CUST)
    take = {c: (lambda t, s, c=c: s[c]) for c in target.columns}
    out = m.merge(target, source, ["customer_id"], [m.WhenMatched(update=take)], [m.WhenNotMatched(insert=take)])
    assert sorted(map(tuple, out.collect())) == [("C1", "Ann", "Oslo", "a@x"), ("C2", "Bo", "Lima", "bo@y"),
                                                 ("C3", "Cy", "Kyiv", "c@x"), ("C4", "Di", "Pune", "d@x")]


def test_merge_rejects_duplicate_source_keys(spark):
    # made-up rows: two source rows for one key
    target = spark.createDataFrame([("C1", "Ann", "Oslo", "a@x")], CUST)
    source = spark.createDataFrame([("C1", "A", "X", "1"), ("C1", "B", "Y", "2")], CUST)
    with pytest.raises(m.DuplicateSourceRows):
        m.merge(target, source, ["customer_id"], [m.WhenMatched(update={})]).collect()


def test_first_matching_clause_wins_and_null_keys_never_match(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(1, "DEL"), (2, "new"), (None, "x"), (3, "ins")], "k int, v string")
    out = m.merge(target, source, ["k"],
                  matched=[m.WhenMatched(condition=lambda t, s: s["v"] == "DEL", delete=True),
                           m.WhenMatched(update={"v": lambda t, s: s["v"]})],
                  not_matched=[m.WhenNotMatched(condition=lambda t, s: s["k"].isNotNull(),
                                                insert={"k": lambda t, s: s["k"], "v": lambda t, s: s["v"]})])
    assert sorted(map(tuple, out.collect()), key=str) == [(2, "new"), (3, "ins"), (None, "n")]


def test_scd2_merge_closes_and_opens(spark):
    # made-up customer history and changes
    eff = dt.datetime(2024, 6, 1)
    t0 = dt.datetime(2024, 1, 1)
    hist = spark.createDataFrame([(c, n, city, e, t0, None, True) for c, n, city, e in
                                  [("C1", "Ann", "Oslo", "a@x"), ("C2", "Bo", None, "b@x"), ("C3", "Cy", "Kyiv", "c@x")]],
                                 CUST + ", valid_from timestamp, valid_to timestamp, is_current boolean")
    source = spark.createDataFrame([("C2", "Bo", "Lima", "b@x"), ("C3", "Cy", "Kyiv", "c@x"),
                                    ("C4", "Di", "Pune", "d@x")], CUST)
    out = m.scd2_merge(hist, source, ["customer_id"], ["name", "city", "email"], F.lit(eff).cast("timestamp"))
    rows = sorted(((r.customer_id, r.city, r.valid_from, r.valid_to, r.is_current) for r in out.collect()), key=str)
    assert rows == sorted([("C1", "Oslo", t0, None, True), ("C2", None, t0, eff, False),
                           ("C2", "Lima", eff, None, True), ("C3", "Kyiv", t0, None, True),
                           ("C4", "Pune", eff, None, True)], key=str)


def test_change_feed(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "k int, v string")
    out = sorted(map(tuple, m.change_feed(old, new, ["k"], ["v"]).collect()))
    assert out == [(2, "update_postimage", "B"), (2, "update_preimage", "b"), (4, "insert", "d")]


@pytest.mark.parametrize("seed", range(4))
def test_merge_matches_model(spark, seed):
    import random
    rnd = random.Random(seed)
    tkeys = rnd.sample(range(30), 15) + [None]
    skeys = rnd.sample(range(30), 12) + [None]
    target = [(k, rnd.choice(["a", "b"])) for k in tkeys]
    source = [(k, rnd.choice(["a", "b", "DEL"])) for k in skeys]
    out = m.merge(spark.createDataFrame(target, "k int, v string"), spark.createDataFrame(source, "k int, v string"),
                  ["k"],
                  matched=[m.WhenMatched(condition=lambda t, s: s["v"] == "DEL", delete=True),
                           m.WhenMatched(condition=lambda t, s: t["v"] != s["v"], update={"v": lambda t, s: s["v"]})],
                  not_matched=[m.WhenNotMatched(condition=lambda t, s: s["v"] != "DEL",
                                                insert={"k": lambda t, s: s["k"], "v": lambda t, s: s["v"]})])
    src = {k: v for k, v in source if k is not None}
    want = []
    for k, v in target:
        if k is not None and k in src:
            if src[k] == "DEL":
                continue
            want.append((k, src[k]))
        else:
            want.append((k, v))
    tk = {k for k, _ in target if k is not None}
    want += [(k, v) for k, v in source if (k is None or k not in tk) and v != "DEL"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
