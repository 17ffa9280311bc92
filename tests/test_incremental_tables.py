"""Stored type 1 and type 2 tables against full builds, with late, repeated and interrupted batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata import session
from strata.operators import cdc
from strata.plans import accounts, pipelines
from strata.sources import fs
from strata.streaming.cdc_stream import IncrementalHistory, IncrementalState
from tests.conftest import as_bag
from tests.test_cdc import feed, hist_rows, model_scd1


def random_batches(seed, size=40):
    rng = random.Random(seed)
    event = lambda: (rng.randint(1, 12), rng.randint(0, 30), rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choices([None, "DELETE", "TRUNCATE"], [12, 2, 0.4])[0])
    return [[event() for _ in range(size)] for _ in range(4)]


@pytest.mark.parametrize("seed", [1, 2])
def test_state_and_changes_follow_the_batches(spark, seed):
    state = IncrementalState(spark, session.workspace(spark, "state"), ["k"], "seq", ["a", "b"], F.col("op") == "DELETE", F.col("op") == "TRUNCATE", bucket_rows=15)
    batches, seen, replayed = random_batches(seed), [], {}
    for i, batch in enumerate(batches):
        state.apply(feed(spark, batch), i)
        before = model_scd1(seen, True)
        seen += batch
        assert sorted(map(tuple, state.current().collect()), key=str) == model_scd1(seen, True)
        changes = state.changes().where(F.col("batch") == i).collect()
        assert len({r.k for r in changes}) == len(changes)
        old, new = ({r[0]: r for r in rows} for rows in (before, model_scd1(seen, True)))
        wanted = [(k, "insert" if k not in old else "update" if k in new else "delete", *(new.get(k) or old[k])[1:]) for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
        assert sorted(((r.k, r.change_type, r.a, r.b, r.seq) for r in changes), key=str) == sorted(wanted, key=str)
    recorded = as_bag(state.changes().collect())
    state.apply(feed(spark, batches[1]), 1)
    assert as_bag(state.changes().collect()) == recorded and sorted(map(tuple, state.current().collect()), key=str) == model_scd1(seen, True)


def test_history_equals_a_full_build_and_rewrites_little(spark):
    root = session.workspace(spark, "history")
    history = IncrementalHistory(spark, root, ["k"], "seq", ["a", "b"], bucket_rows=20)
    rng = random.Random(5)
    events = [(rng.randint(1, 300), rng.randint(0, 30), rng.choice("abc"), 1, None) for _ in range(1500)]
    history.apply(feed(spark, events[:1400]))
    folder = f"{root}/history/of-{history.history.buckets():09d}"
    files = lambda: set(spark.read.parquet(folder).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    before = files()
    late = [(k, 15, "late", 2, None) for k in (1, 2, 3)]
    for batch in (late, late):
        history.apply(feed(spark, batch))
    assert hist_rows(history.current()) == hist_rows(cdc.scd2_history(feed(spark, events[:1400] + late), ["k"], "seq", ["a", "b"]))
    assert len(before) > 50 and len(before - files()) <= 3
    for k in range(1400, 1500, 50):
        history.apply(feed(spark, events[k:k + 50] + [(k + i, 1, "n", 1, None) for i in range(1500)]))   # it outgrows its partitions
    assert len([n for n in fs.child_names(spark, f"{root}/history") if n.startswith("of-")]) > 1
    assert history.current().select("k").distinct().count() == len({e[0] for e in events} | {k + i for k in (1400, 1450) for i in range(1500)} | {1, 2, 3})


def test_account_changes_add_up_to_the_table(spark, sf01):
    made = pipelines.scd1_incremental_changes(spark, sf01)
    last = made.groupBy(accounts.KEY).agg(F.max_by(F.struct(*made.columns), "batch").alias("row")).select("row.*").where("change_type != 'delete'")
    assert as_bag(last.drop("batch", "change_type").collect()) == as_bag(accounts.cdc_ignore_null_updates(spark, sf01).collect())
