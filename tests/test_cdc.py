"""Change data capture: small cases for each rule, and a property check of
type 2 history against a row-by-row replay of random change feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import cdc

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "k bigint, seq timestamp, a string, b int, op string"


def ts(i: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=i)


def feed(spark, rows):
    return spark.createDataFrame([(k, ts(s), a, b, op) for k, s, a, b, op in rows], SCHEMA)


def hist_rows(df):
    return sorted(((r["k"], r["a"], r["b"], r["__START_AT"], r["__END_AT"]) for r in df.collect()), key=str)


def test_scd1_latest_ties_and_repeats(spark):
    df = feed(spark, [(1, 1, "x", 1, None), (1, 2, "a", 1, None), (1, 2, "b", None, None),
                      (1, 2, "b", None, None), (2, 1, None, None, None)])
    out = sorted(tuple(r) for r in cdc.scd1_latest(df, ["k"], "seq", ["a", "b"]).collect())
    assert out == [(1, "b", None, ts(2)), (2, None, None, ts(1))]


def test_scd1_latest_ignores_arrival_order(spark):
    rows = [(k, s, f"v{s}", s, None) for k in range(5) for s in range(6)]
    random.Random(3).shuffle(rows)
    a = cdc.scd1_latest(feed(spark, rows), ["k"], "seq", ["a", "b"]).collect()
    b = cdc.scd1_latest(feed(spark, list(reversed(rows))).repartition(3), ["k"], "seq", ["a", "b"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_scd2_late_event_splits_a_version(spark):
    # A at 1 and A at 3 collapse to one version; B arriving at 2 gives three versions
    base = feed(spark, [(1, 1, "A", 1, None), (1, 3, "A", 1, None)])
    assert hist_rows(cdc.scd2_history(base, ["k"], "seq", ["a", "b"])) == [(1, "A", 1, ts(1), None)]
    late = base.unionByName(feed(spark, [(1, 2, "B", 1, None)]))
    assert hist_rows(cdc.scd2_history(late, ["k"], "seq", ["a", "b"])) == sorted([
        (1, "A", 1, ts(1), ts(2)), (1, "A", 1, ts(3), None), (1, "B", 1, ts(2), ts(3))], key=str)


def test_scd2_null_safe_change_detection(spark):
    df = feed(spark, [(1, 1, "A", None, None), (1, 2, "A", None, None), (1, 3, "A", 5, None),
                      (1, 4, None, 5, None)])
    assert hist_rows(cdc.scd2_history(df, ["k"], "seq", ["a", "b"])) == sorted([
        (1, None, 5, ts(4), None), (1, "A", None, ts(1), ts(3)), (1, "A", 5, ts(3), ts(4))], key=str)


def test_scd2_delete_closes_and_reinsert_reopens(spark):
    df = feed(spark, [(1, 1, "A", 1, None), (1, 2, "A", 1, "DELETE"), (1, 3, "A", 1, None),
                      (2, 1, "Z", 1, None), (2, 1, "Z", 1, "DELETE")])
    out = cdc.scd2_history(df, ["k"], "seq", ["a", "b"], delete_when=F.col("op") == "DELETE")
    # key 2: a delete at the same sequence wins, so it never opens
    assert hist_rows(out) == sorted([(1, "A", 1, ts(1), ts(2)), (1, "A", 1, ts(3), None)], key=str)


def test_scd1_state_ignore_nulls_deletes_truncates(spark):
    df = feed(spark, [
        (1, 1, "a1", 1, None), (1, 2, None, 2, None), (1, 3, "a3", None, None),   # per-column carry
        (2, 1, "b1", 1, None), (2, 4, None, None, "DELETE"), (2, 6, None, 7, None),  # restart after delete
        (3, 1, "c1", 1, None),                                                       # truncated away
        (9, 5, None, None, "TRUNCATE"),
        (4, 5, "d5", 5, None),                                                       # same seq as truncate: gone
        (5, 8, "e8", 8, None),
    ])
    out = cdc.scd1_state(df, ["k"], "seq", ["a", "b"], delete_when=F.col("op") == "DELETE",
                         truncate_when=F.col("op") == "TRUNCATE", ignore_null_updates=True)
    assert sorted(map(tuple, out.collect())) == [(2, None, 7, ts(6)), (5, "e8", 8, ts(8))]
    before_truncate = df.where(F.col("seq") < ts(5))
    out = cdc.scd1_state(before_truncate, ["k"], "seq", ["a", "b"], delete_when=F.col("op") == "DELETE",
                         ignore_null_updates=True)
    # key 2's delete at 4 comes before the cut, so only keys 1 and 3 remain
    assert sorted(map(tuple, out.collect())) == [(1, "a3", 2, ts(3)), (3, "c1", 1, ts(1))]


def replay_scd2(events):
    """Row-by-row statement of the type 2 rules: one event per sequence (delete wins,
    then the greatest values), drop repeats of the previous event, close at the next."""
    out = []
    by_key = {}
    for k, s, a, b, op in events:
        by_key.setdefault(k, {}).setdefault(s, []).append((op == "DELETE", a, b))
    for k, per_seq in by_key.items():
        chain = []
        for s in sorted(per_seq):
            best = max(per_seq[s], key=lambda e: (e[0], e[1] is not None, e[1] or "", e[2] is not None, e[2] or 0))
            if chain and not best[0] and not chain[-1][1][0] and chain[-1][1][1:] == best[1:]:
                continue
            chain.append((s, best))
        for i, (s, e) in enumerate(chain):
            if e[0]:
                continue
            end = chain[i + 1][0] if i + 1 < len(chain) else None
            out.append((k, e[1], e[2], ts(s), ts(end) if end is not None else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,hot,parts", [(0, 10**6, 200), (1, 10**6, 200), (2, 0, 12), (3, 20, 5), (4, 0, 2), (5, 0, 200)])
def test_scd2_matches_replay_on_random_feeds(spark, seed, hot, parts):
    """With low limits keys are cut into many parts, which must join up again."""
    rnd = random.Random(seed)
    events = [(rnd.randint(1, 6), rnd.randint(0, 12), rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]),
               rnd.choice([None, None, None, "DELETE"])) for _ in range(120)]
    got = cdc.scd2_history(feed(spark, events).repartition(4), ["k"], "seq", ["a", "b"],
                           delete_when=F.col("op") == "DELETE", hot_key_events=hot, hot_key_parts=parts)
    assert hist_rows(got) == replay_scd2(events)
    starts = {}
    for k, _, _, s, e in hist_rows(got):
        starts.setdefault(k, []).append((s, e))
    for spans in starts.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2


def model_scd1(events, ignore_nulls):
    """Plain statement of type 1 state: per key, events in sequence order (upserts
    before deletes/truncates at one sequence, equal upserts by the greater values,
    NULL lowest); the latest truncate deletes every key at its sequence."""
    def vkey(a, b):
        return (a is not None, a or "", b is not None, b or 0)
    tmax = max((s for _, s, _, _, op in events if op == "TRUNCATE"), default=None)
    out = {}
    for k in {e[0] for e in events}:
        mine = [e for e in events if e[0] == k and e[4] != "TRUNCATE"]
        cut = max([s for _, s, _, _, op in mine if op == "DELETE"] + ([tmax] if tmax is not None else []), default=None)
        ups = sorted([e for e in mine if e[4] != "DELETE" and (cut is None or e[1] > cut)],
                     key=lambda e: (e[1], vkey(e[2], e[3])))
        if not ups:
            continue
        if ignore_nulls:
            a = next((e[2] for e in reversed(ups) if e[2] is not None), None)
            b = next((e[3] for e in reversed(ups) if e[3] is not None), None)
        else:
            a, b = ups[-1][2], ups[-1][3]
        out[k] = (k, a, b, ts(ups[-1][1]))
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("ignore_nulls", [True, False])
def test_scd1_state_matches_model(spark, seed, ignore_nulls):
    rnd = random.Random(100 + seed)
    events = [(rnd.randint(1, 8), rnd.randint(0, 15), rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]),
               rnd.choice([None, None, None, None, "DELETE", "UPSERT"])) for _ in range(150)]
    events += [(rnd.randint(1, 8), rnd.randint(3, 9), None, None, "TRUNCATE")]
    got = cdc.scd1_state(feed(spark, events).repartition(3), ["k"], "seq", ["a", "b"],
                         delete_when=F.col("op") == "DELETE", truncate_when=F.col("op") == "TRUNCATE",
                         ignore_null_updates=ignore_nulls)
    assert sorted((tuple(r) for r in got.collect()), key=str) == model_scd1(events, ignore_nulls)
