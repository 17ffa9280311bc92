"""Type 2 history of last known values against a replay of every moment."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators import cdc, known_values
from strata.plans import accounts
from strata.sources.tables import read_table
from tests.test_cdc import feed, hist_rows, model_scd1, ts


def replay(events):
    """Versions from the type 1 state after each moment, one moment at a time."""
    state, open_, found = {}, {}, []
    for moment in sorted({e[1] for e in events}):
        now = {k: (a, b) for k, a, b, _ in model_scd1([e for e in events if e[1] <= moment], True)}
        for k in state.keys() | now.keys():
            # a key that a delete at this moment ends is absent, so what follows is a new version
            if state.get(k) != now.get(k):
                if k in state:
                    found.append((k, *state[k], ts(open_[k]), ts(moment)))
                open_[k] = moment
        state = now
    return sorted(found + [(k, *v, ts(open_[k]), None) for k, v in state.items()], key=str)


@pytest.mark.parametrize("seed,hot,parts", [(0, 10**6, 200), (1, 0, 4), (2, 0, 50), (3, 25, 3), (4, 0, 2)])
def test_history_equals_a_replay(spark, seed, hot, parts):
    rng = random.Random(seed)
    events = [(rng.randint(1, 6), rng.randint(0, 40), rng.choice(["a", "b", None, None]), rng.choice([1, 2, None, None]),
               rng.choices([None, "UPSERT", "DELETE", "TRUNCATE"], [20, 5, 3, 0.3])[0]) for _ in range(200)]
    events += events[:20]
    found = known_values.scd2_known_values(feed(spark, events).repartition(4), ["k"], "seq", ["a", "b"], delete_when=F.col("op") == "DELETE",
                                           truncate_when=F.col("op") == "TRUNCATE", hot_key_events=hot, hot_key_parts=parts)
    assert hist_rows(found) == replay(events)


def test_open_versions_are_the_current_accounts(spark, sf01):
    current = accounts.cdc_ignore_null_updates(spark, sf01).drop(accounts.SEQ)
    history = accounts.scd2_ignore_null_updates(spark, sf01).checkpoint()
    open_ = cdc.current_versions(history).select(*current.columns)
    assert open_.exceptAll(current).isEmpty() and current.exceptAll(open_).isEmpty()
    assert history.where(F.col(cdc.START_AT) >= F.col(cdc.END_AT)).isEmpty()
    # forcing every account into parts changes nothing
    cut = known_values.scd2_known_values(read_table(spark, sf01, "account_changes"), [accounts.KEY], accounts.SEQ, accounts.TRACKED, delete_when=F.col("operation") == "DELETE",
                                         truncate_when=F.col("operation") == "TRUNCATE", hot_key_events=0, hot_key_parts=5)
    assert cut.exceptAll(history).isEmpty() and history.exceptAll(cut).isEmpty()
