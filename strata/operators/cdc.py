"""Change data capture into slowly changing dimensions.

Change feeds carry keys, a sequence column and optional delete or truncate
markers. Results never depend on arrival order, batching or replay:

* ``scd1_latest``      – type 1: the change with the greatest sequence per key.
* ``scd1_state``       – type 1 with deletes, truncates and optional
                         "ignore NULL updates" (per-column carry-forward).
* ``scd2_history``     – type 2: half-open versions [__START_AT, __END_AT).

Ties at one sequence value are broken by the greatest tie-break struct
(NULL lowest); exact repeats collapse to one event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import session
from strata.functions.rows import latest_by, order_struct

START_AT = "__START_AT"
END_AT = "__END_AT"


def _flag(cond: Column | None) -> Column:
    return F.lit(False) if cond is None else F.coalesce(cond, F.lit(False))


def scd1_latest(changes: DataFrame, keys: Sequence[str], sequence_by: str,
                columns: Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per key with ``columns`` of the change with the greatest sequence."""
    df = changes.select(*keys, *columns, sequence_by)
    return latest_by(df, keys, [sequence_by], list(tiebreak) if tiebreak is not None else list(columns))


def scd1_state(changes: DataFrame, keys: Sequence[str], sequence_by: str, columns: Sequence[str],
               tiebreak: Sequence[str] | None = None, delete_when: Column | None = None,
               truncate_when: Column | None = None, ignore_null_updates: bool = False) -> DataFrame:
    """Type 1 state after deletes and truncates.

    A delete removes its key; a truncate at sequence s removes every key known
    at s. At one sequence value, deletes and truncates come after upserts, so a
    key is present only when it has an upsert after its last delete and after
    the latest truncate. With ``ignore_null_updates`` each column keeps its
    latest non-NULL value among those upserts; otherwise the latest upsert wins
    whole. Only the latest truncate matters, so it is one scalar aggregate.
    """
    tb = list(tiebreak) if tiebreak is not None else list(columns)
    tagged = changes.select(*keys, *columns, sequence_by,
                            _flag(delete_when).alias("_del"), _flag(truncate_when).alias("_trunc"))
    seq = F.col(sequence_by)
    last_trunc = tagged.where("_trunc").agg(F.max(seq).alias("_tmax"))
    last_del = tagged.where("_del").groupBy(*keys).agg(F.max(seq).alias("_ldel"))
    ups = (tagged.where(~F.col("_del") & ~F.col("_trunc"))
           .join(last_del, list(keys), "left")
           .crossJoin(F.broadcast(last_trunc)))
    cutoff = F.greatest(F.col("_ldel"), F.col("_tmax"))
    live = ups.where(cutoff.isNull() | (seq > cutoff)).select(*keys, *columns, sequence_by)
    if not ignore_null_updates:
        return latest_by(live, keys, [sequence_by], tb).select(*keys, *columns, sequence_by)
    rank = order_struct([sequence_by], tb)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in columns]
    return live.groupBy(*keys).agg(*aggs, F.max(seq).alias(sequence_by)).select(*keys, *columns, sequence_by)


HOT_KEY_EVENTS = 1_000_000      # a key with more events than this is cut into parts
HOT_KEY_PARTS = 200


def _ordinal(seq: Column, dtype: T.DataType) -> Column:
    """The sequence value as a whole number, in the same order."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(seq.cast("timestamp"))
    return F.unix_date(seq).cast("long") if isinstance(dtype, T.DateType) else F.floor(seq).cast("long")


def hot_keys(changes: DataFrame, keys: Sequence[str], sequence_by: str, hot_key_events: int = HOT_KEY_EVENTS,
             parts: int = HOT_KEY_PARTS) -> DataFrame:
    """Keys with more than ``hot_key_events`` change rows, and the sequence values ``_cuts``
    that cut each one's events into ``parts`` of about equal size.

    There are at most as many such keys as ``hot_key_events`` goes into the number of rows,
    so they are few enough to broadcast.
    """
    often = (changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > hot_key_events).select(*keys))
    cuts = F.percentile_approx(_ordinal(F.col(sequence_by), changes.schema[sequence_by].dataType),
                               [i / parts for i in range(1, parts)])
    session.shared_root(changes.sparkSession)
    return changes.join(F.broadcast(often), list(keys), "left_semi").groupBy(*keys).agg(cuts.alias("_cuts")).checkpoint()


def scd2_history(changes: DataFrame, keys: Sequence[str], sequence_by: str, tracked: Sequence[str],
                 tiebreak: Sequence[str] | None = None, delete_when: Column | None = None,
                 start_col: str = START_AT, end_col: str = END_AT,
                 hot_key_events: int = HOT_KEY_EVENTS, hot_key_parts: int = HOT_KEY_PARTS) -> DataFrame:
    """Type 2 history with half-open validity [start, end); the open version has a NULL end.

    Per key and sequence value one event survives (a delete wins, then the
    greatest tie-break struct). An upsert whose tracked values equal,
    null-safely, those of the event before it opens no version; an upsert
    after a delete always does. A version ends at the next surviving event.
    Deletes close the current version and form no rows.

    Skew: keys with more than ``hot_key_events`` change rows are found first
    (``hot_keys``), however many there are. Their events are cut into parts of
    equal size, so a hot key spreads over many tasks even if all its events fall
    on one day. The first event of a part takes its predecessor from the last
    event of the part before, and the last survivor takes its end from the next
    part's first survivor, both from small tables of the hot keys only.
    """
    tb = list(tiebreak) if tiebreak is not None else list(tracked)
    extra = [c for c in tb if c not in tracked and c not in keys and c != sequence_by]
    hot = hot_keys(changes, keys, sequence_by, hot_key_events, hot_key_parts)
    ev = changes.select(*keys, sequence_by, *tracked, *extra, _flag(delete_when).alias("_del"))
    ev = latest_by(ev, list(keys) + [sequence_by], ["_del"], tb)
    seq = F.col(sequence_by)
    cur = F.struct(*[F.col(c) for c in tracked])
    event = F.struct(F.col("_del").alias("d"), cur.alias("t"))

    if hot.isEmpty():
        w = Window.partitionBy(*keys).orderBy(sequence_by)
        ev = ev.withColumn("_prev", F.lag(event, 1).over(w))
        keep = (F.col("_del") | F.col("_prev").isNull() | F.col("_prev.d")
                | ~cur.eqNullSafe(F.col("_prev.t")))
        kept = ev.where(keep).drop("_prev")
        versions = kept.withColumn(end_col, F.lead(seq, 1).over(w)).where(~F.col("_del"))
        return versions.select(*keys, *tracked, seq.alias(start_col), end_col)

    ev = ev.join(F.broadcast(hot), list(keys), "left")
    at = _ordinal(seq, changes.schema[sequence_by].dataType)
    ev = (ev.withColumn("_hot", F.col("_cuts").isNotNull())
          .withColumn("_chunk", F.when(F.col("_hot"), F.size(F.filter("_cuts", lambda c: c < at))).otherwise(0)).drop("_cuts"))
    part = list(keys) + ["_chunk"]
    w_in = Window.partitionBy(*part).orderBy(sequence_by)
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")

    # predecessor: inside the chunk, else the previous chunk's last event
    last_of_chunk = ev.where(F.col("_hot")).groupBy(*part).agg(F.max_by(event, seq).alias("_last"))
    prev_chunk = last_of_chunk.select(*part, F.lag("_last", 1).over(w_chunks).alias("_prev_chunk"))
    ev = (ev.withColumn("_prev_in", F.lag(event, 1).over(w_in))
            .withColumn("_first", F.row_number().over(w_in) == 1)
            .join(prev_chunk, part, "left"))
    prev = F.when(F.col("_first"), F.col("_prev_chunk")).otherwise(F.col("_prev_in"))
    ev = ev.withColumn("_prev", prev)
    keep = (F.col("_del") | F.col("_prev").isNull() | F.col("_prev.d")
            | ~cur.eqNullSafe(F.col("_prev.t")))
    kept = ev.where(keep).select(*keys, "_chunk", "_hot", sequence_by, *tracked, "_del")

    # successor among survivors: inside the chunk, else the next chunk's first survivor
    first_of_chunk = kept.where(F.col("_hot")).groupBy(*part).agg(F.min(seq).alias("_first_seq"))
    next_chunk = first_of_chunk.select(*part, F.lead("_first_seq", 1).over(w_chunks).alias("_next_chunk"))
    versions = (kept.withColumn("_next_in", F.lead(seq, 1).over(w_in))
                .join(next_chunk, part, "left")
                .withColumn(end_col, F.coalesce(F.col("_next_in"), F.col("_next_chunk")))
                .where(~F.col("_del")))
    return versions.select(*keys, *tracked, seq.alias(start_col), end_col)


def current_versions(history: DataFrame, end_col: str = END_AT) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(end_col).isNull())


def version_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("version_count"))


def changed_key_history(history: DataFrame, keys: Sequence[str], end_col: str = END_AT) -> DataFrame:
    """Every version of keys with more than one version, labelled Current or Historical."""
    multi = version_counts(history, keys).where(F.col("version_count") > 1).select(*keys)
    return (history.join(multi, list(keys), "left_semi")
            .withColumn("status", F.when(F.col(end_col).isNull(), "Current").otherwise("Historical")))
