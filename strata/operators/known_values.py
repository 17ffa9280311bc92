"""Type 2 history in which a NULL leaves the known value in place.

A key's state is carried from event to event: each column keeps its last known value until a delete or
truncate forgets the key. The events of a very frequent key are cut into parts, which are worked on side by
side; what a part hands to the next (its last event, its last known values) goes through small tables that
hold one row for each part of such keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rows import order_struct
from strata.operators import cdc


def _moments(changes: DataFrame, keys: list[str], sequence_by: str, tracked: list[str], tiebreak: list[str],
             is_delete: Column, is_truncate: Column) -> DataFrame:
    """One row per key and sequence value: the known values of its upserts, `_reset` if the key is gone after
    it, and `_until`, the first truncate from then on."""
    flags = [F.coalesce(c, F.lit(False)).alias(n) for c, n in ((is_delete, "_delete"), (is_truncate, "_truncate"))]
    tagged = changes.select(*dict.fromkeys([*keys, sequence_by, *tracked, *tiebreak]), *flags)
    rank, seq = order_struct([], tiebreak), F.col(sequence_by)
    values = [F.max_by(c, F.when(~F.col("_delete") & F.col(c).isNotNull(), rank)).alias(c) for c in tracked]
    moments = tagged.where("not _truncate").groupBy(*keys, sequence_by).agg(*values, F.max("_delete").alias("_reset"))
    truncates = tagged.where("_truncate").agg(F.array_sort(F.collect_set(seq)).alias("_truncates"))   # one row
    until = F.get(F.filter("_truncates", lambda t: t >= seq), F.lit(0))
    return (moments.crossJoin(F.broadcast(truncates)).withColumn("_until", until).drop("_truncates")
            .withColumn("_reset", F.col("_reset") | seq.eqNullSafe(F.col("_until"))))


def scd2_known_values(changes: DataFrame, keys: Sequence[str], sequence_by: str, tracked: Sequence[str],
                      tiebreak: Sequence[str] | None = None, delete_when: Column | None = None,
                      truncate_when: Column | None = None, hot_key_events: int = cdc.HOT_KEY_EVENTS,
                      hot_key_parts: int = cdc.HOT_KEY_PARTS) -> DataFrame:
    """Versions [``__START_AT``, ``__END_AT``) of each key's last known values.

    At any time the open versions are what ``cdc.scd1_state`` with ``ignore_null_updates`` gives for the events so
    far. Events of one sequence value act together, upserts first; a truncate ends every key. A version begins when
    a key appears or its known values change, and ends at the next version, delete or truncate. Arrival
    order and repeated events don't matter. Truncates are taken to be few: their times travel as one row.
    """
    keys, tracked = list(keys), list(tracked)
    nothing = F.lit(False)
    moments = _moments(changes, keys, sequence_by, tracked, list(tiebreak) if tiebreak is not None else tracked,
                       nothing if delete_when is None else delete_when, nothing if truncate_when is None else truncate_when)
    hot = cdc.hot_keys(changes, keys, sequence_by, hot_key_events, hot_key_parts)
    cut = not hot.isEmpty()
    seq, part = F.col(sequence_by), [*keys, "_part"]
    if cut:
        at = cdc._ordinal(seq, changes.schema[sequence_by].dataType)
        moments = (moments.join(F.broadcast(hot), keys, "left").withColumn("_hot", F.col("_cuts").isNotNull())
                   .withColumn("_part", F.when(F.col("_hot"), F.size(F.filter("_cuts", lambda c: c < at))).otherwise(0)).drop("_cuts"))
    else:
        moments = moments.withColumns({"_hot": nothing, "_part": F.lit(0)})
    in_part, parts = Window.partitionBy(*part).orderBy(sequence_by), Window.partitionBy(*keys).orderBy("_part")

    def handed_on(rows: DataFrame, value: Column, shift, name: str) -> DataFrame:
        """``rows`` with what the part before (lag) or after (lead) hands over, in the column ``name``."""
        if not cut:
            return rows.withColumn(name, F.lit(None).cast(rows.select(value).schema[0].dataType))
        pick = F.max_by if shift is F.lag else F.min_by
        ends = rows.where("_hot").groupBy(*part).agg(pick(value, seq).alias("_end"))
        return rows.join(ends.select(*part, shift("_end").over(parts).alias(name)), part, "left")

    # a key starts afresh after a delete or truncate
    mark = F.struct("_reset", "_until")
    rows = handed_on(moments, mark, F.lag, "_mark_before")
    before = F.coalesce(F.lag(mark).over(in_part), F.col("_mark_before"))
    rows = rows.withColumn("_fresh", before.isNull() | before["_reset"] | ~before["_until"].eqNullSafe(F.col("_until")))
    rows = rows.withColumn("_life", F.sum(F.col("_fresh").cast("int")).over(in_part))

    in_life = Window.partitionBy(*part, "_life").orderBy(sequence_by)
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(in_life) for c in tracked})
    known = F.struct(*tracked)
    if cut:   # values known before the part began last until the key first starts afresh in it
        ends = rows.where("_hot").groupBy(*part).agg(F.max_by(known, seq).alias("_end"), F.max("_life").alias("_lives"))
        ends = ends.withColumn("_era", F.sum(F.when(F.col("_lives") > 0, 1).otherwise(0)).over(parts))
        in_era = Window.partitionBy(*keys, "_era").orderBy("_part")
        ends = ends.withColumn("_end", F.struct(*[F.last(F.col("_end")[c], ignorenulls=True).over(in_era).alias(c) for c in tracked]))
        rows = rows.join(ends.select(*part, F.lag("_end").over(parts).alias("_known_before")), part, "left")
        rows = rows.withColumns({c: F.when(F.col("_life") == 0, F.coalesce(c, F.col("_known_before")[c])).otherwise(F.col(c)) for c in tracked})
        previous = F.coalesce(F.lag(known).over(in_part), F.col("_known_before"))
    else:
        previous = F.lag(known).over(in_part)
    changed = F.col("_fresh") | ~known.eqNullSafe(previous)
    turns = rows.withColumn("_opens", ~F.col("_reset") & changed).where("_opens or _reset").select(*part, "_hot", sequence_by, *tracked, "_opens", "_until")
    turns = handed_on(turns, seq, F.lead, "_next_part")
    next_turn = F.coalesce(F.lead(seq).over(in_part), F.col("_next_part"))
    return (turns.withColumn(cdc.END_AT, F.least(next_turn, F.col("_until"))).where("_opens")
            .select(*keys, *tracked, seq.alias(cdc.START_AT), cdc.END_AT))
