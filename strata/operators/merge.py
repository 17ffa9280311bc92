"""MERGE, SCD2 merge and snapshot change feeds as joins.

Parquet tables cannot be updated in place, so a merge produces the full new
table: a full outer join of target and source on the keys, the first clause
whose condition holds deciding each row's fate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expr = Callable[[Column, Column], Column]   # (target struct, source struct) -> Column


@dataclass
class WhenMatched:
    condition: Expr | None = None
    delete: bool = False
    update: dict[str, Expr] = field(default_factory=dict)


@dataclass
class WhenNotMatched:
    condition: Expr | None = None
    insert: dict[str, Expr] = field(default_factory=dict)


class DuplicateSourceRows(RuntimeError):
    """Several source rows match one target row."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    dup = (source.where(present).groupBy(*keys).count().where(F.col("count") > 1).limit(1).count())
    if dup:
        raise DuplicateSourceRows(f"several source rows share a key of {list(keys)}")


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          matched: Sequence[WhenMatched] = (), not_matched: Sequence[WhenNotMatched] = ()) -> DataFrame:
    """Apply MERGE clauses; unmatched target rows stay untouched.

    NULL keys never match. Clauses are tried in order and the first whose
    condition holds (TRUE) applies; a matched row with no applicable clause is
    kept as it was, an unmatched source row with none is not inserted.
    """
    assert_unique_keys(source, keys)
    tcols = target.columns
    t = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                      F.struct(*tcols).alias("t"), F.lit(True).alias("_t"))
    s = source.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)],
                      F.struct(*source.columns).alias("s"), F.lit(True).alias("_s"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_k{i}") == F.col(f"_j{i}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    tt, ss = F.col("t"), F.col("s")
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()

    # action: 'keep' target, 'u<i>' update by clause i, 'del', 'i<i>' insert by clause i, 'skip'
    act = None
    for i, m in enumerate(matched):
        c = in_t & in_s
        if m.condition is not None:
            c = c & F.coalesce(m.condition(tt, ss), F.lit(False))
        a = F.lit("del" if m.delete else f"u{i}")
        act = F.when(c, a) if act is None else act.when(c, a)
    for i, n in enumerate(not_matched):
        c = ~in_t & in_s
        if n.condition is not None:
            c = c & F.coalesce(n.condition(tt, ss), F.lit(False))
        act = F.when(c, F.lit(f"i{i}")) if act is None else act.when(c, F.lit(f"i{i}"))
    keep = F.when(in_t, F.lit("keep")).otherwise(F.lit("skip"))
    act = keep if act is None else act.otherwise(keep)
    j = j.withColumn("_act", act).where(~F.col("_act").isin("del", "skip"))

    out = []
    for c in tcols:
        e = F.when(F.col("_act") == "keep", tt[c])
        for i, m in enumerate(matched):
            if not m.delete:
                e = e.when(F.col("_act") == f"u{i}", m.update[c](tt, ss) if c in m.update else tt[c])
        for i, n in enumerate(not_matched):
            e = e.when(F.col("_act") == f"i{i}", n.insert[c](tt, ss) if c in n.insert else F.lit(None))
        out.append(e.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def scd2_merge(history: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               effective_at: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
               is_current: str = "is_current") -> DataFrame:
    """Apply one batch to a type 2 table with one effective time.

    A source key whose current row differs (null-safely) in a tracked column
    closes that row at ``effective_at`` and opens a new current version; a new
    key opens its first version; everything else stays.
    """
    assert_unique_keys(source, keys)
    cur = history.where(F.col(is_current)).select(
        *keys, F.struct(*[F.col(c) for c in tracked]).alias("_old"))
    src = source.select(*keys, *tracked).join(cur, list(keys), "left")
    new_vals = F.struct(*[F.col(c) for c in tracked])
    kind = (F.when(F.col("_old").isNull(), "new")
            .when(~new_vals.eqNullSafe(F.col("_old")), "changed").otherwise("same"))
    src = src.withColumn("_kind", kind)
    opened = src.where(F.col("_kind") != "same").select(
        *keys, *tracked, effective_at.alias(valid_from),
        F.lit(None).cast(history.schema[valid_to].dataType).alias(valid_to), F.lit(True).alias(is_current))
    changed = src.where(F.col("_kind") == "changed").select(*keys).withColumn("_chg", F.lit(True))
    closing = F.coalesce(F.col("_chg"), F.lit(False)) & F.col(is_current)
    kept = (history.join(changed, list(keys), "left")
            .withColumn(valid_to, F.when(closing, effective_at).otherwise(F.col(valid_to)))
            .withColumn(is_current, F.when(closing, F.lit(False)).otherwise(F.col(is_current)))
            .select(*history.columns))
    return kept.unionByName(opened.select(*history.columns))


def new_members(source: DataFrame, history: DataFrame, keys: Sequence[str], is_current: str = "is_current") -> DataFrame:
    """Source rows with no current row in the type 2 table: the inserts of an SCD2 merge."""
    return source.join(history.where(F.col(is_current)).select(*keys), list(keys), "left_anti")


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Row-level changes between two snapshots.

    insert (new values), delete (old values), and update_preimage /
    update_postimage pairs for keys whose compared columns differ null-safely.
    """
    o = old.select(*keys, F.struct(*compared).alias("_o"))
    n = new.select(*keys, F.struct(*compared).alias("_n"))
    oi, ni = F.col("_o"), F.col("_n")

    def tag(change_type: str, values: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), values.alias("v"))

    # unchanged keys yield NULL, which explodes to no rows
    changes = (F.when(oi.isNull(), F.array(tag("insert", ni)))
               .when(ni.isNull(), F.array(tag("delete", oi)))
               .when(~oi.eqNullSafe(ni), F.array(tag("update_preimage", oi), tag("update_postimage", ni))))
    return (o.join(n, list(keys), "full_outer")
            .select(*keys, F.explode(changes).alias("_c"))
            .select(*keys, "_c.change_type", *[F.col(f"_c.v.{c}").alias(c) for c in compared]))
