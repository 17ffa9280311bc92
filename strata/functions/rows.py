"""Picking one row per key.

``latest_by`` keeps, per key, the row that sorts last by the given order
columns and then by tie-break columns (NULL lowest). It is an aggregate of
``max(struct(...))``, so Spark combines partial maxima before the shuffle and a
hot key costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(order: Sequence[str], tiebreak: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(list(order) + list(tiebreak))])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` then ``tiebreak``.

    ``tiebreak`` defaults to every column in table order, so exact repeats
    collapse to one row and the result never depends on input order.
    """
    cols = df.columns
    tb = list(cols) if tiebreak is None else list(tiebreak)
    ranked = list(order) + tb
    rest = [c for c in cols if c not in ranked and c not in keys]
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(ranked + rest)]
    names = {c: f"f{i}" for i, c in enumerate(ranked + rest)}
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{names[c]}").alias(c) for c in cols])
