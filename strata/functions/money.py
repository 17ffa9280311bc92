"""Exact money arithmetic.

Amounts arrive as doubles. They are converted to decimals,
combined exactly, rounded half away from zero where a job asks for it, and
converted back to double only at the end, so results do not depend on the
order in which a cluster adds partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QTY = DecimalType(14, 0)      # whole quantities
PRICE = DecimalType(19, 9)    # prices and costs with up to nine decimals
ADDEND = DecimalType(28, 10)  # amounts to add up, with up to ten decimals
PCT = DecimalType(3, 0)       # whole percent 0..100
SUM = DecimalType(38, 2)


def qty(c) -> Column:
    return F.col(c).cast(QTY) if isinstance(c, str) else c.cast(QTY)


def price(c) -> Column:
    return F.col(c).cast(PRICE) if isinstance(c, str) else c.cast(PRICE)


def pct(c) -> Column:
    return F.col(c).cast(PCT) if isinstance(c, str) else c.cast(PCT)


def gross(q, p) -> Column:
    """q * p, exact."""
    return qty(q) * price(p)


def discount(q, p, d) -> Column:
    """q * p * d * 0.01, exact (multiplying by 0.01 instead of dividing by 100)."""
    return gross(q, p) * (pct(d) * F.lit(0.01).cast(DecimalType(3, 2))).cast(DecimalType(3, 2))


def round2(c: Column) -> Column:
    """Round a decimal to cents, half away from zero."""
    return F.round(c, 2)


def as_double(c: Column) -> Column:
    return c.cast("double")


def exact_sum(c) -> Column:
    """Sum of doubles as an exact decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(ADDEND))


def div_round_cents(total: Column, n: Column) -> Column:
    """total / n rounded half away from zero to two decimals, exactly.

    ``total`` is a decimal with two decimals and ``n`` a positive count; the
    quotient is rounded in integer cents so no intermediate rounding occurs.
    """
    cents = (total * F.lit(100)).cast(DecimalType(38, 0))
    n_dec = n.cast(DecimalType(20, 0))
    half_up = (F.abs(cents) * F.lit(2) + n_dec) / (n_dec * F.lit(2))
    q = F.floor(half_up)
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast(DecimalType(38, 0)) / F.lit(100).cast(DecimalType(3, 0)))
