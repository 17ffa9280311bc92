"""Timestamp parsing for landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order timestamp layouts: space or 'T' between date and time.
ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def parse_ts(c, formats=ORDER_TS_FORMATS) -> Column:
    """First layout that parses the whole text; NULL for anything else."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """A real calendar date in ``fmt``; NULL for empty or invalid text (2024-02-30)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.try_to_timestamp(col, F.lit(fmt)))
