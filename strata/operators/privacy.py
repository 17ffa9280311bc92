"""Privacy transforms applied before sharing a table: row entitlements and
column masks. These are data transforms, not access control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "[REDACTED]"


def redact(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.lit(REDACTED))


def sha256_hex(c: str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(F.col(c), 256)


def keep_last(c: str, n: int = 4, mask_char: str = "*") -> Column:
    """Every character but the last ``n`` replaced by ``mask_char``; length kept."""
    col = F.col(c)
    return F.concat(F.repeat(F.lit(mask_char), F.greatest(F.length(col) - n, F.lit(0))),
                    F.expr(f"right(`{c}`, {n})"))


def mask(df: DataFrame, policies: dict[str, str]) -> DataFrame:
    """Apply 'redact', 'hash' or 'last4' to the named columns; NULL stays NULL."""
    fns = {"redact": redact, "hash": sha256_hex, "last4": keep_last}
    return df.select(*[fns[policies[c]](c).alias(c) if c in policies else F.col(c) for c in df.columns])


def entitled_rows(df: DataFrame, entitlements: DataFrame, group: str, column: str,
                  group_col: str = "group", value_col: str = "value") -> DataFrame:
    """Rows whose ``column`` value is entitled to ``group``; exact matching, NULL never entitled."""
    allowed = entitlements.where(F.col(group_col) == group).select(F.col(value_col).alias(column)).distinct()
    return df.join(allowed, column, "left_semi")
