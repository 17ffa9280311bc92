"""Money arithmetic, timestamp parsing, calendar parts and masks."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import money
from strata.functions.timeparse import parse_date, parse_ts
from strata.operators import privacy


def test_exact_rounding_half_away_from_zero(spark):
    # prices carry two decimals; 0.505 and -0.267 are exact before rounding
    df = spark.createDataFrame([(1, 1.01, 50), (3, 0.35, 5), (-1, 2.67, 10)], "q bigint, p double, d bigint")
    rows = df.select(money.round2(money.gross("q", "p")).alias("g"),
                     money.round2(money.discount("q", "p", "d")).alias("disc")).collect()
    assert [(r.g, r.disc) for r in rows] == [(Decimal("1.01"), Decimal("0.51")), (Decimal("1.05"), Decimal("0.05")),
                                             (Decimal("-2.67"), Decimal("-0.27"))]


def test_division_rounded_in_cents(spark):
    df = spark.createDataFrame([(Decimal("1264.11"), 6), (Decimal("-0.05"), 2), (Decimal("1.00"), 0)],
                               "t decimal(38,2), n bigint")
    out = [r.v for r in df.select(money.div_round_cents(F.col("t"), F.col("n")).alias("v")).collect()]
    assert out == [Decimal("210.69"), Decimal("-0.03"), None]


def test_parse_layouts(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02T03:04:05",), ("2024-02-30 00:00:00",),
                                ("soon",), ("",), (None,)], "s string")
    out = [r.t for r in df.select(parse_ts("s").alias("t")).collect()]
    assert out[:2] == [dt.datetime(2024, 1, 2, 3, 4, 5)] * 2 and out[2:] == [None] * 4
    dates = [r.d for r in spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("",)], "s string")
             .select(parse_date("s").alias("d")).collect()]
    assert dates == [dt.date(2024, 2, 29), None, None]


def test_masks_keep_nulls(spark):
    # made-up name, phone and email
    df = spark.createDataFrame([("Ann", "+00 123 4567", "a@x.test"), (None, None, None), ("Bo", "12", "b")],
                               "name string, phone string, email string")
    out = privacy.mask(df, {"name": "redact", "phone": "last4", "email": "hash"}).collect()
    assert out[0] == ("[REDACTED]", "********4567", hashlib.sha256(b"a@x.test").hexdigest())
    assert tuple(out[1]) == (None, None, None)
    assert out[2].phone == "12"


def test_prices_with_many_decimals_stay_exact(spark):
    row = spark.sql("SELECT 3L AS q, 0.12345D AS p, 7L AS d, 123456.000000001D AS long").select(
        money.gross("q", "p").cast("double"), money.discount("q", "p", "d").cast("string"), money.gross("q", "long").cast("string")).first()
    assert row[0] == 0.37035 and float(row[1]) == 0.0259245 and row[2].startswith("370368.000000003")
