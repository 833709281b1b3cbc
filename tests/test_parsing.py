"""Feed text parsing: valid shapes, missing tokens and unparsable values."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from spendwatch.functions import parsing, rules, storage

TIMES = [
    ("2026-06-18 10:00:00", datetime.datetime(2026, 6, 18, 10, 0), False),
    ("2026-06-18T10:00:00", datetime.datetime(2026, 6, 18, 10, 0), False),
    ("2026-06-18 10:10:48.250", datetime.datetime(2026, 6, 18, 10, 10, 48, 250000), False),
    ("2026-02-30 10:00:00", None, True),
    ("2026-06-18", None, True),
    ("not-a-date", None, True),
    ("18/06/2026 10:00", None, True),
    (" 2026-06-18 10:00:00", None, True),
    (None, None, False),
]

AMOUNTS = [
    ("12.50", 12.5, False),
    ("5", 5.0, False),
    ("-0.004", -0.004, False),
    ("+7.1", 7.1, False),
    ("10000000000", 1e10, False),
    ("inf", math.inf, False),
    ("-inf", -math.inf, False),
    ("NaN", None, False),
    ("n/a", None, False),
    ("None", None, False),
    ("abc", None, True),
    ("12,50", None, True),
    ("$40.00", None, True),
    ("1.234,56", None, True),
    (" 35.00", None, True),
    ("1e3", None, True),
    (None, None, False),
]


def test_event_times(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "t string")
    got = df.select(parsing.event_time("t").alias("v"), parsing.bad_event_time("t").alias("bad")).collect()
    assert [(r.v, r.bad) for r in got] == [(v, bad) for _, v, bad in TIMES]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "a string")
    got = df.select(parsing.amount("a").alias("v"), parsing.bad_amount("a").alias("bad")).collect()
    assert [(r.v, r.bad) for r in got] == [(v, bad) for _, v, bad in AMOUNTS]


@pytest.mark.parametrize(
    "amount, merchant, flagged",
    [(1500.0, "internacional", False), (1500.004, "internacional", True), (math.inf, "internacional", True),
     (2000.0, "Internacional", False), (2000.0, None, False), (None, "internacional", False), (1600.0, "nacional", False)],
)
def test_unusual_flag_is_never_null(spark, amount, merchant, flagged):
    df = spark.createDataFrame([(amount, merchant)], "monto_usd double, tipo_comercio string")
    assert df.select(rules.unusual_amount().alias("f")).first().f is flagged


@pytest.mark.parametrize(
    "amount, bad", [(-0.004, False), (-0.01, True), (-12.5, True), (1e10, True), (9999999999.99, False),
                    (math.inf, True), (-math.inf, True), (math.nan, True), (None, False), (0.0, False)]
)
def test_storable_amounts(spark, amount, bad):
    df = spark.createDataFrame([(amount,)], "a double")
    assert df.select(storage.unstorable_amount("a").alias("x")).first().x is bad


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-0.004,), (1500.004,), (19.996,), (2.675,)], "a double")
    got = [r.m for r in df.select(storage.money("a").alias("m")).collect()]
    assert [str(x) for x in got] == ["1.01", "0.00", "1500.00", "20.00", "2.68"]


def test_ratio_rounding_and_zero_divisor(spark):
    df = spark.createDataFrame([("61.00", "8.00"), ("500.00", "0.00"), ("0.35", "0.07")], "a string, b string").select(
        F.col("a").cast("decimal(12,2)").alias("a"), F.col("b").cast("decimal(12,2)").alias("b")
    )
    got = df.select(rules.rounded_ratio("a", "b").alias("r"), rules.jump_at_least("a", "b").alias("j")).collect()
    assert [(str(r.r) if r.r is not None else None, r.j) for r in got] == [("7.63", True), (None, False), ("5.00", True)]
