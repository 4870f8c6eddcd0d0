"""Dashboard marts over a handful of sessions, with figures worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from voltwell.functions.numbers import quotient
from voltwell.operators import billing

SESSION = ("user_id long, station_id long, station_type string, charge_date date, is_weekend int, kwh decimal(18,3), "
           "total_fee decimal(18,2), soc double")


def sessions(spark, rows):
    return spark.createDataFrame([(u, s, t, dt.date(2026, 5, day), int(day in (2, 3)), D(kwh), D(fee), soc)
                                  for u, s, t, day, kwh, fee, soc in rows], SESSION)


@pytest.fixture(scope="module")
def few(spark):
    """Eleven sessions of user 1, four of user 2 and one of user 3, from Friday 1 May to Monday 4 May."""
    rows = [(1, 10, "fast", 1, "10.000", "12.00", 19.9)] * 10 + [(1, 10, "slow", 2, "5.001", "0.00", 20.0)]
    rows += [(2, 11, "fast", 3, "1.000", "1.00", 80.0)] * 4 + [(3, 11, "fast", 4, "0.500", "0.00", None)]
    return sessions(spark, rows)


@pytest.fixture(scope="module")
def piles(spark):
    return spark.createDataFrame([(1, 10, "fast"), (2, 10, "fast"), (3, 11, "fast"), (4, 11, "slow"), (5, 11, "spare")],
                                 "pile_id long, station_id long, station_type string")


def test_energy_and_quotients_are_rounded_once(spark):
    rows = [("1.799", 1, "0.000"), ("1.799", 3601, "1.799"), ("1.800", 1, "0.001"), ("60.000", 3600, "60.000"), ("0.000", 9, "0.000")]
    df = spark.createDataFrame([(D(p), s) for p, s, _ in rows], "power decimal(18,3), seconds long")
    assert [r[0] for r in df.select(billing.energy(F.col("power"), F.col("seconds"))).collect()] == [D(want) for _, _, want in rows]
    df = spark.createDataFrame([(D("0.4999999"), 1), (D("-1.5"), 1000), (D(7), 0)], "a decimal(18,7), b long")
    assert [r[0] for r in df.select(quotient(F.col("a"), F.col("b"), 0)).collect()] == [D(0), D(0), None]
    assert [r[0] for r in df.select(quotient(F.col("a"), F.col("b"), 3)).collect()] == [D("0.500"), D("-0.002"), None]
