"""Parsing, validation and dedup of raw order rows built by the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from voltwell.functions.timeparse import parse_instant, to_local_ntz

RAW = "id string, user_id string, pile_id string, status string, created_at string, started_at string, " \
      "ended_at string, energy_kwh string, amount string, occupancy_fee string, platform string, soc string"


def test_same_instant_in_any_spelling(spark):
    df = spark.createDataFrame([("2026-09-05 11:39:34",), ("2026-09-05 11:39:34Z",), ("2026-09-05T19:39:34+08:00",),
                                ("  2026-09-05T11:39:34  ",), ("2026-02-30 10:00:00",), ("",), (None,), ("soon",)],
                               "t string")
    out = [r.v for r in df.select(to_local_ntz(parse_instant(F.col("t"))).alias("v")).collect()]
    want = dt.datetime(2026, 9, 5, 19, 39, 34)
    assert out[:4] == [want] * 4
    assert out[4:] == [None] * 4
