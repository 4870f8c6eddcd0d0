"""Forecasts of the operator's own stations against what happened next."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from voltwell.plans import forecasting

ORIGIN = 1_798_128_000  # 24 December 2026, 16:00 UTC


def test_bands_hold_the_next_day_and_the_median_beats_the_mean(spark, mid_dir):
    mid_dir = os.path.join(os.path.dirname(mid_dir), "sf0.1")  # enough stations for shares that mean something
    found = forecasting.platform_load_forecast(spark, mid_dir).checkpoint()
    grid = forecasting.hourly_load_grid(spark, mid_dir).select("station_id", F.unix_seconds("hour").alias("h"), "energy_kwh", "busy_ratio").checkpoint()
    stations = grid.select("station_id").distinct().count()
    assert found.count() == 24 * stations
    assert found.where("not (0 <= energy_q05 and energy_q05 <= energy_q50 and energy_q50 <= energy_q95 "
                       "and 0 <= busy_q05 and busy_q05 <= busy_q50 and busy_q50 <= busy_q95 and busy_q95 <= 1)").isEmpty()
    then = found.withColumn("h", F.lit(ORIGIN) + (F.col("hour_ahead") - 1) * 3600).join(grid, ["station_id", "h"])
    weeks = grid.where(F.col("h").between(ORIGIN - 28 * 86400, ORIGIN - 1)).groupBy("station_id", (F.col("h") % (7 * 86400)).alias("w")).agg(F.avg("energy_kwh").alias("mean"))
    then = then.withColumn("w", F.col("h") % (7 * 86400)).join(weeks, ["station_id", "w"])
    r = then.agg(F.avg(F.col("energy_kwh").between(F.col("energy_q05"), F.col("energy_q95")).cast("int")).alias("energy"),
                 F.avg(F.col("busy_ratio").between(F.col("busy_q05"), F.col("busy_q95")).cast("int")).alias("busy"),
                 F.avg(F.abs(F.col("energy_kwh") - F.col("energy_q50"))).alias("median"), F.avg(F.abs(F.col("energy_kwh") - F.col("mean"))).alias("weekly")).first()
    assert r["energy"] >= 0.8 and r["busy"] >= 0.8 and r["median"] <= r["weekly"]
