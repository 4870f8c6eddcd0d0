"""Session dataset: year shift, hourly panel, leak-free features and bounds."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from voltwell.functions.running import filled
from voltwell.operators import forecast, sessions

LOG = "sessionId string, stationId string, created string, ended string, kwhTotal double, weekday string, " \
      "chargeTimeHrs double"
REG = "station_id string, name string, address string, location_id string, station_type string, device_count string"


def _registry(spark):
    return spark.createDataFrame([(" 1001\t", "A", "addr", "L1", "Public", " 4 "), ("", "", "", "", "", ""),
                                  ("1002", "B", "addr", "L2", "Retail", "n/a"), ("1003", "C", "x", "L3", "x", "0")], REG)


def test_registry_trims_and_quarantines(spark):
    reg = {r.station_id: r.capacity for r in sessions.station_registry(_registry(spark)).collect()}
    assert reg == {"1001": 4, "1003": 0}
    assert [r.reason for r in sessions.registry_rejects(_registry(spark)).collect()] == ["bad_device_count"]


def test_year_shift_is_idempotent_and_rejects_other_years(spark):
    rows = [("s1", "1001", "0014-11-03 10:00:00", "0014-11-03 11:00:00", 1.0, "Mon", 1.0),
            ("s2", "1001", "2015-01-05 10:00:00", "2015-01-05 12:00:00", 1.0, "Mon", 2.0),
            ("s3", "1001", "2025-01-06 10:00:00", "2025-01-06 10:30:00", 1.0, "Mon", 0.5),
            ("s4", "1001", "2013-01-06 10:00:00", "2013-01-06 10:30:00", 1.0, "Mon", 0.5),
            ("s5", "1001", "2026-01-06 10:00:00", "2026-01-06 10:30:00", 1.0, "Mon", 0.5),
            ("s6", "1001", "2015-01-05T10:00:00+08:00", "2015-01-05 12:00:00", 1.0, "Mon", 2.0),
            ("s7", "1003", "2015-01-05 10:00:00", "2015-01-05 12:00:00", 1.0, "Mon", 2.0),
            ("s8", "1001", "2015-01-05 10:00:00", "2015-01-05 12:00:00", 1.0, "Mon", 2.5)]
    clean = {r.session_id: r for r in sessions.clean_sessions(spark.createDataFrame(rows, LOG), _registry(spark)).collect()}
    assert sorted(clean) == ["s1", "s2", "s3"]
    assert clean["s1"].created == dt.datetime(2024, 11, 3, 10) and clean["s1"].weekday == "Sun"
    assert clean["s2"].created.year == 2025 and clean["s3"].created.year == 2025


def _clean(spark, rows):
    return spark.createDataFrame(rows, "session_id string, station_id string, created timestamp_ntz, "
                                       "ended timestamp_ntz, kwh double")


def test_panel_spreads_energy_and_occupancy(spark):
    d = dt.datetime
    panel = sessions.hourly_panel(_clean(spark, [("a", "1", d(2025, 1, 1, 10, 30), d(2025, 1, 1, 12), 9.0)])).orderBy(
        "hour").collect()
    assert [r.energy_kwh for r in panel] == [3.0, 6.0]
    assert [r.avg_occupied for r in panel] == [0.5, 1.0]
    assert [r.occupied_at_start for r in panel] == [0.0, 1.0]
    zero = sessions.hourly_panel(_clean(spark, [("a", "1", d(2025, 1, 1, 10, 30), d(2025, 1, 1, 12), 0.0)]))
    assert zero.agg(F.sum("avg_occupied")).first()[0] == 1.5


def test_panel_conserves_energy_per_station(spark):
    d = dt.datetime
    rows = [("a", "1", d(2025, 1, 1, 10, 17), d(2025, 1, 2, 3, 5), 20.0), ("b", "1", d(2025, 1, 1, 11), d(2025, 1, 1, 11, 1), 2.5),
            ("c", "2", d(2025, 1, 3, 0, 0), d(2025, 1, 3, 5, 0), 7.0)]
    tot = {r.station_id: r.e for r in sessions.hourly_panel(_clean(spark, rows)).groupBy("station_id").agg(
        F.sum("energy_kwh").alias("e")).collect()}
    assert abs(tot["1"] - 22.5) < 1e-9 and abs(tot["2"] - 7.0) < 1e-9


def test_features_ignore_what_happens_after_the_origin(spark):
    d = dt.datetime
    base = [("a", "1", d(2025, 1, 1, 9), d(2025, 1, 1, 10), 5.0), ("b", "1", d(2025, 1, 10, 23), d(2025, 1, 11, 2), 4.0),
            ("z", "1", d(2025, 1, 20), d(2025, 1, 21), 1.0)]
    changed = [r if r[0] != "b" else ("b", "1", d(2025, 1, 10, 23), d(2025, 1, 11, 7), 40.0) for r in base]
    changed.append(("late", "1", d(2025, 1, 11, 0, 30), d(2025, 1, 11, 1), 3.0))
    origins = spark.createDataFrame([("1", int(d(2025, 1, 11).replace(tzinfo=dt.timezone.utc).timestamp()))],
                                    "station_id string, o long")
    a = forecast.point_in_time_features(_clean(spark, base), origins).orderBy("horizon").collect()
    b = forecast.point_in_time_features(_clean(spark, changed), origins).orderBy("horizon").collect()
    assert a == b
    assert a[0].active == 1 and a[0].active_elapsed == 1.0 and a[0].arrivals_168 == 1 and a[0].kwh_168 == 0.0


def test_constrain_bounds(spark):
    pred = spark.createDataFrame([("1", -1.0, -1.0), ("1", 4.0, 4.0), ("1", 6.0, 6.0)],
                                 "station_id string, pred_energy_kwh double, pred_avg_occupied double")
    cap = spark.createDataFrame([("1", 2)], "station_id string, capacity int")
    out = [(r.pred_energy_kwh, r.pred_avg_occupied) for r in forecast.constrain(pred, cap).collect()]
    assert sorted(out) == [(0.0, 0.0), (4.0, 2.0), (6.0, 2.0)]


def test_seasonal_uses_only_labels_known_by_train_end(spark):
    d = dt.datetime
    panel = spark.createDataFrame([
        ("1", d(2025, 7, 7, 10), 2.0, 1.0, True, d(2025, 7, 7, 11)),
        ("1", d(2025, 7, 14, 10), 999.0, 1.0, True, d(2025, 8, 2)),
    ], "station_id string, hour timestamp_ntz, energy_kwh double, avg_occupied double, evaluable boolean, "
       "label_available_at timestamp_ntz")
    target = spark.createDataFrame([("1", d(2025, 7, 21), 11)], "station_id string, origin timestamp_ntz, horizon int")
    assert forecast.seasonal_forecast(panel, target).first().pred_energy_kwh == 2.0


def test_align_and_fill(spark):
    d = dt.datetime
    grid = spark.createDataFrame([("z", d(2025, 1, 1, h)) for h in range(5)] + [("y", d(2025, 1, 1, 0))],
                                 "zone string, hour timestamp_ntz")
    series = spark.createDataFrame([("z", d(2025, 1, 1, 1), 3.0), ("z", d(2025, 1, 1, 3), None),
                                    ("z", d(2025, 1, 1, 3, 30), 9.0)], "zone string, hour timestamp_ntz, v double")
    got = {(r.zone, r.hour.hour): r.v for r in sessions.align_and_fill(series, grid, "zone", "hour", ["v"]).collect()}
    assert [got[("z", h)] for h in range(5)] == [3.0, 3.0, 3.0, 3.0, 3.0]
    assert got[("y", 0)] == 0.0


def test_weather_asof_latest_reading_and_fills(spark):
    d = dt.datetime
    rows = [(1, "A", d(2025, 1, 1, 0), None, 1.0), (2, "A", d(2025, 1, 1, 1), 5.0, None),
            (3, "A", d(2025, 1, 1, 1), 6.0, None),            # re-sent hour: the larger reading id wins
            (4, "A", d(2025, 1, 1, 2, 30), 7.0, 2.0),         # off-grid: counts from 03:00
            (5, "A", d(2025, 1, 1, 4), None, None)]
    schema = "reading_id long, city string, obs_time timestamp_ntz, T double, P0 double"
    w = spark.createDataFrame(rows, schema)
    for m in ("P", "U", "nRAIN", "Td"):
        w = w.withColumn(m, F.lit(None).cast("double"))
    got = {r.hour.hour: (r.T, r.P0, r.U) for r in sessions.weather_asof(w).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert got[0] == (6.0, 1.0, None)   # T back-filled from its first reading; U never observed
    assert got[1] == (6.0, 1.0, None)
    assert got[2] == (6.0, 1.0, None)
    assert got[3] == (7.0, 2.0, None)
    assert got[4] == (7.0, 2.0, None)


def test_busy_ratio_units(spark):
    d = dt.datetime
    occ = spark.createDataFrame([("r", d(2025, 1, 1, 0), 0.5), ("r", d(2025, 1, 1, 1), 1.0),
                                 ("c", d(2025, 1, 1, 0), 2.0), ("c", d(2025, 1, 1, 1), 4.0),
                                 ("p", d(2025, 1, 1, 0), 50.0), ("p", d(2025, 1, 1, 1), 120.0)],
                                "station_id string, hour timestamp_ntz, occupied_at_start double")
    cap = spark.createDataFrame([("r", 4), ("c", 4), ("p", 4)], "station_id string, capacity int")
    got = {(r.station_id, r.hour.hour): (r.unit, r.busy_ratio) for r in sessions.busy_ratio_units(occ, cap).collect()}
    assert got[("r", 0)] == ("ratio", 0.5) and got[("c", 1)] == ("count", 1.0)
    assert got[("p", 0)] == ("percent", 0.5) and got[("p", 1)] == ("percent", 1.0)


def test_short_histories_give_no_origins(spark):
    d = dt.datetime
    rows = [("a", "1", d(2025, 1, 1, 9), d(2025, 1, 1, 10), 5.0), ("b", "1", d(2025, 1, 2, 9), d(2025, 1, 2, 10), 1.0),
            ("c", "2", d(2025, 1, 1, 0), d(2025, 1, 1, 1), 1.0), ("d", "2", d(2025, 1, 20), d(2025, 1, 21), 1.0)]
    clean = _clean(spark, rows)
    feats = forecast.point_in_time_features(clean)
    assert {r.station_id for r in feats.collect()} == {"2"}
    assert forecast.replay_origin(clean).first().eligible_stations == 1


def test_gaps_are_filled_across_months(spark):
    rng = random.Random(9)
    times = [dt.datetime(2025, 1, 20) + dt.timedelta(hours=13 * i) for i in range(150)]
    rows = [(k, t, rng.random() if rng.random() < share else None) for k, share in (("a", 0.05), ("b", 0.5), ("c", 0.0)) for t in times]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = {(r["k"], r["t"]): r["v"] for r in filled(df, "k", "t", ["v"], F.date_trunc("month", "t")).collect()}
    for k in "abc":
        own = [v for key, _, v in rows if key == k]
        for i, t in enumerate(times):
            known = [v for v in own[i::-1] if v is not None] or [v for v in own[i:] if v is not None] or [0.0]
            assert got[k, t] == known[0]


def test_feature_panel_is_scaled_on_early_hours_alone(spark):
    hour = lambda h: dt.datetime(2025, 7, 31, 22) + dt.timedelta(hours=h)
    panel = spark.createDataFrame([("a", hour(h), float(h), 3.0) for h in range(4)] + [("b", hour(0), 5.0, 1.0)],
                                  "station_id string, hour timestamp_ntz, energy_kwh double, avg_occupied double")
    capacity = spark.createDataFrame([("a", 2), ("b", 4)], "station_id string, capacity int")
    prices = spark.createDataFrame([(1, "a", hour(1), 9.0, 1.0), (2, "a", hour(1), 2.0, None), (3, "a", hour(9), 7.0, 7.0)],
                                   "price_id long, station_id string, hour timestamp_ntz, e_price double, s_price double")
    weather = spark.createDataFrame([(1, "x", hour(1), 10.0, None), (2, "y", hour(0), 99.0, 99.0), (3, "x", hour(2), 20.0, None)],
                                    "reading_id long, city string, obs_time timestamp_ntz, T double, P0 double")
    weather = weather.select("*", *[F.lit(None).cast("double").alias(m) for m in ("P", "U", "nRAIN", "Td")])
    got = {(r["station_id"], r["hour"]): r for r in sessions.model_feature_panel(panel, capacity, prices, weather).collect()}
    z = lambda value, known: (value - statistics.fmean(known)) / (statistics.pstdev(known) + 1e-6)
    energy, price = [math.log1p(v) for v in (0, 1, 5)], [2.0, 2.0, 0.0, 0.0, 0.0, 0.0]
    for h in range(4):
        row = got["a", hour(h)]
        assert row["energy_z"] == pytest.approx(z(math.log1p(h), energy)) and row["busy_ratio"] == 1.0
        assert (row["e_price_z"], row["s_price_z"]) == pytest.approx((z(2.0, price), z(0.0, price)))
        assert row["T_z"] == pytest.approx(z(10.0 if h < 2 else 20.0, [10.0, 10.0])) and row["P0_z"] == 0.0
    assert got["b", hour(0)]["busy_ratio"] == 0.25 and got["b", hour(0)]["e_price_z"] == pytest.approx(z(0.0, price))


def test_the_hours_of_one_station_are_made_by_many_tasks(spark):
    d = dt.datetime
    clean = _clean(spark, [("a", "1", d(2025, 1, 1), d(2025, 1, 1, 1), 5.0), ("b", "1", d(2025, 6, 1), d(2025, 6, 1, 1), 1.0)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        shares = [r["count"] for r in sessions.hourly_panel(clean).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(shares) == 151 * 24 + 1 and max(shares) < sum(shares) / 2


def test_filling_does_not_look_ahead_from_every_row(spark, capsys):
    """That would take time with the square of a stretch's length."""
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5.0), ("a", 3, None)], "k string, t int, v double")
    found = filled(df, "k", "t", ["v"], F.lit(0))
    assert sorted(map(tuple, found.collect())) == [("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 5.0)]
    capsys.readouterr()
    found.explain()
    assert "currentrow$(), unboundedfollowing$()" not in capsys.readouterr().out
