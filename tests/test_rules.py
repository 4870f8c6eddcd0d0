"""Rules of single jobs with small inputs and values worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from voltwell.functions.numbers import percent
from voltwell.functions.ranking import with_position, with_rank
from voltwell.operators import audits, billing, geo, reports
from voltwell.plans import ledger, refresh

T = dt.datetime


def test_percent_rounds_once(spark):
    rows = [(123454996, 1000000000), (1, 8), (-1, 8), (0, 5), (5, 0), (5, None), (2, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r.p for r in df.select(percent(F.col("a"), F.col("b"), 3, 8).alias("p")).collect()]
    assert got == [Decimal(x) for x in ("12.345", "12.500", "-12.500", "0.000", "0.000", "0.000", "66.667")]
    half = df.limit(1).select(percent(F.lit(Decimal("0.0012345")), F.lit(Decimal("10")), 4, 8).alias("p")).first().p
    assert half == Decimal("0.0123")


def test_every_position_is_given_once(spark):
    n = 3_000_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("v"))
    placed = with_position(df, [F.col("v")])
    row = placed.agg(F.count_distinct("pos").alias("d"), F.max("pos").alias("m"), F.count_if(F.col("pos") != F.col("v") + 1).alias("bad")).first()
    assert tuple(row) == (n, n, 0)
    ranks = with_rank(spark.createDataFrame([(5,), (7,), (5,), (1,)], "v int"), "v").collect()
    assert sorted((r.v, r["rank"]) for r in ranks) == [(1, 4), (5, 2), (5, 2), (7, 1)]


def test_wallets_settle_in_as_many_rounds_as_needed(spark):
    """Costs that alternate between too much and affordable need a round for each pair."""
    costs = [c for i in range(12) for c in (1, 1000 - i)]
    snapshot = spark.createDataFrame([(i, 1, "awaiting_payment", Decimal(c)) for i, c in enumerate(costs)], "id long, user_id long, status string, amount decimal(18,2)")
    users = spark.createDataFrame([(1, Decimal(1000), "active")], "id long, wallet_balance decimal(18,2), status string")
    fees = spark.createDataFrame([], "order_id long, fee decimal(18,2)")
    balance, want = 1000, {}
    for i, c in enumerate(costs):
        want[i] = c <= balance
        balance -= c * want[i]
    rows = billing.settle_orders(snapshot, users, fees).collect()
    assert {r.order_id: r.settled for r in rows} == want
    assert next(r.wallet_after for r in rows if r.order_id == len(costs) - 1) == balance


def test_split_settlement_equals_a_walk_through_the_orders(spark, monkeypatch):
    """Random wallets and costs, with a user's orders cut into stretches of five ids."""
    monkeypatch.setattr(billing, "ORDERS_PER_TASK", 5)
    draw = random.Random(3)
    wallets = {u: (draw.randint(0, 60), draw.choice(["active", "active", "active", "frozen"])) for u in range(12)}
    waiting = [(i, draw.randint(0, 13), "awaiting_payment", Decimal(draw.randint(0, 25))) for i in range(1, 240)]
    left, want = {u: b for u, (b, _) in wallets.items()}, {}
    for i, user, _, cost in waiting:
        fee = i % 3
        pays = user in wallets and wallets[user][1] == "active" and cost + fee <= left[user]
        if pays:
            left[user] -= cost + fee
        want[i] = (pays, left.get(user))
    snapshot = spark.createDataFrame(waiting, "id long, user_id long, status string, amount decimal(18,2)")
    users = spark.createDataFrame([(u, Decimal(b), s) for u, (b, s) in wallets.items()], "id long, wallet_balance decimal(18,2), status string")
    fees = spark.createDataFrame([(i, Decimal(i % 3)) for i, *_ in waiting], "order_id long, fee decimal(18,2)")
    assert {r.order_id: (r.settled, r.wallet_after) for r in billing.settle_orders(snapshot, users, fees).collect()} == want


def test_top_ups_add_up_across_hours(spark):
    users = spark.createDataFrame([(1, Decimal(10)), (2, Decimal(0))], "id long, wallet_balance decimal(18,2)")
    events = [("a", 1, 5, T(2026, 1, 1, 8, 5), 1), ("b", 1, -3, T(2026, 1, 1, 8, 5), 2), ("c", 1, 7, T(2026, 1, 1, 9), 3), ("d", 1, 1, T(2026, 1, 1, 8), 4),
              ("e", 2, None, T(2026, 1, 1), 5), ("f", 9, 5, T(2026, 1, 1), 6), ("g", None, 5, None, 7), ("h", 2, 4, None, 8)]
    events = spark.createDataFrame([(m, u, None if a is None else Decimal(a), at, s) for m, u, a, at, s in events],
                                   "msg_id string, user_id long, amount decimal(18,2), at timestamp, seq long")
    got = {r.msg_id: (r.accepted, r.balance_before, r.balance_after) for r in billing.wallet_ledger(users, events).collect()}
    assert got == {"d": (True, 10, 11), "a": (True, 11, 16), "b": (False, 16, 16), "c": (True, 16, 23), "h": (True, 0, 4), "e": (False, 4, 4),
                   "f": (False, None, None), "g": (False, None, None)}


def _log(spark, events):
    rows = [(i, m, kind, at, s, u, body) for i, (m, kind, at, s, u, body) in enumerate(events)]
    return spark.createDataFrame(rows, "seq long, msg_id string, type string, at timestamp, station_id long, user_id long, payload string")


def test_customers_see_free_piles_of_enabled_stations(spark):
    stations = spark.createDataFrame([(1, "active"), (2, "disabled"), (3, "active")], "id long, status string")
    for c in ("name", "address", "province", "city", "district", "latitude", "longitude", "price_per_kwh"):
        stations = stations.withColumn(c, F.lit(1))
    piles = spark.createDataFrame([(1, 1, "idle"), (2, 1, "idle"), (3, 1, "offline"), (4, 2, "idle")], "id long, station_id long, status string")
    snapshot = spark.createDataFrame([(9, 1, "reserved", T(2026, 1, 1))], "id long, pile_id long, status string, created_at timestamp")
    got = {r.station_id: (r.pile_count, r.idle_count, r.offline_count, round(r.online_rate, 3)) for r in reports.customer_stations(stations, piles, snapshot).collect()}
    assert got == {1: (3, 1, 1, 66.667), 3: (0, 0, 0, 0.0)}


def test_log_and_export_differences(spark):
    a, b = T(2026, 1, 2, 1), T(2026, 1, 2, 2)
    log = spark.createDataFrame([(1, "completed", a, a, b), (2, "charging", a, a, None), (3, "reserved", a, None, None), (6, "completed", a, a, b), (7, None, None, None, None)],
                                "order_id long, status string, reserved_at timestamp, started_at timestamp, stopped_at timestamp")
    export = spark.createDataFrame([(1, "completed", a, a, b), (2, "completed", a, a, b), (4, "reserved", b, None, None), (5, "reserved", T(2026, 1, 1), None, None), (6, "completed", a, a, a)],
                                   "id long, status string, created_at timestamp, started_at timestamp, ended_at timestamp")
    assert {r.order_id: r.difference for r in audits.log_differences(log, export).collect()} == {2: "status", 3: "not_in_export", 4: "not_in_log", 6: "times"}


def test_display_points_lie_in_a_ring_and_stay(spark):
    places = spark.range(500).select(F.lit("station").alias("source"), F.col("id").cast("string").alias("station_id"), F.lit("n").alias("name"),
                                     F.when(F.col("id") > 0, 40.0).alias("anchor_latitude"), F.when(F.col("id") > 0, 100.0).alias("anchor_longitude"))
    rows = geo.display_coordinates(places).collect()
    again = {r.station_id: r.latitude for r in geo.display_coordinates(places.orderBy(F.desc("station_id"))).collect()}
    spots = set()
    for r in rows:
        assert again[r.station_id] == r.latitude
        if r.anchor_latitude is not None:
            spots.add((r.latitude, r.longitude))
            apart = ((r.latitude - 40) ** 2 + ((r.longitude - 100) * 0.7660444) ** 2) ** 0.5
            assert 0.0015 <= apart <= 0.007
    assert len(spots) > 490


def test_jobs_write_their_tables(spark, small_dir, tmp_path):
    deleted = ledger.cascade_delete(spark, small_dir, str(tmp_path / "deletion"))
    left = {n: spark.read.parquet(str(tmp_path / "deletion" / n)).count() for n in ("stations", "piles", "pricing_rules", "pricing_periods")}
    assert left["stations"] + deleted.count() == spark.read.parquet(f"{small_dir}/stations.parquet").count()
    outcome = ledger.settle_orders(spark, small_dir, target=str(tmp_path / "settled"))
    completed = spark.read.parquet(str(tmp_path / "settled" / "orders")).where("status = 'completed'")
    assert completed.join(outcome.where("settled"), F.col("id") == F.col("order_id")).count() == outcome.where("settled").count()
    refresh.deidentified_extract(spark, small_dir, str(tmp_path / "extracts"))
    people = [row for f in glob.glob(str(tmp_path / "extracts" / "users" / "part-*")) for row in csv.reader(open(f, encoding="utf-8"))]
    assert people[0] == ["id", "status", "created_at"] and len(os.listdir(tmp_path / "extracts")) == 4


def test_orders_are_cleaned_once_for_a_deletion(spark, small_dir, tmp_path, monkeypatch):
    states, delete = [], ledger.changes.cascade_delete
    monkeypatch.setattr(ledger.changes, "cascade_delete", lambda state, *tables: states.append(state) or delete(state, *tables))
    ledger.cascade_delete(spark, small_dir, str(tmp_path / "left"))
    assert all("/deletion/" in f for f in states[0].inputFiles())
