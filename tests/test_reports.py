"""Operational lists and filters on stations and orders built by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voltwell.operators import reports


def _stations(spark):
    return spark.createDataFrame([
        (1, "North Hub", "1 Main Rd", "P1", " C1", "", "active"),
        (2, "south yard", "2 Side St", "P1", "C1", "D2", "disabled"),
        (3, "East", "3 Hub Ave", "P1", "C2", "D1", "active"),
        (4, "West", "4 Far Rd", "P2", "", "", "active"),
    ], "id long, name string, address string, province string, city string, district string, status string")


def test_region_facets_levels_and_unclassified(spark):
    st = _stations(spark)
    top = [(r.value, r.pos, r.stations) for r in reports.region_facets(st).orderBy("pos").collect()]
    assert top == [("P1", 1, 3), ("P2", 2, 1)]
    cities = [(r.level, r.value, r.pos) for r in reports.region_facets(st, "P1").orderBy("pos").collect()]
    assert cities == [("city", "C1", 1), ("city", "C2", 2)]
    districts = [(r.value, r.pos) for r in reports.region_facets(st, "P1", "C1").orderBy("pos").collect()]
    assert districts == [("D2", 1), ("unclassified", 2)]
    assert [r.value for r in reports.region_facets(st, "P2", "unclassified").collect()] == ["unclassified"]


def test_search_ignores_case_and_filters_exactly(spark):
    st = _stations(spark)
    assert sorted(r.station_id for r in reports.search_rows(st, text="HUB").collect()) == [1, 3]
    assert [r.station_id for r in reports.search_rows(st, text="hub", status="active", city="C1").collect()] == [1]
    assert reports.search_rows(st, text="SOUTH").count() == reports.search_rows(st, text="south").count() == 1


def test_history_keeps_latest_n_per_user_and_ledger_numbers(spark):
    base = dt.datetime(2026, 5, 1)
    rows = [(i, 1 if i <= 5 else 2, 1, "completed", base + dt.timedelta(hours=i), base, base, Decimal(1), Decimal(2),
             Decimal(0)) for i in range(1, 8)]
    snap = spark.createDataFrame(rows, "id long, user_id long, pile_id long, status string, created_at timestamp, "
                                       "started_at timestamp, ended_at timestamp, energy_kwh decimal(18,3), "
                                       "amount decimal(18,2), occupancy_fee decimal(18,2)")
    piles = spark.createDataFrame([(1, 9, "P-1")], "id long, station_id long, code string")
    stations = spark.createDataFrame([(9, "S9")], "id long, name string")
    hist = {(r.user_id, r.pos): r.order_id for r in reports.order_history(snap, piles, stations, n=2).collect()}
    assert hist == {(1, 1): 5, (1, 2): 4, (2, 1): 7, (2, 2): 6}
    ledger = {r.id: r.order_no for r in reports.order_ledger(snap, piles, stations, F.lit(base), n=3).collect()}
    assert ledger == {7: "#000007", 6: "#000006", 5: "#000005"}
