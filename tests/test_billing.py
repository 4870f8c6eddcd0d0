"""Time-of-use billing, fees and settlement on a station built by the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from voltwell.operators import billing

# Station 1: fixed price 1.20 and five local-time periods; 15 free minutes, 0.50 a minute, cap 30.
PERIODS = [(1, 1, 0, 480, "valley", "0.80"), (2, 1, 480, 660, "peak", "1.50"), (3, 1, 660, 1080, "flat", "1.20"),
           (4, 1, 1080, 1320, "peak", "1.50"), (5, 1, 1320, 1440, "valley", "0.80")]
UTC8 = dt.timedelta(hours=8)


@pytest.fixture()
def tariff(spark):
    stations = spark.createDataFrame([(1, Decimal("1.2000")), (2, Decimal("1.2000"))], "id long, price_per_kwh decimal(18,4)")
    rules = spark.createDataFrame([(1, True, 15, Decimal("0.5000"), Decimal("30.00")),
                                   (2, False, 10, Decimal("0.8000"), Decimal("0.00"))],
                                  "station_id long, enabled boolean, free_move_minutes int, "
                                  "occupancy_fee_per_minute decimal(18,4), occupancy_fee_cap decimal(18,2)")
    periods = spark.createDataFrame([(i, s, a, b, t, Decimal(p)) for i, s, a, b, t, p in PERIODS],
                                    "id long, station_id long, start_minute int, end_minute int, period_type string, "
                                    "price_per_kwh decimal(18,4)")
    piles = spark.createDataFrame([(1, 1, Decimal("60.000")), (2, 2, Decimal("60.000")), (3, 1, Decimal("0.000"))],
                                  "id long, station_id long, power_kw decimal(18,3)")
    return stations, rules, periods, piles


def _orders(spark, rows):
    return spark.createDataFrame(rows, "id long, user_id long, pile_id long, status string, created_at timestamp, "
                                       "started_at timestamp, ended_at timestamp, energy_kwh decimal(18,3), "
                                       "amount decimal(18,2), occupancy_fee decimal(18,2)")


def _local(h, m=0, day=5):
    return dt.datetime(2026, 9, day, h, m) - UTC8


def test_price_at_period_edges(spark, tariff):
    stations, rules, periods, piles = tariff
    starts = [_local(7, 59), _local(8, 0), _local(21, 59), _local(22, 0)]
    rows = [(i + 1, 1, 1, "charging", s, s, None, Decimal(0), Decimal(0), Decimal(0)) for i, s in enumerate(starts)]
    rows.append((9, 1, 2, "charging", _local(9), _local(9), None, Decimal(0), Decimal(0), Decimal(0)))
    got = {r.order_id: float(r.price_per_kwh) for r in
           billing.price_at(_orders(spark, rows), piles, stations, rules, periods).collect()}
    assert got == {1: 0.8, 2: 1.5, 3: 1.5, 4: 0.8, 9: 1.2}


def _bill(spark, tariff, start, seconds, pile=1, periods=None):
    stations, rules, all_periods, piles = tariff
    rows = [(1, 1, pile, "completed", start, start, start + dt.timedelta(seconds=seconds), Decimal(0), Decimal(0),
             Decimal(0))]
    return billing.final_bill(_orders(spark, rows), piles, stations, rules,
                              all_periods if periods is None else periods).first()


def test_fixed_price_hour(spark, tariff):
    assert float(_bill(spark, tariff, _local(9), 3600, pile=2).amount) == 72.00


def test_split_over_two_periods(spark, tariff):
    stations, rules, _, piles = tariff
    two = spark.createDataFrame([(1, 1, 0, 600, "valley", Decimal("0.80")), (2, 1, 600, 1440, "peak", Decimal("1.50"))],
                                "id long, station_id long, start_minute int, end_minute int, period_type string, "
                                "price_per_kwh decimal(18,4)")
    assert float(_bill(spark, tariff, _local(9, 50), 1200, periods=two).amount) == 23.00


def test_uncovered_time_takes_fixed_price(spark, tariff):
    one = tariff[2].filter(F.col("id") == 1)
    assert float(_bill(spark, tariff, _local(9), 600, periods=one).amount) == 12.00


def test_zero_power_bills_nothing_and_energy_floor(spark, tariff):
    assert float(_bill(spark, tariff, _local(9), 600, pile=3).amount) == 0
    b = _bill(spark, tariff, _local(9), 0)
    assert b.duration_seconds == 1 and float(b.energy_kwh) == 0.017


def _brute_cost(start, seconds, power, periods, fixed, enabled=True):
    by_price = {}
    for k in range(seconds):
        t = start + UTC8 + dt.timedelta(seconds=k)
        minute = t.hour * 60 + t.minute
        price = fixed
        if enabled:
            live = [p for p in periods if p[2] <= minute < p[3] and p[2] < p[3]]
            if live:
                price = Decimal(max(live, key=lambda p: (p[2], p[0]))[5])
        by_price[price] = by_price.get(price, 0) + 1
    total = Decimal(0)
    for price, secs in by_price.items():
        kwh = (power * secs / Decimal(3600)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        total += kwh * price
    return total.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_random_charges_match_second_by_second_pricing(spark, tariff):
    stations, rules, periods, piles = tariff
    rnd = random.Random(7)
    rows, want = [], {}
    for i in range(1, 41):
        start = dt.datetime(2026, 9, 5) + dt.timedelta(seconds=rnd.randrange(0, 86400 * 2))
        secs = rnd.choice([1, 59, 600, 3600, 5000, 30000, 90000])
        rows.append((i, 1, 1, "completed", start, start, start + dt.timedelta(seconds=secs), Decimal(0), Decimal(0),
                     Decimal(0)))
        want[i] = _brute_cost(start, secs, Decimal(60), PERIODS, Decimal("1.2"))
    got = {r.order_id: r.amount for r in billing.final_bill(_orders(spark, rows), piles, stations, rules,
                                                            periods).collect()}
    assert got == want


def test_occupancy_fee_free_minutes_rate_and_cap(spark, tariff):
    stations, rules, periods, piles = tariff
    settle = dt.datetime(2027, 1, 1)
    mins = [15, 25, 60, 500]
    rows = [(i + 1, 1, 1, "awaiting_payment", settle, settle, settle - dt.timedelta(minutes=m), Decimal(0), Decimal(0),
             Decimal(0)) for i, m in enumerate(mins)]
    rows.append((9, 1, 2, "awaiting_payment", settle, settle, settle - dt.timedelta(minutes=100), Decimal(0),
                 Decimal(0), Decimal(0)))
    got = {r.order_id: float(r.fee) for r in
           billing.occupancy_fee(_orders(spark, rows), piles, rules, F.lit(settle)).collect()}
    assert got == {1: 0.0, 2: 5.0, 3: 22.5, 4: 30.0, 9: 72.0}


def test_settlement_debits_once_and_keeps_uncovered(spark):
    now = dt.datetime(2027, 1, 1)
    snap = _orders(spark, [(1, 1, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("20.00"), Decimal(0)),
                           (2, 2, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("10.00"), Decimal(0)),
                           (3, 3, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("30.00"), Decimal(0)),
                           (4, 3, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("80.00"), Decimal(0)),
                           (5, 3, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("15.00"), Decimal(0))])
    users = spark.createDataFrame([(1, Decimal("100.00"), "active"), (2, Decimal("0.00"), "active"),
                                   (3, Decimal("50.00"), "active")], "id long, wallet_balance decimal(18,2), status string")
    fees = spark.createDataFrame([(1, Decimal("5.00"))], "order_id long, fee decimal(18,2)")
    out = {r.order_id: r for r in billing.settle_orders(snap, users, fees).collect()}
    assert out[1].settled and float(out[1].wallet_after) == 75.0 and float(out[1].charged) == 25.0
    assert not out[2].settled and out[2].status == "awaiting_payment" and float(out[2].wallet_after) == 0.0
    # user 3: 30 settles (20 left), 80 does not, 15 settles (5 left)
    assert [out[i].settled for i in (3, 4, 5)] == [True, False, True]
    assert [float(out[i].wallet_after) for i in (3, 4, 5)] == [20.0, 20.0, 5.0]


def test_applying_a_settlement_twice_charges_once(spark):
    now = dt.datetime(2027, 1, 1)
    snap = _orders(spark, [(1, 1, 1, "awaiting_payment", now, now, now, Decimal(1), Decimal("20.00"), Decimal(0))])
    users = spark.createDataFrame([(1, Decimal("100.00"), "active")], "id long, wallet_balance decimal(18,2), status string")
    fees = spark.createDataFrame([(1, Decimal("5.00"))], "order_id long, fee decimal(18,2)")
    first = billing.apply_settlement(snap, users, billing.settle_orders(snap, users, fees))
    assert [r.status for r in first["orders"].collect()] == ["completed"]
    assert float(first["users"].first().wallet_balance) == 75.0
    again = billing.settle_orders(first["orders"], first["users"], fees)
    assert again.count() == 0


def _walk(orders, wallets):
    """Settle one order after the other: order id -> whether it was paid, and the balance after it."""
    left, out = dict(wallets), {}
    for order_id, user, cost in sorted(orders):
        paid = left[user] >= cost
        left[user] -= cost * paid
        out[order_id] = paid, left[user]
    return out


def test_settlement_equals_a_walk_through_the_orders_in_few_rounds(spark, monkeypatch):
    now, rng = dt.datetime(2027, 1, 1), random.Random(4)
    cents = lambda n: Decimal(n) / 100
    # User 1 alternates between orders that just cost too much and cheap ones; the others are random.
    wallets = {1: cents(900_000_00), **{u: cents(rng.choice([0, 5, 1000, 99_999])) for u in range(2, 60)}}
    orders, balance = [], wallets[1]
    for i in range(5_000):
        orders += [(2 * i + 70_000 * (i > 2_500), 1, balance + cents(1)), (2 * i + 1 + 70_000 * (i > 2_500), 1, min(balance, cents(100_00)))]
        balance -= orders[-1][2]
    orders += [(200_000 + i, rng.randint(2, 59), cents(rng.choice([0, 1, 5, 400, 501, 30_000, 50_000]))) for i in range(1_500)]
    snap = _orders(spark, [(i, u, 1, "awaiting_payment", now, now, now, Decimal(1), c, Decimal(0)) for i, u, c in orders])
    users = spark.createDataFrame([(u, w, "active") for u, w in wallets.items()], "id long, wallet_balance decimal(18,2), status string")
    rounds, total = [], billing.running_total
    monkeypatch.setattr(billing, "running_total", lambda *a: rounds.append(1) or total(*a))
    out = billing.settle_orders(snap, users, spark.createDataFrame([], "order_id long, fee decimal(18,2)"))
    assert {r.order_id: (r.settled, r.wallet_after) for r in out.collect()} == _walk(orders, wallets)
    assert len(rounds) < 40


def _mix(charges):
    """Second by second: (station, month, kind) -> energy and revenue.  Station 2 has no enabled rule."""
    drawn = {}
    for pile, start, end in charges:
        at = start + UTC8
        while at < end + UTC8:
            minute = at.hour * 60 + at.minute
            kind, price = ("fixed", Decimal("1.20")) if pile == 2 else next((t, Decimal(p)) for _, _, a, b, t, p in PERIODS if a <= minute < b)
            step = min(end + UTC8, at.replace(second=0) + dt.timedelta(minutes=1))
            sums = drawn.setdefault((pile, at.date().replace(day=1), kind), [Decimal(0), Decimal(0)])
            power = 60 * Decimal(int((step - at).total_seconds()))
            sums[0], sums[1], at = sums[0] + power, sums[1] + power * price, step
    nearest = lambda v, places: (v / 3600).quantize(Decimal(places), ROUND_HALF_UP)
    return {k: (nearest(energy, "0.001"), nearest(owed, "0.01")) for k, (energy, owed) in drawn.items()}


def test_tariff_mix_matches_second_by_second_and_ignores_cuts(spark, tariff):
    stations, rules, periods, piles = tariff
    rng, first = random.Random(8), dt.datetime(2026, 1, 29)
    begin = lambda: first + dt.timedelta(seconds=rng.randrange(6 * 86400))
    charges = [(rng.choice([1, 2]), s, s + dt.timedelta(seconds=rng.choice([1, 59, 5000, 90_000, 3_000_000]))) for s in (begin() for _ in range(40))]
    middle = lambda s, e: s + dt.timedelta(seconds=int((e - s).total_seconds()) // 3)
    halves = [x for p, s, e in charges for x in ((p, s, middle(s, e)), (p, middle(s, e), e))]
    for rows in (charges, halves):
        snap = _orders(spark, [(i, 1, p, "completed", s, s, e, Decimal(1), Decimal(1), Decimal(0)) for i, (p, s, e) in enumerate(rows)]
                       + [(999, 1, 1, "charging", first, first, begin() + dt.timedelta(days=9), Decimal(1), Decimal(1), Decimal(0))])
        got = billing.tariff_revenue_mix(snap, piles, stations, rules, periods).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _mix(charges)
