"""Bills for the charges in the request log, by the prices and rules that held when each charge ended.

Admin changes are few and charges many.  The changes of a station become a history of whole tariffs, each named by the
station and the change that made it; every charge looks up the name that held at its end, and is then priced by the same
day cover as any other charge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwell.functions.running import in_force
from voltwell.operators import billing, changes

#: The place of what the stored tables say: before every event of the log.
STORED = "struct(timestamp'0001-01-01 00:00:00Z' AS at, -1L AS seq)"
RULE = ("free_move_minutes", "occupancy_fee_per_minute", "occupancy_fee_cap")
TARIFF = ("price_per_kwh", "enabled", *RULE, "periods")


def _month() -> Column:
    return F.date_trunc("month", F.col("pos.at"))


def pile_history(piles: DataFrame, events: DataFrame) -> DataFrame:
    """``pile_id``, ``pos`` and the pile's station and power where they were set, stored values first."""
    made = changes.pile_updates(piles, events).filter("at is not null").select(
        F.col("_key").alias("pile_id"), F.struct("at", "seq").alias("pos"), F.col("_new_station_id").alias("station_id"), F.col("_new_power_kw").alias("power_kw"))
    return piles.select(F.col("id").alias("pile_id"), F.expr(STORED).alias("pos"), "station_id", "power_kw").unionByName(made)


def tariff_history(stations: DataFrame, rules: DataFrame, periods: DataFrame, events: DataFrame) -> DataFrame:
    """``station_id``, ``pos`` and the whole tariff that holds from there on, named in ``tariff``: a row per change and one for the stored tables.

    A pricing change without the three numbers of its occupancy rule, or with a negative one, is ignored as a whole.
    """
    known = stations.select(F.col("id").alias("station_id"))
    sets = periods.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("start_minute", "end_minute", "period_type", "price_per_kwh", "id"))).alias("periods"))
    stored = stations.select(F.col("id").alias("station_id"), "price_per_kwh").join(rules.select("station_id", "enabled", *RULE), "station_id", "left").join(sets, "station_id", "left")
    stored = stored.select("station_id", F.expr(STORED).alias("pos"), "price_per_kwh", "enabled", *RULE, "periods")
    sound = " AND ".join(f"{c} >= 0" for c in RULE)
    replaces = F.col("has_periods") & F.col("periods").isNotNull() & changes.valid_period_set(F.col("periods"))
    numbered = F.transform("periods", lambda p, i: F.struct(p["start_minute"].alias("start_minute"), p["end_minute"].alias("end_minute"), p["period_type"].alias("period_type"),
                                                           p["price_per_kwh"].alias("price_per_kwh"), i.cast("bigint").alias("id")))
    priced = changes.pricing_changes(events).filter(sound).filter("at is not null").select(
        "station_id", F.struct("at", "seq").alias("pos"), "enabled", *RULE, F.when(replaces, numbered).alias("periods"))
    moved = changes.station_updates(events).filter("new_price_per_kwh is not null").select(
        "station_id", F.struct("at", "seq").alias("pos"), F.col("new_price_per_kwh").alias("price_per_kwh"))
    made = priced.unionByName(moved, allowMissingColumns=True).join(known, "station_id", "left_semi")
    sparse = stored.unionByName(made)
    # A change holds from its own place on, so it is looked up just behind itself.
    behind = F.struct(F.col("pos.at").alias("at"), F.col("pos.seq").alias("seq"), F.lit(1).alias("after"))
    here = F.struct(F.col("pos.at").alias("at"), F.col("pos.seq").alias("seq"), F.lit(0).alias("after"))
    whole = in_force(sparse.select("station_id", behind.alias("pos")), sparse.withColumn("pos", here), "station_id", "pos", list(TARIFF), _month())
    return whole.withColumn("pos", F.struct("pos.at", "pos.seq")).withColumn("tariff", F.struct("station_id", "pos.seq"))


def log_billing(events: DataFrame, stations: DataFrame, piles: DataFrame, rules: DataFrame, periods: DataFrame) -> DataFrame:
    """Energy, amount and occupancy fee of each order that was stopped and whose pile and station are known.

    The pile's station is that at the reservation and its power that at the start; prices are those at the stop.  The fee
    follows the rule at the settlement and is null for orders not settled.
    """
    reserve = changes.order_events(events, "pile_id")
    done = changes.accepted_transitions(reserve).filter("stop is not null").select("order_id", "reserve", "start", "stop", "settle")
    named = reserve.select("order_id", "pile_id", F.struct("at", "seq").alias("reserve"))
    done = done.join(named, ["order_id", "reserve"]).filter("pile_id is not null").checkpoint()

    moments = done.select("order_id", "pile_id", F.explode(F.array("reserve", "start")).alias("pos"))
    seen = in_force(moments, pile_history(piles, events), "pile_id", "pos", ["station_id", "power_kw"], _month())
    places = seen.groupBy("order_id").agg(F.min_by("station_id", "pos").alias("station_id"), F.max_by("power_kw", "pos").alias("power_kw"))
    charges = done.join(places, "order_id").join(stations.select(F.col("id").alias("station_id")), "station_id", "left_semi").checkpoint()

    history = tariff_history(stations, rules, periods, events).checkpoint()
    moments = charges.select("order_id", "station_id", F.explode(F.array_compact(F.array("stop", "settle"))).alias("pos"))
    held = in_force(moments, history.select("station_id", "pos", "tariff"), "station_id", "pos", ["tariff"], _month())
    held = held.groupBy("order_id").agg(F.min_by("tariff", "pos").alias("at_stop"), F.max_by("tariff", "pos").alias("at_settle"))
    charges = charges.join(held, "order_id")

    segments = billing.tariff_segments(
        history.select(F.col("tariff").alias("id"), "price_per_kwh"), history.select(F.col("tariff").alias("station_id"), "enabled"),
        history.select(F.col("tariff").alias("station_id"), F.inline("periods")))
    billed = billing.bill(charges.select("order_id", F.col("at_stop").alias("station_id"), "power_kw", F.unix_seconds("start.at").alias("start_s"),
                                         F.unix_seconds("stop.at").alias("end_s")), segments).select("order_id", "billed_kwh", "billed_amount")
    fee = billing.idle_fee(billing.idle_minutes(F.col("stop.at"), F.col("settle.at")))
    return charges.join(billed, "order_id").join(history.select(F.col("tariff").alias("at_settle"), *RULE), "at_settle").select(
        "order_id", "station_id", F.col("billed_kwh").alias("energy_kwh"), F.col("billed_amount").alias("amount"),
        F.when(F.col("settle").isNotNull(), fee).alias("occupancy_fee"))
