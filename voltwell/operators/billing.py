"""Time-of-use billing, occupancy fees, settlement and wallet ledgers.

Tariffs are half-open local minute-of-day ranges.  ``tariff_segments`` turns
each station's (possibly overlapping, possibly gappy) period set into a
disjoint cover of the day, so pricing a charge is an equi-join on the station
followed by interval arithmetic.  A charge is split by local day with
``explode(sequence(...))``, never by minute, so the work per order grows with
the number of days it spans, not its length in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.functions.numbers import quotient, round_dec
from voltwell.functions.running import running_total
from voltwell.operators.orders import ACTIVE_STATUSES
from voltwell.session import checkpoint_dir

#: Offset of the tariff's local clock from UTC, in hours (UTC+8, no DST).
TARIFF_OFFSET_HOURS = 8
DAY_SECONDS = 86400
DAY_MINUTES = 1440
#: Reservations older than this many minutes are cancelled.
RESERVATION_MINUTES = 15
#: Order ids that one task settles for a user at a time.
ORDERS_PER_TASK = 1 << 16


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


# ---------------------------------------------------------------------------
# Tariff structure


def tariff_segments(stations: DataFrame, rules: DataFrame, periods: DataFrame) -> DataFrame:
    """Disjoint day cover per station: (station_id, seg_start, seg_end, price_per_kwh, source, period_type).

    Inside an enabled rule, a minute takes the covering period with the largest
    start, then the largest id; uncovered minutes and stations without an
    enabled rule take the station's fixed price.  Each station has at most
    twice its period count plus one segments.
    """
    enabled = rules.filter(F.col("enabled")).select("station_id")
    live = (
        periods.join(enabled, "station_id", "left_semi")
        .select(
            "station_id",
            "id",
            F.greatest(F.col("start_minute"), F.lit(0)).alias("p_start"),
            F.least(F.col("end_minute"), F.lit(DAY_MINUTES)).alias("p_end"),
            F.struct("price_per_kwh", "period_type").alias("period"),
        )
        .filter(F.col("p_start") < F.col("p_end"))
    )
    fixed = stations.select(F.col("id").alias("station_id"), F.col("price_per_kwh").alias("fixed_price"))
    cuts = (
        live.select("station_id", F.explode(F.array("p_start", "p_end")).alias("cut"))
        .unionByName(fixed.select("station_id", F.explode(F.array(F.lit(0), F.lit(DAY_MINUTES))).alias("cut")))
        .distinct()
    )
    w = Window.partitionBy("station_id").orderBy("cut")
    elementary = cuts.select("station_id", F.col("cut").alias("seg_start"),
                             F.lead("cut").over(w).alias("seg_end")).filter(F.col("seg_end").isNotNull())
    covering = elementary.join(live, "station_id").filter(
        (F.col("p_start") <= F.col("seg_start")) & (F.col("p_end") >= F.col("seg_end"))
    ).groupBy("station_id", "seg_start", "seg_end").agg(
        F.max_by("period", F.struct("p_start", "id")).alias("period")
    )
    return (
        elementary.join(covering, ["station_id", "seg_start", "seg_end"], "left")
        .join(fixed, "station_id")
        .select(
            "station_id",
            "seg_start",
            "seg_end",
            F.coalesce("period.price_per_kwh", "fixed_price").alias("price_per_kwh"),
            F.when(F.col("period").isNotNull(), "period").otherwise("fixed").alias("source"),
            "period.period_type",
        )
    )


def price_at(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, rules: DataFrame,
             periods: DataFrame) -> DataFrame:
    """Price in force at each started order's local start minute."""
    segs = tariff_segments(stations, rules, periods)
    started = snapshot.filter(F.col("started_at").isNotNull()).join(
        piles.select(F.col("id").alias("pile_id"), "station_id"), "pile_id"
    ).join(stations.select(F.col("id").alias("station_id")), "station_id", "left_semi")
    local_s = epoch_seconds(F.col("started_at")) + TARIFF_OFFSET_HOURS * 3600
    minute = F.floor(F.pmod(local_s, F.lit(DAY_SECONDS)) / 60).cast("int")
    with_minute = started.select(F.col("id").alias("order_id"), "station_id", minute.alias("minute_of_day"))
    return with_minute.join(segs, "station_id").filter(
        (F.col("seg_start") <= F.col("minute_of_day")) & (F.col("minute_of_day") < F.col("seg_end"))
    ).select("order_id", "station_id", "minute_of_day", "price_per_kwh", "source")


# ---------------------------------------------------------------------------
# Time-of-use integration


def charge_intervals(snapshot: DataFrame, piles: DataFrame, stations: DataFrame) -> DataFrame:
    """Finished orders with a known pile and station: epoch start/end and power."""
    pile_dim = piles.select(F.col("id").alias("pile_id"), "station_id", "power_kw")
    return (
        snapshot.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
        .join(pile_dim, "pile_id")
        .join(stations.select(F.col("id").alias("station_id")), "station_id", "left_semi")
        .select(
            F.col("id").alias("order_id"),
            "station_id",
            "power_kw",
            epoch_seconds(F.col("started_at")).alias("start_s"),
            epoch_seconds(F.col("ended_at")).alias("end_s"),
            "amount",
            "energy_kwh",
        )
    )


def tou_split(intervals: DataFrame, segments: DataFrame) -> DataFrame:
    """Seconds per (order, price) over ``[start_s, end_s)`` at local minutes of day.

    Rows with no positive overlap are dropped; equal prices merge.
    """
    off = TARIFF_OFFSET_HOURS * 3600
    ls, le = F.col("start_s") + off, F.col("end_s") + off
    days = intervals.filter(F.col("end_s") > F.col("start_s")).select(
        "*",
        F.explode(F.sequence(F.floor(ls / DAY_SECONDS), F.floor((le - 1) / DAY_SECONDS))).alias("day"),
    )
    joined = days.join(segments.select("station_id", "seg_start", "seg_end", "price_per_kwh"), "station_id")
    seg_lo = F.col("day") * DAY_SECONDS + F.col("seg_start") * 60
    seg_hi = F.col("day") * DAY_SECONDS + F.col("seg_end") * 60
    overlap = F.least(le, seg_hi) - F.greatest(ls, seg_lo)
    return (
        joined.select("order_id", "power_kw", "price_per_kwh", overlap.alias("secs"))
        .filter(F.col("secs") > 0)
        .groupBy("order_id", "power_kw", "price_per_kwh")
        .agg(F.sum("secs").cast("bigint").alias("seconds"))
    )


def energy(power_kw: Column, seconds: Column) -> Column:
    """kWh rounded half up to 3 places once: whole watt-seconds are divided as integers."""
    watt_seconds = (power_kw * 1000).cast("bigint") * seconds
    return (F.call_function("div", watt_seconds * 2 + 3600, F.lit(7200)).cast("decimal(18,0)") * F.lit("0.001").cast("decimal(3,3)")).cast("decimal(18,3)")


def priced(split: DataFrame) -> DataFrame:
    """kWh per price row rounded half up to 3 places, and its cost."""
    kwh = energy(F.col("power_kw"), F.col("seconds"))
    return split.select(
        "order_id",
        F.col("price_per_kwh").cast("decimal(18,4)").alias("price_per_kwh"),
        "seconds",
        kwh.alias("kwh"),
        (kwh * F.col("price_per_kwh")).cast("decimal(24,7)").alias("cost"),
    )


def tou_cost(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, rules: DataFrame,
             periods: DataFrame) -> DataFrame:
    """One row per (finished order, distinct price): seconds, kWh and cost."""
    iv = charge_intervals(snapshot, piles, stations).filter(F.col("power_kw") > 0)
    return priced(tou_split(iv, tariff_segments(stations, rules, periods)))


def bill(intervals: DataFrame, segments: DataFrame) -> DataFrame:
    """Billed duration, energy and amount for each interval row.

    Duration is at least one second; energy is at least 0.01 kWh; the amount
    is the rounded sum of the per-price costs and is 0 at zero power.
    """
    floored = intervals.withColumn(
        "duration_seconds", F.greatest(F.lit(1), F.col("end_s") - F.col("start_s")).cast("bigint")
    ).withColumn("end_s", F.col("start_s") + F.col("duration_seconds"))
    costs = priced(tou_split(floored.filter(F.col("power_kw") > 0), segments)).groupBy("order_id").agg(
        F.sum("cost").alias("cost")
    )
    least = F.lit("0.01").cast("decimal(18,3)")
    return floored.join(costs, "order_id", "left").select(
        "*",
        F.greatest(least, energy(F.col("power_kw"), F.col("duration_seconds"))).alias("billed_kwh"),
        F.when(F.col("power_kw") > 0, round_dec(F.coalesce("cost", F.lit(0)), 2))
        .otherwise(F.lit(0).cast("decimal(18,2)")).alias("billed_amount"),
    )


def final_bill(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, rules: DataFrame,
               periods: DataFrame) -> DataFrame:
    """Recomputed energy and amount of each finished order, with the stored amount."""
    billed = bill(charge_intervals(snapshot, piles, stations), tariff_segments(stations, rules, periods))
    return billed.select(
        "order_id",
        "duration_seconds",
        F.col("billed_kwh").alias("energy_kwh"),
        F.col("billed_amount").alias("amount"),
        F.col("amount").alias("stored_amount"),
    )


def running_bill(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, rules: DataFrame,
                 periods: DataFrame, now: Column) -> DataFrame:
    """Elapsed seconds, energy and cost of active orders at ``now``."""
    active = snapshot.filter(F.col("status").isin(*ACTIVE_STATUSES))
    now_s = epoch_seconds(now)
    elapsed = (
        F.when(F.col("status") == "reserved", F.lit(0))
        .when(F.col("status") == "charging", F.greatest(F.lit(0), now_s - epoch_seconds(F.col("started_at"))))
        .otherwise(epoch_seconds(F.col("ended_at")) - epoch_seconds(F.col("started_at")))
    )
    pile_dim = piles.select(F.col("id").alias("pile_id"), "station_id", "power_kw")
    charging = (
        active.filter((F.col("status") == "charging") & F.col("started_at").isNotNull())
        .join(pile_dim, "pile_id")
        .join(stations.select(F.col("id").alias("station_id")), "station_id", "left_semi")
        .select(F.col("id").alias("order_id"), "station_id", "power_kw",
                epoch_seconds(F.col("started_at")).alias("start_s"), now_s.alias("end_s"))
    )
    live = bill(charging, tariff_segments(stations, rules, periods)).select(
        "order_id", "billed_kwh", "billed_amount"
    )
    return active.withColumnRenamed("id", "order_id").join(live, "order_id", "left").select(
        "order_id",
        "status",
        F.coalesce(elapsed, F.lit(0)).cast("bigint").alias("elapsed_seconds"),
        F.coalesce("billed_kwh", "energy_kwh").cast("decimal(18,3)").alias("energy_kwh"),
        F.coalesce("billed_amount", "amount").cast("decimal(18,2)").alias("amount"),
    )


def tariff_revenue_mix(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, rules: DataFrame, periods: DataFrame) -> DataFrame:
    """Energy and revenue of completed charges per station, local month and kind of tariff period.

    How long a daily period has run up to a moment is a sum that grows day by day.  Its value at the end of a charge less
    that at the start gives the seconds in the period, so a charge takes two lookups per period however many days it
    lasts.  Both figures are rounded once, after adding up.
    """
    kind = F.lower(F.trim("period_type"))
    kind = F.when(F.col("source") == "fixed", "fixed").when(kind.isin("peak", "flat", "valley"), kind).otherwise("other")
    segments = tariff_segments(stations, rules, periods).select("station_id", "seg_start", "seg_end", "price_per_kwh", kind.alias("kind"))
    charges = charge_intervals(snapshot.filter(F.col("status") == "completed"), piles, stations).filter("start_s < end_s")
    start, end = (F.timestamp_seconds(F.col(c) + TARIFF_OFFSET_HOURS * 3600) for c in ("start_s", "end_s"))
    months = F.sequence(F.date_trunc("month", start), F.date_trunc("month", end), F.expr("INTERVAL 1 MONTH"))
    parts = charges.select("station_id", "power_kw", start.alias("start"), end.alias("end"), F.explode(months).alias("month"))
    after = F.col("month") + F.expr("INTERVAL 1 MONTH")
    parts = parts.select("station_id", "power_kw", F.to_date("month").alias("month"), F.unix_seconds(F.greatest("start", "month")).alias("from_s"),
                         F.unix_seconds(F.least("end", after)).alias("to_s"))

    def run_by(moment: str) -> Column:
        length, today = (F.col("seg_end") - F.col("seg_start")) * 60, F.pmod(F.col(moment), F.lit(DAY_SECONDS)) - F.col("seg_start") * 60
        return F.floor(F.col(moment) / DAY_SECONDS) * length + F.greatest(F.lit(0), F.least(length, today))

    seconds = run_by("to_s") - run_by("from_s")
    used = parts.join(segments, "station_id").select("station_id", "month", "kind", "price_per_kwh", "power_kw", seconds.alias("seconds")).filter("seconds > 0")
    # Narrow factors keep every place of the product.
    drawn = F.col("power_kw").cast("decimal(12,3)") * F.col("seconds").cast("decimal(10,0)")
    sums = used.groupBy("station_id", "month", "kind").agg(
        F.sum(drawn).cast("decimal(38,3)").alias("drawn"), F.sum(drawn * F.col("price_per_kwh").cast("decimal(12,4)")).cast("decimal(38,7)").alias("owed"))
    return sums.select("station_id", "month", F.col("kind").alias("period_type"), quotient(F.col("drawn"), F.lit(3600), 3).alias("energy_kwh"),
                       quotient(F.col("owed"), F.lit(3600), 2).alias("revenue"))


# ---------------------------------------------------------------------------
# Fees, settlement and counters


def idle_minutes(ended_at: Column, settled_at: Column) -> Column:
    """Whole minutes that a car stayed after its charge."""
    return F.greatest(F.lit(0), F.floor((epoch_seconds(settled_at) - epoch_seconds(ended_at)) / 60)).cast("bigint")


def idle_fee(minutes: Column) -> Column:
    """Fee for ``minutes`` under the rule in the row's own columns; 0 without a rule."""
    fee = round_dec(F.greatest(F.lit(0), minutes - F.col("free_move_minutes")) * F.col("occupancy_fee_per_minute"), 2)
    capped = F.when(F.col("occupancy_fee_cap") > 0, F.least(fee, F.col("occupancy_fee_cap"))).otherwise(fee)
    return F.coalesce(capped, F.lit(0)).cast("decimal(18,2)")


def occupancy_fee(snapshot: DataFrame, piles: DataFrame, rules: DataFrame, settled_at: Column) -> DataFrame:
    """Idle-occupancy fee of each awaiting order with an end time, at ``settled_at``."""
    waiting = snapshot.filter((F.col("status") == "awaiting_payment") & F.col("ended_at").isNotNull())
    minutes = idle_minutes(F.col("ended_at"), settled_at)
    rule_dim = rules.select("station_id", "free_move_minutes", "occupancy_fee_per_minute", "occupancy_fee_cap")
    joined = waiting.join(piles.select(F.col("id").alias("pile_id"), "station_id"), "pile_id", "left").join(
        rule_dim, "station_id", "left"
    )
    return joined.select(F.col("id").alias("order_id"), minutes.alias("idle_minutes"), idle_fee(minutes).alias("fee"))


def settle_orders(snapshot: DataFrame, users: DataFrame, fees: DataFrame) -> DataFrame:
    """Settle awaiting orders in id order per user while the wallet covers amount + fee.

    Each round at least halves a user's balance or ends with all their orders decided, so the rounds grow with the
    logarithm of the largest balance and not with the number of orders.  A round goes through the orders that cost at
    most half the balance: all of them can be paid until their sum passes that half.  It stops there, or before that at
    the first larger order that what is left still covers; larger ones before that are refused for good, since a balance
    never grows.  Orders are worked through in stretches of ``ORDERS_PER_TASK`` ids, so a user with very many orders is
    spread over tasks.  Costs are not negative.
    """
    checkpoint_dir(snapshot.sparkSession)
    waiting = snapshot.filter(F.col("status") == "awaiting_payment").select(
        F.col("id").alias("order_id"), "user_id", "amount", F.floor(F.col("id") / ORDERS_PER_TASK).alias("stretch")
    ).join(fees.select("order_id", "fee"), "order_id", "left")
    wallets = users.select(F.col("id").alias("user_id"), "wallet_balance", F.col("status").alias("user_status"))
    base = waiting.join(wallets, "user_id", "left").withColumn(
        "cost", (F.col("amount") + F.coalesce(F.col("fee"), F.lit(0))).cast("decimal(18,2)")).checkpoint()
    pending = base.filter(F.col("user_status") == "active").select(
        "order_id", "user_id", "stretch", "cost", F.col("wallet_balance").alias("balance"))
    small, spent = F.col("cost") * 2 <= F.col("balance"), F.when(F.col("cost") * 2 <= F.col("balance"), F.col("cost"))
    left = F.col("balance") - F.col("run") - F.when(small, 0).otherwise(F.col("cost"))
    turns = F.when(small, F.col("run") * 2 > F.col("balance")).otherwise(left >= 0)
    before = F.col("turn").isNull() | (F.col("order_id") <= F.col("turn.order_id"))
    paid = None
    while True:
        step = running_total(pending, "user_id", "stretch", ["order_id"], spent, "run")
        turn = step.groupBy("user_id", "stretch").agg(F.min(F.when(turns, F.struct("order_id", left.cast("decimal(18,2)").alias("left")))).alias("turn"))
        turn = turn.withColumn("turn", F.min("turn").over(Window.partitionBy("user_id")))
        step = step.join(turn, ["user_id", "stretch"]).checkpoint()
        now_paid = step.filter(before & (small | (F.col("order_id") == F.col("turn.order_id")))).select("order_id", F.col("cost").alias("charged"))
        paid = now_paid if paid is None else paid.unionByName(now_paid)
        pending = step.filter(~before & (F.col("cost") <= F.col("turn.left"))).select(
            "order_id", "user_id", "stretch", "cost", F.col("turn.left").alias("balance"))
        if pending.isEmpty():
            break
    outcome = running_total(base.join(paid, "order_id", "left"), "user_id", "stretch", ["order_id"], F.col("charged"), "debited")
    settled = F.col("charged").isNotNull()
    return outcome.select(
        "order_id",
        "user_id",
        settled.alias("settled"),
        F.when(settled, F.lit("completed")).otherwise(F.lit("awaiting_payment")).alias("status"),
        F.coalesce("charged", F.lit(0)).cast("decimal(18,2)").alias("charged"),
        F.when(F.col("user_status").isNotNull(), F.col("wallet_balance") - F.col("debited")).cast("decimal(18,2)").alias("wallet_after"),
    )


def wallet_ledger(users: DataFrame, recharges: DataFrame) -> DataFrame:
    """Apply top-up events (msg_id, user_id, amount, at, seq) in order per user.

    Accepted: amount > 0 for a known user.  Balances are a running total of
    the accepted amounts on top of the stored wallet balance, taken hour by
    hour, so that a user with very many top-ups is spread over tasks.
    """
    wallets = users.select(F.col("id").alias("user_id"), "wallet_balance")
    accepted = F.coalesce((F.col("amount") > 0) & F.col("wallet_balance").isNotNull(), F.lit(False))
    ev = recharges.join(wallets, "user_id", "left").withColumns({"accepted": accepted, "stretch": F.date_trunc("hour", "at")})
    ev = running_total(ev, "user_id", "stretch", ["at", "seq"], F.when(F.col("accepted"), F.col("amount")), "added")
    after = F.col("wallet_balance") + F.col("added")
    return ev.select(
        "msg_id",
        "user_id",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        "accepted",
        F.when(F.col("accepted"), after - F.col("amount")).otherwise(after).cast("decimal(18,2)").alias("balance_before"),
        after.cast("decimal(18,2)").alias("balance_after"),
    )


def pile_usage_counters(piles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per pile: finished charges and charged minutes (each at least 1), with stored counters."""
    done = snapshot.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    minutes = F.greatest(F.lit(1), F.floor((epoch_seconds(F.col("ended_at")) - epoch_seconds(F.col("started_at"))) / 60))
    agg = done.groupBy("pile_id").agg(F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("m"))
    return piles.select(F.col("id").alias("pile_id"), "charge_count", "total_charge_minutes").join(
        agg, "pile_id", "left"
    ).select(
        "pile_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("charge_count"),
        F.coalesce("m", F.lit(0)).cast("bigint").alias("charge_minutes"),
        F.col("charge_count").alias("stored_count"),
        F.col("total_charge_minutes").alias("stored_minutes"),
    )


def expire_reservations(snapshot: DataFrame, now: Column, minutes: int = RESERVATION_MINUTES) -> DataFrame:
    """Reserved orders: cancelled (timed out) when created more than ``minutes`` before now."""
    late = F.col("created_at") < now - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return snapshot.filter(F.col("status") == "reserved").select(
        F.col("id").alias("order_id"),
        F.when(late, "cancelled").otherwise("reserved").alias("status"),
        late.alias("timed_out"),
    )


def apply_settlement(snapshot: DataFrame, users: DataFrame, outcome: DataFrame) -> dict[str, DataFrame]:
    """Orders and users after a settlement run: settled orders completed, wallets debited once.

    ``outcome`` is the result of ``settle_orders``; a user's new balance is
    the balance after their last settled order.
    """
    done = outcome.filter(F.col("settled")).select(F.col("order_id").alias("id"), F.lit(True).alias("_settled"),
                                                   "charged")
    orders_out = snapshot.join(done, "id", "left").select(
        *[F.when(F.col("_settled"), F.lit("completed")).otherwise(F.col("status")).alias("status") if c == "status"
          else F.col(c) for c in snapshot.columns])
    wallet = outcome.filter(F.col("settled")).groupBy("user_id").agg(
        F.max_by("wallet_after", "order_id").alias("_last"))
    users_out = users.join(wallet.withColumnRenamed("user_id", "id"), "id", "left").select(
        *[F.coalesce(F.col("_last"), F.col(c)).cast(users.schema[c].dataType).alias(c) if c == "wallet_balance"
          else F.col(c) for c in users.columns])
    return {"orders": orders_out, "users": users_out}
