"""Operational reports over the order snapshot and the live dimensions.

These are the figures the operator's admin and customer screens show, applied
to whole tables.  Fact rows are aggregated before any join; per-entity
"latest n" lists use ``row_number`` over a key with a rank filter, which Spark
plans with a group limit on the map side so a hot user only sends n rows per
task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwell.functions.numbers import dec_sum, percent, round_dec
from voltwell.functions.ranking import with_rank
from voltwell.session import checkpoint_dir
from voltwell.functions.timeparse import REPORT_ZONE, seconds_between, to_local
from voltwell.operators.orders import ACTIVE_STATUSES, ORDER_STATUSES, SESSION_STATUSES

#: Pile device statuses counted by the fleet reports.
PILE_STATUSES = ("idle", "charging", "fault", "offline")
#: Day-part bands by local creation hour: [start, end) -> name.
DAYPARTS = ((6, 12, "morning"), (12, 18, "afternoon"), (18, 24, "evening"), (0, 6, "night"))


def _local_date(col: str, zone: str) -> Column:
    return F.to_date(to_local(F.col(col), zone))


def order_status_summary(snapshot: DataFrame) -> DataFrame:
    """Exactly five status rows: count, session energy, settled revenue with fees."""
    agg = snapshot.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("status").isin(*SESSION_STATUSES), F.col("energy_kwh"))).alias("kwh"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount") + F.col("occupancy_fee"))).alias("rev"),
    )
    spine = snapshot.sparkSession.createDataFrame([(s,) for s in ORDER_STATUSES], "status string")
    return spine.join(F.broadcast(agg), "status", "left").select(
        "status",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("kwh", F.lit(0)).cast("decimal(18,3)").alias("energy_kwh"),
        F.coalesce("rev", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def daily_totals(snapshot: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Orders, energy and amount per local creation date, all statuses."""
    return snapshot.groupBy(_local_date("created_at", zone).alias("order_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        dec_sum(F.col("energy_kwh"), 18, 3).alias("energy_kwh"),
        dec_sum(F.col("amount"), 18, 2).alias("amount"),
    )


def _with_station(snapshot: DataFrame, piles: DataFrame, stations: DataFrame) -> DataFrame:
    pile_dim = piles.select(F.col("id").alias("pile_id"), "station_id", F.col("type").alias("pile_type"))
    station_dim = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    return snapshot.join(pile_dim, "pile_id").join(station_dim, "station_id")


def station_totals(snapshot: DataFrame, piles: DataFrame, stations: DataFrame) -> DataFrame:
    """Count, energy and amount per stored station name, each ranked descending."""
    agg = _with_station(snapshot, piles, stations).groupBy("station_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        dec_sum(F.col("energy_kwh"), 18, 3).alias("energy_kwh"),
        dec_sum(F.col("amount"), 18, 2).alias("amount"),
    )
    checkpoint_dir(snapshot.sparkSession)
    ranked = with_rank(agg.checkpoint(), "order_count", "count_rank")
    ranked = with_rank(ranked, "energy_kwh", "energy_rank")
    ranked = with_rank(ranked, "amount", "amount_rank")
    return ranked.select("station_name", "order_count", "energy_kwh", "amount",
                         *[F.col(c).cast("int").alias(c) for c in ("count_rank", "energy_rank", "amount_rank")])


def pile_type_usage(snapshot: DataFrame, piles: DataFrame) -> DataFrame:
    """Count, energy and amount per stored pile type."""
    pile_dim = piles.select(F.col("id").alias("pile_id"), F.col("type").alias("pile_type"))
    return snapshot.join(pile_dim, "pile_id").groupBy("pile_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        dec_sum(F.col("energy_kwh"), 18, 3).alias("energy_kwh"),
        dec_sum(F.col("amount"), 18, 2).alias("amount"),
    )


def station_daily_orders(snapshot: DataFrame, piles: DataFrame, stations: DataFrame,
                         zone: str = REPORT_ZONE) -> DataFrame:
    """Orders per stored station name and local creation date."""
    return _with_station(snapshot, piles, stations).groupBy(
        "station_name", _local_date("created_at", zone).alias("order_date")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))


def daypart(hour: Column) -> Column:
    out = F.lit(None).cast("string")
    for lo, hi, name in reversed(DAYPARTS):
        out = F.when((hour >= lo) & (hour < hi), F.lit(name)).otherwise(out)
    return out


def type_daypart_usage(snapshot: DataFrame, piles: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Orders and energy per stored pile type and local day part."""
    pile_dim = piles.select(F.col("id").alias("pile_id"), F.col("type").alias("pile_type"))
    hour = F.hour(to_local(F.col("created_at"), zone))
    return snapshot.join(pile_dim, "pile_id").groupBy("pile_type", daypart(hour).alias("daypart")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        dec_sum(F.col("energy_kwh"), 18, 3).alias("energy_kwh"),
    )


def _status_counts(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).cast("bigint").alias("total")] + [
        F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in PILE_STATUSES
    ]


def _online_rate(total: Column, offline: Column) -> Column:
    return percent(total - offline, total, 2, 8)


def fleet_status(piles: DataFrame) -> DataFrame:
    """Piles per stored type plus an 'all' row: counts by status and online rate."""
    by_type = piles.groupBy(F.col("type").alias("pile_type")).agg(*_status_counts(piles))
    overall = piles.agg(*_status_counts(piles)).select(F.lit("all").alias("pile_type"), "*")
    both = by_type.unionByName(overall)
    return both.select(
        "pile_type", "total", *PILE_STATUSES, _online_rate(F.col("total"), F.col("offline")).alias("online_rate")
    )


def station_availability(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Per station (zero-filled): piles by status, online rate, attention = fault + offline."""
    counts = piles.groupBy("station_id").agg(*_status_counts(piles))
    t = stations.select(F.col("id").alias("station_id")).join(counts, "station_id", "left").fillna(
        0, subset=["total", *PILE_STATUSES]
    )
    return t.select(
        "station_id",
        "total",
        *PILE_STATUSES,
        _online_rate(F.col("total"), F.col("offline")).alias("online_rate"),
        (F.col("fault") + F.col("offline")).cast("bigint").alias("attention"),
    )


def revenue_kpis(snapshot: DataFrame, users: DataFrame, stations: DataFrame, now: Column,
                 zone: str = REPORT_ZONE) -> DataFrame:
    """Completed revenue today, this month and overall, with counts and fleet size."""
    done = snapshot.filter((F.col("status") == "completed") & (F.col("created_at") <= now))
    day = _local_date("created_at", zone)
    today = F.to_date(to_local(now, zone))
    month = F.trunc(day, "month") == F.trunc(today, "month")
    agg = done.agg(
        dec_sum(F.when(day == today, F.col("amount")), 18, 2).alias("revenue_today"),
        dec_sum(F.when(month, F.col("amount")), 18, 2).alias("revenue_month"),
        dec_sum(F.col("amount"), 18, 2).alias("revenue_total"),
        F.count_if(day == today).cast("bigint").alias("completed_today"),
        F.count(F.lit(1)).cast("bigint").alias("completed_total"),
    )
    avg = F.when(F.col("completed_total") > 0,
                 round_dec(F.col("revenue_total") / F.col("completed_total").cast("decimal(20,0)"), 2)).otherwise(
        F.lit(0).cast("decimal(18,2)"))
    sizes = users.agg(F.count(F.lit(1)).cast("bigint").alias("user_count")).crossJoin(
        stations.agg(F.count(F.lit(1)).cast("bigint").alias("station_count"))
    )
    return agg.crossJoin(sizes).select(
        "revenue_today", "revenue_month", "revenue_total", "completed_today", "completed_total",
        avg.alias("avg_order"), "user_count", "station_count",
    )


def revenue_trend(snapshot: DataFrame, now: Column, days: int = 30, zone: str = REPORT_ZONE) -> DataFrame:
    """Completed amount and count per local date over the last ``days`` (7..30), zero-filled."""
    days = max(7, min(30, int(days)))
    today = F.to_date(to_local(now, zone))
    spark = snapshot.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(today, days - 1), today)).alias("order_date")
    )
    agg = snapshot.filter(F.col("status") == "completed").groupBy(
        _local_date("created_at", zone).alias("order_date")
    ).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("order_count"))
    return spine.join(agg, "order_date", "left").select(
        "order_date",
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
    )


def user_spend(users: DataFrame, snapshot: DataFrame, phone: str = "", n: int = 200) -> DataFrame:
    """The n users with the largest id whose phone contains ``phone``: activity and spend."""
    chosen = users.select(F.col("id").alias("user_id"), "phone")
    if phone and phone.strip():
        chosen = chosen.filter(F.col("phone").contains(phone.strip()))
    top = chosen.orderBy(F.col("user_id").desc()).limit(n)
    agg = snapshot.join(top.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("completed_amount"),
    )
    return top.join(agg, "user_id", "left").select(
        "user_id",
        "phone",
        "last_order_at",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("completed_amount", F.lit(0)).cast("decimal(18,2)").alias("completed_amount"),
    )


def active_orders(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("status").isin(*ACTIVE_STATUSES))


def effective_pile_status(piles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Status a customer sees: an idle pile shows its latest active order's status."""
    latest = active_orders(snapshot).groupBy("pile_id").agg(
        F.max_by("status", F.struct("created_at", "id")).alias("order_status")
    )
    return piles.select(F.col("id").alias("pile_id"), F.col("status").alias("device_status")).join(
        latest, "pile_id", "left"
    ).select(
        "pile_id",
        "device_status",
        F.when((F.col("device_status") == "idle") & F.col("order_status").isNotNull(), F.col("order_status"))
        .otherwise(F.col("device_status")).alias("effective_status"),
    )


def reservable_piles(piles: DataFrame, stations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Idle piles with no active order at an existing, not disabled station."""
    open_stations = stations.filter(F.col("status") != "disabled").select(F.col("id").alias("station_id"))
    busy = active_orders(snapshot).select("pile_id").distinct()
    return (
        piles.filter(F.col("status") == "idle")
        .select(F.col("id").alias("pile_id"), "station_id", F.col("type").alias("pile_type"))
        .join(busy, "pile_id", "left_anti")
        .join(open_stations, "station_id", "left_semi")
        .select("pile_id", "station_id", "pile_type")
    )


def customer_stations(stations: DataFrame, piles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stations that are not disabled, with the piles that are free now: an idle pile with an active order is not."""
    status = piles.select(F.col("id").alias("pile_id"), "station_id").join(effective_pile_status(piles, snapshot), "pile_id")
    counts = status.groupBy("station_id").agg(
        F.count("*").alias("pile_count"), F.count_if(F.col("effective_status") == "idle").alias("idle_count"),
        F.count_if(F.col("effective_status") == "offline").alias("offline_count"))
    shown = ("name", "address", "province", "city", "district", "latitude", "longitude", "price_per_kwh")
    rows = stations.filter(F.coalesce(F.col("status") != "disabled", F.lit(True))).select(F.col("id").alias("station_id"), *shown)
    rows = rows.join(counts, "station_id", "left").fillna(0, ["pile_count", "idle_count", "offline_count"])
    online = (F.col("pile_count") - F.col("offline_count")) * 100.0 / F.col("pile_count")
    return rows.withColumn("online_rate", F.when(F.col("pile_count") > 0, online).otherwise(F.lit(0.0)))


def station_deletability(stations: DataFrame, piles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per station: blocked by active orders, blocked by history, or deletable."""
    per_pile = snapshot.groupBy("pile_id").agg(
        F.count_if(F.col("status").isin(*ACTIVE_STATUSES)).alias("a"), F.count(F.lit(1)).alias("t")
    )
    per_station = piles.select(F.col("id").alias("pile_id"), "station_id").join(per_pile, "pile_id").groupBy(
        "station_id"
    ).agg(F.sum("a").alias("active_orders"), F.sum("t").alias("total_orders"))
    t = stations.select(F.col("id").alias("station_id")).join(per_station, "station_id", "left").fillna(
        0, subset=["active_orders", "total_orders"]
    )
    return t.select(
        "station_id",
        F.when(F.col("active_orders") > 0, "blocked_active")
        .when(F.col("total_orders") > 0, "blocked_history")
        .otherwise("deletable").alias("state"),
        F.col("active_orders").cast("bigint").alias("active_orders"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
    )


def pile_directory(piles: DataFrame, stations: DataFrame) -> DataFrame:
    """Every pile with its counters and the stored name of its station."""
    names = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    return piles.join(names, "station_id", "left").select(
        F.col("id").alias("pile_id"),
        "code",
        F.col("type").alias("pile_type"),
        "power_kw",
        "status",
        "charge_count",
        "total_charge_minutes",
        "station_name",
    )


def _names_by_pile(piles: DataFrame, stations: DataFrame) -> DataFrame:
    names = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    return piles.select(F.col("id").alias("pile_id"), F.col("code").alias("pile_code"), "station_id").join(
        names, "station_id", "left"
    )


def order_ledger(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, now: Column, n: int = 500) -> DataFrame:
    """The n latest orders by id with display number and duration up to ``now``."""
    top = snapshot.orderBy(F.col("id").desc()).limit(n)
    elapsed = F.when(F.col("started_at").isNull(), F.lit(0)).when(
        F.col("ended_at").isNotNull(), seconds_between(F.col("started_at"), F.col("ended_at"))
    ).otherwise(F.greatest(F.lit(0), seconds_between(F.col("started_at"), now)))
    return top.join(_names_by_pile(piles, stations), "pile_id", "left").select(
        "id",
        F.format_string("#%06d", F.col("id")).alias("order_no"),
        "user_id",
        "status",
        "station_name",
        elapsed.cast("bigint").alias("duration_seconds"),
        "amount",
    )


def station_energy_top(stations: DataFrame, piles: DataFrame, snapshot: DataFrame, n: int = 8) -> DataFrame:
    """Top n stations by energy over all statuses (unused stations count 0)."""
    per_pile = snapshot.groupBy("pile_id").agg(F.sum("energy_kwh").alias("kwh"))
    per_station = piles.select(F.col("id").alias("pile_id"), "station_id").join(per_pile, "pile_id").groupBy(
        "station_id"
    ).agg(F.sum("kwh").alias("kwh"))
    t = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")).join(
        per_station, "station_id", "left"
    ).select("station_id", "station_name", F.coalesce("kwh", F.lit(0)).cast("decimal(18,3)").alias("energy_kwh"))
    top = t.orderBy(F.col("energy_kwh").desc(), F.col("station_id").asc()).limit(n)
    order = Window.orderBy(F.col("energy_kwh").desc(), F.col("station_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "station_id", "station_name", "energy_kwh")


def recent_orders(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, n: int = 10) -> DataFrame:
    """The n latest orders by id with pile code and station name."""
    top = snapshot.orderBy(F.col("id").desc()).limit(n)
    return top.join(_names_by_pile(piles, stations), "pile_id", "left").select(
        "id",
        "status",
        "pile_code",
        "station_name",
        "created_at",
        F.when(F.col("status") == "completed", F.col("amount")).alias("settled_amount"),
    )


def order_history(snapshot: DataFrame, piles: DataFrame, stations: DataFrame, n: int = 50) -> DataFrame:
    """Each user's n latest orders (created_at desc, id desc), n clamped to 1..200."""
    n = max(1, min(200, int(n)))
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = snapshot.select("user_id", "id", "status", "created_at", "amount", "pile_id").withColumn(
        "pos", F.row_number().over(w)
    ).filter(F.col("pos") <= n)
    names = _names_by_pile(piles, stations).select("pile_id", "station_name")
    return ranked.join(names, "pile_id", "left").select(
        "user_id", F.col("pos").cast("int").alias("pos"), F.col("id").alias("order_id"), "status", "created_at",
        "amount", "station_name",
    )


def recharge_history(recharges: DataFrame, n: int = 50) -> DataFrame:
    """Each user's n top-ups with the largest id; orphan users kept."""
    w = Window.partitionBy("user_id").orderBy(F.col("id").desc())
    return recharges.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n).select(
        "user_id", F.col("pos").cast("int").alias("pos"), F.col("id").alias("recharge_id"), "amount",
        "balance_after", "created_at",
    )


def profile_summary(history: DataFrame, recharges_shown: DataFrame) -> DataFrame:
    """Per user over the shown rows only: completed count and amount, top-ups."""
    o = history.groupBy("user_id").agg(
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        F.sum(F.when(F.col("status") == "completed", F.col("amount"))).alias("completed_amount"),
    )
    r = recharges_shown.groupBy("user_id").agg(F.count(F.lit(1)).alias("topup_count"))
    return o.join(r, "user_id", "full").select(
        "user_id",
        F.coalesce("completed_count", F.lit(0)).cast("bigint").alias("completed_count"),
        F.coalesce("completed_amount", F.lit(0)).cast("decimal(18,2)").alias("completed_amount"),
        F.coalesce("topup_count", F.lit(0)).cast("bigint").alias("topup_count"),
    )


def search_rows(stations: DataFrame, text: str = "", status: str = "", city: str = "") -> DataFrame:
    """Station ids matching a case-insensitive text, an exact status and a trimmed city."""
    out = stations
    if text and text.strip():
        needle = F.lower(F.lit(text.strip()))
        hit = F.lit(False)
        for c in ("name", "address", "province", "city", "district"):
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        out = out.filter(hit)
    if status and status.strip():
        out = out.filter(F.col("status") == status.strip())
    if city and city.strip():
        out = out.filter(F.trim(F.col("city")) == city.strip())
    return out.select(F.col("id").alias("station_id"))


#: Region levels from the top down; an empty value is shown as "unclassified".
REGION_LEVELS = ("province", "city", "district")
UNCLASSIFIED = "unclassified"


def region_facets(stations: DataFrame, province: str = "", city: str = "", district: str = "") -> DataFrame:
    """Distinct values (with station counts) of the first unchosen region level."""
    chosen = {"province": province, "city": city, "district": district}
    out = stations
    level = None
    for name in REGION_LEVELS:
        value = (chosen[name] or "").strip()
        if not value:
            level = name
            break
        target = "" if value == UNCLASSIFIED else value
        out = out.filter(F.coalesce(F.trim(F.col(name)), F.lit("")) == target)
    if level is None:
        level = "district"
    v = F.coalesce(F.trim(F.col(level)), F.lit(""))
    agg = out.groupBy(v.alias("raw")).agg(F.count(F.lit(1)).cast("bigint").alias("stations"))
    # The distinct values of one region level: a bounded set.
    order = Window.orderBy((F.col("raw") == "").asc(), F.col("raw").asc())
    return agg.select(
        F.lit(level).alias("level"),
        F.when(F.col("raw") == "", F.lit(UNCLASSIFIED)).otherwise(F.col("raw")).alias("value"),
        F.row_number().over(order).cast("int").alias("pos"),
        "stations",
    )


def station_order_facts(stations: DataFrame, piles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every station's place and status with its orders, their occupancy fees and how many report a state of charge."""
    own = snapshot.join(piles.select(F.col("id").alias("pile_id"), "station_id"), "pile_id").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("occupancy_fee").alias("occupancy_fees"), F.count("soc").alias("soc_orders"))
    return stations.select(F.col("id").alias("station_id"), "province", "city", "district", "status").join(own, "station_id", "left").select(
        "station_id", "province", "city", "district", "status", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("occupancy_fees", F.lit(0)).cast("decimal(18,2)").alias("occupancy_fees"), F.coalesce("soc_orders", F.lit(0)).cast("bigint").alias("soc_orders"))
