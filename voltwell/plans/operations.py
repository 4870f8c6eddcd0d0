"""Operational jobs: reports, audits and lists over the current tables.

Each function takes ``(spark, folder)``; parameters such as ``now`` have the
defaults the screens use and may be overridden by keyword.  Orders always come
from the order snapshot (parsed, valid, one row per id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.functions.timeparse import utc_literal
from voltwell.operators import audits, orders, reports
from voltwell.plans.oracle_sql import with_snapshot
from voltwell.sources.tables import Tables

#: Moment the point-in-time reports are taken at unless told otherwise (UTC).
DEFAULT_NOW = "2027-01-01 00:00:00"


def _inputs(spark: SparkSession, folder: str):
    session.prepare(spark)
    t = Tables(spark, folder)
    return t, orders.order_snapshot(t.charge_orders)


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for all five statuses, session energy and settled revenue."""
    _, snap = _inputs(spark, folder)
    return reports.order_status_summary(snap)


ORDER_STATUS_SUMMARY_SQL = with_snapshot(
    """SELECT st.status, count(s.id) AS order_count,
       CAST(coalesce(sum(CASE WHEN s.status IN ('charging','awaiting_payment','completed') THEN s.energy_kwh END), 0)
            AS DECIMAL(18,3)) AS energy_kwh,
       CAST(coalesce(sum(CASE WHEN s.status = 'completed' THEN s.amount + s.occupancy_fee END), 0)
            AS DECIMAL(18,2)) AS revenue
FROM (VALUES ('reserved'), ('charging'), ('awaiting_payment'), ('completed'), ('cancelled')) st(status)
LEFT JOIN snapshot s ON s.status = st.status GROUP BY st.status"""
)


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, energy and amount per local creation date."""
    _, snap = _inputs(spark, folder)
    return reports.daily_totals(snap)


DAILY_TOTALS_SQL = with_snapshot(
    """SELECT CAST(timezone('Asia/Shanghai', created_at) AS DATE) AS order_date, count(*) AS order_count,
       CAST(sum(energy_kwh) AS DECIMAL(18,3)) AS energy_kwh, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM snapshot GROUP BY 1"""
)


def station_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored station name: count, energy, amount and their ranks."""
    t, snap = _inputs(spark, folder)
    return reports.station_totals(snap, t.piles, t.stations)


STATION_TOTALS_SQL = with_snapshot(
    """SELECT station_name, order_count, energy_kwh, amount,
       CAST(rank() OVER (ORDER BY order_count DESC) AS INTEGER) AS count_rank,
       CAST(rank() OVER (ORDER BY energy_kwh DESC) AS INTEGER) AS energy_rank,
       CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS amount_rank
FROM (SELECT st.name AS station_name, count(*) AS order_count, CAST(sum(s.energy_kwh) AS DECIMAL(18,3)) AS energy_kwh,
             CAST(sum(s.amount) AS DECIMAL(18,2)) AS amount
      FROM snapshot s JOIN piles p ON p.id = s.pile_id JOIN stations st ON st.id = p.station_id GROUP BY st.name)"""
)


def pile_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored pile type: count, energy and amount."""
    t, snap = _inputs(spark, folder)
    return reports.pile_type_usage(snap, t.piles)


PILE_TYPE_USAGE_SQL = with_snapshot(
    """SELECT p.type AS pile_type, count(*) AS order_count, CAST(sum(s.energy_kwh) AS DECIMAL(18,3)) AS energy_kwh,
       CAST(sum(s.amount) AS DECIMAL(18,2)) AS amount
FROM snapshot s JOIN piles p ON p.id = s.pile_id GROUP BY p.type"""
)


def station_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per stored station name and local creation date."""
    t, snap = _inputs(spark, folder)
    return reports.station_daily_orders(snap, t.piles, t.stations)


STATION_DAILY_ORDERS_SQL = with_snapshot(
    """SELECT st.name AS station_name, CAST(timezone('Asia/Shanghai', s.created_at) AS DATE) AS order_date,
       count(*) AS order_count
FROM snapshot s JOIN piles p ON p.id = s.pile_id JOIN stations st ON st.id = p.station_id GROUP BY 1, 2"""
)


def type_daypart_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and energy per pile type and local day part."""
    t, snap = _inputs(spark, folder)
    return reports.type_daypart_usage(snap, t.piles)


TYPE_DAYPART_USAGE_SQL = with_snapshot(
    """SELECT p.type AS pile_type,
       CASE WHEN hour(timezone('Asia/Shanghai', s.created_at)) >= 6 AND hour(timezone('Asia/Shanghai', s.created_at)) < 12
            THEN 'morning'
            WHEN hour(timezone('Asia/Shanghai', s.created_at)) >= 12 AND hour(timezone('Asia/Shanghai', s.created_at)) < 18
            THEN 'afternoon'
            WHEN hour(timezone('Asia/Shanghai', s.created_at)) >= 18 THEN 'evening' ELSE 'night' END AS daypart,
       count(*) AS order_count, CAST(sum(s.energy_kwh) AS DECIMAL(18,3)) AS energy_kwh
FROM snapshot s JOIN piles p ON p.id = s.pile_id GROUP BY 1, 2"""
)


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Piles by status and type with online rate."""
    session.prepare(spark)
    return reports.fleet_status(Tables(spark, folder).piles)


_PILE_COUNTS = """count(*) AS total, count(*) FILTER (WHERE status = 'idle') AS idle,
       count(*) FILTER (WHERE status = 'charging') AS charging, count(*) FILTER (WHERE status = 'fault') AS fault,
       count(*) FILTER (WHERE status = 'offline') AS offline"""

FLEET_STATUS_SQL = f"""
WITH t AS (SELECT type AS pile_type, {_PILE_COUNTS} FROM piles GROUP BY type
           UNION ALL SELECT 'all', {_PILE_COUNTS} FROM piles)
SELECT pile_type, total, idle, charging, fault, offline,
       CAST(CASE WHEN total = 0 THEN 0 ELSE round((total - offline) * 100.0 / total, 2) END AS DECIMAL(8,2))
         AS online_rate
FROM t"""


def customer_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station list of the customer app: enabled stations and their free piles."""
    t, snap = _inputs(spark, folder)
    return reports.customer_stations(t.stations, t.piles, snap)


def station_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per station pile status counts, online rate and attention count."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return reports.station_availability(t.stations, t.piles)


STATION_AVAILABILITY_SQL = f"""
WITH c AS (SELECT station_id, {_PILE_COUNTS} FROM piles GROUP BY station_id),
t AS (SELECT s.id AS station_id, coalesce(total, 0) AS total, coalesce(idle, 0) AS idle,
             coalesce(charging, 0) AS charging, coalesce(fault, 0) AS fault, coalesce(offline, 0) AS offline
      FROM stations s LEFT JOIN c ON c.station_id = s.id)
SELECT station_id, total, idle, charging, fault, offline,
       CAST(CASE WHEN total = 0 THEN 0 ELSE round((total - offline) * 100.0 / total, 2) END AS DECIMAL(8,2))
         AS online_rate,
       fault + offline AS attention
FROM t"""


def revenue_kpis(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Completed revenue today, this month and overall with counts and fleet size."""
    t, snap = _inputs(spark, folder)
    return reports.revenue_kpis(snap, t.app_users, t.stations, utc_literal(now))


REVENUE_KPIS_SQL = with_snapshot(
    f"""SELECT CAST(coalesce(sum(amount) FILTER (WHERE d = today), 0) AS DECIMAL(18,2)) AS revenue_today,
       CAST(coalesce(sum(amount) FILTER (WHERE date_trunc('month', d) = date_trunc('month', today)), 0)
            AS DECIMAL(18,2)) AS revenue_month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue_total,
       count(*) FILTER (WHERE d = today) AS completed_today, count(*) AS completed_total,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE round(sum(amount) / count(*), 2) END AS DECIMAL(18,2)) AS avg_order,
       (SELECT count(*) FROM app_users) AS user_count, (SELECT count(*) FROM stations) AS station_count
FROM (SELECT amount, CAST(timezone('Asia/Shanghai', created_at) AS DATE) AS d,
             CAST(timezone('Asia/Shanghai', TIMESTAMPTZ '{DEFAULT_NOW}+00') AS DATE) AS today
      FROM snapshot WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '{DEFAULT_NOW}+00')"""
)


def revenue_trend(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, days: int = 30) -> DataFrame:
    """Completed revenue per local day over the last 30 days, zero-filled."""
    _, snap = _inputs(spark, folder)
    return reports.revenue_trend(snap, utc_literal(now), days)


REVENUE_TREND_SQL = with_snapshot(
    f"""SELECT CAST(g.d AS DATE) AS order_date,
       CAST(coalesce(sum(s.amount), 0) AS DECIMAL(18,2)) AS amount, count(s.id) AS order_count
FROM (SELECT unnest(generate_series(
        CAST(timezone('Asia/Shanghai', TIMESTAMPTZ '{DEFAULT_NOW}+00') AS DATE) - INTERVAL 29 DAY,
        CAST(timezone('Asia/Shanghai', TIMESTAMPTZ '{DEFAULT_NOW}+00') AS DATE), INTERVAL 1 DAY)) AS d) g
LEFT JOIN snapshot s ON s.status = 'completed' AND CAST(timezone('Asia/Shanghai', s.created_at) AS DATE) = CAST(g.d AS DATE)
GROUP BY 1"""
)


def user_spend(spark: SparkSession, folder: str, phone: str = "", n: int = 200) -> DataFrame:
    """Latest 200 users by id: last order, order count, completed spend."""
    t, snap = _inputs(spark, folder)
    return reports.user_spend(t.app_users, snap, phone, n)


USER_SPEND_SQL = with_snapshot(
    """SELECT u.id AS user_id, u.phone, timezone('UTC', max(s.created_at)) AS last_order_at, count(s.id) AS order_count,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.status = 'completed'), 0) AS DECIMAL(18,2)) AS completed_amount
FROM (SELECT id, phone FROM app_users ORDER BY id DESC LIMIT 200) u LEFT JOIN snapshot s ON s.user_id = u.id
GROUP BY u.id, u.phone"""
)


def effective_pile_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status each pile shows to customers."""
    t, snap = _inputs(spark, folder)
    return reports.effective_pile_status(t.piles, snap)


EFFECTIVE_PILE_STATUS_SQL = with_snapshot(
    """SELECT p.id AS pile_id, p.status AS device_status,
       CASE WHEN p.status = 'idle' AND a.status IS NOT NULL THEN a.status ELSE p.status END AS effective_status
FROM piles p LEFT JOIN (
  SELECT pile_id, arg_max(status, created_at::VARCHAR || lpad(id::VARCHAR, 20, '0')) AS status FROM snapshot
  WHERE status IN ('reserved','charging','awaiting_payment') GROUP BY pile_id) a ON a.pile_id = p.id"""
)


def reservable_piles(spark: SparkSession, folder: str) -> DataFrame:
    """Piles a customer can reserve now."""
    t, snap = _inputs(spark, folder)
    return reports.reservable_piles(t.piles, t.stations, snap)


RESERVABLE_PILES_SQL = with_snapshot(
    """SELECT p.id AS pile_id, p.station_id, p.type AS pile_type FROM piles p
WHERE p.status = 'idle'
  AND p.id NOT IN (SELECT pile_id FROM snapshot WHERE status IN ('reserved','charging','awaiting_payment'))
  AND p.station_id IN (SELECT id FROM stations WHERE status <> 'disabled')"""
)


def station_deletability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each station may be deleted, or what blocks it."""
    t, snap = _inputs(spark, folder)
    return reports.station_deletability(t.stations, t.piles, snap)


STATION_DELETABILITY_SQL = with_snapshot(
    """SELECT st.id AS station_id,
       CASE WHEN coalesce(a, 0) > 0 THEN 'blocked_active' WHEN coalesce(n, 0) > 0 THEN 'blocked_history'
            ELSE 'deletable' END AS state,
       CAST(coalesce(a, 0) AS BIGINT) AS active_orders, CAST(coalesce(n, 0) AS BIGINT) AS total_orders
FROM stations st LEFT JOIN (
  SELECT p.station_id, count(*) FILTER (WHERE s.status IN ('reserved','charging','awaiting_payment')) AS a,
         count(*) AS n
  FROM snapshot s JOIN piles p ON p.id = s.pile_id GROUP BY p.station_id) c ON c.station_id = st.id"""
)


def pile_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Pile list with counters and station name."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return reports.pile_directory(t.piles, t.stations)


PILE_DIRECTORY_SQL = """
SELECT p.id AS pile_id, p.code, p.type AS pile_type, p.power_kw, p.status, p.charge_count, p.total_charge_minutes,
       s.name AS station_name
FROM piles p LEFT JOIN stations s ON s.id = p.station_id"""


def order_ledger(spark: SparkSession, folder: str, now: str = DEFAULT_NOW, n: int = 500) -> DataFrame:
    """The 500 latest orders with display number and duration up to now."""
    t, snap = _inputs(spark, folder)
    return reports.order_ledger(snap, t.piles, t.stations, utc_literal(now), n)


ORDER_LEDGER_SQL = with_snapshot(
    f"""SELECT s.id, '#' || lpad(s.id::VARCHAR, CAST(greatest(6, length(s.id::VARCHAR)) AS INTEGER), '0') AS order_no, s.user_id,
       s.status, st.name AS station_name,
       CAST(CASE WHEN s.started_at IS NULL THEN 0
                 WHEN s.ended_at IS NOT NULL THEN floor(epoch(s.ended_at) - epoch(s.started_at))
                 ELSE greatest(0, floor(epoch(TIMESTAMPTZ '{DEFAULT_NOW}+00') - epoch(s.started_at))) END AS BIGINT)
         AS duration_seconds,
       s.amount
FROM (SELECT * FROM snapshot ORDER BY id DESC LIMIT 500) s
LEFT JOIN piles p ON p.id = s.pile_id LEFT JOIN stations st ON st.id = p.station_id"""
)


def station_energy_top(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Top eight stations by delivered energy."""
    t, snap = _inputs(spark, folder)
    return reports.station_energy_top(t.stations, t.piles, snap, n)


STATION_ENERGY_TOP_SQL = with_snapshot(
    """SELECT CAST(row_number() OVER (ORDER BY energy_kwh DESC, station_id) AS INTEGER) AS rank, station_id,
       station_name, energy_kwh
FROM (SELECT st.id AS station_id, st.name AS station_name,
             CAST(coalesce((SELECT sum(s.energy_kwh) FROM snapshot s JOIN piles p ON p.id = s.pile_id
                            WHERE p.station_id = st.id), 0) AS DECIMAL(18,3)) AS energy_kwh
      FROM stations st)
ORDER BY energy_kwh DESC, station_id LIMIT 8"""
)


def recent_orders(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten latest orders with pile and station names."""
    t, snap = _inputs(spark, folder)
    return reports.recent_orders(snap, t.piles, t.stations, n)


RECENT_ORDERS_SQL = with_snapshot(
    """SELECT s.id, s.status, p.code AS pile_code, st.name AS station_name, timezone('UTC', s.created_at) AS created_at,
       CASE WHEN s.status = 'completed' THEN s.amount END AS settled_amount
FROM (SELECT * FROM snapshot ORDER BY id DESC LIMIT 10) s
LEFT JOIN piles p ON p.id = s.pile_id LEFT JOIN stations st ON st.id = p.station_id"""
)


def order_history(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Each user's 50 latest orders."""
    t, snap = _inputs(spark, folder)
    return reports.order_history(snap, t.piles, t.stations, n)


ORDER_HISTORY_SQL = with_snapshot(
    """SELECT s.user_id, CAST(s.pos AS INTEGER) AS pos, s.id AS order_id, s.status,
       timezone('UTC', s.created_at) AS created_at, s.amount, st.name AS station_name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS pos FROM snapshot) s
LEFT JOIN piles p ON p.id = s.pile_id LEFT JOIN stations st ON st.id = p.station_id
WHERE s.pos <= 50"""
)


def recharge_history(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Each user's 50 latest top-ups."""
    session.prepare(spark)
    return reports.recharge_history(Tables(spark, folder).recharges, n)


RECHARGE_HISTORY_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, id AS recharge_id, amount, balance_after,
       timezone('UTC', created_at) AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS pos FROM recharges) WHERE pos <= 50"""


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user over the shown recent history: completed orders, amount, top-ups."""
    t, snap = _inputs(spark, folder)
    history = reports.order_history(snap, t.piles, t.stations)
    return reports.profile_summary(history, reports.recharge_history(t.recharges))


PROFILE_SUMMARY_SQL = with_snapshot(
    """SELECT coalesce(o.user_id, r.user_id) AS user_id, coalesce(o.c, 0) AS completed_count,
       CAST(coalesce(o.a, 0) AS DECIMAL(18,2)) AS completed_amount, coalesce(r.n, 0) AS topup_count
FROM (SELECT user_id, count(*) FILTER (WHERE status = 'completed') AS c,
             sum(amount) FILTER (WHERE status = 'completed') AS a
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS pos FROM snapshot)
      WHERE pos <= 50 GROUP BY user_id) o
FULL JOIN (SELECT user_id, count(*) AS n FROM
             (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS pos FROM recharges)
           WHERE pos <= 50 GROUP BY user_id) r ON r.user_id = o.user_id"""
)


def search_rows(spark: SparkSession, folder: str, text: str = "", status: str = "", city: str = "") -> DataFrame:
    """Station ids matching a text search with status and city filters."""
    session.prepare(spark)
    return reports.search_rows(Tables(spark, folder).stations, text, status, city)


SEARCH_ROWS_SQL = "SELECT id AS station_id FROM stations"


def region_facets(spark: SparkSession, folder: str, province: str = "", city: str = "",
                  district: str = "") -> DataFrame:
    """Distinct values of the first unchosen region level, with station counts."""
    session.prepare(spark)
    return reports.region_facets(Tables(spark, folder).stations, province, city, district)


REGION_FACETS_SQL = """
SELECT 'province' AS level, CASE WHEN v = '' THEN 'unclassified' ELSE v END AS value,
       CAST(row_number() OVER (ORDER BY v = '', v) AS INTEGER) AS pos, n AS stations
FROM (SELECT coalesce(trim(province), '') AS v, count(*) AS n FROM stations GROUP BY 1)"""


# ---------------------------------------------------------------------------
# Audits


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows breaking schema and business constraints."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return audits.audit_constraints(t.app_users, t.stations, t.piles, t.recharges, t.pricing_rules,
                                    t.pricing_periods)


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent does not exist, per relationship."""
    t, snap = _inputs(spark, folder)
    return audits.audit_foreign_keys(t.piles, t.stations, t.recharges, t.app_users, t.pricing_rules,
                                     t.pricing_periods, snap)


AUDIT_FOREIGN_KEYS_SQL = with_snapshot(
    """SELECT 'piles.station_id' AS relationship, id AS child_id, station_id AS parent_id FROM piles
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION ALL SELECT 'recharges.user_id', id, user_id FROM recharges
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL SELECT 'pricing_rules.station_id', station_id, station_id FROM pricing_rules
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION ALL SELECT 'pricing_periods.station_id', id, station_id FROM pricing_periods
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION ALL SELECT 'charge_orders.user_id', id, user_id FROM snapshot
  WHERE user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)
UNION ALL SELECT 'charge_orders.pile_id', id, pile_id FROM snapshot
  WHERE pile_id NOT IN (SELECT id FROM piles WHERE id IS NOT NULL)"""
)


def audit_active_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Users or piles holding more than one active order."""
    _, snap = _inputs(spark, folder)
    return audits.audit_active_orders(snap)


AUDIT_ACTIVE_ORDERS_SQL = with_snapshot(
    """SELECT 'user' AS kind, user_id AS entity_id, count(*) AS active_count, min(id) AS min_order_id,
       max(id) AS max_order_id
FROM snapshot WHERE status IN ('reserved','charging','awaiting_payment') GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'pile', pile_id, count(*), min(id), max(id)
FROM snapshot WHERE status IN ('reserved','charging','awaiting_payment') GROUP BY pile_id HAVING count(*) > 1"""
)


def audit_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid tariff periods: bad ranges, unknown types, negative prices and overlaps."""
    session.prepare(spark)
    return audits.tariff_violations(Tables(spark, folder).pricing_periods)


AUDIT_TARIFFS_SQL = """
WITH p AS (SELECT *, lag(end_minute) OVER (PARTITION BY station_id ORDER BY start_minute, id) AS prev_end
           FROM pricing_periods)
SELECT id AS period_id, station_id, 'range' AS rule FROM p
  WHERE NOT coalesce(start_minute >= 0 AND start_minute < end_minute AND end_minute <= 1440, false)
UNION ALL SELECT id, station_id, 'type' FROM p WHERE NOT coalesce(period_type IN ('peak','flat','valley'), false)
UNION ALL SELECT id, station_id, 'price' FROM p WHERE price_per_kwh < 0
UNION ALL SELECT id, station_id, 'overlap' FROM p WHERE start_minute < prev_end"""


def diff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Exported orders that cleaning changes or drops: the raw rows against the rows as the order snapshot has them."""
    t, snap = _inputs(spark, folder)
    shown = ("id", "user_id", "pile_id", "status", "energy_kwh", "amount")
    return audits.diff_tables(t.charge_orders.select(*shown), snap.select(*[F.col(c).cast("string").alias(c) for c in shown]))
