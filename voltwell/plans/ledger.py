"""Billing, settlement and change-log jobs over the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell import session
from voltwell.functions.timeparse import utc_literal
from voltwell.operators import audits, billing, changes, log_billing as bills, orders, reports
from voltwell.plans.oracle_sql import ts_instant, with_snapshot
from voltwell.sources import batch, event_log
from voltwell.sources.tables import Tables

#: Moment the point-in-time jobs are taken at unless told otherwise (UTC).
DEFAULT_NOW = "2027-01-01 00:00:00"


def _inputs(spark: SparkSession, folder: str):
    session.prepare(spark)
    t = Tables(spark, folder)
    return t, orders.order_snapshot(t.charge_orders)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return event_log.parse_event_log(Tables(spark, folder).request_log)


def price_at(spark: SparkSession, folder: str) -> DataFrame:
    """Energy price in force at each started order's local start minute."""
    t, snap = _inputs(spark, folder)
    return billing.price_at(snap, t.piles, t.stations, t.pricing_rules, t.pricing_periods)


PRICE_AT_SQL = with_snapshot(
    """SELECT o.id AS order_id, st.id AS station_id,
       CAST(((epoch(o.started_at)::BIGINT + 28800) % 86400) // 60 AS INTEGER) AS minute_of_day,
       coalesce(pp.price_per_kwh, st.price_per_kwh) AS price_per_kwh,
       CASE WHEN pp.price_per_kwh IS NOT NULL THEN 'period' ELSE 'fixed' END AS source
FROM snapshot o JOIN piles p ON p.id = o.pile_id JOIN stations st ON st.id = p.station_id
LEFT JOIN LATERAL (
  SELECT q.price_per_kwh FROM pricing_periods q JOIN pricing_rules r ON r.station_id = q.station_id AND r.enabled
  WHERE q.station_id = st.id AND q.start_minute <= ((epoch(o.started_at)::BIGINT + 28800) % 86400) // 60
    AND ((epoch(o.started_at)::BIGINT + 28800) % 86400) // 60 < q.end_minute
  ORDER BY q.start_minute DESC, q.id DESC LIMIT 1) pp ON true
WHERE o.started_at IS NOT NULL"""
)


def tou_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Finished charges split over tariff prices: seconds, kWh and cost per price."""
    t, snap = _inputs(spark, folder)
    return billing.tou_cost(snap, t.piles, t.stations, t.pricing_rules, t.pricing_periods)


def final_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed billed energy and amount of every finished order."""
    t, snap = _inputs(spark, folder)
    return billing.final_bill(snap, t.piles, t.stations, t.pricing_rules, t.pricing_periods)


def running_bill(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Elapsed time, energy and cost of active orders at ``now``."""
    t, snap = _inputs(spark, folder)
    return billing.running_bill(snap, t.piles, t.stations, t.pricing_rules, t.pricing_periods, utc_literal(now))


def tariff_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Billed energy and revenue per station, month and kind of tariff period."""
    t, snap = _inputs(spark, folder)
    return billing.tariff_revenue_mix(snap, t.piles, t.stations, t.pricing_rules, t.pricing_periods)


def occupancy_fee(spark: SparkSession, folder: str, settled_at: str = DEFAULT_NOW) -> DataFrame:
    """Idle-occupancy fee owed by awaiting orders at settlement time."""
    t, snap = _inputs(spark, folder)
    return billing.occupancy_fee(snap, t.piles, t.pricing_rules, utc_literal(settled_at))


OCCUPANCY_FEE_SQL = with_snapshot(
    f"""SELECT o.id AS order_id, m.minutes AS idle_minutes,
       CAST(coalesce(CASE WHEN r.occupancy_fee_cap > 0
                          THEN least(round(greatest(0, m.minutes - r.free_move_minutes) * r.occupancy_fee_per_minute, 2),
                                     r.occupancy_fee_cap)
                          ELSE round(greatest(0, m.minutes - r.free_move_minutes) * r.occupancy_fee_per_minute, 2) END,
                     0) AS DECIMAL(18,2)) AS fee
FROM snapshot o
CROSS JOIN LATERAL (SELECT CAST(greatest(0, floor((epoch(TIMESTAMPTZ '{DEFAULT_NOW}+00') - epoch(o.ended_at)) / 60))
                                AS BIGINT) AS minutes) m
LEFT JOIN piles p ON p.id = o.pile_id LEFT JOIN pricing_rules r ON r.station_id = p.station_id
WHERE o.status = 'awaiting_payment' AND o.ended_at IS NOT NULL"""
)


def settle_orders(spark: SparkSession, folder: str, settled_at: str = DEFAULT_NOW, target: str | None = None) -> DataFrame:
    """Settle awaiting orders whose owner's wallet covers amount plus fee.

    The outcome and the updated orders and users are written below ``target`` (by default a new shared folder).
    """
    t, snap = _inputs(spark, folder)
    target = target or batch.output_folder(spark, "settlement")
    fees = billing.occupancy_fee(snap, t.piles, t.pricing_rules, utc_literal(settled_at))
    written = batch.write_layers({"outcome": billing.settle_orders(snap, t.app_users, fees)}, target)
    outcome = spark.read.parquet(written["outcome"])
    batch.write_layers(billing.apply_settlement(snap, t.app_users, outcome), target)
    return outcome


def wallet_recharges(events: DataFrame) -> DataFrame:
    """wallet.recharge events (one per message id) with user and amount."""
    ev = event_log.first_per_message(events.filter(F.col("type") == "wallet.recharge"))
    return ev.select(
        "msg_id", "seq", "at", "user_id",
        F.get_json_object(F.col("payload"), "$.amount").try_cast("decimal(18,2)").alias("amount"),
    )


WALLET_LEDGER_SQL = f"""
WITH env AS (
  SELECT seq, json_extract_string(line, '$.id') AS msg_id, json_extract_string(line, '$.type') AS type,
         json_extract(line, '$.payload') AS payload
  FROM request_log WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
ok AS (SELECT * FROM env WHERE coalesce(msg_id, '') <> '' AND type = 'wallet.recharge'
                           AND (payload IS NULL OR json_type(payload) = 'OBJECT')),
ev AS (
  SELECT msg_id, seq, {ts_instant("json_extract_string(payload, '$.at')")} AS at_ts,
         TRY_CAST(json_extract_string(payload, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(18,2)) AS amount
  FROM ok QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY seq) = 1),
j AS (SELECT ev.*, u.wallet_balance, coalesce(ev.amount > 0 AND u.wallet_balance IS NOT NULL, false) AS accepted
      FROM ev LEFT JOIN app_users u ON u.id = ev.user_id),
r AS (SELECT *, wallet_balance + sum(CASE WHEN accepted THEN amount ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY at_ts NULLS FIRST, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM j)
SELECT msg_id, user_id, amount, accepted,
       CAST(CASE WHEN accepted THEN after - amount ELSE after END AS DECIMAL(18,2)) AS balance_before,
       CAST(after AS DECIMAL(18,2)) AS balance_after
FROM r"""


def wallet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Top-ups from the request log applied to wallets, with balances."""
    t = Tables(spark, folder)
    return billing.wallet_ledger(t.app_users, wallet_recharges(_events(spark, folder)))


def pile_usage_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed charge counts and minutes per pile."""
    t, snap = _inputs(spark, folder)
    return billing.pile_usage_counters(t.piles, snap)


PILE_USAGE_COUNTERS_SQL = with_snapshot(
    """SELECT p.id AS pile_id, count(o.id) AS charge_count,
       CAST(coalesce(sum(CASE WHEN o.id IS NOT NULL THEN greatest(1, floor((epoch(o.ended_at) - epoch(o.started_at)) / 60)) END), 0) AS BIGINT)
         AS charge_minutes,
       p.charge_count AS stored_count, p.total_charge_minutes AS stored_minutes
FROM piles p LEFT JOIN snapshot o ON o.pile_id = p.id AND o.started_at IS NOT NULL AND o.ended_at IS NOT NULL
GROUP BY p.id, p.charge_count, p.total_charge_minutes"""
)


def expire_reservations(spark: SparkSession, folder: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Reservations older than fifteen minutes at ``now`` become cancelled."""
    _, snap = _inputs(spark, folder)
    return billing.expire_reservations(snap, utc_literal(now))


EXPIRE_RESERVATIONS_SQL = with_snapshot(
    f"""SELECT id AS order_id,
       CASE WHEN created_at < TIMESTAMPTZ '{DEFAULT_NOW}+00' - INTERVAL 15 MINUTE THEN 'cancelled' ELSE 'reserved' END
         AS status,
       created_at < TIMESTAMPTZ '{DEFAULT_NOW}+00' - INTERVAL 15 MINUTE AS timed_out
FROM snapshot WHERE status = 'reserved'"""
)


# ---------------------------------------------------------------------------
# Change log


def parse_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the well-formed request-log lines."""
    return _events(spark, folder)


def event_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed request-log lines with their reason."""
    session.prepare(spark)
    return event_log.rejected_lines(Tables(spark, folder).request_log)


def replay_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Final lifecycle state per order from the log."""
    return changes.replay_order_events(_events(spark, folder))


_POS = "(CAST(epoch_us(at_ts) AS HUGEINT) * 100000000 + seq)"


def _at(pos: str) -> str:
    return f"make_timestamp(CAST({pos} // 100000000 AS BIGINT))"


REPLAY_ORDER_EVENTS_SQL = f"""
WITH env AS (
  SELECT seq, json_extract_string(line, '$.id') AS msg_id, json_extract_string(line, '$.type') AS type,
         json_extract(line, '$.payload') AS payload
  FROM request_log WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
ok AS (SELECT * FROM env WHERE coalesce(msg_id, '') <> '' AND coalesce(type, '') <> ''
                           AND (payload IS NULL OR json_type(payload) = 'OBJECT')),
ev AS (
  SELECT msg_id, seq, type, TRY_CAST(json_extract_string(payload, '$.order_id') AS BIGINT) AS order_id,
         {ts_instant("json_extract_string(payload, '$.at')")} AS at_ts
  FROM ok WHERE type IN ('order.reserve', 'order.start', 'order.stop', 'order.settle', 'order.cancel')),
firsts AS (SELECT * FROM ev WHERE order_id IS NOT NULL AND at_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY seq) = 1),
p AS (SELECT order_id, type, {_POS} AS pos FROM firsts),
a AS (SELECT order_id, count(*) AS n, min(pos) FILTER (WHERE type = 'order.reserve') AS reserve FROM p GROUP BY 1),
b AS (SELECT a.*, (SELECT min(pos) FROM p WHERE p.order_id = a.order_id AND p.type IN ('order.start', 'order.cancel')
                   AND p.pos > a.reserve) AS nxt FROM a),
c AS (SELECT b.*, (SELECT min(type) FROM p WHERE p.order_id = b.order_id AND p.pos = b.nxt) AS nxt_type FROM b),
d AS (SELECT c.*, CASE WHEN nxt_type = 'order.start' THEN nxt END AS start,
             CASE WHEN nxt_type = 'order.cancel' THEN nxt END AS cancel FROM c),
e AS (SELECT d.*, (SELECT min(pos) FROM p WHERE p.order_id = d.order_id AND p.type = 'order.stop'
                   AND p.pos > d.start) AS stop FROM d),
f AS (SELECT e.*, (SELECT min(pos) FROM p WHERE p.order_id = e.order_id AND p.type = 'order.settle'
                   AND p.pos > e.stop) AS settle FROM e)
SELECT order_id,
       CASE WHEN settle IS NOT NULL THEN 'completed' WHEN stop IS NOT NULL THEN 'awaiting_payment'
            WHEN start IS NOT NULL THEN 'charging' WHEN cancel IS NOT NULL THEN 'cancelled'
            WHEN reserve IS NOT NULL THEN 'reserved' END AS status,
       {_at("reserve")} AS reserved_at, {_at("start")} AS started_at, {_at("stop")} AS stopped_at,
       {_at("settle")} AS settled_at, {_at("cancel")} AS cancelled_at,
       n - (CASE WHEN reserve IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN start IS NOT NULL THEN 1 ELSE 0 END
            + CASE WHEN cancel IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN stop IS NOT NULL THEN 1 ELSE 0 END
            + CASE WHEN settle IS NOT NULL THEN 1 ELSE 0 END) AS rejected
FROM f"""


def merge_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rules and period sets after the admin pricing changes in the log; returns the periods."""
    t = Tables(spark, folder)
    # Written first, so that the log is parsed once for both tables.
    made = batch.written(spark, "tariffs", {"changes": changes.pricing_changes(_events(spark, folder))})["changes"]
    return batch.written(spark, "tariffs", {"rules": changes.merge_tariff_rules(t.pricing_rules, made),
                                            "periods": changes.merge_tariff_periods(t.pricing_periods, made)})["periods"]


def merge_tariff_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pricing rules after the admin pricing changes in the log."""
    t = Tables(spark, folder)
    return changes.merge_tariff_rules(t.pricing_rules, changes.pricing_changes(_events(spark, folder)))


def merge_dimension_changes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Piles after admin updates and status changes (charging piles refuse them).

    The merged piles, stations and users are written below ``target`` (by default a new shared folder).
    """
    t, events = Tables(spark, folder), _events(spark, folder)
    merged = {"piles": changes.merge_piles(t.piles, events), "stations": changes.merge_stations(t.stations, events),
              "users": changes.merge_users(t.app_users, events)}
    written = batch.write_layers(merged, target or batch.output_folder(spark, "merged"))
    return spark.read.parquet(written["piles"]).select(
        F.col("id").alias("pile_id"), "station_id", F.col("type").alias("pile_type"), "power_kw", "status")


def merged_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations after the admin updates in the request log."""
    return changes.merge_stations(Tables(spark, folder).stations, _events(spark, folder))


def merged_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users after the freezes and releases in the request log."""
    merged = changes.merge_users(Tables(spark, folder).app_users, _events(spark, folder))
    return merged.select("id", "phone", "nickname", "wallet_balance", "status", "created_at", "updates", "updated_at")


def reconcile_log_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the request log and the order export disagree on."""
    _, snap = _inputs(spark, folder)
    return audits.log_differences(changes.replay_order_events(_events(spark, folder)), snap)


def log_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Bills of the charges in the request log, by the tariff at their stop and the occupancy rule at their settlement."""
    t = Tables(spark, folder)
    session.checkpoint_dir(spark)
    # Written first, so that the log is parsed once for orders, piles and tariffs.
    kinds = (*changes.ORDER_EVENTS, "admin.pile.update", "admin.pile.status", "admin.station.update", "admin.pricing.set")
    events = batch.written(spark, "billing", {"events": _events(spark, folder).filter(F.col("type").isin(*kinds))})["events"]
    return bills.log_billing(events, t.stations, t.piles, t.pricing_rules, t.pricing_periods)


def provision_piles(spark: SparkSession, folder: str, per_station: int = 4) -> DataFrame:
    """Default piles for stations that have none."""
    session.prepare(spark)
    t = Tables(spark, folder)
    made = changes.provision_piles(t.stations, t.piles, per_station)
    return made.select("code", "station_id", "pile_type", "power_kw", "status")


PROVISION_PILES_SQL = """
SELECT 'ST' || s.id::VARCHAR || '-P' || lpad(n::VARCHAR, 3, '0') AS code, s.id AS station_id, 'fast' AS pile_type,
       CAST(60 AS DECIMAL(18,3)) AS power_kw, 'idle' AS status
FROM stations s CROSS JOIN range(1, 5) r(n)
WHERE s.id NOT IN (SELECT station_id FROM piles WHERE station_id IS NOT NULL)"""


def cascade_delete(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stations that may be deleted, removed with their piles, rules and periods.

    What remains of the four tables is written below ``target`` (by default a new shared folder).
    """
    t, snap = _inputs(spark, folder)
    # Written first, so that the orders are cleaned once for all tables.
    state = batch.written(spark, "deletion", {"state": reports.station_deletability(t.stations, t.piles, snap)})["state"]
    tables = changes.cascade_delete(state, t.stations, t.piles, t.pricing_rules, t.pricing_periods)
    written = batch.write_layers(tables, target or batch.output_folder(spark, "deletion"))
    return spark.read.parquet(written["removed"])
