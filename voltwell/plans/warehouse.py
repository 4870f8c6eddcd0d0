"""Warehouse jobs: cleaned order detail, dimensions, counters and the ten marts.

Each function takes ``(spark, folder)`` and returns the named table.  The
reference SQL constants beside them state the same result in DuckDB SQL over
the raw tables and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwell import session
from voltwell.operators import marts, orders
from voltwell.plans.oracle_sql import with_detail, with_snapshot
from voltwell.sources import batch
from voltwell.sources.tables import Tables


class WarehouseInputs:
    """The cleaned detail and dimensions that every mart reads."""

    def __init__(self, spark: SparkSession, folder: str):
        session.prepare(spark)
        t = Tables(spark, folder)
        self.raw = t.charge_orders
        self.users = t.app_users
        self.piles = t.piles
        self.stations = t.stations
        self.detail = orders.order_detail(self.raw, self.users, self.piles, self.stations)
        self.sessions = orders.sessions_of(self.detail)
        self.stations_clean = orders.clean_stations(self.stations)
        self.piles_clean = orders.clean_piles(self.piles)

    def quality(self) -> DataFrame:
        return orders.quality_counters(self.raw, self.detail)

    def user_summary(self) -> DataFrame:
        return marts.user_summary(self.users, self.sessions)

    def station_summary(self) -> DataFrame:
        return marts.station_summary(self.stations_clean, self.sessions)


# ---------------------------------------------------------------------------
# Cleaning


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, valid orders, one row per id, unknown users and piles kept."""
    session.prepare(spark)
    return orders.order_snapshot(Tables(spark, folder).charge_orders)


ORDER_SNAPSHOT_SQL = with_snapshot(
    "SELECT id, user_id, pile_id, status, timezone('UTC', created_at) AS created_at, "
    "timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at, energy_kwh, amount, "
    "occupancy_fee, platform, soc FROM snapshot"
)


def order_detail_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleaned, deduplicated and enriched charge detail (UTC+8 wall-clock times)."""
    return batch.written(spark, "cleaned", {"charge_detail": WarehouseInputs(spark, folder).detail})["charge_detail"]


ORDER_DETAIL_CLEAN_SQL = with_detail("SELECT * FROM detail")


def dimension_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned stations, piles and users; returns the stations with pile counts.  A broken rule is an error."""
    session.prepare(spark)
    t = Tables(spark, folder)
    orders.require_sound_dimensions(t.stations, t.piles, t.app_users)
    tables = batch.written(spark, "cleaned", orders.clean_dimensions(t.stations, t.piles, t.app_users))
    return orders.stations_with_piles(tables["stations"], tables["piles"])


DIMENSION_CLEAN_SQL = """
SELECT s.id AS station_id, trim(s.name) AS station_name,
       CASE WHEN coalesce(trim(s.city), '') = '' THEN 'unknown' ELSE trim(s.city) END AS station_area,
       s.address, (SELECT count(*) FROM piles p WHERE p.station_id = s.id) AS pile_count
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM stations WHERE id IS NULL OR trim(name) = '' OR length(trim(name)) > 100
                  OR length(CASE WHEN coalesce(trim(city), '') = '' THEN 'unknown' ELSE trim(city) END) > 50)
  AND NOT EXISTS (SELECT 1 FROM piles WHERE id IS NULL OR coalesce(trim(type), '') = '' OR length(trim(type)) > 20
                  OR station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL))
  AND NOT EXISTS (SELECT 1 FROM app_users WHERE id IS NULL)
  AND (SELECT count(*) - count(DISTINCT id) FROM stations) = 0
  AND (SELECT count(*) - count(DISTINCT id) FROM piles) = 0
  AND (SELECT count(*) - count(DISTINCT id) FROM app_users) = 0
"""


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and rejected order counts; sessions with platform or SOC."""
    return WarehouseInputs(spark, folder).quality()


QUALITY_COUNTERS_SQL = with_detail("SELECT * FROM quality")


def basic_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier job's looser clean with orphans kept."""
    session.prepare(spark)
    t = Tables(spark, folder)
    return orders.basic_clean_orders(t.charge_orders, t.piles, t.stations)


# ---------------------------------------------------------------------------
# Summaries and marts


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user session count, kWh, mean kWh and fee (zeros without sessions)."""
    return WarehouseInputs(spark, folder).user_summary()



def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-row headline figures."""
    w = WarehouseInputs(spark, folder)
    return marts.kpi_from_detail(w.detail, w.raw, w.stations_clean)



def user_level_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Users per usage level."""
    return marts.user_level_dist(WarehouseInputs(spark, folder).user_summary())



def user_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Per-level means on four dimensions scaled 0-100 across levels."""
    return marts.user_radar(WarehouseInputs(spark, folder).user_summary())



def platform_dist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct charging users per app platform."""
    return marts.platform_dist(WarehouseInputs(spark, folder).sessions)



def hour_trend(spark: SparkSession, folder: str) -> DataFrame:
    """24 hourly rows of sessions and kWh with a peak flag."""
    return marts.hour_trend(marts.hour_summary(WarehouseInputs(spark, folder).sessions))



def pile_type_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per pile type utilisation, kWh per pile per day and fee per kWh."""
    w = WarehouseInputs(spark, folder)
    return marts.pile_type_efficiency(w.piles_clean, w.sessions)



def week_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday versus weekend sessions, kWh and share."""
    return marts.week_compare(WarehouseInputs(spark, folder).sessions)



def soc_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by start-SOC band with shares."""
    return marts.soc_distribution(WarehouseInputs(spark, folder).sessions)



def area_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost (0.6 per kWh), profit and margin per area."""
    return marts.area_profit(WarehouseInputs(spark, folder).sessions)



def station_topn(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest stations with load relative to the busiest."""
    return marts.station_topn(WarehouseInputs(spark, folder).station_summary())



def area_revenue_top(spark: SparkSession, folder: str) -> DataFrame:
    """Ten areas with the highest revenue."""
    return marts.area_revenue_top(marts.area_profit(WarehouseInputs(spark, folder).sessions))



def peak_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hour, its ratio to the mean, overloaded stations and the lead station."""
    w = WarehouseInputs(spark, folder)
    trend = marts.hour_trend(marts.hour_summary(w.sessions))
    return marts.peak_summary(trend, marts.station_topn(w.station_summary()))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of users by their first charge, and how many come back."""
    session.checkpoint_dir(spark)
    return marts.user_retention(WarehouseInputs(spark, folder).sessions)
