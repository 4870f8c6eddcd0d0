"""Geographic jobs: regions, containment, nearby stations, proximity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwell import session
from voltwell.operators import geo, orders, sessions
from voltwell.sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def region_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Named polygon regions with id, short name, centre and bounding box."""
    return geo.region_bounds(_tables(spark, folder).region_shapes)


def assign_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region of each station by point-in-polygon, preferring its stated province."""
    t = _tables(spark, folder)
    return geo.assign_region(t.stations, t.region_shapes)


def region_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations, stations needing attention and unlocated stations per region."""
    t = _tables(spark, folder)
    return geo.region_station_counts(t.stations, t.piles, t.region_shapes)


def region_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Charging demand and chargers per region, of the operator's stations and of the public session sites."""
    t = _tables(spark, folder)
    detail = orders.order_detail(t.charge_orders, t.app_users, t.piles, t.stations)
    return geo.region_demand(t.stations, t.piles, orders.sessions_of(detail), sessions.station_registry(t.site_registry), t.address_anchors,
                             sessions.clean_sessions(t.session_log, t.site_registry), t.region_shapes)


def nearby_stations(spark: SparkSession, folder: str, lon: float = 110.5, lat: float = 28.0,
                    max_km: float = 300.0, **filters) -> DataFrame:
    """Stations near a point, nearest first."""
    t = _tables(spark, folder)
    return geo.nearby_stations(t.stations, t.piles, lon=lon, lat=lat, max_km=max_km, **filters)


NEARBY_STATIONS_SQL = """
WITH s AS (
  SELECT id AS station_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(latitude - 28.0) / 2), 2)
           + cos(radians(28.0)) * cos(radians(latitude)) * pow(sin(radians(longitude - 110.5) / 2), 2)))) AS km
  FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
i AS (SELECT station_id, count(*) AS n FROM piles WHERE status = 'idle' GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY km, s.station_id) AS INTEGER) AS pos, s.station_id, km,
       coalesce(i.n, 0) AS idle_piles
FROM s LEFT JOIN i ON i.station_id = s.station_id WHERE km >= 0 AND km <= 300"""


def proximity_edges(spark: SparkSession, folder: str, max_km: float = 150.0, max_degree: int = 3) -> DataFrame:
    """Degree-capped proximity graph between stations."""
    t = _tables(spark, folder)
    session.checkpoint_dir(spark)
    return geo.proximity_edges(t.stations, max_km, max_degree)


def display_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Stable points on the map for stations and for the sites of the session dataset."""
    t = _tables(spark, folder)
    sites = geo.site_anchors(sessions.station_registry(t.site_registry), t.address_anchors)
    return geo.display_coordinates(geo.station_anchors(t.stations).union(sites))
