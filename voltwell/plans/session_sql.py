"""Reference SQL (DuckDB dialect) for the session-dataset and load-series jobs.

Tests run these over the raw tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from voltwell.plans.oracle_sql import with_snapshot

_TRIM = r"regexp_replace(coalesce({c}, ''), '^[ \t]+|[ \t]+$', '', 'g')"
_FIELDS = ("station_id", "name", "address", "location_id", "station_type", "device_count")

REGISTRY_CTES = f"""
reg_rows AS (
  SELECT DISTINCT {', '.join(_TRIM.format(c=c) + ' AS ' + c for c in _FIELDS)} FROM site_registry),
reg_kept AS (SELECT * FROM reg_rows WHERE NOT ({' AND '.join(f"{c} = ''" for c in _FIELDS)})),
reg_ok AS (SELECT * FROM reg_kept
           WHERE regexp_full_match(station_id, '[0-9]+') AND regexp_full_match(device_count, '[0-9]+')),
registry AS (
  SELECT station_id, name, address, location_id, station_type, CAST(device_count AS INTEGER) AS capacity
  FROM reg_ok WHERE station_id IN (SELECT station_id FROM reg_ok GROUP BY 1 HAVING count(*) = 1))"""


def _shift(col: str) -> str:
    s = f"trim({col})"
    year = f"substr({s}, 1, 4)"
    return (f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND {year} IN ('0014', '2014', '0015', '2015', '2024', '2025') THEN TRY_CAST("
            f"CASE {year} WHEN '0014' THEN '2024' WHEN '2014' THEN '2024' WHEN '0015' THEN '2025' "
            f"WHEN '2015' THEN '2025' ELSE {year} END || '-' || substr({s}, 6, 5) || ' ' || substr({s}, 12, 8) "
            f"AS TIMESTAMP) END)")


CLEAN_CTES = REGISTRY_CTES + f""",
log_rows AS (SELECT DISTINCT * FROM session_log),
log_ids AS (SELECT sessionId, count(*) AS copies FROM log_rows GROUP BY 1),
typed AS (
  SELECT r.*, i.copies, {_shift('r.created')} AS c, {_shift('r.ended')} AS e, trim(r.stationId) AS st
  FROM log_rows r JOIN log_ids i USING (sessionId)),
clean AS (
  SELECT t.sessionId AS session_id, t.st AS station_id, t.c AS created, t.e AS ended, t.kwhTotal AS kwh,
         (epoch(t.e) - epoch(t.c)) / 3600.0 AS duration_hours, strftime(t.c, '%a') AS weekday
  FROM typed t JOIN registry g ON g.station_id = t.st
  WHERE t.copies = 1 AND t.created IS NOT NULL AND t.ended IS NOT NULL AND t.kwhTotal IS NOT NULL
    AND t.c IS NOT NULL AND t.e IS NOT NULL AND t.e > t.c AND t.kwhTotal >= 0 AND g.capacity > 0
    AND t.chargeTimeHrs IS NOT NULL AND abs(t.chargeTimeHrs - (epoch(t.e) - epoch(t.c)) / 3600.0) <= 1.0 / 60)"""

STATION_REGISTRY_SQL = "WITH " + REGISTRY_CTES + "\nSELECT * FROM registry"

CLEAN_SESSIONS_SQL = "WITH " + CLEAN_CTES + "\nSELECT * FROM clean"

SESSION_PROFILE_SQL = "WITH " + CLEAN_CTES + """
SELECT count(*) AS sessions, count(DISTINCT station_id) AS stations, min(created) AS first_created,
       max(ended) AS last_ended, count(*) FILTER (WHERE kwh = 0) AS zero_kwh,
       count(*) FILTER (WHERE duration_hours > 24) AS over_24h,
       (SELECT count(*) FROM session_log) - (SELECT count(*) FROM session_log
          WHERE sessionId IN (SELECT session_id FROM clean)) AS rejected,
       count(DISTINCT duration_hours) AS distinct_durations
FROM clean"""

PANEL_CTES = CLEAN_CTES + """,
secs AS (SELECT station_id, kwh, CAST(epoch(created) AS BIGINT) AS s, CAST(epoch(ended) AS BIGINT) AS e FROM clean),
pieces AS (SELECT station_id, kwh, s, e, unnest(generate_series((s // 3600) * 3600, ((e - 1) // 3600) * 3600, 3600)) AS h
           FROM secs),
cells AS (
  SELECT station_id, h, sum(kwh * (least(e, h + 3600) - greatest(s, h)) / (e - s)) AS energy_kwh,
         sum((least(e, h + 3600) - greatest(s, h)) / 3600.0) AS avg_occupied,
         CAST(count(*) FILTER (WHERE s <= h AND h < e) AS DOUBLE) AS occupied_at_start, max(e) AS last_end
  FROM pieces GROUP BY 1, 2),
spans AS (SELECT station_id, min(s) AS lo, max(e) AS hi FROM secs GROUP BY 1),
spine AS (SELECT station_id, unnest(generate_series((lo // 3600) * 3600, CAST(ceil(hi / 3600.0) AS BIGINT) * 3600 - 3600,
                                                     3600)) AS h FROM spans),
g AS (SELECT min(s) AS glo, max(e) AS ghi FROM secs),
panel AS (
SELECT sp.station_id, make_timestamp(sp.h * 1000000) AS hour, coalesce(c.energy_kwh, 0.0) AS energy_kwh,
       coalesce(c.avg_occupied, 0.0) AS avg_occupied, coalesce(c.occupied_at_start, 0.0) AS occupied_at_start,
       make_timestamp(greatest(sp.h + 3600, coalesce(c.last_end, sp.h + 3600)) * 1000000) AS label_available_at,
       (sp.h >= g.glo AND sp.h + 3600 <= g.ghi) AS evaluable
FROM spine sp LEFT JOIN cells c USING (station_id, h) CROSS JOIN g)"""

HOURLY_PANEL_SQL = "WITH " + PANEL_CTES + "\nSELECT * FROM panel"

TIME_SPLIT_SQL = "WITH " + PANEL_CTES + """,
hours AS (SELECT DISTINCT hour FROM panel),
ranked AS (SELECT hour, row_number() OVER (ORDER BY hour) AS i, count(*) OVER () AS t FROM hours)
SELECT hour, CASE WHEN i <= floor(t * 0.7) THEN 'train' WHEN i <= floor(t * 0.7) + floor(t * 0.1) THEN 'val'
                  ELSE 'test' END AS split
FROM ranked"""

CALENDAR_FEATURES_SQL = "WITH " + PANEL_CTES + """
SELECT station_id, hour, sin(2 * pi() * hour(hour) / 24) AS hour_sin, cos(2 * pi() * hour(hour) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(hour) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(hour) - 1) / 7) AS dow_cos,
       isodow(hour) >= 6 AS is_weekend, false AS is_holiday
FROM panel"""

SCALE_FEATURES_SQL = "WITH " + PANEL_CTES + """,
stats AS (SELECT avg(ln(1 + energy_kwh)) AS mu, stddev_pop(ln(1 + energy_kwh)) AS sd FROM panel
          WHERE hour < TIMESTAMP '2025-08-01 00:00:00')
SELECT station_id, hour, (ln(1 + energy_kwh) - mu) / (sd + 1e-6) AS energy_z FROM panel CROSS JOIN stats"""



_NOW = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

INTERVAL_CTES = f"""
iv AS (
  SELECT o.id AS order_id, p.station_id, o.pile_id, o.started_at AS start_at,
         coalesce(o.ended_at, CASE WHEN o.status = 'charging' THEN date_trunc('hour', {_NOW}) END) AS end_at,
         CAST(coalesce(o.energy_kwh, 0) AS DOUBLE) AS energy_kwh
  FROM snapshot o JOIN piles p ON p.id = o.pile_id
  WHERE o.started_at IS NOT NULL),
kept AS (SELECT * FROM iv WHERE end_at IS NOT NULL AND end_at > start_at)"""

ORDER_INTERVALS_SQL = with_snapshot(
    "SELECT order_id, station_id, pile_id, timezone('UTC', start_at) AS start_at, timezone('UTC', end_at) AS end_at, "
    "energy_kwh FROM kept", INTERVAL_CTES)

HOURLY_LOAD_GRID_SQL = with_snapshot("""
SELECT sp.station_id, make_timestamp(sp.h * 1000000) AS hour, coalesce(c.energy_kwh, 0.0) AS energy_kwh,
       coalesce(c.pile_hours, 0.0) AS pile_hours,
       least(1.0, greatest(0.0, coalesce(c.pile_hours, 0.0) / greatest(coalesce(n.piles, 0), 1))) AS busy_ratio
FROM (SELECT st.id AS station_id, unnest(generate_series(b.lo, b.hi, 3600)) AS h FROM stations st CROSS JOIN bounds b) sp
LEFT JOIN cells c USING (station_id, h)
LEFT JOIN (SELECT station_id, count(*) AS piles FROM piles GROUP BY 1) n USING (station_id)""",
    INTERVAL_CTES + """,
secs AS (SELECT station_id, energy_kwh, CAST(epoch(start_at) AS BIGINT) AS s, CAST(epoch(end_at) AS BIGINT) AS e FROM kept),
pieces AS (SELECT station_id, energy_kwh, s, e,
                  unnest(generate_series((s // 3600) * 3600, ((e - 1) // 3600) * 3600, 3600)) AS h FROM secs),
cells AS (SELECT station_id, h, sum(energy_kwh * (least(e, h + 3600) - greatest(s, h)) / (e - s)) AS energy_kwh,
                 sum((least(e, h + 3600) - greatest(s, h)) / 3600.0) AS pile_hours FROM pieces GROUP BY 1, 2),
bounds AS (SELECT (min(s) // 3600) * 3600 AS lo, (max(e) // 3600) * 3600 AS hi FROM secs)""")

SLIDING_SAMPLES_SQL = "WITH " + PANEL_CTES + """,
hours AS (SELECT DISTINCT hour FROM panel),
ranked AS (SELECT hour, row_number() OVER (ORDER BY hour) AS i, count(*) OVER () AS t FROM hours),
split AS (SELECT hour, CASE WHEN i <= floor(t * 0.7) THEN 'train' WHEN i <= floor(t * 0.7) + floor(t * 0.1) THEN 'val'
                            ELSE 'test' END AS split FROM ranked),
panel_spans AS (SELECT station_id, min(hour) AS lo, max(hour) AS hi FROM panel GROUP BY 1)
SELECT p.station_id, p.hour AS origin, a.split
FROM panel p JOIN panel_spans s USING (station_id)
JOIN split a ON a.hour = p.hour - INTERVAL 24 HOUR
JOIN split b ON b.hour = p.hour + INTERVAL 23 HOUR
WHERE p.hour - INTERVAL 24 HOUR >= s.lo AND p.hour + INTERVAL 23 HOUR <= s.hi AND a.split = b.split"""

STATION_UTILIZATION_DAILY_SQL = with_snapshot("""
SELECT station_id, CAST(make_timestamp(d * 1000000) AS DATE) AS local_date, sum(secs) / 3600.0 AS pile_hours,
       coalesce(max(n.piles), 0) * 24.0 AS available_pile_hours,
       CASE WHEN coalesce(max(n.piles), 0) > 0 THEN least(1.0, sum(secs) / 3600.0 / (max(n.piles) * 24.0)) END
         AS utilization
FROM (SELECT station_id, d, least(e, d + 86400) - greatest(s, d) AS secs
      FROM (SELECT station_id, s, e, unnest(generate_series((s // 86400) * 86400, ((e - 1) // 86400) * 86400, 86400)) AS d
            FROM (SELECT station_id, CAST(epoch(start_at) AS BIGINT) + 28800 AS s,
                         CAST(epoch(end_at) AS BIGINT) + 28800 AS e FROM kept)))
LEFT JOIN (SELECT station_id, count(*) AS piles FROM piles GROUP BY 1) n USING (station_id)
GROUP BY station_id, d""", INTERVAL_CTES)
