"""What some of the batch jobs return, as plain SQL over views named like the stored tables.

Each statement takes another route than its job (ordered window functions
instead of chunked scans, full scans instead of semi joins), so that tests can
compare the two.
"""

BUILDING_LIST_SQL = """
SELECT building_id, building_name, function FROM buildings ORDER BY building_id
"""

BUILDING_STATUS_SQL = """
SELECT row_number() OVER (ORDER BY window_start DESC, building_id) AS position,
       building_id, building_name, window_start, window_end, avg_temperature, max_temperature
FROM building_heat_summary
ORDER BY window_start DESC, building_id
LIMIT 50
"""

RECENT_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position,
       building_id, building_name, window_start, window_end, avg_temperature, alert_level, created_at
FROM building_heat_alert
ORDER BY created_at DESC, id DESC
LIMIT 50
"""

BUILDING_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY window_start DESC) AS position,
       window_start, window_end, avg_temperature, max_temperature
FROM building_heat_summary WHERE building_id = 1
ORDER BY window_start DESC LIMIT 20
"""

BUILDING_HISTORY_ALL_SQL = """
SELECT building_id, position, window_start, window_end, avg_temperature, max_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY window_start DESC) AS position
  FROM building_heat_summary) WHERE position <= 20
"""

LATEST_WINDOWS_SQL = """
SELECT s.building_id, s.window_start, s.avg_temperature
FROM building_heat_summary s
JOIN (SELECT building_id, max(window_start) AS ws FROM building_heat_summary GROUP BY building_id) m
  ON s.building_id = m.building_id AND s.window_start = m.ws
"""

STORED_HOT_WINDOWS_SQL = """
SELECT building_id, building_name, window_start, window_end, avg_temperature, 'HIGH_HEAT' AS alert_level
FROM building_heat_summary WHERE avg_temperature > 35 OR isnan(avg_temperature)
"""

ARCHIVE_WINDOW_SUMMARY_SQL = """
WITH e AS (
  SELECT building_id, temperature, created_at,
         to_timestamp(floor(epoch_us(recorded_at) / 600000000) * 600) AS window_start
  FROM sensor_enriched_events)
SELECT e.building_id, b.building_name, e.window_start, e.window_start + INTERVAL 10 MINUTE AS window_end,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(e.created_at) AS created_at, max(e.created_at) AS updated_at
FROM e JOIN buildings b ON b.building_id = e.building_id
GROUP BY e.building_id, b.building_name, e.window_start
"""

ARCHIVE_HEAT_ALERTS_SQL = """
WITH e AS (
  SELECT e.sensor_point_id AS pid, e.building_id, e.temperature, e.created_at,
         to_timestamp(floor(epoch_us(e.recorded_at) / 600000000) * 600) AS ws
  FROM sensor_enriched_events e WHERE e.building_id IN (SELECT building_id FROM buildings)),
l AS (
  SELECT *, max(ws) OVER (PARTITION BY building_id ORDER BY pid ROWS UNBOUNDED PRECEDING) AS latest FROM e),
r AS (
  SELECT *,
    sum(CASE WHEN ws = latest THEN temperature END) OVER w
      / count(CASE WHEN ws = latest THEN 1 END) OVER w AS a
  FROM l WINDOW w AS (PARTITION BY building_id, latest ORDER BY pid ROWS UNBOUNDED PRECEDING)),
f AS (SELECT * FROM r WHERE a > 35 OR isnan(a))
SELECT f.building_id, b.building_name, f.latest AS window_start, f.latest + INTERVAL 10 MINUTE AS window_end,
       arg_max(f.a, f.pid) AS avg_temperature, 'HIGH_HEAT' AS alert_level,
       arg_max(f.created_at, f.pid) AS created_at, max(f.pid) AS last_point_id
FROM f JOIN buildings b ON b.building_id = f.building_id
GROUP BY f.building_id, b.building_name, f.latest
"""

WINDOW_LOOKUP_SQL = """
SELECT building_id, window_start, id, building_name, window_end, avg_temperature, max_temperature,
       created_at, updated_at
FROM building_heat_summary s
WHERE EXISTS (SELECT 1 FROM building_heat_alert a
              WHERE a.building_id = s.building_id AND a.window_start = s.window_start)
"""

ALERT_LOOKUP_SQL = """
SELECT building_id, window_start, id, building_name, window_end, avg_temperature, alert_level, created_at
FROM building_heat_alert a
WHERE EXISTS (SELECT 1 FROM building_heat_summary s
              WHERE s.building_id = a.building_id AND s.window_start = a.window_start
                AND (s.avg_temperature > 35 OR isnan(s.avg_temperature)))
"""

READING_LOOKUP_SQL = """
SELECT p.id, p.sensor_id, p.temperature, p.humidity, p.recorded_at, p.geom, p.created_at, e.building_id
FROM sensor_points p JOIN sensor_enriched_events e ON e.sensor_point_id = p.id
"""

BUILDING_READINGS_SQL = """
SELECT sensor_point_id, sensor_id, temperature, humidity, recorded_at
FROM sensor_enriched_events
WHERE building_id = 1 AND recorded_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
  AND recorded_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

UNENRICHED_POINTS_SQL = """
SELECT id, sensor_id, temperature, humidity, recorded_at, geom, created_at FROM sensor_points p
WHERE NOT EXISTS (SELECT 1 FROM sensor_enriched_events e WHERE e.sensor_point_id = p.id)
"""

CASCADE_PURGE_SQL = """
SELECT 'sensor_enriched_events' AS table_name, id,
       CASE WHEN building_id NOT IN (SELECT building_id FROM buildings) THEN 'building'
            WHEN sensor_point_id NOT IN (SELECT id FROM sensor_points) THEN 'point' END AS orphan
FROM sensor_enriched_events
UNION ALL
SELECT 'building_heat_summary', id,
       CASE WHEN building_id NOT IN (SELECT building_id FROM buildings) THEN 'building' END
FROM building_heat_summary
UNION ALL
SELECT 'building_heat_alert', id,
       CASE WHEN building_id NOT IN (SELECT building_id FROM buildings) THEN 'building' END
FROM building_heat_alert
"""

NAME_REFRESH_SQL = """
SELECT 'building_heat_summary' AS table_name, s.id, s.building_id, s.building_name AS stored_name,
       b.building_name AS current_name
FROM building_heat_summary s JOIN buildings b ON b.building_id = s.building_id
WHERE s.building_name <> b.building_name
UNION ALL
SELECT 'building_heat_alert', a.id, a.building_id, a.building_name, b.building_name
FROM building_heat_alert a JOIN buildings b ON b.building_id = a.building_id
WHERE a.building_name <> b.building_name
"""

BUILDING_DUPLICATES_SQL = """
SELECT building_id, duplicate_of FROM (
  SELECT building_id,
         min(building_id) OVER (PARTITION BY building_name, function, geom) AS duplicate_of
  FROM buildings) WHERE building_id <> duplicate_of
"""

MESSAGE_REDELIVERIES_SQL = """
SELECT msg_id, count(*) AS copies FROM sensor_messages GROUP BY msg_id HAVING count(*) > 1
"""

PARTITION_PROGRESS_SQL = """
SELECT kafka_partition, count(DISTINCT kafka_offset) AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       max(kafka_offset) + 1 AS resume_offset, max(created_at) AS last_created_at
FROM sensor_messages GROUP BY kafka_partition
"""

RESENT_PAYLOADS_SQL = """
WITH d AS (SELECT DISTINCT msg_id, msg_value FROM sensor_messages
           WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
g AS (SELECT msg_value, min(msg_id) AS first_id, count(*) AS copies FROM d GROUP BY msg_value HAVING count(*) > 1)
SELECT d.msg_id AS id, g.first_id, g.copies FROM d JOIN g ON d.msg_value = g.msg_value
"""

SUMMARY_DRIFT_SQL = """
WITH c AS (""" + ARCHIVE_WINDOW_SUMMARY_SQL + """),
j AS (
  SELECT coalesce(s.building_id, c.building_id) AS building_id,
         coalesce(s.window_start, c.window_start) AS window_start,
         s.id IS NOT NULL AS has_s, c.building_id IS NOT NULL AS has_c,
         s.avg_temperature AS stored_avg, s.max_temperature AS stored_max,
         c.avg_temperature AS computed_avg, c.max_temperature AS computed_max
  FROM building_heat_summary s FULL OUTER JOIN c
    ON s.building_id = c.building_id AND s.window_start = c.window_start),
k AS (
  SELECT *,
    CASE WHEN NOT has_c THEN 'stored_only' WHEN NOT has_s THEN 'computed_only'
         WHEN (stored_avg IS NULL) <> (computed_avg IS NULL) OR (stored_max IS NULL) <> (computed_max IS NULL)
           THEN 'different'
         WHEN (isnan(stored_avg) <> isnan(computed_avg))
           OR (NOT isnan(stored_avg) AND abs(stored_avg - computed_avg) > 1e-9 * greatest(abs(stored_avg), abs(computed_avg)))
           OR (isnan(stored_max) <> isnan(computed_max))
           OR (NOT isnan(stored_max) AND abs(stored_max - computed_max) > 1e-9 * greatest(abs(stored_max), abs(computed_max)))
           THEN 'different' END AS status
  FROM j)
SELECT building_id, window_start, status, stored_avg, stored_max, computed_avg, computed_max
FROM k WHERE status IS NOT NULL
"""

ALERT_DRIFT_SQL = """
WITH c AS (""" + ARCHIVE_HEAT_ALERTS_SQL + """),
j AS (
  SELECT coalesce(s.building_id, c.building_id) AS building_id,
         coalesce(s.window_start, c.window_start) AS window_start,
         s.id IS NOT NULL AS has_s, c.building_id IS NOT NULL AS has_c,
         s.avg_temperature AS stored_avg, c.avg_temperature AS computed_avg
  FROM building_heat_alert s FULL OUTER JOIN c
    ON s.building_id = c.building_id AND s.window_start = c.window_start),
k AS (
  SELECT *,
    CASE WHEN NOT has_c THEN 'stored_only' WHEN NOT has_s THEN 'computed_only'
         WHEN isnan(stored_avg) AND isnan(computed_avg) THEN NULL
         WHEN isnan(stored_avg) <> isnan(computed_avg) THEN 'different'
         WHEN abs(stored_avg - computed_avg) > 1e-9 * greatest(abs(stored_avg), abs(computed_avg)) THEN 'different'
    END AS status
  FROM j)
SELECT building_id, window_start, status, stored_avg, computed_avg FROM k WHERE status IS NOT NULL
"""
