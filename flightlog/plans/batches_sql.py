"""SQL (DuckDB dialect) stating what the delivery, incremental and streaming jobs return."""

from flightlog.plans.observations_sql import DAILY_OBSERVATORY_SUMMARY_SQL, OBSERVATION_CTES

# Deliveries with their original batch and arrival order.
_DELIVERIES = """
WITH d AS (
  SELECT coalesce(b.resend_of, l.batch_id) AS origin_batch_id, l.line_no, l.batch_id, l.line,
         CASE WHEN b.batch_id IS NULL THEN 0 ELSE 1 END AS listed, b.received_at
  FROM balloon_log l LEFT JOIN relay_batches b ON l.batch_id = b.batch_id
)
"""

MERGE_BATCH_DELIVERIES_SQL = _DELIVERIES + """
SELECT origin_batch_id, line_no, batch_id, line FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_batch_id, line_no
                               ORDER BY listed DESC, received_at DESC, batch_id DESC) AS rn FROM d)
WHERE rn = 1"""

STREAM_DEDUP_DELIVERIES_SQL = _DELIVERIES + """
SELECT origin_batch_id, line_no, batch_id, line FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_batch_id, line_no
                               ORDER BY listed ASC, received_at ASC, batch_id ASC) AS rn FROM d)
WHERE rn = 1"""

_VALID = OBSERVATION_CTES + """
, ranks AS (
  SELECT batch_id, row_number() OVER (ORDER BY listed, received_at, batch_id) AS arrival_rank FROM (
    SELECT coalesce(l.batch_id, b.batch_id) AS batch_id, CASE WHEN b.batch_id IS NULL THEN 0 ELSE 1 END AS listed,
           b.received_at
    FROM (SELECT DISTINCT batch_id FROM balloon_log) l FULL OUTER JOIN relay_batches b ON l.batch_id = b.batch_id)
), valid AS (
  SELECT batch_id, line_no, ts, observatory, x, y,
         CASE WHEN needs_repair THEN NULL ELSE t_int END AS temperature, temp_unit
  FROM needing
)
"""

INCREMENTAL_INGEST_RESTART_SQL = _VALID + """
SELECT v.batch_id, v.line_no, v.ts, v.observatory, v.x, v.y, v.temperature, r.arrival_rank AS committed_batch
FROM valid v JOIN ranks r USING (batch_id)"""

STREAM_VALIDATE_LINES_SQL = _VALID + "SELECT batch_id, line_no, ts, observatory, x, y, temperature FROM valid"

STREAM_OBSERVATORY_COUNTS_SQL = _VALID + """
SELECT observatory, count(DISTINCT (batch_id, line_no)) AS observations FROM valid GROUP BY observatory"""

INCREMENTAL_DAILY_SUMMARY_SQL = DAILY_OBSERVATORY_SUMMARY_SQL

_HOURLY = _VALID + """
, readings AS (
  SELECT v.batch_id, v.line_no, v.ts,
         CASE v.temp_unit WHEN 'CELSIUS' THEN v.temperature WHEN 'FAHRENHEIT' THEN (v.temperature - 32.0) * 5.0 / 9.0
              WHEN 'KELVIN' THEN v.temperature - 273.15 END AS temperature_c,
         CASE WHEN b.batch_id IS NULL THEN 0 ELSE 1 END AS listed, b.received_at,
         CASE WHEN b.batch_id IS NULL THEN NULL ELSE v.batch_id END AS unit_batch
  FROM valid v LEFT JOIN relay_batches b ON v.batch_id = b.batch_id
  WHERE v.temperature IS NOT NULL
), unit_max AS (
  SELECT listed, received_at, unit_batch, max(ts) AS m FROM readings GROUP BY ALL
), marks AS (
  SELECT listed, received_at, unit_batch,
         max(m) OVER (ORDER BY listed, received_at, unit_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 24 HOUR AS watermark
  FROM unit_max
), tagged AS (
  SELECT r.*, k.watermark,
         coalesce(date_trunc('hour', r.ts) + INTERVAL 1 HOUR <= k.watermark, FALSE) AS late
  FROM readings r JOIN marks k
    ON r.listed = k.listed AND r.received_at IS NOT DISTINCT FROM k.received_at
   AND r.unit_batch IS NOT DISTINCT FROM k.unit_batch
)
"""

STREAM_HOURLY_TEMPERATURE_SQL = _HOURLY + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS readings, avg(temperature_c) AS mean_c,
       min(temperature_c) AS min_c, max(temperature_c) AS max_c
FROM tagged WHERE NOT late GROUP BY 1"""

STREAM_LATE_ROWS_SQL = _HOURLY + "SELECT batch_id, line_no, ts, watermark FROM tagged WHERE late"

# Valid rows that came before the watermark of their relay batch reached them.
_TIMELY = _VALID + """
, arrived AS (
  SELECT v.observatory, v.ts, CASE WHEN b.batch_id IS NULL THEN 0 ELSE 1 END AS listed, b.received_at, b.batch_id AS unit_batch
  FROM valid v LEFT JOIN relay_batches b ON v.batch_id = b.batch_id
), marks AS (
  SELECT listed, received_at, unit_batch,
         max(m) OVER (ORDER BY listed, received_at, unit_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 24 HOUR AS watermark,
         max(m) OVER (ORDER BY listed, received_at, unit_batch ROWS UNBOUNDED PRECEDING) - INTERVAL 24 HOUR AS left_mark
  FROM (SELECT listed, received_at, unit_batch, max(ts) AS m FROM arrived GROUP BY ALL)
), timely AS (
  SELECT a.observatory, a.ts, count(*) AS n FROM arrived a JOIN marks k
    ON a.listed = k.listed AND a.received_at IS NOT DISTINCT FROM k.received_at AND a.unit_batch IS NOT DISTINCT FROM k.unit_batch
  WHERE k.watermark IS NULL OR a.ts > k.watermark GROUP BY ALL
)
"""

STREAM_SILENCE_ALERTS_SQL = _TIMELY + """
SELECT observatory, ts AS last_seen, ts + INTERVAL 24 HOUR AS due_at, min(left_mark) AS watermark
FROM (SELECT *, lead(ts) OVER (PARTITION BY observatory ORDER BY ts) AS next FROM timely) s
JOIN marks ON left_mark >= ts + INTERVAL 24 HOUR
WHERE next IS NULL OR next > ts + INTERVAL 24 HOUR
GROUP BY ALL"""

STREAM_CONTACT_SESSIONS_SQL = _TIMELY + """
SELECT observatory, min(ts) AS session_start, max(ts) AS session_end, sum(n)::BIGINT AS observations,
       max(ts) + INTERVAL 30 MINUTE <= (SELECT max(left_mark) FROM marks) AS closed
FROM (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY observatory ORDER BY ts) AS s
      FROM (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY observatory ORDER BY ts) + INTERVAL 30 MINUTE, TRUE) AS fresh FROM timely))
GROUP BY observatory, s"""
