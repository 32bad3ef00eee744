"""SQL (DuckDB dialect) stating what each observation job returns.

Each constant states, over the raw tables balloon_log, relay_batches and
observatories, what the job of the same name returns.  The tests run them in
DuckDB and compare with the Spark jobs.
"""

_TRIM = "' ' || chr(9) || chr(160)"

# Parsed lines, the canonical lookup and the kept, unit-resolved, repaired observations.
OBSERVATION_CTES = rf"""
WITH lines AS (
  SELECT batch_id, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '(?s)^"(.*)",?$', '\1'), '|') AS parts
  FROM balloon_log
), fields AS (
  SELECT *, len(parts) AS n_fields,
         len(list_filter(parts, lambda p: trim(p, {_TRIM}) <> '')) = 0 AS blank,
         trim(coalesce(parts[1], ''), {_TRIM}) AS f1,
         trim(coalesce(parts[2], ''), {_TRIM}) AS f2,
         trim(coalesce(parts[3], ''), {_TRIM}) AS f3,
         trim(coalesce(parts[4], ''), {_TRIM}) AS f4
  FROM lines
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(f1, '%Y-%m-%dT%H:%M') END AS ts,
    CASE WHEN regexp_full_match(f2, '[0-9]+ *, *[0-9]+')
         THEN try_cast(regexp_extract(f2, '^([0-9]+) *, *([0-9]+)$', 1) AS BIGINT) END AS x,
    CASE WHEN regexp_full_match(f2, '[0-9]+ *, *[0-9]+')
         THEN try_cast(regexp_extract(f2, '^([0-9]+) *, *([0-9]+)$', 2) AS BIGINT) END AS y,
    CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN try_cast(f3 AS INTEGER) END AS t_int,
    upper(f4) AS observatory
  FROM fields
), flagged AS (
  SELECT *,
    NOT blank AND (n_fields <> 4 OR ts IS NULL OR x IS NULL OR y IS NULL OR observatory = '') AS rejected
  FROM parsed
), lookup_all AS (
  SELECT upper(trim(observatory, {_TRIM})) AS code,
    CASE upper(trim(temp_unit, {_TRIM})) WHEN 'CELSIUS' THEN 'CELSIUS' WHEN 'FAHRENHEIT' THEN 'FAHRENHEIT'
         WHEN 'FARENHITE' THEN 'FAHRENHEIT' WHEN 'KELVIN' THEN 'KELVIN' END AS temp_unit,
    CASE upper(trim(dist_unit, {_TRIM})) WHEN 'KM' THEN 'KM' WHEN 'MILES' THEN 'MILES' WHEN 'MILE' THEN 'MILES'
         WHEN 'METER' THEN 'METER' WHEN 'METRE' THEN 'METER' WHEN 'METERS' THEN 'METER' WHEN 'METRES' THEN 'METER' END AS dist_unit,
    CASE WHEN len(string_split(location, ',')) = 2
          AND regexp_full_match(trim(string_split(location, ',')[1], {_TRIM}), '[0-9]+')
          AND regexp_full_match(trim(string_split(location, ',')[2], {_TRIM}), '[0-9]+')
         THEN try_cast(trim(string_split(location, ',')[1], {_TRIM}) AS BIGINT) END AS sx,
    CASE WHEN len(string_split(location, ',')) = 2
          AND regexp_full_match(trim(string_split(location, ',')[1], {_TRIM}), '[0-9]+')
          AND regexp_full_match(trim(string_split(location, ',')[2], {_TRIM}), '[0-9]+')
         THEN try_cast(trim(string_split(location, ',')[2], {_TRIM}) AS BIGINT) END AS sy,
    upper(trim(temp_unit, {_TRIM})) AS temp_word,
    upper(trim(dist_unit, {_TRIM})) AS dist_word,
    row_number() OVER (PARTITION BY upper(trim(observatory, {_TRIM})) ORDER BY observatory) AS rn
  FROM observatories
), lookup AS (
  SELECT * FROM lookup_all WHERE rn = 1
), catch_all AS (
  SELECT * FROM lookup WHERE code = 'OTH'
), resolved AS (
  SELECT k.*, l.code IS NOT NULL AS listed,
    CASE WHEN l.code IS NOT NULL THEN l.temp_unit ELSE 'KELVIN' END AS temp_unit,
    CASE WHEN l.code IS NOT NULL THEN l.dist_unit ELSE 'KM' END AS dist_unit,
    CASE WHEN l.code IS NOT NULL THEN l.sx ELSE o.sx END AS station_x,
    CASE WHEN l.code IS NOT NULL THEN l.sy ELSE o.sy END AS station_y,
    CASE WHEN l.code IS NOT NULL THEN l.temp_word ELSE o.temp_word END AS temp_word,
    CASE WHEN l.code IS NOT NULL THEN l.dist_word ELSE o.dist_word END AS dist_word
  FROM flagged k
  LEFT JOIN lookup l ON k.observatory = l.code
  LEFT JOIN catch_all o ON TRUE
  WHERE NOT k.blank AND NOT k.rejected
), needing AS (
  SELECT *, t_int IS NULL OR coalesce(CASE temp_unit WHEN 'CELSIUS' THEN t_int < -273.15
        WHEN 'FAHRENHEIT' THEN t_int < -459.67 WHEN 'KELVIN' THEN t_int < 0 END, FALSE) AS needs_repair
  FROM resolved
), means AS (
  SELECT observatory, avg(t_int) AS mean_native FROM needing WHERE NOT needs_repair GROUP BY observatory
), repaired AS (
  SELECT n.*, CASE WHEN needs_repair THEN m.mean_native ELSE t_int::DOUBLE END AS temperature,
         needs_repair AS repaired
  FROM needing n LEFT JOIN means m USING (observatory)
), enriched AS (
  SELECT *,
    CASE temp_unit WHEN 'CELSIUS' THEN temperature WHEN 'FAHRENHEIT' THEN (temperature - 32.0) * 5.0 / 9.0
         WHEN 'KELVIN' THEN temperature - 273.15 END AS temperature_c,
    x * CASE dist_unit WHEN 'KM' THEN 1.0 WHEN 'MILES' THEN 1.609344 WHEN 'METER' THEN 0.001 END AS x_km,
    y * CASE dist_unit WHEN 'KM' THEN 1.0 WHEN 'MILES' THEN 1.609344 WHEN 'METER' THEN 0.001 END AS y_km,
    station_x * CASE dist_unit WHEN 'KM' THEN 1.0 WHEN 'MILES' THEN 1.609344 WHEN 'METER' THEN 0.001 END AS sx_km,
    station_y * CASE dist_unit WHEN 'KM' THEN 1.0 WHEN 'MILES' THEN 1.609344 WHEN 'METER' THEN 0.001 END AS sy_km
  FROM repaired
), obs AS (
  SELECT batch_id, line_no, ts, observatory, x, y, temperature, temperature_c, x_km, y_km, repaired FROM enriched
), legs AS (
  SELECT *, sqrt((x_km - lag(x_km) OVER w) ^ 2 + (y_km - lag(y_km) OVER w) ^ 2) AS leg_km
  FROM obs WINDOW w AS (ORDER BY ts, x_km, y_km)
)
"""

INGEST_OBSERVATIONS_SQL = OBSERVATION_CTES + "SELECT * FROM obs"

QUARANTINE_REJECTS_SQL = OBSERVATION_CTES + """
SELECT batch_id, line_no, line,
  list_filter([CASE WHEN n_fields <> 4 THEN 'field_count' END, CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
               CASE WHEN x IS NULL OR y IS NULL THEN 'bad_location' END,
               CASE WHEN observatory = '' THEN 'missing_observatory' END,
               CASE WHEN t_int IS NULL THEN 'missing_temperature' END], lambda r: r IS NOT NULL) AS reasons
FROM flagged WHERE rejected"""

READ_STATIONS_SQL = OBSERVATION_CTES.replace("WHERE rn = 1", "") + """
SELECT code AS observatory, temp_unit, dist_unit, sx AS station_x, sy AS station_y FROM lookup_all"""

RESOLVE_UNITS_SQL = OBSERVATION_CTES + """
SELECT observatory, any_value(temp_unit) AS temp_unit, any_value(dist_unit) AS dist_unit,
       any_value(station_x) AS station_x, any_value(station_y) AS station_y, any_value(listed) AS listed,
       count(*) AS observations
FROM enriched GROUP BY observatory"""

COUNT_BY_OBSERVATORY_SQL = OBSERVATION_CTES + "SELECT observatory, count(*) AS observations FROM obs GROUP BY observatory"

MEAN_BY_OBSERVATORY_SQL = OBSERVATION_CTES + """
SELECT observatory, avg(CASE WHEN NOT repaired THEN t_int END) AS mean_native,
       count(*) FILTER (WHERE NOT repaired) AS readings
FROM enriched GROUP BY observatory"""

MEAN_CELSIUS_BY_OBSERVATORY_SQL = OBSERVATION_CTES + """
SELECT observatory,
  CASE any_value(temp_unit)
       WHEN 'CELSIUS' THEN avg(CASE WHEN NOT repaired THEN t_int END)
       WHEN 'FAHRENHEIT' THEN (avg(CASE WHEN NOT repaired THEN t_int END) - 32.0) * 5.0 / 9.0
       WHEN 'KELVIN' THEN avg(CASE WHEN NOT repaired THEN t_int END) - 273.15 END AS mean_c,
  count(*) FILTER (WHERE NOT repaired) AS readings
FROM enriched GROUP BY observatory"""

MEAN_OF_OBSERVATORY_MEANS_SQL = OBSERVATION_CTES + """
SELECT avg(m) AS mean_c, count(m) AS observatories
FROM (SELECT observatory, avg(temperature_c) AS m FROM obs GROUP BY observatory)"""

TOTAL_STATION_DISTANCE_SQL = OBSERVATION_CTES + """
SELECT coalesce(sum(d), 0.0) AS total_km, count(d) AS rows, count(*) FILTER (WHERE d IS NULL) AS skipped
FROM (SELECT sqrt((x_km - sx_km) ^ 2 + (y_km - sy_km) ^ 2) AS d FROM enriched)"""

STATION_DISTANCE_BY_OBSERVATORY_SQL = OBSERVATION_CTES + """
SELECT observatory, count(*) AS rows, avg(d) AS mean_km, min(d) AS min_km, max(d) AS max_km
FROM (SELECT observatory, sqrt((x_km - sx_km) ^ 2 + (y_km - sy_km) ^ 2) AS d FROM enriched)
WHERE d IS NOT NULL GROUP BY observatory"""

FILTER_OBSERVATORY_SQL = OBSERVATION_CTES + "SELECT * FROM obs WHERE observatory = 'AU'"

JOIN_STATIONS_INNER_SQL = OBSERVATION_CTES + """
SELECT o.batch_id, o.line_no, o.ts, o.observatory, o.x, o.y, o.temperature,
       l.temp_unit, l.dist_unit, l.sx AS station_x, l.sy AS station_y
FROM obs o JOIN lookup l ON o.observatory = l.code"""

PATH_DISTANCE_SQL = OBSERVATION_CTES + """
SELECT coalesce(sum(leg_km), 0.0) AS distance_km, greatest(count(*) - 1, 0) AS legs FROM legs"""

DAILY_PATH_DISTANCE_SQL = OBSERVATION_CTES + """
SELECT CAST(ts AS DATE) AS day, coalesce(sum(leg_km), 0.0) AS distance_km, count(*) AS points
FROM legs GROUP BY 1"""

FLIGHT_STATISTICS_SQL = OBSERVATION_CTES + """
SELECT 'min_temperature' AS statistic, NULL::VARCHAR AS observatory, min(temperature_c) AS value FROM obs
UNION ALL SELECT 'max_temperature', NULL, max(temperature_c) FROM obs
UNION ALL SELECT 'mean_temperature', NULL, avg(temperature_c) FROM obs
UNION ALL SELECT 'observations', observatory, count(*)::DOUBLE FROM obs GROUP BY observatory
UNION ALL SELECT 'distance_travelled', NULL, coalesce(sum(leg_km), 0.0) FROM legs"""

DAILY_OBSERVATORY_SUMMARY_SQL = OBSERVATION_CTES + """
SELECT CAST(ts AS DATE) AS day, observatory, count(*) AS observations, count(*) FILTER (WHERE repaired) AS repaired,
       min(temperature_c) AS min_c, max(temperature_c) AS max_c, avg(temperature_c) AS mean_c
FROM obs GROUP BY 1, 2"""

HOURLY_TEMPERATURE_SERIES_SQL = OBSERVATION_CTES + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS readings, avg(temperature_c) AS mean_c,
       min(temperature_c) AS min_c, max(temperature_c) AS max_c
FROM obs WHERE temperature_c IS NOT NULL GROUP BY 1"""

FLIGHT_TRACK_HOURLY_SQL = OBSERVATION_CTES + """
SELECT hour, arg_min(ts, k) AS ts, arg_min(x_km, k) AS x_km, arg_min(y_km, k) AS y_km, count(*) AS points
FROM (SELECT date_trunc('hour', ts) AS hour, ts, x_km, y_km, row_number() OVER (ORDER BY ts, x_km, y_km) AS k FROM obs)
GROUP BY hour"""

FLIGHT_BOUNDING_BOX_SQL = OBSERVATION_CTES + """
SELECT CAST(ts AS DATE) AS day, min(x_km) AS min_x_km, max(x_km) AS max_x_km, min(y_km) AS min_y_km,
       max(y_km) AS max_y_km, count(*) AS points
FROM obs GROUP BY 1"""

OBSERVATORY_ACTIVITY_WINDOWS_SQL = OBSERVATION_CTES + """
SELECT observatory, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) AS observations
FROM obs GROUP BY observatory"""

DEDUP_OBSERVATIONS_SQL = OBSERVATION_CTES + """
SELECT ts, observatory, x, y, temperature, count(*) AS copies FROM obs GROUP BY ALL"""

UNLISTED_OBSERVATORY_SUMMARY_SQL = OBSERVATION_CTES + """
SELECT observatory, count(*) AS observations, min(ts) AS first_ts, max(ts) AS last_ts
FROM enriched WHERE NOT listed GROUP BY observatory"""

LATE_ARRIVAL_SUMMARY_SQL = OBSERVATION_CTES + """
SELECT post_code, count(*) AS rows, count(*) FILTER (WHERE d > 1) AS late_rows,
       count(*) FILTER (WHERE d > 24) AS very_late_rows, max(d) AS max_delay_hours
FROM (SELECT b.post_code, (epoch(b.received_at) - epoch(o.ts)) / 3600.0 AS d
      FROM obs o JOIN relay_batches b USING (batch_id))
GROUP BY post_code"""

POST_CODE_MISMATCH_SQL = OBSERVATION_CTES + """
SELECT b.post_code, o.observatory, count(*) AS rows
FROM obs o JOIN relay_batches b USING (batch_id) WHERE b.post_code <> o.observatory GROUP BY 1, 2"""

TEMPERATURE_ANOMALIES_SQL = OBSERVATION_CTES + """
SELECT batch_id, line_no, ts, observatory, temperature_c, m AS hour_mean_c, (temperature_c - m) / s AS z
FROM (SELECT *, avg(temperature_c) OVER h AS m, stddev_pop(temperature_c) OVER h AS s, count(*) OVER h AS n
      FROM obs WHERE NOT repaired AND temperature_c IS NOT NULL WINDOW h AS (PARTITION BY date_trunc('hour', ts)))
WHERE n >= 10 AND abs(temperature_c - m) > 3 * s"""

UNIT_CONSISTENCY_CHECK_SQL = OBSERVATION_CTES + """
SELECT observatory, count(*) AS compared, avg(temperature_c - others) AS mean_diff_c,
       abs(avg(temperature_c - others)) > 10 AND count(*) >= 30 AS suspect
FROM (SELECT o.observatory, o.temperature_c,
             (h.s - c.s) / (h.n - c.n) AS others
      FROM obs o
      JOIN (SELECT date_trunc('hour', ts) AS hr, observatory, sum(temperature_c) AS s, count(*) AS n FROM obs
            WHERE NOT repaired AND temperature_c IS NOT NULL GROUP BY 1, 2) c
        ON c.hr = date_trunc('hour', o.ts) AND c.observatory = o.observatory
      JOIN (SELECT date_trunc('hour', ts) AS hr, sum(temperature_c) AS s, count(*) AS n FROM obs
            WHERE NOT repaired AND temperature_c IS NOT NULL GROUP BY 1) h ON h.hr = c.hr
      WHERE NOT o.repaired AND o.temperature_c IS NOT NULL AND h.n > c.n)
GROUP BY observatory"""

SILENCE_GAPS_SQL = OBSERVATION_CTES + """
SELECT prev AS gap_start, ts AS gap_end, datediff('minute', prev, ts) AS minutes
FROM (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ts FROM obs))
WHERE prev IS NOT NULL AND datediff('minute', prev, ts) > 60"""

RELAY_CONTACT_SESSIONS_SQL = OBSERVATION_CTES + """
SELECT observatory, min(ts) AS session_start, max(ts) AS session_end, sum(n)::BIGINT AS observations
FROM (SELECT *, sum(start) OVER (PARTITION BY observatory ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s
      FROM (SELECT observatory, ts, n,
                   CASE WHEN lag(ts) OVER w IS NULL OR datediff('minute', lag(ts) OVER w, ts) > 30 THEN 1 ELSE 0 END AS start
            FROM (SELECT observatory, ts, count(*) AS n FROM obs GROUP BY 1, 2)
            WINDOW w AS (PARTITION BY observatory ORDER BY ts)))
GROUP BY observatory, s"""

BATCH_QUALITY_SCORECARD_SQL = OBSERVATION_CTES + """
SELECT f.batch_id, f.rows, f.blank, f.rejected, f.kept, coalesce(r.repaired, 0) AS repaired,
       f.kept::DOUBLE / f.rows AS kept_share
FROM (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE blank) AS blank,
             count(*) FILTER (WHERE rejected) AS rejected,
             count(*) FILTER (WHERE NOT blank AND NOT rejected) AS kept
      FROM flagged GROUP BY batch_id) f
LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE needs_repair) AS repaired FROM needing GROUP BY batch_id) r
USING (batch_id)"""

REJECT_REASON_SUMMARY_SQL = OBSERVATION_CTES + """
SELECT b.post_code, r.reason, count(*) AS rejected_rows
FROM (SELECT batch_id, unnest(list_filter([CASE WHEN n_fields <> 4 THEN 'field_count' END,
        CASE WHEN ts IS NULL THEN 'bad_timestamp' END, CASE WHEN x IS NULL OR y IS NULL THEN 'bad_location' END,
        CASE WHEN observatory = '' THEN 'missing_observatory' END,
        CASE WHEN t_int IS NULL THEN 'missing_temperature' END], lambda r: r IS NOT NULL)) AS reason
      FROM flagged WHERE rejected) r
LEFT JOIN relay_batches b USING (batch_id)
GROUP BY 1, 2"""

DUPLICATE_LINE_REPORT_SQL = OBSERVATION_CTES + r"""
SELECT record, count(*) AS occurrences, count(DISTINCT batch_id) AS batches
FROM (SELECT batch_id, regexp_replace(regexp_replace(line, '\r$', ''), '(?s)^"(.*)",?$', '\1') AS record
      FROM fields WHERE NOT blank)
GROUP BY record HAVING count(*) >= 2"""

BATCH_MANIFEST_CHECK_SQL = """
WITH r AS (SELECT batch_id, count(*) AS received_rows, count(DISTINCT line_no) AS distinct_lines
           FROM balloon_log GROUP BY batch_id)
SELECT coalesce(r.batch_id, b.batch_id) AS batch_id, b.post_code, b.declared_lines,
  coalesce(r.received_rows, 0) AS received_rows, coalesce(r.distinct_lines, 0) AS distinct_lines,
  CASE WHEN b.batch_id IS NULL THEN 'unlisted'
       WHEN coalesce(r.received_rows, 0) = 0 THEN 'missing'
       WHEN b.declared_lines IS NULL THEN 'undeclared'
       WHEN r.received_rows > r.distinct_lines THEN 'duplicated'
       WHEN r.distinct_lines < b.declared_lines THEN 'short'
       WHEN r.distinct_lines > b.declared_lines THEN 'over'
       ELSE 'ok' END AS status
FROM r FULL OUTER JOIN relay_batches b ON r.batch_id = b.batch_id"""

OBSERVATORY_UNIT_AUDIT_SQL = """
SELECT observatory, issues FROM (
  SELECT observatory, list_filter([
    CASE WHEN temp_unit IS NULL OR temp_unit NOT IN ('CELSIUS', 'FARENHITE', 'FAHRENHEIT', 'KELVIN') THEN 'temp_unit_spelling' END,
    CASE WHEN temp_unit IS NULL OR upper(trim(temp_unit, ' ' || chr(9) || chr(160))) NOT IN ('CELSIUS', 'FAHRENHEIT', 'FARENHITE', 'KELVIN')
         THEN 'temp_unit_unknown' END,
    CASE WHEN dist_unit IS NULL OR dist_unit NOT IN ('KM', 'MILES', 'METER') THEN 'dist_unit_spelling' END,
    CASE WHEN dist_unit IS NULL OR upper(trim(dist_unit, ' ' || chr(9) || chr(160)))
              NOT IN ('KM', 'MILES', 'MILE', 'METER', 'METRE', 'METERS', 'METRES') THEN 'dist_unit_unknown' END,
    CASE WHEN location IS NULL THEN 'location_missing' END,
    CASE WHEN location IS NOT NULL AND NOT regexp_full_match(location, '[0-9]+,[0-9]+') THEN 'location_format' END
  ], lambda r: r IS NOT NULL) AS issues
  FROM observatories
) WHERE len(issues) > 0"""

# Legacy (compatible) figures: nothing trimmed, dropped or rejected.
LEGACY_CTES = r"""
WITH raw AS (
  SELECT batch_id, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '(?s)^"(.*)",?$', '\1'), '|') AS parts
  FROM balloon_log
), f AS (
  SELECT batch_id, line_no, parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4 FROM raw
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(regexp_extract(f3, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS t,
    CASE WHEN regexp_full_match(string_split(f2, ',')[1], '[+-]?[0-9]+(\.[0-9]*)?')
         THEN try_cast(regexp_extract(string_split(f2, ',')[1], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS x,
    CASE WHEN regexp_full_match(string_split(f2, ',')[2], '[+-]?[0-9]+(\.[0-9]*)?')
         THEN try_cast(regexp_extract(string_split(f2, ',')[2], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS y
  FROM f
), m AS (
  SELECT avg(t) FILTER (WHERE f4 = 'AU') AS m_au, avg(t) FILTER (WHERE f4 = 'US') AS m_us,
         avg(t) FILTER (WHERE f4 = 'FR') AS m_fr, avg(t) FILTER (WHERE f4 = 'OTH') AS m_oth FROM p
), r AS (
  SELECT p.*, CASE WHEN (t IS NULL OR t = 0) AND f4 = 'AU' THEN m_au WHEN (t IS NULL OR t = 0) AND f4 = 'US' THEN m_us
                   WHEN (t IS NULL OR t = 0) AND f4 = 'FR' THEN m_fr WHEN (t IS NULL OR t = 0) AND f4 = 'OTH' THEN m_oth
                   ELSE t::DOUBLE END AS rt
  FROM p, m
), c AS (
  SELECT *, CASE f4 WHEN 'AU' THEN rt WHEN 'US' THEN (rt - 32.0) * 0.556 ELSE rt - 273.15 END AS celsius FROM r
), st AS (
  SELECT observatory AS code, temp_unit, dist_unit,
    CASE WHEN regexp_full_match(string_split(location, ',')[1], '[+-]?[0-9]+(\.[0-9]*)?')
         THEN try_cast(regexp_extract(string_split(location, ',')[1], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS sx,
    CASE WHEN regexp_full_match(string_split(location, ',')[2], '[+-]?[0-9]+(\.[0-9]*)?')
         THEN try_cast(regexp_extract(string_split(location, ',')[2], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS sy
  FROM observatories
), compat AS (
  SELECT 'min_temperature' AS statistic, NULL::VARCHAR AS observatory, min(celsius) AS value FROM c
  UNION ALL SELECT 'max_temperature', NULL, max(celsius) FROM c
  UNION ALL SELECT 'mean_temperature', NULL, (m_au + (m_fr - 273.15) + (m_us - 32.0) * 0.556 + m_oth) / 4.0 FROM m
  UNION ALL SELECT 'observations', code, (SELECT count(*) FROM p WHERE f4 = code)::DOUBLE
            FROM (VALUES ('AU'), ('US'), ('FR'), ('OTH')) v(code)
  UNION ALL SELECT 'distance_travelled', NULL, coalesce(sum(sqrt((x - sx)::DOUBLE ^ 2 + (y - sy)::DOUBLE ^ 2)), 0.0)
            FROM p JOIN st ON p.f4 = st.code WHERE p.f4 IN ('AU', 'US', 'FR', 'OTH')
)
"""

FLIGHT_STATISTICS_COMPAT_SQL = LEGACY_CTES + "SELECT * FROM compat"

FLIGHT_STATISTICS_PRINTED_SQL = LEGACY_CTES + "SELECT statistic, observatory, trunc(value)::BIGINT AS value FROM compat"

INVALID_COUNT_COMPAT_SQL = LEGACY_CTES.replace("), m AS (", r"""), d AS (
  SELECT *, regexp_extract(f1, '^([0-9]{4})(-([0-9]{2})(-([0-9]{2})([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?)?)?)?$',
                           ['y', 'a', 'mo', 'b', 'dd', 'c', 'h', 'mi', 'e', 's']) AS g
  FROM p
), m AS (""") + """
SELECT count(*) FILTER (WHERE f3 IS NULL OR t IS NULL OR t = 0 OR f4 IS NULL OR f4 = ' ' OR f2 IS NULL OR f2 = ' '
                        OR f2 = '0,0' OR ts IS NULL) AS invalid_rows,
       count(*) AS all_rows
FROM (SELECT *, CASE WHEN regexp_full_match(f1, '[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?)?)?')
     THEN try_strptime(g.y || '-' || coalesce(nullif(g.mo, ''), '01') || '-' || coalesce(nullif(g.dd, ''), '01') || ' ' ||
          coalesce(nullif(g.h, ''), '00') || ':' || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00'),
          '%Y-%m-%d %H:%M:%S') END AS ts FROM d)"""

PARTITION_OBSERVATIONS_BY_DAY_SQL = OBSERVATION_CTES + "SELECT CAST(ts AS DATE) AS day, count(*) AS rows FROM obs GROUP BY 1"

# The log with each original batch line once, as its last delivery left it.
AGREED_FLIGHT_RECORD_SQL = OBSERVATION_CTES.replace("FROM balloon_log", "FROM delivered").replace("WITH lines AS", """
WITH delivered AS (
  SELECT l.batch_id, l.line_no, l.line FROM balloon_log l LEFT JOIN relay_batches b ON l.batch_id = b.batch_id
  QUALIFY row_number() OVER (PARTITION BY coalesce(b.resend_of, l.batch_id), l.line_no
                             ORDER BY b.batch_id IS NOT NULL DESC, b.received_at DESC, l.batch_id DESC) = 1
), lines AS""", 1) + """, minutes AS (
  SELECT ts, count(*) AS readings, count(DISTINCT observatory) AS observatories, median(x_km::DOUBLE) AS mx,
         median(y_km::DOUBLE) AS my, median(temperature_c::DOUBLE) FILTER (NOT repaired) AS temperature_c
  FROM obs GROUP BY ts
)
SELECT m.ts, readings, observatories, mx AS x_km, my AS y_km, m.temperature_c,
       max(sqrt((o.x_km - mx) ^ 2 + (o.y_km - my) ^ 2)) AS spread_km
FROM minutes m JOIN obs o ON o.ts = m.ts GROUP BY ALL"""

MONTHLY_TEMPERATURE_MAP_SQL = OBSERVATION_CTES + """
SELECT date_trunc('month', ts)::DATE AS month, floor(x_km / 1000)::BIGINT AS cell_x, floor(y_km / 1000)::BIGINT AS cell_y,
       count(*) AS readings, count(DISTINCT ts::DATE) AS days, median(temperature_c::DOUBLE) AS median_c
FROM obs WHERE NOT repaired AND temperature_c IS NOT NULL GROUP BY ALL"""

RELAY_BATCH_LATENCY_SQL = OBSERVATION_CTES + """
SELECT b.batch_id, b.post_code, b.received_at, count(o.batch_id) AS observations,
       (epoch_us(b.received_at) - epoch_us(max(o.ts))) / 60e6 AS newest_delay_minutes,
       (epoch_us(b.received_at) - epoch_us(min(o.ts))) / 60e6 AS oldest_delay_minutes
FROM relay_batches b LEFT JOIN obs o ON o.batch_id = b.batch_id GROUP BY b.batch_id, b.post_code, b.received_at"""

INFER_OBSERVATORY_UNITS_SQL = OBSERVATION_CTES + """, assumed AS (
  SELECT observatory, any_value(temp_unit) AS temp_unit, any_value(dist_unit) AS dist_unit FROM enriched GROUP BY observatory
), own AS (
  SELECT observatory, ts::DATE AS day, median(x) AS x, median(y) AS y, median(t_int) AS t,
         median(x_km::DOUBLE) AS x_km, median(y_km::DOUBLE) AS y_km, median(temperature_c::DOUBLE) AS c
  FROM enriched WHERE NOT repaired GROUP BY ALL
), compared AS (
  SELECT a.observatory, a.day, a.x, a.y, a.t, median(b.x_km) AS ox, median(b.y_km) AS oy, median(b.c) AS oc
  FROM own a JOIN own b ON a.day = b.day AND a.observatory <> b.observatory GROUP BY ALL
), misfits AS (
  SELECT observatory, count(*) AS days,
    [median(abs(t - oc)), median(abs((t - 32) * 5 / 9 - oc)), median(abs(t - 273.15 - oc))] AS mt,
    [median(sqrt((x - ox) ^ 2 + (y - oy) ^ 2)), median(sqrt((x * 1.609344 - ox) ^ 2 + (y * 1.609344 - oy) ^ 2)),
     median(sqrt((x / 1000 - ox) ^ 2 + (y / 1000 - oy) ^ 2))] AS md
  FROM compared GROUP BY observatory
), likely AS (
  SELECT a.*, coalesce(days, 0) AS days,
    CASE WHEN mt[list_position(['CELSIUS', 'FAHRENHEIT', 'KELVIN'], temp_unit)] = list_min(mt) THEN temp_unit
         ELSE ['CELSIUS', 'FAHRENHEIT', 'KELVIN'][list_position(mt, list_min(mt))] END AS likely_temp_unit,
    CASE WHEN md[list_position(['KM', 'MILES', 'METER'], dist_unit)] = list_min(md) THEN dist_unit
         ELSE ['KM', 'MILES', 'METER'][list_position(md, list_min(md))] END AS likely_dist_unit
  FROM assumed a LEFT JOIN misfits USING (observatory)
)
SELECT observatory, temp_unit, dist_unit, likely_temp_unit, likely_dist_unit, days,
       (likely_temp_unit IS NULL OR likely_temp_unit IS NOT DISTINCT FROM temp_unit)
       AND (likely_dist_unit IS NULL OR likely_dist_unit IS NOT DISTINCT FROM dist_unit) AS agrees
FROM likely"""

# Observations as if the lookup had listed the most frequent unlisted code with Fahrenheit and miles.
RESTATE_CORRECTED_UNITS_SQL = OBSERVATION_CTES.replace("FROM observatories", f"""FROM (
    SELECT observatory, temp_unit, dist_unit, location FROM observatories UNION ALL
    SELECT observatory, 'FAHRENHEIT', 'MILES', NULL FROM (
      {OBSERVATION_CTES} SELECT observatory FROM enriched WHERE NOT listed
      GROUP BY observatory ORDER BY count(*) DESC, observatory LIMIT 1))""") + "SELECT * FROM obs"

# The observations of a log that never held the batches short of announced lines.
WITHDRAW_FAULTY_BATCHES_SQL = OBSERVATION_CTES.replace("FROM balloon_log", """FROM balloon_log
  WHERE batch_id NOT IN (
    SELECT b.batch_id FROM relay_batches b JOIN balloon_log l ON l.batch_id = b.batch_id GROUP BY b.batch_id
    HAVING count(*) = count(DISTINCT l.line_no) AND count(*) < any_value(b.declared_lines))""", 1) + "SELECT * FROM obs"

OVERLAPPING_RELAY_COVERAGE_SQL = RELAY_CONTACT_SESSIONS_SQL.replace("WITH lines", "WITH sessions AS (WITH lines", 1) + """)
SELECT a.observatory AS observatory_a, a.session_start AS a_start, b.observatory AS observatory_b, b.session_start AS b_start,
  greatest(a.session_start, b.session_start) AS overlap_start, least(a.session_end, b.session_end) AS overlap_end,
  datediff('minute', greatest(a.session_start, b.session_start), least(a.session_end, b.session_end)) AS minutes
FROM sessions a JOIN sessions b
  ON a.observatory < b.observatory AND a.session_start <= b.session_end AND b.session_start <= a.session_end"""

# The rows in the square of 1,000 km that holds most of them.
OBSERVATIONS_BY_AREA_SQL = OBSERVATION_CTES + """
, square AS (SELECT floor(x_km / 1000) AS sx, floor(y_km / 1000) AS sy FROM obs GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT obs.* FROM obs, square WHERE floor(x_km / 1000) = sx AND floor(y_km / 1000) = sy"""
