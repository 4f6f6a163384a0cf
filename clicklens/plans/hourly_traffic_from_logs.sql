-- Hourly traffic over stored and logged hits: each key counts in the hour of its first hit.
WITH msg AS (
    SELECT DISTINCT ON (seq) seq, received_at, line FROM log_lines
), f AS (
    SELECT *, CASE WHEN regexp_replace(line, '\|+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, '\|+$', ''), '|') END AS fields
    FROM msg
), t AS (
    SELECT *, fields[15] AS token,
           CASE WHEN fields[15] IS NULL OR regexp_replace(fields[15], '_+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(fields[15], '_+$', ''), '_') END AS parts
    FROM f
), p AS (
    SELECT *, CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END AS sstime
    FROM t
), audited AS (
    SELECT *, CASE WHEN len(fields) < 16 THEN 'too_few_fields'
                   WHEN len(parts) < 3 THEN 'bad_session_token'
                   WHEN sstime IS NULL THEN 'bad_time' END AS reject_reason
    FROM p
), parsed AS (
    SELECT seq, received_at, fields[1] AS url, fields[2] AS urlname, fields[14] AS uvid, parts[1] AS ssid,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS sscount,
           sstime, fields[16] AS cip
    FROM audited WHERE reject_reason IS NULL
)
, stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), allh AS (
    SELECT seq, uvid, ssid, cip, sstime FROM stored
    UNION ALL SELECT seq, uvid, ssid, cip, sstime FROM parsed
), d AS (
    SELECT *, sstime // 86400000 AS day, make_timestamp(sstime // 3600000 * 3600000000) AS hour_start FROM allh
), ranked AS (
    SELECT hour_start,
           row_number() OVER (PARTITION BY uvid, day ORDER BY sstime, seq) = 1 AS uv,
           row_number() OVER (PARTITION BY ssid, day ORDER BY sstime, seq) = 1 AS vv,
           cip IS NOT NULL AND row_number() OVER (PARTITION BY cip ORDER BY sstime, seq) = 1 AS newip,
           row_number() OVER (PARTITION BY uvid ORDER BY sstime, seq) = 1 AS newcust
    FROM d
)
SELECT hour_start, count(*) AS pv, count(*) FILTER (uv) AS uv, count(*) FILTER (vv) AS vv,
       count(*) FILTER (newip) AS newip, count(*) FILTER (newcust) AS newcust
FROM ranked GROUP BY hour_start
