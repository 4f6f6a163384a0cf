-- Visitors of a first day who have a hit a number of days later.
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
, hits AS (
    SELECT DISTINCT ON (seq) seq, url, urlname, uvid, ssid, sstime FROM hit_history
    UNION ALL SELECT seq, url, urlname, uvid, ssid, sstime FROM parsed
), days AS (
    SELECT DISTINCT uvid, CASE WHEN abs(sstime) <= 9223372036854775 THEN DATE '1970-01-01' + CAST(floor(sstime / 86400000.0) AS INTEGER) END AS day FROM hits
), since AS (
    SELECT min(day) OVER (PARTITION BY uvid) AS cohort_day, day FROM days WHERE day IS NOT NULL
), counts AS (
    SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, count(*) AS visitors FROM since GROUP BY ALL
)
SELECT *, max(visitors) FILTER (day_number = 0) OVER (PARTITION BY cohort_day) AS cohort_size,
       visitors / max(visitors) FILTER (day_number = 0) OVER (PARTITION BY cohort_day) AS share
FROM counts
