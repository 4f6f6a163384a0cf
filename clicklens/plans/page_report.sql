-- Use of every page; the median is the lower one.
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
), placed AS (
    SELECT *, lead(sstime) OVER w - sstime AS ms, row_number() OVER w = 1 AS entry, lead(seq) OVER w IS NULL AS leaves
    FROM hits WINDOW w AS (PARTITION BY ssid ORDER BY sstime, seq)
)
SELECT urlname, count(*) AS views, count(DISTINCT uvid) AS visitors, count(DISTINCT ssid) AS sessions,
       count(*) FILTER (entry) AS entries, count(*) FILTER (leaves) AS exits, count(*) FILTER (entry AND leaves) AS bounces,
       quantile_disc(ms, 0.5) AS median_ms
FROM placed GROUP BY urlname
