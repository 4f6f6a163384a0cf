-- Daily traffic over stored and logged hits.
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
), d AS (SELECT *, (DATE '1970-01-01' + CAST(floor(sstime / 86400000.0) AS INTEGER)) AS day FROM allh),
fc AS (SELECT uvid, arg_min(day, (sstime, seq)) AS day FROM d GROUP BY uvid),
fi AS (SELECT cip, arg_min(day, (sstime, seq)) AS day FROM d WHERE cip IS NOT NULL GROUP BY cip)
SELECT day, count(*) AS pv, count(DISTINCT uvid) AS uv, count(DISTINCT ssid) AS vv,
       coalesce((SELECT count(*) FROM fi WHERE fi.day = d.day), 0) AS newip,
       coalesce((SELECT count(*) FROM fc WHERE fc.day = d.day), 0) AS newcust
FROM d GROUP BY day
