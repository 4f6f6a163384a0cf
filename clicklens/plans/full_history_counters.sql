-- Counters of three loads into one store, each hit against all loaded before it.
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
), latest AS (
    SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
    FROM hit_cells WHERE family = 'cf1' GROUP BY row_key, qualifier
), wide AS (
    SELECT row_key,
           max(value) FILTER (WHERE qualifier = 'url') AS url,
           max(value) FILTER (WHERE qualifier = 'urlname') AS urlname,
           max(value) FILTER (WHERE qualifier = 'uvId') AS uvid,
           max(value) FILTER (WHERE qualifier = 'ssid') AS ssid,
           max(value) FILTER (WHERE qualifier = 'sscount') AS sscount_text,
           max(value) FILTER (WHERE qualifier = 'sstime') AS sstime_text,
           max(version) AS written_ms
    , max(value) FILTER (WHERE qualifier = 'cip') AS cip
    FROM latest GROUP BY row_key
), decoded AS (
    SELECT row_key, url, urlname, uvid, ssid,
           CASE WHEN regexp_full_match(sscount_text, '[+-]?[0-9]+') AND sscount_text IS DISTINCT FROM sstime_text
                THEN TRY_CAST(sscount_text AS INTEGER) END AS sscount,
           CASE WHEN regexp_full_match(sstime_text, '[+-]?[0-9]+') THEN TRY_CAST(sstime_text AS BIGINT) END AS sstime,
           cip, written_ms
    FROM wide), loaded AS (
    SELECT 1 AS run, row_key AS hit_id, row_number() OVER (ORDER BY written_ms, row_key) AS seq, uvid, ssid, cip, sstime
    FROM decoded WHERE uvid IS NOT NULL AND ssid IS NOT NULL AND sstime IS NOT NULL
    UNION ALL SELECT DISTINCT ON (seq) 2, CAST(seq AS VARCHAR), seq, uvid, ssid, cip, sstime FROM hit_history
    UNION ALL SELECT 3, CAST(seq AS VARCHAR), seq, uvid, ssid, cip, sstime FROM parsed
)
SELECT run, hit_id, make_timestamp(sstime * 1000) AS date, 1 AS pv,
       CAST(row_number() OVER (PARTITION BY uvid, sstime // 86400000 ORDER BY run, seq) = 1 AS INTEGER) AS uv,
       CAST(row_number() OVER (PARTITION BY ssid, sstime // 86400000 ORDER BY run, seq) = 1 AS INTEGER) AS vv,
       CAST(cip IS NOT NULL AND row_number() OVER (PARTITION BY cip ORDER BY run, seq) = 1 AS INTEGER) AS newip,
       CAST(row_number() OVER (PARTITION BY uvid ORDER BY run, seq) = 1 AS INTEGER) AS newcust
FROM loaded
