-- What each campaign brings; a session belongs to the campaign in the URL of its first hit.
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
), named AS (
    SELECT *, nullif(substr(list_filter(string_split(CASE WHEN contains(split_part(url, '#', 1), '?')
                  THEN substr(split_part(url, '#', 1), instr(split_part(url, '#', 1), '?') + 1) ELSE '' END, '&'),
              lambda piece: starts_with(piece, 'utm_campaign='))[1], 14), '') AS campaign,
           row_number() OVER (PARTITION BY ssid ORDER BY sstime, seq) AS place,
           row_number() OVER (PARTITION BY uvid ORDER BY sstime, seq) = 1 AS newcomer
    FROM hits
), sessions AS (
    SELECT ssid, max(campaign) FILTER (place = 1) AS campaign, count(*) AS hits, count(*) FILTER (newcomer) AS newcomers,
           coalesce(bool_or(urlname = 'pay.html'), false) AS pays
    FROM named GROUP BY ssid
)
SELECT campaign, count(*) AS sessions, sum(hits) AS hits, sum(newcomers) AS new_visitors, count(*) FILTER (pays) AS paying_sessions
FROM sessions GROUP BY campaign
