-- Sessions that visit list, cart and payment page in this order, per day of their first hit.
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
    SELECT ssid, urlname, sstime, row_number() OVER (PARTITION BY ssid ORDER BY sstime, seq) AS place FROM hits
), one AS (
    SELECT ssid, min(sstime) AS sstime, min(place) FILTER (urlname = 'list.html') AS a FROM placed GROUP BY ssid
), two AS (
    SELECT ssid, min(place) AS b FROM placed JOIN one USING (ssid) WHERE urlname = 'cart.html' AND place > a GROUP BY ssid
), three AS (
    SELECT ssid, min(place) AS c FROM placed JOIN two USING (ssid) WHERE urlname = 'pay.html' AND place > b GROUP BY ssid
), days AS (
    SELECT CASE WHEN abs(sstime) <= 9223372036854775 THEN DATE '1970-01-01' + CAST(floor(sstime / 86400000.0) AS INTEGER) END AS day, count(*) AS n, count(a) AS a, count(b) AS b, count(c) AS c
    FROM one LEFT JOIN two USING (ssid) LEFT JOIN three USING (ssid) GROUP BY 1
)
SELECT day, 1 AS step, 'list.html' AS urlname, a AS sessions, a / n AS share FROM days
UNION ALL SELECT day, 2, 'cart.html', b, b / n FROM days
UNION ALL SELECT day, 3, 'pay.html', c, c / n FROM days
