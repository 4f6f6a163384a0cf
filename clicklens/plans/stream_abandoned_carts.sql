-- Cart hits followed by neither a payment nor another cart hit of their session for half an hour.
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
, r AS (SELECT seq, max(epoch_us(received_at) // 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS big_r FROM msg),
kept AS (
    SELECT p.* FROM parsed p JOIN r USING (seq)
    WHERE p.sstime >= r.big_r - 3600000 AND p.sstime <= epoch_us(p.received_at) // 1000
)
SELECT c.ssid, c.sstime AS cart_ms, arg_min(c.uvid, c.seq) AS uvid
FROM kept c
WHERE c.urlname = 'cart.html' AND c.sstime + 5400000 <= (SELECT max(sstime) FROM kept) AND NOT EXISTS (
    SELECT 1 FROM kept x WHERE x.ssid = c.ssid AND x.sstime < c.sstime + 1800000
    AND ((x.urlname = 'pay.html' AND x.sstime >= c.sstime) OR (x.urlname = 'cart.html' AND x.sstime > c.sstime)))
GROUP BY c.ssid, c.sstime
