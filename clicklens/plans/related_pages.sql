-- The ten pages with the largest share of common visitors, for every page.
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
    SELECT DISTINCT ON (seq) seq, uvid, urlname, sstime FROM hit_history
    UNION ALL SELECT seq, uvid, urlname, sstime FROM parsed
), active AS (
    SELECT uvid, (epoch_ms(sstime))::DATE AS day, count(DISTINCT epoch_ms(sstime - sstime % 3600000)) AS hours
    FROM hits WHERE sstime BETWEEN 0 AND 253402300799999 GROUP BY ALL
), robots AS (
    SELECT uvid, min(day) AS first_day, count(*) AS robot_days FROM active WHERE hours >= 20 GROUP BY uvid
), seen AS (
    SELECT DISTINCT urlname, uvid FROM hits WHERE urlname IS NOT NULL AND uvid NOT IN (SELECT uvid FROM robots)
), alone AS (
    SELECT urlname, count(*) AS n FROM seen GROUP BY urlname
), pairs AS (
    SELECT a.urlname, b.urlname AS related, count(*) AS visitors FROM seen a JOIN seen b USING (uvid)
    WHERE a.urlname <> b.urlname GROUP BY ALL
), ties AS (
    SELECT p.*, visitors / (a.n + b.n - visitors) AS share
    FROM pairs p JOIN alone a ON a.urlname = p.urlname JOIN alone b ON b.urlname = p.related
)
SELECT urlname, row_number() OVER (PARTITION BY urlname ORDER BY share DESC, visitors DESC, related) AS rank, related, visitors, share
FROM ties QUALIFY rank <= 10
