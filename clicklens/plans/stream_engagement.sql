-- Five-hour engagement per hour, over hits kept by a two-day lateness bound, windows closed by it.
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
    WHERE p.sstime >= r.big_r - 172800000 AND p.sstime <= epoch_us(p.received_at) // 1000
), runs AS (
    SELECT DISTINCT (sstime - sstime % 3600000) + k * 3600000 AS t FROM kept, range(1, 6) x(k)
), win AS (
    SELECT runs.t, kept.ssid, kept.urlname, kept.sstime FROM runs JOIN kept
      ON kept.sstime >= runs.t - 18000000 AND kept.sstime < runs.t
    WHERE runs.t <= (SELECT max(sstime) FROM kept) - 172800000
), sess AS (
    SELECT t, ssid, count(*) AS hits,
           count(DISTINCT urlname) + max(CASE WHEN urlname IS NULL THEN 1 ELSE 0 END) AS depth,
           max(sstime) - min(sstime) AS duration_ms
    FROM win GROUP BY t, ssid)
SELECT make_timestamp(t * 1000) AS stime, count(*) AS sessions,
       count(*) FILTER (WHERE hits = 1)::DOUBLE / count(*) AS br,
       sum(duration_ms)::DOUBLE / count(*) AS avgtime,
       sum(depth)::DOUBLE / count(*) AS avgdeep
FROM sess GROUP BY t
