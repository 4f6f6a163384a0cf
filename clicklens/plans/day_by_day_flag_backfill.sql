-- Logged hits flagged day by day against the store and earlier days (same rows as one batch).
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
    SELECT seq, uvid, ssid, cip, sstime, sstime // 86400000 AS d FROM stored
    UNION ALL SELECT seq, uvid, ssid, cip, sstime, sstime // 86400000 FROM parsed
)
SELECT h.seq, make_timestamp(h.sstime * 1000) AS date, 1 AS pv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM allh o WHERE o.uvid = h.uvid AND o.d = h.sstime // 86400000 AND o.seq < h.seq) THEN 1 ELSE 0 END AS uv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM allh o WHERE o.ssid = h.ssid AND o.d = h.sstime // 86400000 AND o.seq < h.seq) THEN 1 ELSE 0 END AS vv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM allh o WHERE o.cip = h.cip AND o.seq < h.seq) THEN 1 ELSE 0 END AS newip,
  CASE WHEN NOT EXISTS (SELECT 1 FROM allh o WHERE o.uvid = h.uvid AND o.seq < h.seq) THEN 1 ELSE 0 END AS newcust
FROM parsed h
