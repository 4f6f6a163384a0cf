-- Legacy sink sums against counters recomputed from the legacy export, per UTC day and counter.
WITH latest AS (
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
), hits AS (
    SELECT row_key, url, urlname, uvid, ssid,
           CASE WHEN regexp_full_match(sscount_text, '[+-]?[0-9]+') AND sscount_text IS DISTINCT FROM sstime_text
                THEN TRY_CAST(sscount_text AS INTEGER) END AS sscount,
           CASE WHEN regexp_full_match(sstime_text, '[+-]?[0-9]+') THEN TRY_CAST(sstime_text AS BIGINT) END AS sstime,
           cip, written_ms
    FROM wide), valid AS (
    SELECT *, row_number() OVER (ORDER BY written_ms, row_key) AS seq, sstime // 43200000 AS p
    FROM hits WHERE uvid IS NOT NULL AND ssid IS NOT NULL AND sstime IS NOT NULL
), flags AS (
    SELECT (DATE '1970-01-01' + CAST(floor(sstime / 86400000.0) AS INTEGER)) AS day, 1 AS pv,
      CASE WHEN NOT EXISTS (SELECT 1 FROM valid o WHERE o.uvid = h.uvid AND o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime) THEN 1 ELSE 0 END AS uv,
      CASE WHEN NOT EXISTS (SELECT 1 FROM valid o WHERE o.ssid = h.ssid AND o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime) THEN 1 ELSE 0 END AS vv,
      CASE WHEN h.cip IS NOT NULL AND NOT EXISTS (SELECT 1 FROM valid o WHERE o.cip = h.cip AND o.seq < h.seq) THEN 1 ELSE 0 END AS newip,
      CASE WHEN NOT EXISTS (SELECT 1 FROM valid o WHERE o.uvid = h.uvid AND o.seq < h.seq) THEN 1 ELSE 0 END AS newcust
    FROM valid h
), calc AS (
    SELECT day, c.counter, c.n FROM (
        SELECT day, sum(pv) AS pv, sum(uv) AS uv, sum(vv) AS vv, sum(newip) AS newip, sum(newcust) AS newcust FROM flags GROUP BY day
    ) s, LATERAL (SELECT unnest(['pv', 'uv', 'vv', 'newip', 'newcust']) AS counter,
                         unnest([s.pv, s.uv, s.vv, s.newip, s.newcust]) AS n) c
), sink AS (
    SELECT day, c.counter, c.n FROM (
        SELECT CAST(timezone('UTC', date) AS DATE) AS day, sum(pv) AS pv, sum(uv) AS uv, sum(vv) AS vv,
               sum(newip) AS newip, sum(newcust) AS newcust FROM traffic_rows GROUP BY ALL
    ) s, LATERAL (SELECT unnest(['pv', 'uv', 'vv', 'newip', 'newcust']) AS counter,
                         unnest([s.pv, s.uv, s.vv, s.newip, s.newcust]) AS n) c
)
SELECT coalesce(sink.day, calc.day) AS day, coalesce(sink.counter, calc.counter) AS counter,
       coalesce(sink.n, 0) AS sink, coalesce(calc.n, 0) AS calc, coalesce(sink.n, 0) - coalesce(calc.n, 0) AS diff
FROM sink FULL OUTER JOIN calc ON sink.day = calc.day AND sink.counter = calc.counter
