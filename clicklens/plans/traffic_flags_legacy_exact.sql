-- Legacy counters with the row-key pattern lookups of the legacy job.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), h AS (
    SELECT *, sstime // 43200000 AS p,
           CAST(sstime AS VARCHAR) || '_' || uvid || '_' || ssid || '_' || CAST(seq % 100 AS VARCHAR) AS rk
    FROM stored)
SELECT seq, make_timestamp(sstime * 1000) AS date, 1 AS pv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime
       AND regexp_full_match(o.rk, '[0-9]{13}_' || h.uvid || '_[0-9]{10}_[0-9]{1,2}')) THEN 1 ELSE 0 END AS uv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime
       AND regexp_full_match(o.rk, '[0-9]{13}_[0-9]{20}_' || h.ssid || '_[0-9]{1,2}')) THEN 1 ELSE 0 END AS vv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.cip = h.cip AND o.seq < h.seq) THEN 1 ELSE 0 END AS newip,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.uvid = h.uvid AND o.seq < h.seq) THEN 1 ELSE 0 END AS newcust
FROM h
