-- Legacy counters: half-day UTC periods, strictly earlier time among smaller seq.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), h AS (SELECT *, sstime // 43200000 AS p FROM stored)
SELECT seq, make_timestamp(sstime * 1000) AS date, 1 AS pv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.uvid = h.uvid AND o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime) THEN 1 ELSE 0 END AS uv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.ssid = h.ssid AND o.p = h.p AND o.seq < h.seq AND o.sstime < h.sstime) THEN 1 ELSE 0 END AS vv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.cip = h.cip AND o.seq < h.seq) THEN 1 ELSE 0 END AS newip,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.uvid = h.uvid AND o.seq < h.seq) THEN 1 ELSE 0 END AS newcust
FROM h
